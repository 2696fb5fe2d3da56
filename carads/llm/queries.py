"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.llm.decision_lists import apply_quality_rules
from carads.llm.exact_dedup import mark_copies
from carads.llm.html_text import extract_text
from carads.llm.mixing import mix_sources
from carads.llm.near_dedup import near_duplicates
from carads.llm.packing import pack_documents
from carads.llm.periodic_runs import collapse_runs
from carads.llm.repeated_passages import remove_repeats
from carads.llm.sharding import assign_shards
from carads.llm.site_quality import classify
from carads.llm.token_alignment import align_tokens, score_links
from carads.llm.url_filters import Rule, judge_urls
from carads.sources.tables import read_table

SHARDS = 24
URL_RULES = (Rule("net", "/", allow=False), Rule("example.net", "/en/", allow=True),
             Rule("example.com", "/de/", allow=False), Rule("org", "/fr/", allow=True))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names; by default that of the training runs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, the largest identifier of equal texts."""
    return mark_copies(read_table(spark, tables_dir, "documents"), keep_largest=True)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document, so that sources reach their targets."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one were added."""
    return assign_shards(read_table(spark, tables_dir, "documents"), SHARDS).withColumn("law", F.lit("key"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, with its source as the site and its language as the section."""
    docs = read_table(spark, tables_dir, "documents")
    return classify(docs, read_table(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and what was removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))


def url_verdicts(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Whether each page's URL may be used, by the corpus's rules and what is known of its aliases."""
    return judge_urls(pages, links, URL_RULES)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual these meetings are."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repeated_words(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in every document, with digests of all runs and of the text without them."""
    found = collapse_runs(docs)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
