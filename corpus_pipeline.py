"""From raw documents to packed training sequences, stage by stage.

Each stage is ``(spark, docs, tables_dir) -> DataFrame`` and works on what the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.llm.decision_lists import apply_quality_rules
from carads.llm.exact_dedup import drop_copies
from carads.llm.mixing import mix_sources
from carads.llm.near_dedup import near_duplicates
from carads.llm.packing import pack_documents
from carads.llm.queries import tokenizer_file
from carads.session import new_work_dir
from carads.sources.tables import read_table


def _chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs``, whatever their columns, whose ``doc_id`` is in ``chosen``, as often as its ``copies`` say (1 if it has none)."""
    chosen = chosen.select(F.col("doc_id").alias("id"), F.col("copies") if "copies" in chosen.columns else F.lit(1).alias("copies"))
    # A document may have several rows, and its verdicts too: the highest counts.
    chosen = chosen.groupBy("id").agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("doc")).join(chosen, F.col("doc.doc_id").eqNullSafe(F.col("id")))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep. Null and empty texts have too few words and go;
    of rows that share a ``doc_id`` all stay if one may; an empty table stays empty."""
    return _chosen(docs, apply_quality_rules(docs, read_table(spark, tables_dir, "labels")).filter("kept"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each text, that with the largest ``doc_id``. Null and empty texts count as one text."""
    return drop_copies(docs, keep_largest=True)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest ``doc_id``. Null and empty texts
    are no duplicates of anything, and rows that share a ``doc_id`` count as one document."""
    return _chosen(docs, near_duplicates(docs).filter("kept"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, none to three times. Rows that share a ``doc_id`` are all taken
    as often as the one that is taken most."""
    return _chosen(docs, mix_sources(docs))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences with the token ids of every piece. A null text counts as empty: its end mark alone."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
