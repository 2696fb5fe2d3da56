"""Site rates, revisit validators, stray quotes in tags, random draws, and the stages of the corpus pipeline."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carads.llm.html_text import main_text
from carads.llm.mixing import _round
from carads.llm.repeated_passages import remove_repeats
from carads.llm.revisits import resolve_revisits
from carads.llm.site_quality import _with_site_rates


def prose(rnd, n):
    return " ".join(rnd.choice("river stone cloud window garden paper light summer".split()) + str(rnd.randrange(400)) for _ in range(n))


def test_a_site_speaks_through_its_other_documents(spark):
    odds = {"good": 2.0, "bad": -2.0}
    rows = [(i, site, "p", odds[site]) for i, site in enumerate(["good", "bad"] * 40)]
    rows += [(100, "good", "p", 0.1), (101, "bad", "p", 0.1), (102, "alone", "p", math.log(0.65 / 0.35)), (103, None, None, 0.1)]
    got = {r.doc_id: r for r in _with_site_rates(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}
    assert len(got) == len(rows)
    assert got[102].probability == pytest.approx(0.65) and got[103].probability == pytest.approx(1 / (1 + math.exp(-0.1)))
    assert got[100].kept and got[100].probability > 0.7 and not got[101].kept  # equal texts, but for the site
    # A document's own score is no part of its site's rate: with equal scores beside it, the rate is the same for all.
    assert got[0].host_rate < got[100].host_rate and got[1].host_rate > got[101].host_rate


def test_validators_compare_as_in_http(spark):
    day = "last-modified"
    cases = [({"ETag": 'W/"1"'}, {"etag": '"1"'}, "resolved"), ({"ETag": '"1"'}, {"ETag": '"2"'}, "changed"),
             ({"ETag": '"1"', day: "a"}, {"ETag": '"1"', day: "b"}, "resolved"), ({day: "a"}, {"ETag": '"1"', day: "b"}, "changed"),
             ({day: "a"}, {day: "a"}, "resolved"), ({"ETag": '"1"'}, {day: "a"}, "resolved"), (None, {"ETag": '"1"'}, "resolved")]
    records = [(2 * i + k, f"http://a.org/{i}", k, kind, case[k]) for i, case in enumerate(cases) for k, kind in enumerate(("response", "revisit"))]
    frame = spark.createDataFrame(records, "record_id long, url string, fetched_at long, kind string, headers map<string,string>")
    assert {r.record_id // 2: r.resolution for r in resolve_revisits(frame).collect()} == {i: case[2] for i, case in enumerate(cases)}


@pytest.mark.parametrize("tag", ['<img alt="15" laptop">', "<img title=it's>", '<img alt="a > b">', "<img alt='x' y'>", '<img alt = "a>b" src=x">', '<img ">'])
def test_stray_quotes_in_tags_cost_no_text(tag):
    texts = [f"Paragraph {i} tells a long story about rivers, stones and windows in the garden of the old house." for i in range(4)]
    page = "<article>" + tag.join(f"<p>{text}</p>" for text in texts) + "</article>"
    assert main_text(page) == "\n\n".join(texts)


def test_documents_of_a_task_have_draws_of_their_own():
    """With shared draws, documents whose identifier and place have the same sum would all be taken, or none."""
    n = 20_000
    ids = np.arange(n)[::-1].copy()  # identifier and place always have the same sum
    columns = {"task": np.zeros(n, int), "doc_id": ids, "size": np.full(n, 5), "part": np.full(n, 0.5), "copies": np.zeros(n, int)}
    batch = pa.record_batch([pa.array(x) for x in columns.values()], list(columns))
    taken = np.concatenate([b.column("copies").to_numpy() for b in _round(iter([batch]), 0, True)])
    assert taken.sum() == n / 2
    first = taken[::2]  # of each pair of neighbours, one is taken: which one is up to chance
    assert 0.47 < first.mean() < 0.53


def test_a_passage_in_every_document_stays_in_the_first(spark):
    rnd = random.Random(2)
    passage = prose(rnd, 60)
    docs = spark.createDataFrame([(i, f"{prose(rnd, 30)} {passage} {prose(rnd, 30)}") for i in range(1, 200)], "doc_id long, text string")
    got = remove_repeats(docs).collect()
    assert [r.doc_id for r in got if passage in r.text] == [1]
    assert all(any(span.first_doc_id == 1 for span in r.removed) for r in got if r.doc_id > 1)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with columns whose names clash with those of the stages, and labels."""
    rnd = random.Random(3)
    base = prose(rnd, 200)
    texts = {1: None, 2: "", 3: base, 4: base, 5: base.replace("river", "lake", 2), 6: "spam " * 100}
    texts |= {i: prose(rnd, 60 + i) for i in range(10, 40)}
    rows = [(i, text, "a" if i % 3 else None, f"copy {i}", i, "c", "d") for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, source string, copy string, copies long, chosen_id string, doc string")
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i != 6), 0) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def test_filtering_stages_keep_rows_as_they_are(spark, corpus):
    docs, folder = corpus
    ids = {name: sorted(r.doc_id for r in stage(spark, docs, folder).collect()) for name, stage in corpus_pipeline.STAGES[:3]}
    clean = [*range(10, 40), docs.collect()[-1].doc_id]
    assert ids["quality rules"] == sorted([3, 4, 5, *clean])
    assert ids["exact dedup"] == sorted([2, 4, 5, 6, *range(10, 40)])
    assert ids["near dedup"] == sorted([1, 2, 3, 6, *clean])
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names and set(out.collect()) <= set(docs.collect()), name
        assert stage(spark, docs.limit(0), folder).collect() == [], name


def test_mixing_stage_repeats_documents(spark, corpus):
    docs, folder = corpus
    mixed = corpus_pipeline.source_mixing(spark, docs, folder)
    words = F.regexp_count("text", F.lit(r"\S+"))
    sizes = {r.source: (r.n, r.most) for r in docs.groupBy("source").agg(F.sum(words).alias("n"), F.max(words).alias("most")).collect()}
    total, taken = sum(n for n, _ in sizes.values()), {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(words).alias("n")).collect()}
    for source, weight in (("a", 1), (None, 2)):
        assert abs(taken[source] - min(total * weight / 3, 3 * sizes[source][0])) <= 3 * sizes[source][1]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizer files")
def test_packing_stage_has_every_document(spark, corpus):
    docs, folder = corpus
    pieces = corpus_pipeline.packing(spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.packing(spark, docs.limit(0), folder).collect() == []
