"""Merge properties on generated batches: idempotent, splittable in order, and
independent of how the rows are partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carads.operators.frontier import register_urls
from carads.operators.merge import insert_if_absent, upsert_latest

ROW = st.tuples(st.sampled_from(["a", "b", "c", "d", "e"]), st.one_of(st.none(), st.integers(0, 9)))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "listing_id string, price_mad bigint, seq bigint"


def batch_df(spark, rows, parts=1):
    data = [(k, p, i) for i, (k, p) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


def as_set(df):
    return {tuple(r) for r in df.collect()}


@SETTINGS
@given(stored=st.lists(ROW, max_size=4, unique_by=lambda r: r[0]), rows=st.lists(ROW, max_size=12),
       cut=st.integers(0, 12), parts=st.integers(1, 4))
def test_first_wins_properties(spark, stored, rows, cut, parts):
    existing = spark.createDataFrame([(k, p) for k, p in stored], "listing_id string, price_mad bigint")
    batch = batch_df(spark, rows, parts)
    once = insert_if_absent(existing, batch, "listing_id", ["seq"])
    assert as_set(insert_if_absent(once, batch, "listing_id", ["seq"])) == as_set(once)
    first, rest = batch.filter(f"seq < {cut}"), batch.filter(f"seq >= {cut}")
    split = insert_if_absent(insert_if_absent(existing, first, "listing_id", ["seq"]), rest, "listing_id", ["seq"])
    assert as_set(split) == as_set(once)
    expected = dict(stored)
    for k, p in rows:
        expected.setdefault(k, p)
    assert as_set(once) == set(expected.items())


@SETTINGS
@given(stored=st.lists(ROW, max_size=4, unique_by=lambda r: r[0]), rows=st.lists(ROW, max_size=12),
       parts=st.integers(1, 4))
def test_last_wins_properties(spark, stored, rows, parts):
    existing = spark.createDataFrame([(k, p) for k, p in stored], "listing_id string, price_mad bigint")
    batch = batch_df(spark, rows, parts)
    once = upsert_latest(existing, batch, "listing_id", ["seq"])
    assert as_set(upsert_latest(once, batch, "listing_id", ["seq"])) == as_set(once)
    expected = dict(stored)
    for k, p in rows:
        expected[k] = p
    assert as_set(once) == set(expected.items())


@SETTINGS
@given(known=st.lists(st.sampled_from(["u1", "u2", ""]), max_size=3, unique=True),
       batches=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["u1", "u2", "u3", "", "U1"])), max_size=10))
def test_register_urls_properties(spark, known, batches):
    frontier = spark.createDataFrame([(u, "old", True) for u in known], "url string, discovered string, fetched boolean")
    b = spark.createDataFrame([(i, f"t{i}", u) for i, u in batches], "batch_id bigint, discovered string, url string")
    out = as_set(register_urls(frontier, b))
    expected = {u: ("old", True) for u in known}
    for i, u in sorted(batches):
        expected.setdefault(u, (f"t{i}", False))
    assert out == {(u, d, f) for u, (d, f) in expected.items()}
    assert as_set(register_urls(register_urls(frontier, b), b)) == out
