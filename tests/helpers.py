"""Small helpers for comparing Spark results with plain-Python expectations."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def dicts_to_rows(dicts, cols):
    return [tuple(norm(d[c]) for c in cols) for d in dicts]


def read_pages(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/page_fetches.parquet").collect()
    return [r.asDict() for r in rows]


def assert_same_rows(got, want, label=""):
    g, w = sorted(got, key=repr), sorted(want, key=repr)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{label}: {len(g)} rows vs {len(w)} expected\nunexpected: {extra}\nmissing: {missing}")
