"""Timestamp helpers that give UTC results whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of a timestamp, as ``timestamp_ntz``."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))


def utc_text(ts: Column, pattern: str) -> Column:
    """A timestamp formatted in UTC with a ``date_format`` pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)
