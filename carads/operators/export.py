"""Flat export of the listings table for tools without nested types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.functions.time import utc_text

#: Text form of export timestamps: UTC with microseconds and an explicit offset.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def iso_utc(ts) -> F.Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00`` in UTC, whatever the session zone."""
    return utc_text(ts, ISO_FORMAT)


def flatten_listings(listings: DataFrame) -> DataFrame:
    """Lists become compact JSON text (non-ASCII written as is, NULL stays NULL),
    booleans 1/0, ``scraped_at`` ISO text; other columns are copied unchanged."""
    out = []
    for f in listings.schema.fields:
        c = F.col(f.name)
        if f.name in ("equipment", "parse_errors"):
            out.append(F.to_json(c).alias(f.name))
        elif f.name in ("is_premium", "is_urgent"):
            out.append(c.cast("int").alias(f.name))
        elif f.name == "scraped_at":
            out.append(iso_utc(c).alias(f.name))
        else:
            out.append(c)
    return listings.select(*out)
