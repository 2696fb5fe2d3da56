"""Hand-kept URL lists: one row per text line, comments and blank lines dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.functions.text import WS, is_blank, strip_ws


def read_url_list(lines: DataFrame) -> DataFrame:
    """``list_name, line_no, url`` from ``list_name, line_no, line`` rows.

    A line is dropped when it is blank or its first non-space character is ``#``.
    A kept line is cut before its first ``#`` (which also removes URL fragments) and
    trimmed of Unicode white space. Order and repeats are kept.
    """
    line = F.col("line")
    keep = ~is_blank(line) & ~line.rlike(f"\\A[{WS}]*#")
    url = strip_ws(F.substring_index(line, "#", 1))
    return lines.filter(keep).select("list_name", "line_no", url.alias("url"))


def read_url_files(spark: SparkSession, path: str) -> DataFrame:
    """Read URL list text files (one URL per line) into ``list_name, line_no, line`` rows.

    Each file is read whole, so line numbers are exact; the file name is the list name.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("list_name"), F.col("value")
    )
    lines = files.select("list_name", F.posexplode(F.split("value", "\r\n|\n|\r")).alias("i", "line"))
    return lines.select("list_name", (F.col("i") + 1).cast("int").alias("line_no"), "line")
