"""Cached page files: one HTML file per page, named by its cache key.

Reading uses Spark's whole-file text source filtered to ``*.html``, so other files
in the folder are ignored and each file's full content (line breaks and all)
becomes one row. Whole-file reads make one row per file, so this suits page
caches (files of tens of kilobytes). Spark gives a task some thirty such files at most, so
starting tasks would take longer than parsing their pages; :data:`JOINED` of them are made one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Of how many partitions of small files a task is made, as long as there are enough tasks for all cores.
JOINED = 16


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, html, modified_at``: one row per ``*.html`` file of ``folder``, decoded as UTF-8."""
    df = spark.read.option("pathGlobFilter", "*.html").option("wholetext", "true").text(folder)
    files = df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("html"),
                      F.col("_metadata.file_modification_time").alias("modified_at"))
    parts = files.rdd.getNumPartitions()
    return files.coalesce(max(1, parts // JOINED, min(parts, 4 * spark.sparkContext.defaultParallelism)))
