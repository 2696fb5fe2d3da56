"""Reading the crawl's tables from a folder of Parquet files (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of a crawl: the page log, seed lists, frontier, discovered URL batches and the two stores.
CRAWL_TABLES = ("page_fetches", "seed_lines", "frontier", "url_batches", "listing_store", "search_store")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet column pruning and filter pushdown apply to later steps."""
    return spark.read.parquet(table_path(tables_dir, name))


#: Session setting: tasks over which pages are dealt before they are parsed. Unset, pages are
#: parsed where they are read, as large tables should be; small tables of one row group gain
#: from a value of the number of cores.
PARSE_TASKS = "spark.carads.parse.tasks"


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` dealt over as many tasks as :data:`PARSE_TASKS` says, or as they are."""
    tasks = pages.sparkSession.conf.get(PARSE_TASKS, None)
    return pages.repartition(int(tasks)) if tasks else pages
