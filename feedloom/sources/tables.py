"""Readers of landed tables.

Landed tables are Parquet, one folder (or file) per table inside a folder of
tables.  Columns are pruned and filters pushed into the scan by Catalyst, so
callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the two feeds, the two load targets, the report sheets and the
# file store's request log, by the names they are landed under.
FEED_TABLES = (
    "rating_pages", "feed_probes", "rating_loaded", "report_rows",
    "detail_pages", "fact_loaded", "disk_paths", "disk_links", "disk_downloads",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` inside ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Landed:
    """Named access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
