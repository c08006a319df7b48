"""Database targets over JDBC: append rows with the target's declared text widths.

A load's accepted rows already fit the target's widths (wider rows go to the
reject table), so the table can declare them: the first append creates it
with ``VARCHAR(n)`` for each text column of known width, and later appends
only insert.  Spark writes the partitions in parallel, one connection each;
``max_connections`` caps how many the database sees at once.

Reads are parallel when ``partition_column`` names a numeric column (the
response id): the database reports its bounds, and Spark splits that range
into ``max_connections`` reads.  Bounds only set the split points, so every
row is read.  Aggregates over the table (the per-survey cursor) are pushed
to the database.

Partitions commit separately, so a failed append can leave part of its
rows behind.  Ids already loaded are skipped on a re-run, but the cursor is
the latest time in the target: rows left behind a later committed partition
fall below it.  After a failed append to a database target, re-run the load
with a backfill of the affected surveys, or against a copy of the target as
it stood before the run.  (Parquet targets do not have this gap: a failed
job's files never become visible.)
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def column_types(widths: Mapping[str, int]) -> str:
    """``createTableColumnTypes`` text declaring each text column's width."""
    return ", ".join(f"{name} VARCHAR({width})" for name, width in widths.items())


class JdbcTable:
    """A database table with the same ``read``/``append``/``replace`` calls as a Parquet target."""

    def __init__(self, url: str, table: str, schema: T.StructType,
                 widths: Mapping[str, int] | None = None,
                 properties: Mapping[str, str] | None = None,
                 max_connections: int | None = None, partition_column: str | None = None):
        self.url = url
        self.table = table
        self.schema = schema
        self.widths = dict(widths or {})
        self.properties = dict(properties or {})
        self.max_connections = max_connections
        self.partition_column = partition_column

    def _options(self) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table, **self.properties}
        if self.max_connections:
            opts["numPartitions"] = str(self.max_connections)
        return opts

    def read_options(self, bounds: tuple[int, int] | None = None) -> dict[str, str]:
        """Options of a read; with ``bounds`` of ``partition_column``, a parallel one."""
        opts = {**self._options(), "pushDownAggregate": "true"}
        if self.partition_column and bounds is not None and self.max_connections:
            low, high = bounds
            opts.update({"partitionColumn": self.partition_column,
                         "lowerBound": str(low), "upperBound": str(high)})
        return opts

    def _bounds(self, spark: SparkSession) -> tuple[int, int] | None:
        c = self.partition_column
        sql = f"SELECT MIN({c}) AS low, MAX({c}) AS high FROM {self.table}"
        row = (spark.read.format("jdbc").options(**self.properties)
               .option("url", self.url).option("query", sql).load().first())
        if row is None or row["low"] is None:
            return None
        return int(row["low"]), int(row["high"])

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows, cast to the declared schema."""
        bounds = self._bounds(spark) if self.partition_column and self.max_connections else None
        df = spark.read.format("jdbc").options(**self.read_options(bounds)).load()
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _write(self, df: DataFrame, mode: str) -> None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        writer = df.write.format("jdbc").options(**self._options())
        if self.widths:
            writer = writer.option("createTableColumnTypes", column_types(self.widths))
        writer.mode(mode).save()

    def append(self, df: DataFrame) -> None:
        """Insert rows; creates the table with the declared widths on first use."""
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Create the table with its declared widths and insert; an existing table is an error.

        Spark would empty an existing table before its rows arrive.  Rebuild
        into a new name instead and let the database swap the two.
        """
        self._write(df, "errorifexists")
