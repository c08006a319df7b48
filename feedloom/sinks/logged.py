"""A Parquet table that grows by commits, each based on what the one before left.

Some appends depend on the rows already there: a report numbers its new rows
after the last one, a load starts at the latest time loaded.  Such an append names the version
it was worked out from.  If another came first it is refused, and is worked out
again from the new state, so two at once never give the same number twice.

With ``latest``, each commit also keeps the greatest value of a column per group, such
as the time up to which each survey is loaded.  Reading it costs nothing like a
scan of the table, and since it is part of the commit, a failed append cannot leave it wrong.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sinks.commits import ATTEMPTS, CommitConflict, CommitLog


class LoggedTable:
    """Committed appends to ``path``, over the read-only snapshots in ``base``.

    ``latest`` is a pair of columns: the group, and the value whose greatest is kept.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, base: Sequence[str] = (),
                 latest: tuple[str, str] | None = None):
        self.spark, self.path, self.schema, self.base, self.latest = spark, path, schema, list(base), latest
        self.log = CommitLog(spark, f"{path}/commits")

    def _state(self) -> tuple[int, dict]:
        number, content = self.log.newest()
        return number, content or {"folders": self.base, "latest": None}

    def _rows(self, state: dict) -> DataFrame:
        if not state["folders"]:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*state["folders"])

    def _latest(self, state: dict) -> DataFrame:
        if state["latest"]:
            return self.spark.read.parquet(state["latest"])
        return self._greatest(self._rows(state))

    def _greatest(self, rows: DataFrame) -> DataFrame:
        group, value = self.latest
        return rows.groupBy(group).agg(F.max(value).alias(value))

    def snapshot(self) -> tuple[int, DataFrame]:
        """The version as it stands, and its rows."""
        number, state = self._state()
        return number, self._rows(state)

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        return self.snapshot()[1]

    def latest_values(self) -> DataFrame:
        """Per group, the greatest value in the table."""
        return self._latest(self._state()[1])

    def append_after(self, version: int, rows: DataFrame) -> bool:
        """Append rows that were worked out from ``version``; False, and nothing appended, if that is no longer the newest."""
        number, state = self._state()
        return number == version and self._commit(number, rows, state["folders"], state)

    def _commit(self, number: int, rows: DataFrame, folders: list[str], state: dict | None) -> bool:
        name = uuid.uuid4().hex
        data, summary = f"{self.path}/data/{name}", None
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]).write.parquet(data)
        if self.latest:
            written = self._greatest(self.spark.read.schema(self.schema).parquet(data))
            summary = f"{self.path}/latest/{name}"
            self._greatest(written.unionByName(self._latest(state)) if state else written).coalesce(1).write.parquet(summary)
        return self.log.commit(number + 1, {"folders": [*folders, data], "latest": summary})

    def append(self, rows: DataFrame) -> None:
        """Append rows that do not depend on others."""
        for _ in range(ATTEMPTS):
            if self.append_after(self._state()[0], rows):
                return
        raise CommitConflict(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the table's only rows; they may be read from the table itself."""
        for _ in range(ATTEMPTS):
            if self._commit(self._state()[0], rows, [], None):
                return
        raise CommitConflict(self.path)
