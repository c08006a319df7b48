"""Run a caller's SQL inside the target database and get the result as a table.

Loads read their cursor with a query that runs where the target lives, so
only the answer travels.  Two kinds of target are served:

* a JDBC database: the SQL goes to the database through Spark's JDBC source
  (``query`` option), so aggregates such as ``max`` run there;
* Parquet targets: the SQL runs in Spark over the named tables, passed to
  ``spark.sql`` as DataFrame arguments (``{name}`` placeholders), so filters
  and column pruning reach the scans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources.tables import Landed

# Latest loaded time per survey in both targets: what the two loaders ask
# their targets before fetching.
CURSOR_SQL = """
SELECT coalesce(r.survey_id, f.survey_id) AS survey_id, r.latest_mscw, f.latest_start
FROM (SELECT survey_id, max(mscw_dttm) AS latest_mscw
      FROM {rating_loaded} GROUP BY survey_id) r
FULL OUTER JOIN (SELECT survey_id, max(start_date) AS latest_start
                 FROM {fact_loaded} GROUP BY survey_id) f
  ON r.survey_id = f.survey_id"""


def jdbc_query(spark: SparkSession, url: str, sql: str,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``sql`` in the database at ``url``; only the result comes back."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def table_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``sql`` over Parquet targets; ``{name}`` in the text stands for ``tables[name]``."""
    return spark.sql(sql, **tables)


def target_sql_query(spark: SparkSession, folder: str, sql: str = CURSOR_SQL) -> DataFrame:
    """Run ``sql`` over the rating and answer-fact targets landed in ``folder``."""
    landed = Landed(spark, folder)
    return table_query(spark, sql, {"rating_loaded": landed.rating_loaded,
                                    "fact_loaded": landed.fact_loaded})
