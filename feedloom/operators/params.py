"""Response parameters: name/value pairs read by name, regardless of case.

A response's ``additional_params`` may repeat a name, in any case, with null
values first.  The value of a name is the first non-null value in array
order among the parameters whose lower-cased name matches; null names never
match.  All lookups are higher-order functions on the response's own array,
so they run inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parameters the answer-fact target keeps, and the pivot's default names.
FACT_PARAMS = ("ownerid", "ticket")
PIVOT_PARAMS = ("ownerid", "ticket", "utm_source")


def param_value(params: Column, name: str) -> Column:
    """First non-null value of parameter ``name`` (lower case) in ``params``."""
    hits = F.filter(params, lambda p: (F.lower(p["name"]) == F.lit(name)) & p["value"].isNotNull())
    return F.get(hits, 0).getField("value")


def has_named_param(params: Column) -> Column:
    """True when some parameter has a non-null name."""
    return F.coalesce(F.exists(params, lambda p: p["name"].isNotNull()), F.lit(False))


def first_values(params: Column) -> Column:
    """Array of (name, value): each lower-cased non-null name once, with its first non-null value."""
    names = F.array_distinct(F.filter(F.transform(params, lambda p: F.lower(p["name"])),
                                      lambda n: n.isNotNull()))

    def first(n: Column) -> Column:
        hits = F.filter(params, lambda p: (F.lower(p["name"]) == n) & p["value"].isNotNull())
        return F.struct(n.alias("name"), F.get(hits, 0).getField("value").alias("value"))

    return F.transform(names, first)


def params_first_value(resps: DataFrame) -> DataFrame:
    """One row per response id and lower-cased parameter name with its first non-null value."""
    return (resps.select(F.col("id").alias("answer_id"),
                         F.explode(first_values(F.col("additional_params"))).alias("p"))
            .select("answer_id", "p.name", "p.value"))


def params_pivot(resps: DataFrame, names: Sequence[str] = PIVOT_PARAMS) -> DataFrame:
    """One row per response with a named parameter; one ``<name>_value`` column per name."""
    params = F.col("additional_params")
    return (resps.where(has_named_param(params))
            .select(F.col("id").alias("answer_id"),
                    *[param_value(params, n).alias(f"{n}_value") for n in names]))


def params_pivot_discovered(resps: DataFrame) -> DataFrame:
    """Pivot with one ``<name>_value`` column for every lower-cased name in the data.

    The names are found by Spark's own pivot (one small distinct pass over the
    names); values are the first non-null per name, as everywhere else.
    """
    long = params_first_value(resps)
    wide = long.groupBy("answer_id").pivot("name").agg(F.first("value"))
    return wide.select("answer_id", *[F.col(f"`{c}`").alias(f"{c}_value")
                                      for c in wide.columns if c != "answer_id"])
