"""Flatten nested records into dot-named columns at any depth; lists stay whole.

Columns come from whatever fields the records hold: for JSON text the schema
is inferred by Spark's JSON reader over all records (a distributed pass),
then every struct is walked and its leaves selected under their dotted
path (``survey_data.22.answer``).  Arrays are leaves, kept as they are.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(schema: T.StructType, prefix: list[str]) -> list[tuple[list[str], T.DataType]]:
    out = []
    for field in schema.fields:
        path = [*prefix, field.name]
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            out.extend(_leaves(field.dataType, path))
        else:
            out.append((path, field.dataType))
    return out


def _column(path: list[str]) -> Column:
    col = F.col(f"`{path[0]}`")
    for name in path[1:]:
        col = col.getField(name)
    return col


def flatten(df: DataFrame) -> DataFrame:
    """One column per leaf of ``df``'s struct columns, named by its dotted path."""
    return df.select(*[_column(path).alias(".".join(path)) for path, _ in _leaves(df.schema, [])])


def infer_json(spark: SparkSession, texts: DataFrame, staging: str) -> DataFrame:
    """Parse a one-column DataFrame of JSON object texts with a schema inferred from all of them.

    The texts are written once as a text table in ``staging`` and read back
    by the JSON reader, which infers the schema in a distributed pass.
    """
    texts.write.mode("errorifexists").text(staging)
    return spark.read.option("primitivesAsString", "true").json(staging)


def promote_objects(spark: SparkSession, df: DataFrame, staging: str) -> DataFrame:
    """Re-read text columns that hold JSON objects in some rows as structs.

    The reader falls back to text when a field is an object in one record
    and something else in another (a feed that sends ``[]`` for an empty
    object).  One aggregate pass finds the text columns holding objects;
    one more infers all their schemas together, from a JSON object per row
    made of that row's object values.  Rows holding an empty list or text
    become null in those columns.  A column in which any row holds other text
    stays text, so that no value is lost.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df

    def is_object(name: str) -> Column:
        return F.col(f"`{name}`").startswith("{")

    def is_text(name: str) -> Column:
        return ~is_object(name) & ~F.trim(F.col(f"`{name}`")).isin("", "[]")

    found = df.agg(*[F.struct(F.max(is_object(c)), F.max(is_text(c))).alias(f"c{i}")
                     for i, c in enumerate(strings)]).first()
    objects = [c for i, c in enumerate(strings) if found[f"c{i}"][0] and not found[f"c{i}"][1]]
    if not objects:
        return df
    members = [F.concat(F.lit(json.dumps(c) + ":"), F.when(is_object(c), F.col(f"`{c}`")))
               for c in objects]
    texts = df.select(F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")).alias("value"))
    inferred = infer_json(spark, texts, f"{staging}/objects").schema
    for c in objects:
        if c in inferred.fieldNames():
            parsed = F.when(is_object(c), F.from_json(F.col(f"`{c}`"), inferred[c].dataType))
            df = df.withColumn(c, parsed)
    return df
