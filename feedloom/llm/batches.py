"""Apply a Python function to text columns in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text bytes handed to the function at once; one longer text makes a batch of its own.
BATCH_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``column`` holds about ``limit`` bytes each."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def append_columns(df: DataFrame, column: str, outputs: T.StructType,
                   make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Add ``outputs`` computed from the string or binary ``column``, batch by batch.

    ``make`` runs once per task and returns a function from a list of values
    (nulls included) to one list per output column.  A column of ``df`` named
    like an output is replaced, as ``withColumn`` does.
    """
    kept = [f for f in df.schema.fields if f.name not in outputs.names]
    schema = T.StructType(kept + outputs.fields)
    arrow = to_arrow_schema(schema)
    names = [f.name for f in kept]

    def run(batches):
        function = make()
        for batch in batches:
            for part in slices(batch, column):
                made = function(part.column(column).to_pylist())
                arrays = [part.column(n).cast(arrow.field(n).type) for n in names]
                arrays += [pa.array(v, arrow.field(f.name).type) for v, f in zip(made, outputs)]
                yield pa.RecordBatch.from_arrays(arrays, names=arrow.names)

    return df.select(*{*names, column}).mapInArrow(run, schema)
