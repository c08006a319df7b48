"""Pack documents into training sequences of a fixed number of tokens.

Every document is encoded and closed by token 0.  One longer than a sequence
is cut into full pieces and a rest; a full piece is a sequence of its own.
The other pieces are packed by best-fit decreasing inside hash partitions.
Dual-feasible functions bound from below how many sequences each partition
needs.  A partition that meets its bound keeps all but its emptiest sequence.
The others give up more of theirs.  Those pieces meet in fewer partitions and
are packed again where that saves sequences.

Only piece lengths take part in packing, so a partition of 100,000 pieces is
a few megabytes whatever the texts' sizes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.batches import slices
from feedloom.llm.bpe import encoder, share
from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

CAPACITY = 2048
END = np.uint32(0).tobytes()
PARTITION_PIECES = 100_000
# Emptiest sequences that a partition above its bound offers for exchange:
# this many, or this many for each sequence above the bound, if more.
OFFERED = 64
OFFERED_PER_GAP = 8
KEPT_WORDS = 400_000  # as texts are not decoded here, workers have room to remember more words
FAN_IN = 8  # partitions whose offered pieces meet in one

PIECE = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType(), False),
    T.StructField("start", T.LongType(), False), T.StructField("length", T.LongType(), False),
    T.StructField("ids_crc32", T.LongType(), False)])
TOKENS = T.StructField("ids", T.BinaryType(), False)
PLACED = (T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
          T.StructField("open", T.BooleanType()))


def cut_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                  tokens: bool = False) -> DataFrame:
    """One row per piece: document, piece number, start, length, checksum and, if asked, its ids.

    A null or empty text gives one piece holding only the closing token.
    Repeated rows and null keys are documents like any other.
    """
    shared = share(docs.sparkSession, vocabulary)
    schema = T.StructType([*PIECE.fields, *[TOKENS] * tokens])

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                encoded = encoder(shared.value, KEPT_WORDS).encode(part.column("text").to_pylist())
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids += END
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at:at + 4 * capacity]
                        rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece), piece))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(columns, [
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])][:len(schema)],
                    names=schema.names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Sequences that ``lengths`` need at least.

    For a threshold t, pieces over capacity - t count as a whole sequence,
    pieces under t as nothing and the rest by their length.  No sequence can
    hold more than 1 by that measure, so each sum is a bound; the largest wins.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    pieces, filled = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    whole = pieces[capacity] - pieces[capacity - t]
    middle = filled[capacity - t] - np.where(t > 0, filled[np.maximum(t - 1, 0)], 0)
    return int((whole + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: longest first, each into the fullest that has room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free space
    free, opened = 0, 0  # free has a bit for each space that some sequence has
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := free >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            k = rooms[space].pop()
            if not rooms[space]:
                free ^= 1 << space
        else:
            space, k, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = k, capacity - space
        if rest := space - size:
            rooms[rest].append(k)
            free |= 1 << rest
    return sequence, offset


def pack_partition(table: pa.Table, base: int, capacity: int, parts: int, last: bool) -> pa.Table:
    """Pack one of ``parts`` partitions; pieces of the sequences it offers for exchange are marked open.

    Even at its bound a partition may leave one sequence partly empty, and offers that.

    Pieces that came with places keep them unless the new packing uses fewer sequences.
    """
    lengths = table.column("length").to_numpy()
    sequence, offset = best_fit_decreasing(lengths, capacity)
    used, names = int(sequence.max()) + 1, table.column_names
    sequence += base
    if "sequence_id" in names:
        before = table.column("sequence_id").to_numpy()
        if len(np.unique(before)) <= used:
            sequence, offset = before, table.column("offset").to_numpy()
        table = table.drop_columns(["sequence_id", "offset", "open"])
    ids, at = np.unique(sequence, return_inverse=True)
    gap, is_open = len(ids) - lower_bound(lengths, capacity), np.zeros(len(ids), bool)
    if not last:
        offered = max(OFFERED, OFFERED_PER_GAP * gap) if gap > 0 else int(parts > 1)
        is_open[np.argsort(np.bincount(at, lengths), kind="stable")[:offered]] = True
    for name, values in (("sequence_id", sequence), ("offset", offset), ("open", is_open[at])):
        table = table.append_column(name, pa.array(values))
    return table


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps; their ids are unique but
    not consecutive.  Other columns pass through, except that ``sequence_id``,
    ``offset``, ``open`` and ``part`` are replaced.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    folder = new_run_dir(spark, "packing")
    pieces = pieces.drop("sequence_id", "offset", "open", "part")
    columns = pieces.columns
    key = F.xxhash64(*[c for c, kind in pieces.dtypes if kind != "binary"])
    full = F.col("length") == capacity
    parts = max(1, -(-pieces.where(~full).count() // partition_pieces))
    whole = (pieces.where(full).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
             .withColumn("offset", F.lit(0).cast("long")))
    todo, settled, level = pieces.where(~full), [whole], 0
    while True:
        last = parts == 1 and level > 0
        fields = [f for f in todo.schema.fields if f.name not in {p.name for p in PLACED}]
        schema = T.StructType([*fields, *PLACED])

        def run(group, table):
            base = (level << 56) + (group[0].as_py() << 32)
            return pack_partition(table.drop_columns(["part"]), base, capacity, parts, last)

        dealt = todo.withColumn("part", F.pmod(F.xxhash64(key, F.lit(level)), F.lit(parts)).cast("long"))
        placed = stage(spark, dealt.groupBy("part").applyInArrow(run, schema),
                       f"{folder}/level-{level}")
        settled.append(placed.where(~F.col("open")).drop("open"))
        todo = placed.where("open")
        if last or todo.isEmpty():
            break
        parts, level = -(-parts // FAN_IN), level + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select(*columns, "sequence_id", "offset")


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Cut, then pack; pieces are written once in between, so texts are encoded once."""
    folder = new_run_dir(docs.sparkSession, "pieces")
    return pack(stage(docs.sparkSession, cut_documents(docs, vocabulary), f"{folder}/pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 2048 tokens."""
    return packed_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
