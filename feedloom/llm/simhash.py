"""Near-duplicate documents by SimHash: fingerprints that differ in at most 3 of 64 bits.

A fingerprint is cut into two halves, so of two linked ones some half differs
in at most one bit.  Each half is indexed once for each of its bits, with that
bit left out: 64 signatures a fingerprint.  Linked fingerprints share one of
them, and those that share one are compared.

Fingerprints are made distinct first, so exact copies cost one.  Inside a
signature's group, a search from linked to linked returns one link for each
fingerprint it reaches, not all pairs.  A group that is too large is dealt out
again by signatures of its other half, which at most 2^18 fingerprints can share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.batches import append_columns
from feedloom.llm.components import connected_components
from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

SHINGLE, DISTANCE, SEED = 3, 3, 42
GROUP = 20_000  # fingerprints of one signature compared in one place; more are dealt out again
SMALL = 8  # groups up to this size are compared together, position by position
LINK = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
                     T.StructField("again", T.BooleanType())])


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the word shingles, repeats included; 0 for a text without words.

    A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *[e + 1 for e in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:] or [len(joined)])], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a long) to every row; a column of that name is replaced."""
    outputs = T.StructType([T.StructField("fingerprint", T.LongType())])
    return append_columns(docs, "text", outputs, lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each value reached from another linked one, that link: all components, without all pairs."""
    left, right, rest = [], [], values
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            value = frontier.pop()
            hit = near(rest, value, distance)
            if hit.any():
                reached, rest = rest[hit], rest[~hit]
                left.append(np.full(len(reached), value))
                right.append(reached)
                frontier.extend(reached)
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def group_links(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside runs of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    each = np.repeat(sizes, sizes)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    small = (each > 1) & (each <= SMALL)
    k, v = keys[small], values[small]
    for d in range(1, SMALL):
        hit = np.flatnonzero((k[d:] == k[:-d]) & near(v[d:], v[:-d], distance)) if len(k) > d else []
        if len(hit):
            left.append(v[hit])
            right.append(v[hit + d])
    for i in np.flatnonzero(sizes > SMALL):
        a, b = spanning_links(values[starts[i]:starts[i] + sizes[i]], distance)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def linked(keyed: DataFrame, distance: int, limit: int | None) -> DataFrame:
    """Links among values that share a key; members of groups over ``limit`` come back as they are, marked again."""

    def rows(a, b, again):
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), again))], names=LINK.names)

    def run(batches):
        keys = values = np.empty(0, np.int64)
        large = None  # key of the group that has passed the limit
        for batch in batches:
            keys = np.append(keys, batch.column(0).to_numpy())
            values = np.append(values, batch.column(1).to_numpy())
            if large is not None:
                more = np.searchsorted(keys != large, True)
                yield rows(keys[:more], values[:more], True)
                keys, values = keys[more:], values[more:]
                if not len(keys):
                    continue
                large = None
            last = len(keys) - np.searchsorted(keys[::-1] != keys[-1], True)
            if last:
                yield rows(*group_links(keys[:last], values[:last], distance), False)
            keys, values = keys[last:], values[last:]
            if limit is not None and len(keys) > limit:
                large = keys[0]
                yield rows(keys, values, True)
                keys = values = np.empty(0, np.int64)
        if len(keys):
            yield rows(*group_links(keys, values, distance), False)

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, LINK)


def signatures(value: str, segments: int, width: int) -> Column:
    """One-wildcard variants of the lowest ``segments`` times ``width`` bits: number of the bit left out, and the rest."""
    part = f"(shiftrightunsigned({value}, cast(bit div {width} * {width} as int)) & {(1 << width) - 1}L)"
    return F.expr(f"shiftleft(bit, {width}) | ({part} & ~shiftleft(1L, cast(bit % {width} as int)))")


def links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within ``distance`` (3 at most) bits."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves find fingerprints that differ in up to 3 bits")
    spark = fingerprints.sparkSession
    folder = new_run_dir(spark, "simhash-links")
    bits = F.explode(F.sequence(F.lit(0), F.lit(63)).cast("array<bigint>")).alias("bit")
    keyed = fingerprints.select("fingerprint", bits).select(
        signatures("fingerprint", 2, 32).alias("key"), F.col("fingerprint").alias("value"))
    found = stage(spark, linked(keyed, distance, GROUP), f"{folder}/links")
    again, pairs = found.where("again"), found.where("not again")
    if not again.isEmpty():
        # Members of one large group agree on 31 bits of one half; the other half is cut in two.
        bits = F.explode(F.sequence(F.lit(0), F.lit(31)).cast("array<bigint>")).alias("bit")
        finer = again.select("a", "b", bits).withColumn(
            "other", F.expr("if(shiftright(a, 37) = 0, shiftrightunsigned(b, 32), b & 4294967295L)"))
        finer = finer.select(F.xxhash64("a", signatures("other", 2, 16)).alias("key"), F.col("b").alias("value"))
        pairs = pairs.union(linked(finer, distance, None))
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, fingerprint and component_id of every row, and ``extra`` columns if named.

    Rows whose fingerprints are linked, directly or through others, share the
    smallest of their doc_ids as component_id; texts without words have
    fingerprint 0 and are linked like any other.  Repeated rows come back
    repeated; a null doc_id counts only where a component has no other.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    names = ["doc_id", *extra, "fingerprint"]
    marked = stage(spark, with_fingerprints(docs.select("doc_id", *extra, "text"), shingle).select(*names),
                   f"{folder}/fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return marked.join(classes, "fingerprint").select(*names, "component_id", *["root"] * bool(extra))


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each near-duplicate component: that with the smallest doc_id, a null one last.

    Columns stay as they are.  Of rows with equal doc_id and text one is kept.
    """
    columns = docs.columns
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    found = near_duplicates(keyed, shingle, distance, ("text_hash",))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    kept = found.groupBy("root").agg(F.min(order).alias("k")).select(
        F.col("k.doc_id").alias("kept_id"), F.col("k.text_hash").alias("kept_hash"))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed["text_hash"] == kept["kept_hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select(*columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
