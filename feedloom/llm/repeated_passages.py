"""Remove passages that repeat across a corpus: every byte of a 100-byte string seen earlier.

All strings of 100 bytes would be far too many to exchange, so each is
represented by an anchor, its 32-byte part with the smallest hash.  Equal
strings have equal anchors at the same place.  An anchor serves the run of
strings that choose it; together they are its context.

1. Anchors are exchanged by hash.  Where the same context was seen earlier, all
   of it goes at once.  An anchor seen in no other context needs no more work.
2. For the few anchors left, the edges of repeated passages, the contexts
   themselves are exchanged and their strings compared one by one.
3. The ranges found are joined to the texts, and the rest of each text is kept.

Anchors and strings that repeat inside a batch of texts are resolved there, so
a passage found in a third of all documents reaches the exchange about once a
batch.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.batches import slices
from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

LENGTH, GRAM = 100, 32
CHUNK = 1 << 21  # bytes looked at together; positions in a chunk fit 24 bits
BASE = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
GROUP_BYTES = 2 << 20  # contexts of one anchor compared in one place; more are exchanged string by string

LONG, INT = T.LongType(), T.IntegerType()
PLACE = [T.StructField("doc", LONG), T.StructField("tie", LONG), T.StructField("start", LONG), T.StructField("n", INT)]
ANCHOR = T.StructType([T.StructField("state", INT), T.StructField("gram", LONG), T.StructField("context", LONG), *PLACE])
FOUND = T.StructType([T.StructField("state", INT), T.StructField("gram", LONG), *PLACE])
OPEN, REPEATED, EDGE = 0, 1, 2  # states of an anchor: undecided, context seen earlier, strings to compare


def power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the 100 bytes that start at each position, by doubling the length."""
    h, n = {1: LETTERS[data]}, len(data) - LENGTH + 1
    for k in (1, 2, 4, 8, 16, 32):
        h[2 * k] = h[k][:-k] * power(k) + h[k][k:]
        if k not in (4, 32):
            del h[k]
    whole = h[64][:n] * power(36) + h[32][64:64 + n] * power(4) + h[4][96:96 + n]
    return mix(h[32]), mix(whole)


def anchors(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Start of the first served string, their number, and hashes of anchor and context.

    ``ends`` holds the positions where texts end; no string crosses them.
    """
    grams, strings = rolling_hashes(data)
    low = np.uint64((1 << 24) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # ties go to the leftmost
    for step in (1, 2, 4, 8, 16, 32, LENGTH - GRAM + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    chosen = (least & low).astype(np.int64)
    for end in ends.tolist():
        chosen[max(end - LENGTH + 1, 0):end] = -1
    starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    counts = np.diff(np.r_[starts, len(chosen)])
    valid = chosen[starts] >= 0
    starts, counts = starts[valid], counts[valid]
    # The first and the last string overlap, so together they fix the whole context.
    first, last = strings[starts], strings[starts + counts - 1]
    context = mix(first * np.uint64(3) + last * np.uint64(5) + counts.astype(np.uint64))
    return [starts, counts, grams[chosen[starts]].view(np.int64), context.view(np.int64)]


def not_first(keys: list[np.ndarray], place: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by keys and place: start of each run of equal keys, and who lies after the run's first place."""
    n = len(place[0])
    new = np.r_[True, np.zeros(max(n - 1, 0), bool)][:n]
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    later = np.zeros(n, bool)
    for p in place:
        later |= p != p[first]
    return new, first, later


def record(columns: list, schema: T.StructType) -> pa.RecordBatch:
    kinds = {LONG: pa.int64(), INT: pa.int32(), T.BinaryType(): pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[f.dataType]) for c, f in zip(columns, schema)], names=schema.names)


def find_anchors(docs: DataFrame) -> DataFrame:
    """Anchors of all texts; those that repeat inside a batch already have a state."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                texts = [t.encode("utf-8", "surrogatepass") for t in part.column("text").to_pylist()]
                docs, ties = (part.column(c).to_numpy() for c in ("doc", "tie"))
                ends, data = np.cumsum([len(t) for t in texts]), np.frombuffer(b"".join(texts), np.uint8)
                begins = np.r_[0, ends[:-1]]
                for at in range(0, len(data) - LENGTH + 1, CHUNK):
                    start, n, gram, context = anchors(
                        data[at:at + CHUNK + LENGTH - 1], ends[(ends > at) & (ends < at + CHUNK + LENGTH)] - at)
                    row = np.searchsorted(ends, start + at, "right")
                    yield from decide(gram, context, [docs[row], ties[row], start + at - begins[row]], n)

    return docs.select("doc", "tie", "text").mapInArrow(run, ANCHOR)


def decide(gram: np.ndarray, context: np.ndarray, place: list[np.ndarray], n: np.ndarray):
    """Give a state to anchors that repeat among these; the others stay open."""
    order = np.lexsort((*place[::-1], context, gram))
    columns = [c[order] for c in (gram, context, *place, n)]
    gram, context, *place = columns[:-1]
    new, _, later = not_first([gram, context], place)
    state = np.where(later, REPEATED, OPEN)
    heads = np.flatnonzero(new)  # the first row of each context
    g = gram[heads]
    after, before = np.r_[g[1:] == g[:-1], False][:len(g)], np.r_[False, g[1:] == g[:-1]][:len(g)]
    state[heads[after | before]] = EDGE
    yield record([state, *columns], ANCHOR)
    # Two contexts also go on as open ones, so that all others of this anchor are compared too.
    first = np.flatnonzero(after & ~before)
    if len(first):
        both = heads[np.r_[first, first + 1]]
        yield record([np.full(len(both), OPEN), *[c[both] for c in columns]], ANCHOR)


def compare_anchors(found: DataFrame) -> DataFrame:
    """Decide the open anchors: contexts seen earlier, and edges; single ones are dropped."""

    def run(batches):
        held = None  # the last context's first row, whose anchor may go on in another context
        for batch in batches:
            state, *rest = [c.to_numpy() for c in batch.columns]
            decided = state != OPEN
            if decided.any():
                gram, _, *place = [c[decided] for c in rest]
                yield record([state[decided], gram, *place], FOUND)
            rest = [c[~decided] for c in rest]
            if held is not None:
                rest = [np.r_[h, c] for h, c in zip(held[1], rest)]
            if not len(rest[0]):
                continue
            gram, context, *place, n = rest
            new, first, later = not_first([gram, context], place)
            heads = np.flatnonzero(new)
            g = gram[heads]
            edge = np.r_[g[1:] == g[:-1], False] | np.r_[held is not None and held[0], g[1:] == g[:-1]]
            last = heads[-1]
            emit = heads[:-1][edge[:-1]]
            yield record([np.full(len(emit), EDGE), gram[emit], *[p[emit] for p in place], n[emit]], FOUND)
            yield record([np.full(later.sum(), REPEATED), gram[later], *[p[later] for p in place], n[later]], FOUND)
            held = (bool(edge[-1]), [c[last:last + 1] for c in rest])
        if held is not None and held[0]:
            gram, _, *place = held[1]
            yield record([[EDGE], gram, *place], FOUND)

    # Decided rows only pass through, so they are dealt out evenly.
    key = F.when(F.col("state") == OPEN, F.col("gram")).otherwise(F.xxhash64("tie", "start"))
    return (found.withColumn("key", key).repartition("key").drop("key")
            .sortWithinPartitions("gram", "context", "doc", "tie", "start").mapInArrow(run, FOUND))


CONTEXT = T.StructType([T.StructField("gram", LONG), *PLACE[:3], T.StructField("bytes", T.BinaryType())])
STRING = T.StructType([T.StructField("string", LONG), *PLACE])


def cut_contexts(texts: DataFrame) -> DataFrame:
    """The bytes around each edge anchor, from texts that carry their ``edges``."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, tie, text, edges in zip(*[part.column(c).to_pylist() for c in ("doc", "tie", "text", "edges")]):
                    raw = text.encode("utf-8", "surrogatepass")
                    rows += [(e["gram"], doc, tie, e["start"], raw[e["start"]:e["start"] + e["n"] + LENGTH - 1])
                             for e in edges]
                if rows:
                    yield record(list(zip(*rows)), CONTEXT)

    return texts.mapInArrow(run, CONTEXT)


def strings_of(parts: list[pa.RecordBatch]) -> list[np.ndarray]:
    """Hash and place of every 100-byte string in the given contexts."""
    table = pa.Table.from_batches(parts)
    raw = table.column("bytes").to_pylist()
    sizes = np.array([len(r) for r in raw], np.int64)
    ends = np.cumsum(sizes)
    hashes = rolling_hashes(np.frombuffer(b"".join(raw), np.uint8))[1].view(np.int64)
    owner = np.repeat(np.arange(len(raw)), sizes)[:len(hashes)]
    at = np.arange(len(hashes))
    whole = at + LENGTH <= ends[owner]
    owner, at = owner[whole], at[whole]
    doc, tie, start = (table.column(c).to_numpy()[owner] for c in ("doc", "tie", "start"))
    return [hashes[at], doc, tie, start + at - (ends - sizes)[owner]]


def later_ranges(strings: list[np.ndarray]) -> pa.RecordBatch:
    """Ranges covered by strings that occur earlier among the given ones."""
    order = np.lexsort(strings[::-1])
    string, *place = [c[order] for c in strings]
    later = not_first([string], place)[2]
    doc, tie, start = [p[later] for p in place]
    order = np.lexsort((start, tie, doc))
    doc, tie, start = doc[order], tie[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(doc)][:len(first)] - 1
    none = pa.nulls(len(first), pa.int64())
    return record([none, doc[first], tie[first], start[first], start[last] - start[first] + 1], STRING)


def single_strings(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    strings = strings_of(parts)
    return record([*strings, np.ones(len(strings[0]), np.int64)], STRING)


def compare_contexts(contexts: DataFrame) -> DataFrame:
    """Ranges of strings seen earlier, with ``string`` null.

    An anchor whose contexts are too many to hold returns its strings instead,
    for an exchange by their hash.
    """

    def run(batches):
        held, large = [], None  # rows of an anchor that may go on; an anchor found too large
        for batch in batches:
            gram = batch.column("gram").to_numpy()
            if large is not None:
                more = int(np.count_nonzero(gram == large))
                if more:
                    yield single_strings([batch.slice(0, more)])
                batch, gram = batch.slice(more), gram[more:]
            if not len(gram):
                continue
            large = None
            last = int(np.searchsorted(gram, gram[-1]))
            if last or held and held[-1].column("gram")[0].as_py() != gram[0]:
                yield later_ranges(strings_of([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
            if sum(h.nbytes for h in held) > GROUP_BYTES:
                yield single_strings(held)
                held, large = [], gram[-1]
        if held:
            yield later_ranges(strings_of(held))

    return contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, STRING)


def compare_strings(strings: DataFrame) -> DataFrame:
    """Single strings seen earlier; only the first place of the current string is kept in memory."""

    def run(batches):
        head = None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if head is not None:
                columns = [np.r_[h, c] for h, c in zip(head, columns)]
            if len(columns[0]):
                string, *place, n = columns
                _, first, later = not_first([string], place)
                yield record([pa.nulls(int(later.sum()), pa.int64()), *[c[later] for c in (*place, n)]], STRING)
                head = [c[first[-1]:first[-1] + 1] for c in columns]

    return strings.repartition("string").sortWithinPartitions("string", "doc", "tie", "start").mapInArrow(run, STRING)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc, tie and ``ranges``: parts of each text covered by strings seen earlier, in no order, overlaps included.

    ``docs`` has doc, tie and text, without nulls.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-passages")
    found = stage(spark, compare_anchors(find_anchors(docs)), f"{folder}/anchors")
    edges = found.where(F.col("state") == EDGE).groupBy("doc", "tie").agg(
        F.collect_list(F.struct("gram", "start", "n")).alias("edges"))
    compared = stage(spark, compare_contexts(cut_contexts(docs.join(edges, ["doc", "tie"]))), f"{folder}/contexts")
    ranges = found.where(F.col("state") == REPEATED).select("doc", "tie", "start", "n").union(
        compared.where("string is null").select("doc", "tie", "start", "n"))
    large = compared.where("string is not null")
    if not large.isEmpty():
        ranges = ranges.union(compare_strings(large).select("doc", "tie", "start", "n"))
    return ranges.groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def cut_out(text: str | None, ranges: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text's bytes, how many were removed, and in how many runs."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    kept, at, runs, removed = [], 0, 0, 0
    for start, end in sorted((r["start"], r["start"] + r["n"] + LENGTH - 1) for r in ranges or ()):
        if start > at or not runs:
            kept.append(raw[at:start])
            runs, removed, at = runs + 1, removed + end - start, end
        elif end > at:
            removed, at = removed + end - at, end
    return b"".join([*kept, raw[at:]]), removed, runs


def remove_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Replace ``text`` by what is kept of it and add n_bytes, n_removed and n_spans.

    The rest is ``kept``, as bytes.  With ``as_text`` it is ``text`` again, without
    the bytes of characters that were cut in two.

    A byte goes if some 100-byte string over it also starts earlier: in a
    smaller doc_id, or further ahead in the same text.  A null doc_id comes
    last.  Different texts with one doc_id are ordered by their hash; equal rows
    leave each other alone.  A null text is empty.  All rows are returned.
    """
    whole = docs.withColumns({"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
                              "text": F.coalesce("text", F.lit(""))}).withColumn("tie", F.xxhash64("text"))
    ranges = repeated_ranges(whole.select("doc", "tie", "text"))
    joined = whole.join(ranges, ["doc", "tie"], "left").drop("doc", "tie")
    names = [c for c in docs.columns if c != "text"]
    rest = T.StructField("text", T.StringType()) if as_text else T.StructField("kept", T.BinaryType())
    outputs = [rest, *[T.StructField(n, LONG) for n in ("n_bytes", "n_removed", "n_spans")]]
    names = [n for n in names if n not in {f.name for f in outputs}]
    schema = T.StructType([docs.schema[n] for n in names] + outputs)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [cut_out(*r) for r in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist())]
                kept, removed, runs = zip(*rows)
                counts = [[len(k) + r for k, r in zip(kept, removed)], removed, runs]
                left = pa.array([k.decode("utf-8", "ignore") for k in kept] if as_text else kept)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(n) for n in names], left, *[pa.array(c, pa.int64()) for c in counts]],
                    names=schema.names)

    return joined.select(*names, "text", "ranges").mapInArrow(run, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because their passage occurs earlier, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
