"""Mine frequent phrases and rank those whose words belong together.

A phrase cannot be more frequent than its parts.  A sample of the corpus
proposes phrases that may be frequent.  One pass over everything then counts
every phrase both of whose parts (all words but the last, all but the first)
are proposed: the proposed ones, and those just beyond them, the negative
border.  Where a border phrase turns out to be frequent, the sample missed it, and one
further pass counts all phrases around such ones; any frequent phrase not counted yet
is among them.  So the sample decides how much work is needed, never the result.

Inside tasks, words and phrases are 64-bit hashes, computed for a whole batch at
once.  The phrases known so far travel to the tasks as a bit table of fixed size;
a bit shared by chance only has more phrases counted.  The last pass counts the
frequent ones by their text, so no count depends on a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.batches import slices
from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

LONGEST = 5  # words
LEAST = 100  # occurrences of a frequent phrase
TOP = 2000  # phrases reported per language
SAMPLED, RUN = 16, 64  # one run of words in so many is in the sample; words in a run
SEEN = 2  # occurrences in the sample that propose a phrase
TABLE_BITS = 26
HELD = 4 << 20  # hashes that a task holds before it counts them

LETTER, BLANK, BREAK = 0, 1, 2
KINDS = bytes(BLANK if c in b" \t" else BREAK if c in b".,;:!?\n\v\f\r" else LETTER for c in range(256))
SMALL = bytes(range(256)).lower()
TAIL = 64  # bytes of a word that are hashed with all others' at once; longer words are hashed by themselves
STEP = np.uint64(0x9E3779B97F4A7C15)
BATCH = 1 << 19  # bytes of text handled at once, few enough for a processor's cache
COUNTS = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType())])
NAMES = T.StructType([T.StructField("lang", T.StringType()), T.StructField("phrase", T.StringType()), T.StructField("n", T.LongType())])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word ``raw[start:end]``, eight bytes of all words at a time."""
    padded = np.frombuffer(raw + bytes(8), np.uint8)
    eights = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(raw) + 1,), (1,))
    left, h = ends - starts, (ends - starts).astype(np.uint64)
    at = np.flatnonzero(left)
    for k in range(0, TAIL, 8):
        rest = np.minimum(left[at] - k, 8).astype(np.uint64)
        eight = eights[starts[at] + k] & (np.uint64(2 ** 64 - 1) >> (np.uint64(64) - rest * np.uint64(8)))
        h[at] = mixed((h[at] + STEP) ^ eight)
        at = at[left[at] > k + 8]
        if not len(at):
            break
    for i in at.tolist():
        h[i] = xxhash.xxh64_intdigest(raw[starts[i]:ends[i]])
    return h


@dataclass
class Words:
    """Words of a batch of texts, in order: where they lie, the piece of text and the text that each is in."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray
    seeds: np.ndarray  # one for each text; keeps languages apart

    def sample(self) -> Words:
        """One run of words in every ``SAMPLED``."""
        run = np.arange(len(self.starts)) // RUN
        at = np.flatnonzero(run % SAMPLED == 0)
        return Words(self.raw, self.starts[at], self.ends[at], self.pieces[at] + run[at] * len(self.raw), self.texts[at], self.seeds)

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: the keys of the phrases from each word on, and which lie in one piece.

        A key's lowest three bits are its number of words.
        """
        words = hashes(self.raw, self.starts, self.ends)
        h = mixed(words ^ mixed(self.seeds)[self.texts])
        for k in range(1, LONGEST + 1):
            if k > 1:
                h = mixed(h[:-1] * STEP + words[k - 1:])
            yield k, h & np.uint64(2 ** 64 - 8) | np.uint64(k), self.pieces[:len(h)] == self.pieces[k - 1:]


def words_in(part: pa.RecordBatch) -> Words:
    """Split ``text``, which ends with a line feed in each row, into words; A-Z become small."""
    texts = part.column("text")
    raw = b"".join(texts.cast(pa.binary()).to_pylist())
    kinds = np.frombuffer(raw.translate(KINDS), np.uint8)
    inside = kinds == LETTER
    edges = np.flatnonzero(np.r_[inside[:1], inside[1:] != inside[:-1]])
    starts, ends = edges[::2], edges[1::2]
    last = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    return Words(raw.translate(SMALL), starts, ends, np.cumsum(kinds == BREAK, dtype=np.int32)[starts],
                 np.searchsorted(last, starts, "right"), part.column("seed").to_numpy().view(np.uint64))


def all_words(batches) -> Iterator[tuple[Words, pa.RecordBatch]]:
    for batch in batches:
        for part in slices(batch, "text", BATCH):
            yield words_in(part), part


def has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bits of the keys are set."""
    bit = keys >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(keys: DataFrame) -> np.ndarray:
    """Bit table of a column of keys: 8 MB, however many there are."""
    bit = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    rows = (keys.groupBy(F.shiftright(bit, 6).alias("place"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - TABLE_BITS}) & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def counts(texts: DataFrame, choose: Callable[[Words], Iterator[np.ndarray]], least: int) -> DataFrame:
    """Keys that ``choose`` picks, with their numbers, from ``least`` on."""
    def rows(held):
        keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=COUNTS.names)

    def run(batches):
        held, size = [], 0
        for words, _ in all_words(batches):
            for keys in choose(words):
                held.append(keys)
                size += len(keys)
            if size >= HELD:
                yield rows(held)
                held, size = [], 0
        yield rows(held)

    return texts.mapInArrow(run, COUNTS).groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def sampled_phrases(words: Words) -> Iterator[np.ndarray]:
    """Every phrase in the sample."""
    for _, keys, whole in words.sample().phrases():
        yield keys[whole]


def border_phrases(words: Words, known: np.ndarray) -> Iterator[np.ndarray]:
    """All single words, and the phrases both of whose parts are known."""
    for k, keys, whole in words.phrases():
        if k > 1:
            at = np.flatnonzero(whole & parts[:-1] & parts[1:])
            keys, parts = keys[at], np.zeros(len(keys), bool)
            parts[at] = has(known, keys)
        else:
            parts = has(known, keys)
        yield keys


def phrases_around(words: Words, missed: np.ndarray) -> Iterator[np.ndarray]:
    """Phrases that hold a shorter one that was missed."""
    inside = None
    for _, keys, whole in words.phrases():
        here = has(missed, keys) & whole
        if inside is not None:
            longer = (inside[:-1] | inside[1:]) & whole
            yield keys[longer]
            here |= longer
        inside = here


def named_counts(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """Phrases in the table by language and text, with their numbers; the empty phrase stands for all words."""
    table = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        for words, part in all_words(batches):
            langs = np.array(part.column("lang").to_pylist(), object)
            names, numbers, owners = [], [], []
            for k, keys, whole in words.phrases():
                at = np.flatnonzero(whole & has(table.value, keys))
                _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                first = at[first]
                names += [b" ".join(words.raw[a:b].split())
                          for a, b in zip(words.starts[first].tolist(), words.ends[first + (k - 1)].tolist())]
                numbers.append(n)
                owners.append(words.texts[first])
            each, n = np.unique(words.texts, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[np.concatenate([*owners, each])], pa.string()), pa.array(names + [b""] * len(each), pa.binary()).cast(pa.string()),
                 pa.array(np.concatenate([*numbers, n]).astype(np.int64))], names=NAMES.names)

    return texts.mapInArrow(run, NAMES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase`` and its number ``n``, for every phrase of up to five words that occurs ``least`` times or more.

    ``docs`` has ``lang`` and ``text``.  Phrases do not cross the punctuation marks
    ``.,;:!?`` or line ends; occurrences may overlap; words are joined by one space.
    A null language is ``und``, a null text has no words, and repeated rows count as
    often as they are there.  The empty phrase has the number of all words of its language.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    send = spark.sparkContext.broadcast
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    known = send(bit_table(counts(texts, sampled_phrases, SEEN)))
    frequent = stage(spark, counts(texts, lambda words: border_phrases(words, known.value), least), f"{folder}/border")
    found = bit_table(frequent)
    # A phrase not counted yet has a part that is not known; the shortest such part was counted, so it is here.
    missed = bit_table(frequent.where(f"key & 7 < {LONGEST}")) & ~known.value
    if missed.any():
        missed = send(missed)
        found |= bit_table(stage(spark, counts(texts, lambda words: phrases_around(words, missed.value), least), f"{folder}/expansion"))
    return named_counts(texts, found).where(f"n >= {least} or phrase = ''")


def part(first: F.Column | int, length: F.Column | int) -> F.Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(frequent: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Cut in two, a phrase seen ``a`` times has parts seen ``l`` and ``r`` times among ``n`` words;
    its score is 1000 a n / (l r), rounded down, for the cut where that is lowest.  Phrases that a longer one holds
    each time they occur are left out.  Ties go to the more frequent, then to the smaller phrase.
    """
    words = frequent.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    phrases = words.where(F.size("words") > 1)
    totals = frequent.where("phrase = ''").select("lang", F.col("n").alias("all"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size("words")).alias("right"))
    scored = (cuts.join(frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr("(cast(a as decimal(19)) * `all` * 1000bd) div (cast(l as decimal(19)) * r)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", F.col("all").alias("n"))).alias("s")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: part(i, k))))
    within = (phrases.where(F.size("words") > 2).select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = scored.join(within, ["lang", "phrase"], "left").where("longer is null or longer < s.a")
    order = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("s.a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "s.a", "s.l", "s.r", "s.n", "s.score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    frequent = frequent_phrases(read_table(spark, folder, "documents").select("lang", "text"))
    return collocations(stage(spark, frequent, f"{new_run_dir(spark, 'phrases')}/frequent"))
