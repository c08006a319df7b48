"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

Texts are folded first: accents go, look-alike letters of other scripts and
digits that stand for letters become plain letters, everything else is a
space.  An Aho-Corasick automaton then finds all lexicon entries in one pass.
Entries are words, or beginnings of words, that are far more frequent in toxic
documents.  Matches inside an exception phrase do not count.  The sum of
weights is normalised by text length and mapped to a score from 0 to 1.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.batches import append_columns
from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

# Letters and digits that are read as another letter; l and i share one, as 1 stands for both.
LOOKALIKES = dict(zip(
    "013457@$" "l" "авеіјкмнорстухѕ" "αβεικνορτυχ" "øłı",
    "oieastas" "i" "abeijkmhopctyxs" "abeiknoptux" "oii"))
EXCEPTIONS = ("trash can", "trash bag", "clown fish", "stupid question")
SAMPLE = 20_000  # labelled documents to learn from, at most
BEGINNINGS = range(4, 9)  # lengths of word beginnings that may become entries
MIN_TOXIC = 5  # toxic documents an entry must occur in
MIN_WEIGHT = 3.0  # log of how much more frequent it must be there
STEEPNESS = 4.0


class Folding(dict):
    """Translation table that works out each character once."""

    def __missing__(self, code: int) -> str | None:
        kind = unicodedata.category(chr(code))
        if kind[0] == "M":
            plain = ""  # accents of decomposed letters, and marks put between letters
        elif kind == "Cf":
            plain = ""  # invisible characters
        else:
            base = [c for c in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(c)]
            plain = "".join(c if c.isalpha() else " " for c in (LOOKALIKES.get(c, c) for c in base))
        self[code] = plain
        return plain


FOLDING = Folding()


def fold(text: str | None) -> str:
    """Plain lower-case letters between single characters of space, with one at each end."""
    return f" {(text or '').translate(FOLDING)} "


def entries_of(folded: str) -> set[str]:
    """Words (with a space at both ends) and beginnings of words (one in front) in a folded text."""
    found = set()
    for word in set(folded.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in BEGINNINGS if n <= len(word))
    return found


@dataclass
class Lexicon:
    """Entries with weights, phrases that excuse them, and the normalised sum that counts as toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    threshold: float = 0.5
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def build(self) -> ahocorasick.Automaton | None:
        if self.automaton is None and self.weights:
            self.automaton = ahocorasick.Automaton()
            for phrase in self.exceptions:
                self.automaton.add_word(phrase := fold(phrase), (len(phrase), 0.0))
            for entry, weight in self.weights.items():
                self.automaton.add_word(entry, (len(entry), weight))
            self.automaton.make_automaton()
        return self.automaton

    def amount(self, text: str | None) -> float:
        """Sum of the weights found, divided by the logarithm of the number of words."""
        automaton, folded = self.build(), fold(text)
        if automaton is None:
            return 0.0
        excused, found = [], []
        for end, (size, weight) in automaton.iter(folded):
            if weight:
                found.append((end - size + 1, weight))
            else:
                excused.append((end - size + 1, end))
        total, until, phrases = 0.0, -1, iter(sorted(excused))
        phrase = next(phrases, None)
        for start, weight in sorted(found):
            while phrase and phrase[0] <= start:
                until, phrase = max(until, phrase[1]), next(phrases, None)
            if start >= until:
                total += weight
        return total / math.log2(2 + folded.count(" ")) if total else 0.0

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-STEEPNESS * min(self.amount(text) - self.threshold, 100)))

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}


def entry_counts(texts: DataFrame) -> DataFrame:
    """Documents that each entry occurs in, counted inside partitions first."""
    schema = T.StructType([T.StructField("entry", T.StringType()), T.StructField("n", T.LongType())])

    def run(batches):
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(entries_of(fold(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=schema.names)

    return texts.select("text").mapInArrow(run, schema).groupBy("entry").agg(F.sum("n").alias("n"))


def weights_of(toxic: DataFrame, clean: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Log odds of every entry that is frequent enough in toxic documents and rare enough in clean ones."""
    odds = F.log((F.col("n") + 0.5) / (n_toxic + 1)) - F.log((F.coalesce("m", F.lit(0)) + 0.5) / (n_clean + 1))
    return (toxic.where(F.col("n") >= MIN_TOXIC).join(clean.withColumnRenamed("n", "m"), "entry", "left")
            .select("entry", odds.alias("weight")).where(F.col("weight") >= MIN_WEIGHT))


def shortest(weights: dict[str, float]) -> dict[str, float]:
    """Entries without those that a shorter entry already covers."""
    kept: dict[str, float] = {}
    for entry in sorted(weights, key=lambda e: (len(e), e)):
        if not any(entry[:n] in kept for n in range(2, len(entry))):
            kept[entry] = weights[entry]
    return kept


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn entries, weights and threshold from documents that ``labels`` (doc_id, toxic) marks.

    At most about ``sample`` labelled documents are used, chosen by a hash of
    their id, so their number, and all that reaches the driver, is bounded.
    Labels without a document, null labels and null ids are left out.  Without
    toxic or without clean examples the lexicon is empty and nothing scores high.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.expr("toxic = 1").alias("toxic"))
    share = sample / max(labels.count(), sample)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    marked = stage(spark, marked, f"{new_run_dir(spark, 'toxicity')}/labelled")
    sizes = dict(marked.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})
    found = weights_of(entry_counts(marked.where("toxic")), entry_counts(marked.where("not toxic")), n_toxic, n_clean)
    lexicon = Lexicon(shortest(dict(found.collect())))
    outputs = T.StructType([T.StructField("amount", T.DoubleType())])
    amounts = append_columns(marked, "text", outputs, lambda: lambda texts: [[lexicon.amount(t) for t in texts]])
    lexicon.threshold = best_threshold(amounts.select("amount", "toxic").collect())
    return lexicon


def best_threshold(scored: list[tuple[float, bool]]) -> float:
    """The cut with the fewest wrong verdicts, in the middle of the gap around it."""
    amounts = sorted((a, t) for a, t in scored)
    wrong = sum(not t for _, t in amounts)  # with everything called toxic
    best, cut = wrong, amounts[0][0] - 1
    for i, (a, t) in enumerate(amounts):
        wrong += 1 if t else -1
        following = amounts[i + 1][0] if i + 1 < len(amounts) else a + 1
        if wrong < best and following > a:
            best, cut = wrong, (a + following) / 2
    return cut


def with_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts score as harmless ones do."""
    outputs = T.StructType([T.StructField("toxicity", T.DoubleType())])
    return append_columns(docs, "text", outputs, lambda: lambda texts: [[lexicon.score(t) for t in texts]])


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = with_scores(docs, learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
