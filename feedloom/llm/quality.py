"""Quality filtering by weak supervision.

Simple rules look at each document's counts.  Each rule votes for or against
it, or abstains.  Expectation-maximisation estimates how often each rule is
right on good and on bad documents from how the rules agree over the whole
corpus, without labels.  A document is kept when its posterior probability of
being good is at least one half, so a vote against counts for little where the
rule that cast it often fails good documents.  Two base limits (very short, or mostly repeated) reject it outright.

Texts are read once, by built-in functions only.  The estimate needs no more
than the number of documents per combination of votes: at most 3 to the power
of the number of rules, whatever the corpus holds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import new_run_dir
from feedloom.sinks.tables import stage
from feedloom.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of the words

# Each rule: name, measure, votes against outside these limits, votes for inside these.
# The estimate learns from rules that fail together, so each kind of junk should break more than
# one: signs and shouted lines both leave few letters.
RULES = (
    ("symbols", "try_divide(n_symbols, n_words)", (0.0, 0.1), (0.0, 0.02)),
    ("word_length", "try_divide(word_chars, n_words)", (2.5, 12.0), (3.5, 6.5)),
    ("repetition", "greatest(try_divide(n_dup_lines, n_lines), try_divide(n_repeat_words, n_words))",
     (0.0, 0.5), (0.0, 0.34)),
    ("shouting", "try_divide(greatest(n_upper_runs, n_exclaims), n_words)", (0.0, 0.3), (0.0, 0.1)),
    ("sentence_ends", "try_divide(n_stops, n_words)", (0.0, 1.0), (0.02, 0.5)),
    ("letters", "try_divide(n_letters, text_chars)", (0.7, 1.0), (0.75, 1.0)),
)
# Start of the estimate: the share of a rule's votes in favour, for good and for bad documents.
# It also counts as PRIOR_VOTES votes, so that a rule that never failed is not taken for infallible.
FOR_GOOD, FOR_BAD, PRIOR_VOTES = 0.95, 0.5, 2.0
START_SHARE = 0.8  # of good documents
ITERATIONS = 200


def count_of(text: Column, characters: str) -> Column:
    """Occurrences of single-byte characters."""
    parts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return sum(parts[1:], parts[0]).cast("long")


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 8-word windows that occur twice or more in ``words``."""
    windows = F.transform(
        F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)))
        .otherwise(F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    # Only texts with a repeated window have their windows sorted, to put equal ones side by side.
    return (
        df.withColumn("windows", windows)
        .withColumn("sorted", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("same", F.zip_with(
            "sorted", F.slice("sorted", 2, F.size("sorted")), lambda a, b: F.coalesce(a.h == b.h, F.lit(False))))
        .withColumn("starts", F.sort_array(F.filter(
            F.zip_with("sorted", F.zip_with("same", F.concat(F.array(F.lit(False)), "same"), lambda a, b: a | b),
                       lambda s, repeated: F.when(repeated, s.i)), lambda i: i.isNotNull())))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.zip_with("starts", F.slice("starts", 2, F.size("starts")),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")))
        .drop("windows", "sorted", "same", "starts"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by the counts that the rules use.

    A null or blank text has no words and all its counts are 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = with_repeated_words(
        docs.withColumn("words", F.array_remove(F.split(whole, SPACE), ""))
        .withColumn("lines", lines))
    return counted.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": count_of(whole, SYMBOLS),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "text_chars": F.length(whole).cast("long"),
        "n_letters": F.length(F.regexp_replace(whole, r"[^\p{L}\p{M}]+", "")).cast("long"),
        "n_upper_runs": F.regexp_count(whole, F.lit(r"\p{Lu}{2,}")).cast("long"),
        "n_exclaims": count_of(whole, "!"),
        "n_stops": count_of(whole, "."),
    }).drop("words", "lines", text)


def vote(expression: str, limits: tuple[float, float], good: tuple[float, float]) -> Column:
    """-1 outside ``limits``, 1 inside ``good``, else 0; a rule abstains when its measure is undefined."""
    value = F.expr(expression)
    return (F.when(~value.between(*limits), -1).when(value.between(*good), 1).otherwise(0)).cast("int")


def estimate(patterns: Sequence[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents and, per rule, its votes in favour among good and bad ones.

    ``patterns`` holds (votes, documents) pairs.  A rule that never votes keeps
    its start values.
    """
    share, rates = START_SHARE, [(FOR_GOOD, FOR_BAD)] * len(RULES)
    for _ in range(ITERATIONS):
        good = total = 0.0
        cast = [[0.0, 0.0, 0.0, 0.0] for _ in RULES]  # for and all, among good; the same among bad
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-log_odds(share, rates, votes)))
            good, total = good + n * p, total + n
            for c, v in zip(cast, votes):
                if v:
                    c[0] += n * p * (v > 0)
                    c[1] += n * p
                    c[2] += n * (1 - p) * (v > 0)
                    c[3] += n * (1 - p)
        share = smoothed(good, total, START_SHARE)
        rates = [(smoothed(a, b, FOR_GOOD), smoothed(c, d, FOR_BAD)) for a, b, c, d in cast]
    return share, rates


def smoothed(part: float, whole: float, start: float) -> float:
    return (part + PRIOR_VOTES * start) / (whole + PRIOR_VOTES)


def log_odds(share: float, rates: Sequence[tuple[float, float]], votes: Sequence):
    """Log-odds that a document with these votes (numbers or columns of -1, 0 and 1) is good."""
    total = math.log(share / (1 - share))
    for (good, bad), v in zip(rates, votes):
        yes, no = math.log(good / bad), math.log((1 - good) / (1 - bad))
        # yes for a vote of 1, no for -1, nothing for 0
        total = v * ((yes - no) / 2) + v * v * ((yes + no) / 2) + total
    return total


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts, votes, ``quality`` (posterior, 0 to 1), ``base_failed`` and ``kept`` in place of ``text``.

    Every row is returned, repeated rows and null keys included, with all other
    columns of ``docs``; only those named like one that is added are replaced.
    """
    spark = docs.sparkSession
    names = [f"vote_{name}" for name, *_ in RULES]
    # Numbered names cannot clash with those of the counts on the way.
    others = {f"_column_{i}": c for i, c in enumerate(c for c in docs.columns if c != text)}
    numbered = docs.select(F.col(text).alias("text"), *[F.col(f"`{c}`").alias(name) for name, c in others.items()])
    measured = measure(numbered).withColumns(
        {name: vote(*rule[1:]) for name, rule in zip(names, RULES)})
    measured = stage(spark, measured, f"{new_run_dir(spark, 'quality')}/measured")
    patterns = [(tuple(r[:-1]), r[-1]) for r in measured.groupBy(*names).count().collect()]
    share, rates = estimate(patterns)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    odds = log_odds(share, rates, [F.col(n) for n in names])
    judged = (measured.withColumn("quality", 1 / (1 + F.exp(-odds)))
              .withColumn("base_failed", failed)
              .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
    added = [c for c in judged.columns if c not in others]
    return judged.select(*[F.col(name).alias(c) for name, c in others.items() if c not in added], *added)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, posterior quality and verdict of every document."""
    judged = judge(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")
