"""Find credentials in texts: known forms, and strings that look random.

Three known forms are matched by pattern: an assignment to a secret-like name,
a cloud access key, and a long hexadecimal string.  Other long strings are
judged by Shannon entropy in a sliding window, against a threshold for their
character class; a value is also judged without the name before it, and words
and paths are left out.  Moving the window by one character changes two counts, so
the entropy is updated, not recomputed.  An allow list drops strings that look
random but are public by nature, such as UUIDs; it never drops a known form.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.batches import append_columns
from feedloom.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "entropy")  # order of spans that start at the same place
MIN_VALUE, MIN_ACCESS = 8, 16

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes, narrowest first: a full match decides, with the bits a character that count as random.
CLASSES = (
    (re.compile(r"[0-9_=+/-]+"), math.inf),  # numbers and rules
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.5),
    (CANDIDATE, 3.8),
)
PART = re.compile(r"[A-Za-z0-9+]{%d,}" % WINDOW)  # a value without the name before it
LETTERS = re.compile(r"[A-Za-z_=/-]+")
# Words have a vowel and at most four consonants in a row, and capitals only at the start of a word or throughout.
DIGRAPHS = re.compile("sch|ch|ck|ph|sh|th")  # each counts as one consonant
VOWEL, CLUSTER = re.compile("[aeiouy]"), re.compile("[b-df-hj-np-tv-xz]{5}")
CASED = re.compile(r"[A-Z]+|[A-Z]*[a-z]+(?:[A-Z]+[a-z]{2,})*[A-Z]{0,4}")
SHORT = 5  # letters of abbreviations in paths
# Parts that look random or hide what follows, but are public: UUIDs, time stamps and integrity checksums.
PUBLIC = re.compile(r"(?<![A-Za-z0-9])(?:%s)(?![A-Za-z0-9])" % "|".join((
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"\d{4}-\d\d-\d\d(?:[T_-]\d\d[_-]?\d\d(?:[_-]?\d\d)?Z?)?",
    r"md5-(?:[0-9a-f]{32}|[A-Za-z0-9+/]{22}==)", r"sha1-(?:[0-9a-f]{40}|[A-Za-z0-9+/]{27}=)",
    r"sha256-(?:[0-9a-f]{64}|[A-Za-z0-9+/]{43}=)", r"sha384-(?:[0-9a-f]{96}|[A-Za-z0-9+/]{64})",
    r"sha512-(?:[0-9a-f]{128}|[A-Za-z0-9+/]{86}==)")))
SPAN_COLUMNS = T.StructType([T.StructField("secrets", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType())])))])


def random_parts(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Maximal parts of ``text`` covered by windows whose entropy reaches ``bits`` a character."""
    counts: dict[str, int] = {}
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    total = 0.0  # of n log n over the counts; entropy is log(window) - total / window
    limit = (math.log2(window) - bits) * window + 1e-9
    start = end = -1
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += weight[n + 1 if n < window else n] - weight[n]
        counts[c] = n + 1
        if i >= window - 1:
            if total <= limit:
                if start >= 0 and i - window + 1 > end:
                    yield start, end
                    start = -1
                start, end = (i - window + 1 if start < 0 else start), i + 1
            old = text[i - window + 1]
            n = counts[old]
            total += weight[n - 1] - weight[n]
            counts[old] = n - 1
    if start >= 0:
        yield start, end


def is_spoken(word: str) -> bool:
    plain = DIGRAPHS.sub("h", word.lower())
    return bool(VOWEL.search(plain)) and not CLUSTER.search(plain)


def is_words(text: str) -> bool:
    """Whether a string is made of words only, as identifiers and paths are."""
    return bool(LETTERS.fullmatch(text)) and all(
        len(w) <= SHORT or CASED.fullmatch(w) and is_spoken(w) for w in re.split("[_=/-]+", text))


def random_spans(text: str) -> Iterator[tuple[int, int]]:
    """Random stretches of a candidate, judged as a whole and by its parts, each by its own character class.

    Public parts are cut out first, and what stands before and after them is judged by itself.
    """
    at = 0
    for start, end in [*(m.span() for m in PUBLIC.finditer(text)), (len(text), len(text))]:
        rest = text[at:start]
        for a, part in [(0, rest), *((m.start(), m[0]) for m in PART.finditer(rest) if m[0] != rest)]:
            if len(part) >= WINDOW:
                bits = next(b for pattern, b in CLASSES if pattern.fullmatch(part))
                if bits < math.inf and not is_words(part):
                    yield from ((at + a + x, at + a + y) for x, y in random_parts(part, WINDOW, bits))
        at = end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind; none for a null text."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b in found]
    for m in CANDIDATE.finditer(text):
        spans: list[tuple[int, int]] = []
        for a, b in sorted((a + m.start(), b + m.start()) for a, b in random_spans(m[0])):
            if any(x < b and a < y for x, y in known):
                continue
            if spans and a <= spans[-1][1]:
                a, b = spans[-1][0], max(b, spans.pop()[1])
            spans.append((a, b))
        found += [("entropy", a, b) for a, b in spans]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of spans (kind, start, end), to every row.

    A null or empty text has an empty array.  Rows are kept as they are; a
    column named ``secrets`` is replaced.
    """
    return append_columns(docs, text, SPAN_COLUMNS, lambda: lambda texts: [
        [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in texts]])


def count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def joined(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by known form, a digest of those spans, and all spans, per document."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(joined(known), 256).alias("base_sha256"), joined("secrets").alias("spans"))
