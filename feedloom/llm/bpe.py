"""Byte-pair encoding with a word-level vocabulary file, and decoding.

The vocabulary is a ``tokenizers`` JSON file whose words end in a suffix: text
is composed (NFC), lower-cased and cut at white space, then into letter runs,
single digits and runs of other characters.  No token spans white space, so
the ids of a text are those of its words in order, and words repeat: each is
encoded once per worker and kept.

A word is encoded on a contiguous array of adjacent ranks beside its part
boundaries: find the minimum rank, delete the boundary, refresh the ranks of
the two neighbours, repeat.  New words of a batch run through this together as
rows of one NumPy matrix.  Very long words use a heap instead, which takes
n log n steps.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.llm.batches import append_columns
from feedloom.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+| ")
WHITE = regex.compile(r"\s+")
# str.split() also cuts at these four, which are not white space in Unicode.
SEPARATORS = regex.compile("[\x1c-\x1f]")
GAP = b"\xff" * 4  # between the ids of two words; no id has this value
NONE = np.iinfo(np.int32).max
SHORT = 48  # bytes; longer words go through the heap
KEPT_WORDS = 250_000  # words a worker remembers before it starts anew


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str, kept_words: int = KEPT_WORDS):
        spec = json.loads(definition)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *special.items()]:
            self.tokens[i] = token
        letters = byte_characters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + end] for c in letters], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.order = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.kept_words = kept_words
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each adjacent pair; NONE where the pair never merges."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, key)
        at[at == len(self.keys)] = 0
        return np.where((self.keys[at] == key) & (right >= 0), self.order[at], NONE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one length class, merged row by row in one matrix."""
        n, width = len(words), max(map(len, words))
        lengths = np.fromiter(map(len, words), np.int64, n)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        ids = self.inner[raw]
        ids[np.arange(n), lengths - 1] = self.last[raw[np.arange(n), lengths - 1]]
        ids[np.arange(width) >= lengths[:, None]] = -1
        ranks = np.full((n, width), NONE, np.int32)  # the last column stays NONE
        ranks[:, :-1] = self.ranks(ids[:, :-1], ids[:, 1:])
        owner, out = np.arange(n), [b""] * n
        while len(owner):
            rows, at = np.arange(len(owner)), ranks.argmin(1)
            best = ranks[rows, at]
            if (done := best == NONE).any():
                ended = ids[done]
                flat = ended[ended >= 0].astype("<u4").tobytes()
                ends = (np.count_nonzero(ended >= 0, 1).cumsum() * 4).tolist()
                for i, a, b in zip(owner[done].tolist(), [0, *ends], ends):
                    out[i] = flat[a:b]
                live = ~done
                owner, ids, ranks, at, best = owner[live], ids[live], ranks[live], at[live], best[live]
                rows = np.arange(len(owner))
                if not len(owner):
                    break
            ids[rows, at] = self.merged[best]
            keep = np.ones(ids.shape, bool)
            keep[rows, at + 1] = False
            width = ids.shape[1] - 1
            ids = ids[keep].reshape(-1, width)
            keep[rows, at + 1], keep[rows, at] = True, False
            ranks = ranks[keep].reshape(-1, width)
            after = np.minimum(at + 1, width - 1)
            ranks[rows, at] = np.where(at + 1 < width, self.ranks(ids[rows, at], ids[rows, after]), NONE)
            before = np.flatnonzero(at > 0)
            j = at[before]
            ranks[before, j - 1] = self.ranks(ids[before, j - 1], ids[before, j])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one long word: a heap of ranked pairs over a linked list of parts."""
        raw = np.frombuffer(word, np.uint8)
        first = self.inner[raw]
        first[-1] = self.last[raw[-1]]
        ids, n = first.tolist(), len(word)
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        heap = [(r, i, ids[i], ids[i + 1])
                for i, r in enumerate(self.ranks(first[:-1], first[1:]).tolist()) if r != NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has merged with another part since
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r = int(self.ranks(np.array([ids[x]]), np.array([ids[y]]))[0])
                    if r != NONE:
                        heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode words not seen before and remember them; one pass cuts all of them into pieces."""
        if len(self.pieces) > self.kept_words:
            self.pieces.clear()
        text = " ".join(words)
        if not text.isascii():  # lower() alone would turn a closing sigma into another letter
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        cut = PIECES.findall(text.lower())
        classes: dict[int, list[bytes]] = {}
        for raw in [p.encode() for p in set(cut).difference(self.pieces, " ")]:
            classes.setdefault(-(-len(raw) // 4) if len(raw) <= SHORT else 0, []).append(raw)
        for width, group in classes.items():
            made = self.merge_short(group) if width else map(self.merge_long, group)
            self.pieces.update(zip(map(bytes.decode, group), made))
        self.pieces[" "] = GAP
        self.words.update(zip(words, b"".join(map(self.pieces.__getitem__, cut)).split(GAP)))
        for raw in classes.get(0, ()):  # long ones are not remembered, so that memory has a limit in bytes
            del self.pieces[raw.decode()]

    def learn_special(self, word: str) -> None:
        """A word that holds special tokens: those are found first, the rest is encoded around them."""
        self.words[word] = b"".join(
            self.special.get(part) or self.ids(part) for part in self.specials.split(word) if part)

    def ids(self, text: str) -> bytes:
        return self.encode([text])[0]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        cut = [self.split(t) if t else [] for t in texts]
        if len(self.words) > self.kept_words:
            self.words.clear()
        fresh = list(set().union(*cut).difference(self.words))
        long = [w for w in fresh if len(w) > SHORT]
        if self.specials and self.specials.search(" ".join(fresh)):
            special = {w for w in fresh if self.specials.search(w)}
            fresh = [w for w in fresh if w not in special]
            for word in special:
                self.learn_special(word)
            fresh = [w for w in fresh if w not in self.words]
        if fresh:
            self.learn(fresh)
        word = self.words.__getitem__
        encoded = [b"".join(map(word, words)) for words in cut]
        for w in long:
            del self.words[w]
        return encoded

    @staticmethod
    def split(text: str) -> list[str]:
        if SEPARATORS.search(text):
            return [w for w in WHITE.split(text) if w]
        return text.split()

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, as the vocabulary names no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def encoder(definition: str, kept_words: int = KEPT_WORDS) -> WordBpe:
    """One encoder per worker process, so its words stay known from task to task."""
    return WordBpe(definition, kept_words)


def share(spark: SparkSession, vocabulary: str | None):
    """The vocabulary file's text, sent once to each executor (a few megabytes at most)."""
    with open(vocabulary or vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit) to every row.

    A null or empty text gets no ids.  Rows are kept as they are, repeated
    rows and null keys included; a column named ``ids`` is replaced.
    """
    shared = share(docs.sparkSession, vocabulary)
    outputs = T.StructType([T.StructField("ids", T.BinaryType())])
    return append_columns(docs, text, outputs, lambda: lambda texts: [encoder(shared.value).encode(texts)])


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; null ids decode to an empty text."""
    shared = share(encoded.sparkSession, vocabulary)
    outputs = T.StructType([T.StructField("decoded", T.StringType())])
    return append_columns(encoded, "ids", outputs, lambda: lambda rows: [
        [encoder(shared.value).decode(ids or b"") for ids in rows]])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(docs).select("doc_id", "ids")
    return decode_documents(encoded).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
