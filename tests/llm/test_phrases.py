"""Frequent phrases and collocations against a brute-force count; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from feedloom.llm import phrases

LEAST = 8


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["New", "york", "a", "b", "straße", "ñ", "x" * 90, "x" * 89 + "y", "don't"]
    lines = [" ".join(rng.choices(words, weights=[9, 9, 5, 5, 3, 2, 1, 1, 2], k=rng.randint(1, 40))) for _ in range(120)]
    texts = [", ".join(rng.sample(lines, 3)) + ".\n" for _ in range(60)]
    texts += [None, "", " \t ", "...", "one\ttwo  three", "go go " * 500, "éa b\x0bA b"] + ["the same copy here"] * 20
    return [(i, t, rng.choice(["en", "de", None, ""]), "n") for i, t in enumerate(texts)]


def brute_force(rows):
    found = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts = found["und" if lang is None else lang]
            counts[""] += len(words)
            counts.update(" ".join(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return found


def ranking(counts, top):
    often = {p: a for p, a in counts.items() if a >= LEAST and " " in p}
    longer = Counter()
    for phrase, a in often.items():
        words = phrase.split(" ")
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inner = " ".join(words[i:i + k])
                longer[inner] = max(longer[inner], a)
    ranked = []
    for phrase, a in often.items():
        words = phrase.split(" ")
        cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * counts[""] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        if longer[phrase] < a:
            ranked.append((-score, -a, phrase.encode(), left, right))
    return [(i + 1, p.decode(), -a, l, r, counts[""], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]


@pytest.mark.parametrize("seen", [1, 2, 10 ** 9])  # with the last, the sample proposes nothing
def test_phrases_equal_brute_force(spark, rows, seen, monkeypatch):
    monkeypatch.setattr(phrases, "SEEN", seen)
    monkeypatch.setattr(phrases, "HELD", 5000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n string").repartition(3)
    frequent = phrases.frequent_phrases(docs, LEAST).cache()
    want = brute_force(rows)
    assert {(r.lang, r.phrase): r.n for r in frequent.collect()} == {
        (lang, p): n for lang, counts in want.items() for p, n in counts.items() if n >= LEAST or not p}
    got = sorted(tuple(r) for r in phrases.collocations(frequent, 15).collect())
    assert got == sorted((lang, *row) for lang, counts in want.items() for row in ranking(counts, 15)) and got


def test_scores_beyond_64_bits(spark):
    n = 4 * 10 ** 15
    counts = [("en", "", n), ("en", "a b", n // 7), ("en", "a", n // 5), ("en", "b", n // 3)]
    (row,) = phrases.collocations(spark.createDataFrame(counts, "lang string, phrase string, n long")).collect()
    assert row.score == 1000 * (n // 7) * n // ((n // 5) * (n // 3))


def test_no_documents(spark):
    empty = phrases.frequent_phrases(spark.createDataFrame([], "text string, lang string"))
    assert phrases.collocations(empty).count() == 0
