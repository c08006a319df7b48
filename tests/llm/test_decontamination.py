"""Benchmark passages found through the index against a brute-force search; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from feedloom.llm import decontamination


def words_of(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 3))) for _ in range(60)]
    items = [" ".join(rng.choices(words, k=rng.randint(10, 30))) for _ in range(15)]
    items = [*items, items[0], "Short ITEM", "a", "", None, "--", "b b b b b b b b b b b", "never seen word"]
    docs = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    docs += [f"{d} {i}! {d}" for d, i in zip(docs, items[:15])] + [items[2]] * 30  # a passage that many documents share
    docs += ["b " * 400, "So, a short   Item.", None, "", "!", " ".join(reversed(items[3].split())), items[4].replace(" ", " z ", 2)]
    return docs, items


def test_passages_equal_brute_force(spark, tables):
    docs, items = tables
    ids = [*range(len(items) - 1), 3]  # the last item shares its id with another
    rows = [(i, t, "w", 1) for i, t in enumerate(docs)] + [(7, docs[7], "w", 1), (8, docs[70], "w", 1), (None, docs[61], "w", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, words string, at int").repartition(4)
    hits, found = decontamination.find_passages(frame, spark.createDataFrame(list(zip(ids, items)), "item_id long, text string"))
    hits, exact, near = {(r.doc, r.text_hash): r.n_hit for r in hits.collect()}, defaultdict(set), defaultdict(set)
    for r in found.collect():
        near[r.doc, r.text_hash].add(r.item_id)
        if r.exact:
            exact[r.doc, r.text_hash].add(r.item_id)
    keys = frame.select("doc_id", "text", decontamination.document_key().alias("doc"), decontamination.F.xxhash64("text").alias("h")).collect()
    assert len(keys) == len(rows)
    for _, text, *key in keys:
        words, hit, inside, close = words_of(text), set(), set(), set()
        for i, item in zip(ids, map(words_of, items)):
            for passage in [item[a:a + 10] for a in range(max(len(item) - 9, 1))] if item else []:
                for a in range(len(words)):
                    if words[a:a + len(passage)] == passage:
                        hit.update(range(a, a + len(passage)))
                        inside.add(i)
                    if set(passage) <= set(words[a:a + len(passage) + 4]):
                        close.add(i)
        assert (hits.get(tuple(key), 0), exact[tuple(key)], near[tuple(key)]) == (len(hit), inside, close), text


def test_no_rows(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    for pair in [(docs, items), (some, items), (docs, some.withColumnRenamed("doc_id", "item_id"))]:
        assert [t.count() for t in decontamination.find_passages(*pair)] == [0, 0]
