"""Long and repetitive texts, made up for the tests, that must neither stop nor slow down an operator."""

from __future__ import annotations

import random
import time

from feedloom.llm import secret_scan, surrogates, toxicity


def test_stretched_words_are_judged_at_once():
    start = time.process_time()
    for text in ["A" + "a" * 100_000 + "rrrrrrrrgh", "aeiou" * 100_000 + "bcdfgh", "Ha" * 200_000, "sch" * 100_000]:
        secret_scan.find_secrets(text)
    assert time.process_time() - start < 20


def test_random_keys_after_public_parts():
    rng = random.Random(5)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    for before in ["2024-01-02_", "2024-01-02T10-20-30_", "md5-", "123e4567-e89b-12d3-a456-426614174000-"]:
        keys = ["".join(rng.choices(signs, k=40)) for _ in range(50)]
        assert sum(secret_scan.find_secrets(before + key) != [] for key in keys) >= 48
    for public in ["2024-01-02_the-final-report-of-the-year", "sha512-" + "".join(rng.choices(signs, k=86)) + "==",
                   "md5-" + "".join(rng.choices(signs, k=22)) + "=="]:
        assert secret_scan.find_secrets(public) == []


def test_a_megabyte_of_exception_phrases():
    lexicon = toxicity.Lexicon({" trash": 4.0, " creep ": 5.0}, ("trash can", "can of trash"))
    start = time.process_time()
    assert lexicon.amount("trash can " * 100_000) == 0
    assert time.process_time() - start < 20
    assert lexicon.amount("trash can trash can of trash creep trash") == 9 / toxicity.math.log2(2 + 9)


def test_rare_toxic_words_are_learned_among_many_common_ones(spark):
    """More frequent everyday words than toxic ones must not push those out."""
    everyday = [f"word{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}x" for i in range(600)]
    rows = [(i, " ".join(everyday), 0) for i in range(40)] + [(100 + i, " ".join(everyday) + " grumbold" * (i < 12), 1) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert list(toxicity.learn(docs, docs.select("doc_id", "toxic")).weights) == [" grum"]


def test_repeated_titles_particles_and_domain_parts(spark):
    texts = ["Mr. " * 250_000, "Mr. " + "A. " * 300_000 + "Smith", "Frau " + "von " * 250_000 + "Berg", "mail a@b" + ".c" * 500_000 + " now",
             "Dr. Lee" + "-Lee" * 200_000, "1.2." * 250_000, "Mr. Roe met Mr. Roe"]
    got = surrogates.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key")
    by_id = {r.doc_id: r.text for r in got.collect()}
    assert len(by_id) == len(texts) and "Roe" not in by_id[6] and "a@b" not in by_id[3]
