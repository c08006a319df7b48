"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_columns_and_finish(spark, data_root, name):
    folder = f"{data_root}/{name}"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for _, step in corpus_pipeline.STAGES[:2]:
        docs = step(spark, docs, folder)
        assert docs.columns == documents.columns
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
