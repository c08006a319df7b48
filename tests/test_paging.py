"""Offset walk against a plain loop over each run's pages."""

from __future__ import annotations

import pytest

from compare import rows_of
from feedloom.plans import detail


def _walk(pages):
    """Follow one run's pages from offset 0, one page at a time."""
    total = pages[0][0] if 0 in pages else None
    if 0 not in pages:
        return None, 0, 0, False, False, 0
    total = pages[0][0] or 0
    offset, read, records = 0, 0, 0
    while True:
        if offset not in pages:
            return total, read, records, False, False, offset
        n = pages[offset][1]
        read += 1
        records += n
        if offset + n >= total:
            return total, read, records, True, False, None
        if n == 0:
            return total, read, records, False, True, None
        offset += n


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_walk_equals_loop(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = spark.read.parquet(f"{folder}/detail_pages.parquet").selectExpr(
        "run_id", "survey_id", "request_offset", "answer_count", "fetched_at", "fetch_id",
        "coalesce(size(answers), 0) AS n").collect()
    runs = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.fetch_id)):
        run = runs.setdefault(r.run_id, {"survey": r.survey_id, "pages": {}})
        run["survey"] = max(run["survey"], r.survey_id)
        run["pages"][r.request_offset] = (r.answer_count, max(r.n, 0))
    want = {(run_id, v["survey"], *_walk(v["pages"])) for run_id, v in runs.items()}
    got = rows_of(detail.offset_page_plan(spark, folder))
    assert len(got) == len(want)
    assert set(got) == want
