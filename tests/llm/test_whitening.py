"""Whitening against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from feedloom.llm import whitening


@pytest.mark.parametrize("values", [[3.0], [2.0, 2.0], [5.0, 1.0, 1.0, 1.0, 0.0], list(range(1, 41)), [1.0] * 12 + [1 + 1e-12] * 3])
def test_components_are_eigenvectors(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    matrix = turn * values @ turn.T
    found, axes = whitening.leading_components(matrix, 32)
    assert np.allclose(found, sorted((v for v in values if v), reverse=True)[:32], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12) and np.allclose(matrix @ axes, axes * found, atol=1e-11)


def test_diagonal_matrix_with_equal_values():
    found, axes = whitening.leading_components(np.diag([1.0, 4.0, 4.0, 4.0]), 3)
    assert np.allclose(found, 4) and np.allclose(axes.T @ axes, np.eye(3)) and np.allclose(axes[0], 0)


def test_whitened_rows(spark):
    rng = np.random.default_rng(2)
    data = rng.integers(-50, 50, (200, 5)) @ rng.integers(-2, 3, (5, 5)) + 10 ** 6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(3, data[3].tolist(), "x"), (None, data[5].tolist(), None), (900, [4, 4], "y"), (901, [], "y")]
    frame = spark.createDataFrame(rows, "vec_id long, row array<bigint>, whitened string").repartition(3)
    found, fits, values = whitening.whiten(frame, "row", 4)
    got = found.select("row.vec_id", "row.whitened", found["whitened"].alias("w")).collect()
    assert len(got) == len(rows) and fits[5].n == 202
    fitted = np.vstack([data, data[[3, 5]]])
    assert fits[5].sums.tolist() == fitted.sum(0).tolist()
    made = np.array([r.w for r in got if len(r.w) == 4])
    assert len(made) == 202 and np.allclose(np.cov(made.T, bias=True), np.eye(4), atol=1e-9)
    assert np.allclose(values[5], np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1][:4])
    assert [r.w for r in got if r.vec_id in (900, 901)] == [[], []]  # no variance, no components
    assert whitening.identity_error(found.select("whitened")) < 1e-9


def test_vectors_left_out(spark, tmp_path):
    odd = [None, [1.0, None], [float("nan"), 0.0], [float("inf"), 0.0]]
    for name, good in (("some", [[1.0, 2.0], [3.0, 1.0], [2.0, 2.5]]), ("none", [])):
        rows = list(enumerate([*odd, *good]))
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").collect()
        assert {(r.vec_id, r.component) for r in got} == {(4 + i, c) for i in range(len(good)) for c in (1, 2)}
        whole = np.floor(64 * np.array(good)).astype(int)
        for r in got:
            assert r.deviation == ((3 * whole[r.vec_id - 4] - whole.sum(0)) ** 2).sum() and r.identity_error < 1e-9
