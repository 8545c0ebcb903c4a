"""Whitening against a plain eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import queries, whitening


@pytest.mark.parametrize(
    "rows",
    [
        np.random.default_rng(0).normal(size=(200, 24)) * np.logspace(0, -7, 24),
        np.random.default_rng(1).normal(size=(6, 24)),
        np.eye(12),
        np.repeat(np.eye(4), 3, axis=1),
        np.ones((5, 3)),
        np.zeros((5, 3)),
        np.array([[2.0], [1.0]]),
    ],
    ids=["graded", "few rows", "all equal", "equal columns", "one direction", "zero", "one entry"],
)
def test_directions_of_a_triangle(rows):
    size = rows.shape[1]
    triangle = np.linalg.qr(np.concatenate([rows, np.zeros((size, size))]), mode="r")
    values, directions = whitening.directions_of(triangle, size)
    want = np.linalg.svd(rows, compute_uv=False)
    assert np.allclose(np.sqrt(values[: len(want)]), want, rtol=1e-12, atol=1e-13)
    assert directions.shape[1] == np.linalg.matrix_rank(rows)
    assert np.allclose(directions.T @ directions, np.eye(directions.shape[1]), atol=1e-11)
    assert np.allclose(rows.T @ (rows @ directions), directions * values[: directions.shape[1]], atol=1e-12)


def _write(spark, path, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{path}/embeddings.parquet")
    return queries.whitened_vectors(spark, str(path)).collect()


def test_whole_result_with_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(60, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5])).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    vectors = [*good, *odd, *[good[0]] * 40]  # copies count once in the fit
    result = _write(spark, tmp_path, vectors)
    x = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in enumerate(vectors) if v in good}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(result) == 4 * len(x) and {r.vec_id for r in result} == set(x)
    want = {i: (v - sums / n) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1]) for i, v in x.items()}
    signs = {r.component: np.sign(r.whitened * want[0][r.component - 1]) for r in result if r.vec_id == 0}
    for r in result:
        assert r.whitened * signs[r.component] == pytest.approx(want[r.vec_id][r.component - 1], abs=1e-9)
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum()) and r.n == n
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_nothing_to_whiten(spark, tmp_path):
    assert _write(spark, tmp_path / "equal", [[1.0, 2.0]] * 3) == []
    assert _write(spark, tmp_path / "none", [None, []]) == []
