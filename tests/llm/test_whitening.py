"""Whitening: singular vectors against numpy, all columns against plain arithmetic, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from academica.llm.bidiagonal import principal_directions
from academica.llm.whitening import whiten, whitened_embeddings


def matrices():
    rng = np.random.default_rng(5)
    return {"random": rng.normal(size=(300, 24)), "clusters": rng.normal(size=(5, 16))[rng.integers(0, 5, 400)]
            + rng.normal(size=(400, 16)) / 20, "equal values": np.kron(np.eye(3), rng.normal(size=(9, 4))),
            "identity": np.eye(8), "few dimensions": rng.normal(size=(50, 2)) @ rng.normal(size=(2, 9)),
            "one column": rng.normal(size=(7, 1)), "falling": rng.normal(size=(90, 8)) * 10.0 ** -np.arange(8)}


@pytest.mark.parametrize("name", matrices())
def test_directions_of_a_triangle(name):
    rows = matrices()[name]
    squares, vectors, total = principal_directions(np.linalg.qr(rows, mode="r"), rows.shape[1])
    expected = np.linalg.svd(rows, compute_uv=False) ** 2
    rank = len(squares)
    assert rank == np.linalg.matrix_rank(rows)
    assert np.allclose(squares, expected[:rank], rtol=1e-12) and np.isclose(total, expected.sum())
    assert np.abs(vectors.T @ vectors - np.eye(rank)).max() < 1e-11
    assert np.abs(rows.T @ (rows @ vectors) - vectors * squares).max() < 1e-13 * expected[0]


def write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")


def test_columns_equal_plain_arithmetic(spark, scratch):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 6)) * [3, 2, 1, .5, .2, .1]).astype(np.float32)
    vectors[50:90] = vectors[7]                                    # repeated vectors weigh once
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [1.0] * 5 + [None], 1), (902, [float("nan")] * 6, 1),
             (903, [float("-inf")] * 6, 1), (904, [1.0] * 5, 1), (905, [], 1)]
    write(spark, scratch, rows)
    found = whitened_embeddings(spark, scratch).collect()
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 200 * 4
    signs = {}
    for r in found:
        e, v = values[-r.component], directions[:, -r.component]
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        expected = (x[r.vec_id] - sums / n) @ v / np.sqrt(e)
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert r.explained == pytest.approx(e / values.sum()) and r.identity_error < 1e-9


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    assert whiten(table([])).count() == 0
    assert whiten(table([(1, None, "a")])).count() == 0
    same = whiten(table([(1, [0.5, 0.25], "a"), (1, [0.5, 0.25], "a"), (None, [0.5, 0.25], None)])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, [], [])] * 3
    far = whiten(table([(i, [1e30 * (-1) ** i, float(i)], "b") for i in range(40)])).collect()
    assert len(far) == 40 and all(r.n == 40 and len(r.whitened) == 2 for r in far)
