"""Whitened vectors equal a full eigendecomposition of the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pricebook.llm.whitening import count_above, largest_eigenpairs, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_rows_equal_a_full_decomposition(spark):
    draw = np.random.default_rng(2)
    made = (draw.normal(size=(300, 12)) * np.linspace(1, 0.2, 12) + 3).astype(np.float32)
    values = [*made.tolist(), *[made[0].tolist()] * 50, None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12,
              [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(values)] + [(5, values[5], None), (None, values[6], None)]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    x = np.floor(made.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variance, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    variance, vectors = variance[::-1], vectors[:, ::-1]
    assert len(found) == 4 * (350 + 2) and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-10
    side = {}
    for r in found:
        own = x[{None: 6}.get(r.vec_id, r.vec_id if (r.vec_id or 0) < 300 else 0)]
        k = r.component - 1
        plain = (own - total / n) @ vectors[:, k] / np.sqrt(variance[k])
        side.setdefault(k, np.sign(plain * r.whitened))
        assert r.whitened == pytest.approx(side[k] * plain, abs=1e-9)
        assert r.deviation == sum(int(n * a - t) ** 2 for a, t in zip(own, total))
        assert r.explained == pytest.approx(variance[k] / variance.sum(), rel=1e-9)


def test_huge_values_have_no_deviation_beyond_64_bits(spark):
    rows = [(1, [1e30, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 2.0])]
    found = whiten_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert found and all(r.deviation is None for r in found if r.vec_id == 1)


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 5, 1, 0, 0], [9, 3, 0, 0, 0, 0, 0, 0], [4, 3, 2, 1, 0.5, 0.2, 0.1, 0.1]])
def test_no_eigenvalue_is_missed(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(8, 8)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = largest_eigenpairs((matrix + matrix.T) / 2, 4)
    assert found == pytest.approx([v for v in values if v > 0][:4])
    assert np.allclose(matrix @ vectors, vectors * found) and np.allclose(vectors.T @ vectors, np.eye(len(found)))
    assert [count_above(matrix, s) for s in (0.05, 2.5, 7)] == [sum(v > s for v in values) for s in (0.05, 2.5, 7)]


def test_nothing_to_whiten(spark):
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).isEmpty()
    assert whiten_vectors(spark.createDataFrame([(1, None, ""), (2, [], "")], SCHEMA)).isEmpty()
