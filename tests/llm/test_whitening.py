"""Components and whitened coordinates against numpy on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from podium.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def random_symmetric(size: int, values: list[float]) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    return turn @ np.diag([*values, *[0.5] * (size - len(values))]) @ turn.T


@pytest.mark.parametrize(
    "matrix",
    [
        random_symmetric(30, [9, 7, 4, 2]),
        random_symmetric(30, [9, 9, 9, 9 - 1e-10, 9 - 1e-8]),
        np.eye(6), np.ones((7, 7)), np.zeros((5, 5)), np.diag([5.0, 5, 5, 1, 1]), np.array([[3.0]]),
    ],
)
def test_leading_components_equal_numpy(matrix):
    k = min(4, len(matrix))
    values, vectors = whitening.leading_components(matrix, k)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:k], abs=1e-13)
    assert np.abs(vectors @ vectors.T - np.eye(k)).max() < 1e-13
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-13


def test_coordinates_equal_numpy_and_copies_count_once(spark):
    drawn = np.random.default_rng(2).standard_normal((60, 5)) * [3, 2, 1, 0.5, 0.1]
    vectors = np.concatenate([drawn, np.repeat(drawn[:1], 200, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), "n", 1) for i, v in enumerate(vectors)]
    found = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).toPandas()
    steps = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(steps, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, parts = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, parts = values[::-1], parts[:, ::-1]
    expected = (steps - mean) @ parts / np.sqrt(values)
    assert len(found) == 4 * len(vectors) and set(found.n) == {n}
    for i in range(4):
        own = found[found.component == i + 1].sort_values("vec_id")
        assert min(np.abs(own.whitened - s * expected[:, i]).max() for s in (1, -1)) < 1e-9
        assert own.explained.to_numpy() == pytest.approx(values[i] / values.sum())
        assert own.deviation.tolist() == [sum(int(d) ** 2 for d in n * x - fit.sum(0)) for x in steps]
    assert found.identity_error.max() < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    unusable = [None, [], [1.0, None], [nan, 1.0], [inf, 0.0], [1.0, 2.0, 3.0]]
    usable = [(None, [0.0, 1.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0e38, 0.0]), (3, [-0.0, -1.0])]
    rows = [(i, v, None, None) for i, v in [*((9, v) for v in unusable), *usable]]
    found = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i or 0, c) for i, _ in usable for c in (1, 2))

    same = spark.createDataFrame([(i, [0.5, 0.25], None, None) for i in range(3)], SCHEMA)
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in whitening.whitened_components(same).collect()} == {
        (1, 0, None, None, None)
    }
    nothing = whitening.whitened_components(same.where("vec_id is null"))
    assert nothing.count() == 0 and nothing.columns == whitening.whitened_components(same).columns
