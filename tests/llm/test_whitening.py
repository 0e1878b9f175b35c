import math
import random

import numpy as np
import pytest

from tipoff.llm.whitening import eigenvalues_above, leading_components, on_grid, whiten


@pytest.mark.parametrize("values", [
    [9.0, 7.5, 3.0, 1.0, 0.5, 0.1], [5.0, 5.0, 5.0, 1.0, 0.0, 0.0], [4.0, 4.0 - 1e-9, 2.0, 2.0 - 1e-12, 1e-3, 1e-6], [1.0] * 6, [0.0] * 6,
])
def test_components_equal_a_full_decomposition(values):
    for seed in range(5):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(6, 6)))[0]
        matrix = turn @ np.diag(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert [eigenvalues_above(matrix, b) for b in (-1, 0.7, 3.5)] == [sum(v > b for v in values) for b in (-1, 0.7, 3.5)]
        found, axes = leading_components(matrix, 4)
        assert np.allclose(found, [v for v in values[:4] if v > 1e-12], atol=1e-13)
        assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-13) and np.allclose(matrix @ axes, axes * found, atol=1e-13)


def test_large_matrices():
    data = np.random.default_rng(1).normal(size=(500, 80)) * np.linspace(1, 3, 80)
    matrix = np.cov(data.T)
    found, axes = leading_components(matrix, 16)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-13) and np.allclose(matrix @ axes, axes * found, atol=1e-12)


def test_whitened_rows_equal_a_plain_computation(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 0.2 + d / 10) for d in range(6)] for _ in range(80)]
    vectors = vectors + vectors[:9] + [vectors[0]] * 200
    odd = [None, [], [0.1] * 5, [math.nan] + [0.0] * 5, [math.inf] * 6, [None] + [0.0] * 5, [1e300] * 6]
    rows = [(i, v, "kept", "replaced") for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, source string, component string").repartition(5)
    found = whiten(table.withColumn("vector", on_grid("embedding", 64, 1_000_000)).drop("embedding"), count=4).collect()

    grid = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors], dtype=np.int64)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (grid - sums / n) @ axes / np.sqrt(values)
    assert len(found) == 4 * len(vectors) and {r.source for r in found} == {"kept"}
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert abs(r.whitened * signs[r.component] - expected[r.vec_id, r.component - 1]) < 1e-8
        assert (r.n, int(r.deviation)) == (n, int(((n * grid[r.vec_id] - sums) ** 2).sum()))
        assert abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-12 and r.identity_error < 1e-9


def test_exact_sums_of_large_entries(spark):
    big = 3_000_000_000
    table = spark.createDataFrame([(i, [i * big, -i * big + i * i]) for i in range(5)], "vec_id long, vector array<long>")
    found = {(r.vec_id, r.component): r for r in whiten(table).collect()}
    sums = [10 * big, -10 * big + 30]
    assert int(found[4, 1].deviation) == (20 * big - sums[0]) ** 2 + (5 * (-4 * big + 16) - sums[1]) ** 2


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, None)], "vec_id long, vector array<long>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
