"""Whitening, compared with numpy on all rows at once."""

import numpy as np
import pytest

from tunelens.llm.whitening import leading_eigenpairs, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, size int"


@pytest.mark.parametrize("spectrum", [
    [9, 5, 4.999999, 2, 1, 0.5], [3, 3, 3, 1, 1, 0.1], [7, 0, 0, 0], [1], [0, 0], [1e9, 1, 1e-2], list(range(1, 65)), [5, 5 - 1e-13, 5 - 2e-13, 1],
])
def test_eigenpairs(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 16)
    expected = np.array(sorted((x for x in spectrum if x > 0), reverse=True)[:16], float)
    np.testing.assert_allclose(values, expected, atol=1e-13 * max(spectrum) * size)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, max(spectrum)) * size)


def test_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20))).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150
    odd = [None, [], [None] * 20, [float("nan")] + [0.0] * 19, [float("inf")] * 20, [-float("inf")] * 20, [1.0, 2.0]]
    rows = [(n, x, "x", 1) for n, x in enumerate(vectors + odd)] + [(None, vectors[1], "x", 1), (3, vectors[3], "x", 1)]
    got = whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(7)).toPandas()

    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(got) == 16 * 552 and set(got.n) == {n} and got.vec_id.isna().sum() == 16 and got.identity_error.max() < 1e-9
    table = got[got.vec_id.notna()].drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x - sums / n) @ axes / np.sqrt(values)
    np.testing.assert_allclose(np.abs(table), np.abs(expected), atol=1e-8)
    assert np.abs(np.sign(table) * np.sign(expected)).min() == 1 and (np.ptp(np.sign(table) * np.sign(expected), axis=0) == 0).all()
    deviation = got[(got.component == 1) & got.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id").deviation
    assert deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(got.groupby("component").explained.first(), values / np.trace(np.cov(fit.T, bias=True)))


def test_too_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)], SCHEMA)
    assert whitened_embeddings(rows).count() == 0 and whitened_embeddings(rows.limit(0)).count() == 0
    two = whitened_embeddings(rows.union(spark.createDataFrame([(3, [2.0, 2.0], "x", 1)], SCHEMA))).collect()
    assert [(x.vec_id, x.component, abs(x.whitened)) for x in sorted(two, key=lambda x: x.vec_id)] == [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0)]
