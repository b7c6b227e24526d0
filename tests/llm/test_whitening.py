import numpy as np
from pyspark.sql import types as T

from cardsentry.llm.whitening import bidiagonalise, whiten

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                       T.StructField("n", T.StringType())])


def table(spark, vectors, ids=None):
    """Made-up vectors, with a column whose name clashes with the result's."""
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in zip(ids, vectors)], SCHEMA)


def test_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((700, 12)) @ draw.standard_normal((12, 12)) + draw.standard_normal(12)).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:1].repeat(300, 0)])
    odd = [None, [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], []]
    rows = whiten(table(spark, [*vectors.tolist(), *odd])).collect()
    assert len(rows) == 4 * len(vectors)
    x = np.floor(vectors.astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {(r.vec_id, r.component): r for r in rows}
    for c in range(1, 5):
        expected = (x - mean) @ axes[:, -c] / np.sqrt(values[-c])
        found = np.array([got[i, c].whitened for i in range(len(x))])
        assert np.allclose(found * np.sign(found @ expected), expected, atol=1e-9)
        assert np.isclose(got[0, c].explained, values[-c] / values.sum(), rtol=1e-10)
    exact = [int(sum((n * int(e) - int(s)) ** 2 for e, s in zip(v, fit.sum(0)))) for v in x]
    assert [got[i, 1].deviation for i in range(len(x))] == exact
    assert got[0, 1].n == n and got[0, 1].identity_error < 1e-10


def test_flat_repeated_and_missing_vectors(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [None, [], [float("nan")]])).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    # Two equal variances and one dimension without any; null and repeated keys keep their rows.
    rows = whiten(table(spark, [[1, 0, 3], [-1, 0, 3], [0, 1, 3], [0, -1, 3]], ids=[None, None, 7, 7])).collect()
    assert len(rows) == 8 and {r.component for r in rows} == {1, 2}
    assert all(np.isclose(r.explained, 0.5) and r.identity_error < 1e-12 for r in rows)
    assert np.isclose(sum(r.whitened ** 2 for r in rows), 8)


def test_deviations_beyond_a_long_are_null(spark):
    rows = whiten(table(spark, [[1e13], [0.0], [0.0], [-1e13]])).collect()
    assert [r.deviation is None for r in sorted(rows, key=lambda r: r.vec_id)] == [True, False, False, True]


def test_bidiagonalisation_finds_all_singular_values():
    draw = np.random.default_rng(4)
    for x in (draw.standard_normal((50, 9)), np.diag([3.0, 3, 3, 2, 2, 1, 1, 0, 0]), draw.standard_normal((50, 9)) * 10.0 ** -np.arange(9)):
        right, b = bidiagonalise(lambda w: np.append(x.T @ (x @ w), (x @ w) @ (x @ w)), 9)
        assert np.allclose(right.T @ right, np.eye(9), atol=1e-13)
        assert np.allclose(np.linalg.svd(b)[1], np.linalg.svd(x)[1], atol=1e-9 * np.abs(x).max())
