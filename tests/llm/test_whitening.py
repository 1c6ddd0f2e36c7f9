"""Whitening against plain linear algebra over all vectors at once."""

import math

import numpy as np

from clickflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, x string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", "b") for i, v in enumerate(vectors)], SCHEMA)


def test_equals_plain_covariance(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1]).tolist()
    vectors += vectors[:40] * 3  # copies carry no weight
    odd = [None, [None] * 6, [math.nan] * 6, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0]]
    x = whitening.on_grid(_table(spark, vectors + odd))
    models = whitening.fitted(x)
    got = whitening.whitened(x, models).orderBy("vec_id", "component").toPandas()

    grid = np.floor(np.array(vectors) * 256).astype(int)
    distinct = np.unique(grid, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    want = (grid - total / n) @ turn[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(got) == len(vectors) * 4 and set(got.n) == {n}
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 4)), np.abs(want))
    assert np.allclose(got.explained[:4], values[:-5:-1] / values.sum())
    assert got.deviation[::4].tolist() == ((n * grid - total) ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(x, models) < 1e-9


def test_huge_numbers_stay_exact(spark):
    far = 2.0**40
    x = whitening.on_grid(_table(spark, [[far, 0.0], [far + 1, 1.0], [far + 2, -1.0]]))
    models = whitening.fitted(x)
    assert math.isclose(models[2].total, 256**2 * 4 / 3)
    assert whitening.identity_error(x, models) < 1e-9
    assert [r.deviation for r in whitening.whitened(x, models).where("component = 1").orderBy("vec_id").collect()] == [589824, 589824, 1179648]


def test_vectors_without_variance(spark):
    x = whitening.on_grid(_table(spark, [[1.0, 2.0], [1.0, 2.0], [0.0, 1.0, 2.0], [1.0, 1.0, 2.0]]))
    models = whitening.fitted(x)
    rows = {(r.vec_id, r.component): r for r in whitening.whitened(x, models).collect()}
    assert len(rows) == 10
    assert rows[0, 1].whitened is None and rows[0, 1].explained is None and rows[0, 1].deviation == 0
    assert abs(rows[2, 1].whitened) == 1 and rows[2, 2].whitened is None
    assert whitening.identity_error(x, models) < 1e-9


def test_empty_table(spark):
    x = whitening.on_grid(_table(spark, []))
    models = whitening.fitted(x)
    assert models == {} and whitening.whitened(x, models).count() == 0 and whitening.identity_error(x, models) is None
