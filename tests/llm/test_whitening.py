"""Whitened embeddings against numpy, on vectors made up for the test."""

import numpy as np
import pytest

from kestrel.llm.symmetric import leading_eigenpairs
from kestrel.llm.whitening import whitened

COLUMNS = "vec_id long, embedding array<float>, component int"


@pytest.mark.parametrize("values", [[9, 5, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 1, 0], [3, 3 - 1e-9, 1, 0, 0, 0], [1] * 6, [0] * 6, [7]])
def test_eigenpairs(values):
    q = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values),) * 2))[0]
    a = q * np.array(values, float) @ q.T
    a = (a + a.T) / 2
    found, vectors = leading_eigenpairs(a, 4)
    want = [v for v in values[:4] if v]
    assert np.allclose(found, want, rtol=1e-13, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * max(values))


def test_equals_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 8)) * np.arange(8, 0, -1) / 8).astype(np.float32)
    vectors[100:200] = vectors[0]  # many copies of one vector
    bad = [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] + [0.0] * 7, 1), (-5, [], 1), (-6, [1.0], 1)]
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)] + [(None, vectors[3].tolist(), None)] + bad, COLUMNS)
    got = whitened(frame).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert len(got) == 4 * 301 and (got["n"] == n).all() and (got["identity_error"] < 1e-10).all()
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for k in range(4):
        part = got[(got["component"] == k + 1) & got["vec_id"].notna()].sort_values("vec_id")
        want = (x - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(part["whitened"]), np.abs(want), atol=1e-9) and abs(abs(part["whitened"].to_numpy() @ want) - want @ want) < 1e-6
        assert np.allclose(part["explained"], values[-1 - k] / values.sum(), rtol=1e-9)
        assert (part["deviation"].to_numpy() == ((n * x - sums) ** 2).sum(axis=1)).all()


def test_odd_tables(spark):
    assert whitened(spark.createDataFrame([], COLUMNS)).count() == 0
    assert whitened(spark.createDataFrame([(1, None, 1)], COLUMNS)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], COLUMNS)).count() == 0
    huge = whitened(spark.createDataFrame([(1, [1e20, 2.0], 1), (2, [1.0, 2.0], 1)], COLUMNS)).collect()
    assert len(huge) == 2 and huge[0].deviation is None
