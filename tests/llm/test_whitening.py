from fractions import Fraction

import numpy as np
import pytest

from bridgeflow.llm import whitening

SCHEMA = "vec_id long, x array<long>"


def exact_covariance(x):
    """Centred products of whole numbers, one pair of dimensions at a time."""
    n = len(x)
    means = [Fraction(sum(column), n) for column in zip(*x)]
    return [[float(sum((r[i] - a) * (r[j] - b) for r in x) / n) for j, b in enumerate(means)] for i, a in enumerate(means)]


@pytest.mark.parametrize("far", [0, 100_000, 2**52])
def test_equals_exact_covariance_however_far_the_vectors_lie(spark, far):
    rng = np.random.default_rng(far % 97)
    x = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) * 1000).astype(int) + far
    x[7] += 2**30  # squares of this one exceed 64 bits
    x = x.tolist()
    vectors = spark.createDataFrame(list(enumerate(x)), SCHEMA).repartition(7)
    learned = whitening.fit(vectors, components=5)
    v = np.array(exact_covariance(x))
    assert np.allclose(learned.components.T @ v @ learned.components, np.diag(learned.variances), atol=1e-9 * v.max())
    assert np.isclose(learned.total_variance, np.trace(v), rtol=1e-12)

    n, sums = len(x), [sum(c) for c in zip(*x)]
    rows = {r.vec_id: r for r in whitening.whiten(vectors, learned).collect()}
    for i, vector in enumerate(x):
        away = [n * a - s for a, s in zip(vector, sums)]
        assert int(rows[i].deviation) == sum(a * a for a in away)
        expected = np.array([a / n for a in away]) @ learned.components / np.sqrt(learned.variances)
        assert np.allclose(rows[i].whitened, expected, atol=1e-6)


def test_whitened_vectors_are_uncorrelated_with_unit_variance(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(5000, 12)) * range(1, 13) * 50).astype(int) + 100_000
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), SCHEMA)
    learned = whitening.fit(vectors)
    rows = whitening.whiten(vectors, learned)
    z = np.array([r.whitened for r in rows.collect()])
    assert z.shape == (5000, 8)
    assert np.abs(np.cov(z.T, bias=True) - np.eye(8)).max() < 1e-9
    assert whitening.identity_error(rows, learned) < 1e-9
    assert (np.diff(learned.variances) <= 0).all()


def test_odd_vectors(spark):
    rows = [(1, [1, 5, 3]), (1, [1, 5, 3]), (None, [3, 5, 1]), (4, []), (5, None), (6, [7, 8])]
    vectors = spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA + ", whitening string")
    learned = whitening.fit(vectors)
    assert learned.n == 3 and learned.varies.tolist() == [True, False, False]
    out = whitening.whiten(vectors, learned).orderBy("vec_id").collect()
    assert [r.vec_id for r in out] == [None, 1, 1] and {r.whitening for r in out} == {"kept"}
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None] for r in out)
    assert np.isclose(sum(r.whitened[0] ** 2 for r in out), 3)
    assert whitening.fit(vectors.limit(0)) is None


def test_usable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [-float("inf"), 1.0]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id int, e array<float>")
    assert sorted(r.vec_id for r in vectors.where(whitening.usable(vectors["e"])).collect()) == [1, 6]
