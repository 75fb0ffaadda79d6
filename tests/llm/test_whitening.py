"""Whitening of embeddings against a plain eigendecomposition."""

import numpy as np
import pytest

from rateflow.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, whitened string, __id string"


def rows_of(vectors):
    return [(i, v, "w", "x") for i, v in enumerate(vectors)]


def grid(vectors):
    return [[int(np.floor(float(np.float32(c)) * 1024)) + 100_000 for c in v] for v in vectors]


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: one dimension hardly varies, one repeats another, some rows are equal."""
    draw = np.random.default_rng(3)
    made = draw.normal(size=(400, 12)) * np.geomspace(300, 0.05, 12)
    made[:, 5] = made[:, 4]
    made[10:30] = made[9]
    return made.astype(np.float32).tolist()


def test_whitened_values(spark, vectors):
    odd = [None, [], [None] + vectors[0][1:], [float("nan")] + vectors[0][1:], [float("inf")] + vectors[0][1:], vectors[0][:5]]
    df = spark.createDataFrame(rows_of(vectors + odd), SCHEMA).repartition(5)
    model = whitening.fit_whitening(df)
    x = np.array(grid(vectors), dtype=float)
    y = x - x.mean(axis=0)
    e, v = np.linalg.eigh(y.T @ y / len(y))
    e, v = e[::-1][:8], v[:, ::-1][:, :8]
    assert model.n == len(vectors) and np.allclose(model.variances, e, rtol=1e-10)
    assert np.allclose(model.explained, e / y.var(axis=0).sum(), rtol=1e-10)
    assert whitening.identity_error(df, model) < 1e-9
    got = {r["vec_id"]: r for r in whitening.whiten(df, model).collect()}
    assert sorted(got) == list(range(len(vectors)))
    w = np.array([got[i]["whitened"] for i in range(len(vectors))])
    want = y @ v / np.sqrt(e)
    signs = np.sign((w * want).sum(axis=0))
    assert np.allclose(w, want * signs, atol=1e-7)
    n, whole = len(vectors), grid(vectors)
    sums = [sum(column) for column in zip(*whole)]
    assert all(int(got[i]["deviation"]) == sum((n * c - s) ** 2 for c, s in zip(whole[i], sums)) for i in range(n))


def test_weak_components_keep_their_digits(spark):
    """A deviation a million times weaker than the strongest is still whitened exactly."""
    draw = np.random.default_rng(4)
    made = (draw.normal(size=(300, 3)) * [2e5, 30.0, 0.3]) @ np.linalg.qr(draw.normal(size=(3, 3)))[0]
    df = spark.createDataFrame(rows_of(made.tolist()), "vec_id bigint, embedding array<double>, a string, b string")
    model = whitening.fit_whitening(df)
    x = np.floor(made * 1024)
    assert np.allclose(np.sqrt(model.variances), np.linalg.svd(x - x.mean(axis=0))[1] / np.sqrt(300), rtol=1e-9)
    assert whitening.identity_error(df, model) < 1e-6


def test_tables_without_components(spark):
    assert whitening.fit_whitening(spark.createDataFrame([], SCHEMA)) is None
    assert whitening.fit_whitening(spark.createDataFrame(rows_of([None, [None], [float("nan")]]), SCHEMA)) is None
    equal = spark.createDataFrame(rows_of([[1.0, 2.0]] * 4), SCHEMA)
    model = whitening.fit_whitening(equal)
    assert [(r["whitened"], int(r["deviation"])) for r in whitening.whiten(equal, model).collect()] == [([], 0)] * 4
    assert whitening.identity_error(equal, model) == 0


def test_exact_squares_beyond_64_bits():
    large = np.array([[3_000_000_000, -4_000_000_001], [1, 2]])
    assert [int(v) for v in whitening._squared(large).to_pylist()] == [3_000_000_000**2 + 4_000_000_001**2, 5]
