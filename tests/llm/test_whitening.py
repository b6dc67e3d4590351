"""Whitening against a direct computation, and eigenvectors of close eigenvalues."""

from __future__ import annotations

import math

import numpy as np

from speechframes.llm.whitening import eigenvectors, fit_whitening, identity_error, whiten

SCHEMA = "vec_id long, embedding array<float>, id int, vector string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_equals_direct_computation(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))).astype(np.float32).tolist()
    df = frame(spark, [*good, None, [None] * 12, [math.nan] * 12, [math.inf] * 12])
    model = fit_whitening(df, components=7)
    x = np.floor(64 * np.array(good)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:7], vectors[:, ::-1][:, :7]
    assert model.n == 400 and np.allclose(model.variances, values, rtol=1e-12)
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / len(x)), rtol=1e-12)
    rows = whiten(df, model).collect()
    assert len(rows) == 400
    sign = np.sign((vectors * model.components).sum(axis=0))
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    for r in rows:
        assert np.allclose(r.whitened, centred[r.vec_id] @ vectors * sign / np.sqrt(values), atol=1e-9)
        assert r.deviation == sum((400 * v - s) ** 2 for v, s in zip(whole[r.vec_id], sums))
    assert identity_error(df, model) < 1e-12


def test_close_and_equal_eigenvalues_are_separated():
    rng = np.random.default_rng(6)
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal beyond double precision
        q = q @ (3 * np.eye(30, dtype=np.longdouble) - q.T @ q) / 2
    values = np.linspace(0.2, 1, 30).astype(np.longdouble)[::-1].copy()
    values[3:8] = values[3] - np.arange(5) * np.longdouble(1e-9)
    values[20:23] = values[20]
    found, vectors = eigenvectors((q * values) @ q.T)
    assert np.abs(found - values).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-16
    alone = [i for i in range(30) if not 20 <= i < 23]
    agree = np.abs((vectors * q).sum(axis=0))[alone]
    assert np.abs(agree - 1).max() < 1e-15
    assert np.abs(vectors[:, 3:8] * np.sign((vectors * q).sum(axis=0))[3:8] - q[:, 3:8]).max() < 1e-8


def test_without_variance_without_rows_and_short_vectors(spark):
    same = frame(spark, [[1.0, 2.0]] * 5)
    model = fit_whitening(same)
    assert [(r.deviation, r.whitened) for r in whiten(same, model).collect()] == [(0, [None, None])] * 5
    assert identity_error(same, model) == 0
    none = same.limit(0)
    assert whiten(none, fit_whitening(none)).count() == 0 and identity_error(none, fit_whitening(none)) == 0
    short = frame(spark, [[1.0], [1.0, 2.0], [3.0, 1.0], []])
    full = frame(spark, [[1.0, 0.0], [1.0, 2.0], [3.0, 1.0], [0.0, 0.0]])
    assert np.allclose(fit_whitening(short).variances, fit_whitening(full).variances)
    line = frame(spark, [[float(i), float(i)] for i in range(9)])  # the second component has no variance
    assert all(r.whitened[1] is None for r in whiten(line, fit_whitening(line)).collect())


def test_large_entries_stay_exact(spark):
    vectors = [[1e9, -2e7], [3e9, 5.0], [2e9, 1e7]]
    df = frame(spark, vectors)
    x = np.floor(64 * np.array(vectors, np.float32).astype(float))
    v = np.cov(x.T, bias=True)
    model = fit_whitening(df)
    assert np.allclose(model.variances, np.linalg.eigvalsh(v)[::-1], rtol=1e-9)
    assert any(r.deviation is None for r in whiten(df, model).collect())
