"""Whitening against numpy's eigendecomposition, on vectors made up for the test."""

import numpy as np
import pytest

from footfall.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def same_up_to_sign(a, b):
    return np.allclose(a * np.sign((a * b).sum(0)), b, atol=1e-9)


def exact(x, k):
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1][:k], vectors[:, ::-1][:, :k], values.sum()


@pytest.mark.parametrize("kind", ["wide", "repeated", "few", "flat"])
def test_rank_one_changes_keep_the_spectrum(kind):
    random = np.random.default_rng(1)
    x = random.normal(size=(40, 12)) * np.logspace(0, {"wide": -6}.get(kind, 0), 12)
    if kind == "repeated":
        x = np.repeat(np.eye(12) * 3, 3, axis=0)  # many equal eigenvalues
    if kind == "few":
        x = x[:5]
    if kind == "flat":
        x[:, 3:] = 7
    parts = []
    for part in (x[:3], x[3:17], x[17:]):
        for i, row in enumerate(part):
            seen = whitening.add_vector(seen, row, 12) if i else whitening.Spectrum(1, row, np.zeros(0), np.zeros((12, 0)))
        parts += [seen] if len(part) else []
    whole = parts[0]
    for part in parts[1:]:
        whole = whitening.combine(whole, part, 12)
    centred = x - x.mean(0)
    want = centred.T @ centred
    assert whole.n == len(x) and np.allclose(whole.mean, x.mean(0))
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(whole.vectors.shape[1]), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, want, atol=1e-12 * max(1, np.trace(want)))


def made_up_rows(n=400, size=9):
    random = np.random.default_rng(2)
    x = random.normal(size=(n, size)) * np.linspace(1, 0.2, size)
    rows = [(i, [float(c) for c in v], "clash") for i, v in enumerate(x.astype(np.float32))]
    rows += [rows[3], rows[3], (n, rows[4][1], None), (None, rows[5][1], None)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("-inf")] * size, [1.0, 2.0]]
    return rows, rows + [(1000 + i, v, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("rank", [64, 6])
def test_whitened_vectors(spark, monkeypatch, rank):
    good, rows = made_up_rows()
    vectors = whitening.on_grid(spark.createDataFrame(rows, SCHEMA).repartition(6))
    model = whitening.fit(vectors, rank=rank)
    x = np.floor(256 * np.array([r[1] for r in good])).astype(int)
    distinct = np.unique(x, axis=0)
    values, components, total = exact(distinct, 4)
    assert model.n == len(distinct) and model.sums == distinct.sum(0).tolist()
    assert np.allclose(model.variances, values) and np.isclose(model.total_variance, total) and same_up_to_sign(model.components, components)
    assert model.identity_error < 1e-9
    got = whitening.whiten(vectors, model).toPandas()
    assert sorted(got.vec_id.fillna(-1)) == sorted(-1 if r[0] is None else r[0] for r in good)
    white = {i: w for i, w in zip(got.vec_id, got.whitened)}
    mine = np.array([white[r[0]] for r in good[:400]])
    assert same_up_to_sign(mine, ((x - distinct.mean(0)) @ components / np.sqrt(values))[:400])
    deviation = dict(zip(got.vec_id, got.deviation))
    assert [deviation[i] for i in range(400)] == ((len(distinct) * x - distinct.sum(0)) ** 2).sum(1)[:400].tolist()


def test_tables_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, None, None)], SCHEMA)
    assert whitening.whitened_components(rows).count() == whitening.whitened_components(rows.where("false")).count() == 0
    line = rows.where("vec_id = 1").union(spark.createDataFrame([(4, [3.0, 2.0], None)], SCHEMA))
    assert {(r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in whitening.whitened_components(line).collect()} == {(1, 1, 1, 1), (4, 1, 1, 1)}


def test_deviations_beyond_64_bits():
    x = np.array([[1 << 40, 0], [3, 0]])
    assert whitening.deviations(x, 2, [(1 << 40) + 3, 0]) == [None, None]
    assert whitening.deviations(np.array([[1 << 30], [-5]]), 1, [1 << 30]) == [0, ((1 << 30) + 5) ** 2]
