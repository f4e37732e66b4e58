"""PCA per group against NumPy, and the heavy-hitter summary's error bound."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

from wordloom.operators import projection
from wordloom.operators.projection import fit_pca, project, project_with
from wordloom.operators.sketches import heavy_hitters


def _signed(v):
    i = int(np.argmax(np.abs(v)))
    return -v if v[i] < 0 else v


def test_pca_matches_numpy_per_group(spark):
    rng = np.random.default_rng(5)
    d = 6
    groups = {"g1": rng.normal(size=(50, d)) * np.array([5, 3, 1, 1, 0.5, 0.1]),
              "g2": rng.normal(size=(7, d)),
              "g3": rng.normal(size=(2, d))}
    rows = [(g, i, x[i].tolist()) for g, x in groups.items() for i in range(len(x))]
    df = spark.createDataFrame(rows, "g string, i int, vec array<double>").repartition(4)
    model = fit_pca(df, "g", "vec", dim=d)
    fitted = {r.g: r for r in model.collect()}
    coords = {(r.g, r.i): (r.pc1, r.pc2) for r in project(df, model, "g", "vec").collect()}
    for g, x in groups.items():
        c = x - x.mean(axis=0)
        w, v = np.linalg.eigh(c.T @ c)
        order = np.argsort(w)[::-1]
        a1, a2 = _signed(v[:, order[0]]), _signed(v[:, order[1]])
        m = fitted[g]
        assert m.n == len(x)
        assert np.allclose(m.mean, x.mean(axis=0), atol=1e-9)
        assert np.isclose(m.trace, np.trace(c.T @ c), rtol=1e-9)
        if len(x) > 2:
            assert np.allclose(m.axis1, a1, atol=1e-6)
            assert np.allclose(m.axis2, a2, atol=1e-6)
            for i in range(len(x)):
                assert np.allclose(coords[(g, i)], (c[i] @ a1, c[i] @ a2), atol=1e-6)
        else:
            assert np.allclose(m.axis1, a1, atol=1e-6)
    g1 = fitted["g1"]
    again = {r.i: (r.pc1, r.pc2) for r in project_with(df.where("g = 'g1'"), g1.mean, g1.axis1, g1.axis2).collect()}
    assert all(np.allclose(again[i], coords[("g1", i)], atol=1e-9) for i in again)


def test_heavy_hitters_bounds(spark):
    rng = np.random.default_rng(1)
    # A skewed made-up stream: one value holds a third of all items.
    items = ["hot"] * 3000 + [f"w{int(z)}" for z in rng.zipf(1.5, 6000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(t,) for t in items] + [(None,)], "term string").repartition(6)
    m = 50
    est = {r.term: r.est_count for r in heavy_hitters(df, "term", m=m).collect()}
    true = Counter(items)
    slack = len(items) / (m + 1)
    for t, e in est.items():
        assert true[t] - slack <= e <= true[t]
    for t, n in true.items():
        if n > slack:
            assert t in est
    assert est["hot"] >= 3000 - slack


def test_heavy_hitters_over_token_arrays(spark):
    docs = [["a", "b", "a"], [], None, ["a", "c"], ["b"] * 5]
    df = spark.createDataFrame([(d,) for d in docs], "toks array<string>").repartition(3)
    est = {r.toks: r.est_count for r in heavy_hitters(df, "toks", m=10).collect()}
    assert est == {"a": 3, "b": 6, "c": 1}


def test_pca_with_many_groups_per_task(spark, monkeypatch):
    from wordloom.operators import projection

    monkeypatch.setattr(projection, "MAX_OPEN_GROUPS", 2)
    rng = np.random.default_rng(8)
    groups = {f"g{i}": rng.normal(size=(5, 4)) for i in range(9)}
    rows = [(g, i, x[i].tolist()) for g, x in groups.items() for i in range(len(x))]
    df = spark.createDataFrame(rows, "g string, i int, vec array<double>").coalesce(1)
    fitted = {r.g: r for r in fit_pca(df, "g", "vec", dim=4).collect()}
    for g, x in groups.items():
        c = x - x.mean(axis=0)
        assert np.isclose(fitted[g].trace, np.trace(c.T @ c), rtol=1e-9)


def test_token_lists_are_counted_without_a_python_object_per_token():
    import pyarrow as pa

    from wordloom.operators.sketches import _misra_gries

    batches = [pa.RecordBatch.from_pydict({"toks": [["a", "b", None, "a"], None, []]}),
               pa.RecordBatch.from_pydict({"toks": pa.array([[]], pa.list_(pa.string()))}),
               pa.RecordBatch.from_pydict({"toks": [["a"], ["c"]]})]
    (found,) = _misra_gries("toks", 5, True)(batches)
    assert {r["toks"]: r["n"] for r in found.to_pylist()} == {"a": 3, "b": 1, "c": 1}


def test_few_groups_are_open_at_a_time_within_a_batch():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2000, 3))
    groups = np.arange(2000) % 1000
    batch = pd.DataFrame({"g": groups, "centred": list(vectors)})
    parts = list(projection._partial_scatter("g", 3)(iter([batch])))
    assert max(map(len, parts)) <= projection.MAX_OPEN_GROUPS
    found = pd.concat(parts)
    assert sorted(found.g) == list(range(1000))
    for g, scatter in zip(found.g, found.scatter):
        x = vectors[groups == g]
        assert np.allclose(scatter, (x.T @ x)[np.triu_indices(3)])
