"""Word-vector questions against a NumPy brute force over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from wordloom.plans import embeddings


def _valid_units(tables):
    t = pq.read_table(f"{tables}/word_vectors.parquet").to_pydict()
    units = {}
    for w, v in zip(t["word"], t["vector"]):
        if w in units or v is None or len(v) != 100:
            continue
        a = np.array([math.nan if x is None else x for x in v], dtype=np.float64)
        if not np.all(np.isfinite(a)) or not np.any(a != 0):
            continue
        units[w] = a / np.linalg.norm(a)
    words = sorted(units)
    return words, np.vstack([units[w] for w in words]), units


def _rank(words, mat, q, exclude, k):
    s = mat @ (q / np.linalg.norm(q))
    order = sorted((-s[i], words[i]) for i in range(len(words)) if words[i] not in exclude)
    return [(w, -ns) for ns, w in order[:k]]


@pytest.fixture(scope="module")
def units(sf001):
    return _valid_units(sf001)


def test_most_similar(spark, sf001, units):
    words, mat, u = units
    qs = pq.read_table(f"{sf001}/neighbour_queries.parquet").to_pylist()
    want = {}
    for r in qs:
        pos, neg = r["positive"] or [], r["negative"] or []
        if len(pos) != 1 or neg or pos[0] not in u:
            continue
        k = 10 if r["topn"] is None else r["topn"]
        for i, (w, s) in enumerate(_rank(words, mat, u[pos[0]], {pos[0]}, k)):
            want[(r["query_id"], i + 1)] = (w, s)
    got = {(r.query_id, r.rank): (r.word, r.score) for r in embeddings.most_similar(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (w, s) in want.items():
        assert got[key][0] == w and abs(got[key][1] - s) < 1e-9


def test_analogy(spark, sf001, units):
    words, mat, u = units
    want = {}
    for r in pq.read_table(f"{sf001}/analogy_triples.parquet").to_pylist():
        x1, x2, y1 = r["x1"], r["x2"], r["y1"]
        if not all(w in u for w in (x1, x2, y1)):
            continue
        q = u[y1] + u[x2] - u[x1]
        if np.linalg.norm(q) == 0:
            continue
        best = _rank(words, mat, q, {x1, x2, y1}, 1)
        if best:
            want[r["triple_id"]] = best[0]
    got = {r.triple_id: (r.answer, r.score) for r in embeddings.analogy(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (w, s) in want.items():
        assert got[key][0] == w and abs(got[key][1] - s) < 1e-9


def test_normalize_embeddings(spark, sf001, units, work_dir):
    _, _, u = units
    got = {r.word: np.array(r.unit) for r in embeddings.normalize_embeddings(spark, sf001, f"{work_dir}/n").collect()}
    assert set(got) == set(u)
    assert all(np.allclose(got[w], u[w], atol=1e-12) for w in u)


def test_approx_recall_report(spark, sf001):
    exact = embeddings.most_similar(spark, sf001)
    rep = {r.query_id: r for r in embeddings.approx_most_similar_recall(spark, sf001).collect()}
    n_exact = {r.query_id: r["count"] for r in exact.groupBy("query_id").count().collect()}
    assert {q: r.n_exact for q, r in rep.items()} == n_exact
    assert all(0 <= r.n_found <= r.n_exact and abs(r.recall - r.n_found / r.n_exact) < 1e-12 for r in rep.values())
    assert sum(r.n_found for r in rep.values()) >= 0.9 * sum(n_exact.values())
