"""Per-list PCA jobs against NumPy over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from wordloom.plans import embeddings


def _raw(tables):
    t = pq.read_table(f"{tables}/word_vectors.parquet").to_pydict()
    raw = {}
    for w, v in zip(t["word"], t["vector"]):
        if w in raw or v is None or len(v) != 100:
            continue
        a = np.array([math.nan if x is None else x for x in v], dtype=np.float64)
        if np.all(np.isfinite(a)) and np.any(a != 0):
            raw[w] = a
    return raw


def _signed(v):
    i = int(np.argmax(np.abs(v)))
    return -v if v[i] < 0 else v


def _expected(tables):
    raw = _raw(tables)
    coords, ratios = {}, {}
    for r in pq.read_table(f"{tables}/projection_sets.parquet").to_pylist():
        words = r["words"]
        if words is None or len(words) < 3 or any(w is None or w not in raw for w in words):
            continue
        x = np.vstack([raw[w] for w in words])
        c = x - x.mean(axis=0)
        s = c.T @ c
        w, v = np.linalg.eigh(s)
        order = np.argsort(w)[::-1]
        a1, a2 = _signed(v[:, order[0]]), _signed(v[:, order[1]])
        for pos, word in enumerate(words):
            coords[(r["set_id"], pos)] = (word, float(c[pos] @ a1), float(c[pos] @ a2))
        tr = float(np.trace(s))
        ratios[r["set_id"]] = (max(w[order[0]], 0) / tr, max(w[order[1]], 0) / tr) if tr > 0 else (0.0, 0.0)
    return coords, ratios


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pca_jobs_match_numpy(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    coords, ratios = _expected(tables)
    got = {(r.set_id, r.pos): (r.word, r.pc1, r.pc2) for r in embeddings.pca_2d(spark, tables).collect()}
    assert set(got) == set(coords)
    for key, (w, p1, p2) in coords.items():
        assert got[key][0] == w
        assert abs(got[key][1] - p1) < 1e-6 and abs(got[key][2] - p2) < 1e-6
    rat = {r.set_id: (r.ratio1, r.ratio2) for r in embeddings.pca_explained_variance(spark, tables).collect()}
    assert set(rat) == set(ratios)
    for k, (r1, r2) in ratios.items():
        assert abs(rat[k][0] - r1) < 1e-9 and abs(rat[k][1] - r2) < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_project_all_words_with_first_list_fit(spark, data_root, work_dir, folder):
    tables = f"{data_root}/{folder}"
    raw = _raw(tables)
    coords, _ = _expected(tables)
    got = {r.word: (r.pc1, r.pc2) for r in embeddings.pca_project_all_words(spark, tables, f"{work_dir}/m").collect()}
    if not coords:
        assert got == {}
        return
    first = min(s for s, _ in coords)
    words = [coords[k][0] for k in sorted(k for k in coords if k[0] == first)]
    x = np.vstack([raw[w] for w in words])
    mean = x.mean(axis=0)
    c = x - mean
    w, v = np.linalg.eigh(c.T @ c)
    order = np.argsort(w)[::-1]
    a1, a2 = _signed(v[:, order[0]]), _signed(v[:, order[1]])
    assert set(got) == set(raw)
    for word, vec in raw.items():
        assert abs(got[word][0] - (vec - mean) @ a1) < 1e-6 and abs(got[word][1] - (vec - mean) @ a2) < 1e-6


def _fit(rows):
    x = np.vstack(rows)
    c = x - x.mean(axis=0)
    w, v = np.linalg.eigh(c.T @ c)
    order = np.argsort(w)[::-1]
    return c @ _signed(v[:, order[0]]), c @ _signed(v[:, order[1]])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_project_word_sets_all_request_kinds(spark, data_root, work_dir, folder):
    from wordloom.plans import embeddings_sql

    from .oracle import duckdb_rows

    tables = f"{data_root}/{folder}"
    raw = _raw(tables)
    coords, _ = _expected(tables)
    want = dict(coords)
    _, draws = duckdb_rows(tables, embeddings_sql.SAMPLE_WORDS_SQL)
    by_set = {}
    for set_id, draw, word in draws:
        by_set.setdefault(set_id, []).append((draw, word))
    everything = sorted(raw, key=lambda w: w.encode("utf-8"))
    for r in pq.read_table(f"{tables}/projection_sets.parquet").to_pylist():
        if r["words"] is not None:
            continue
        if (r["sample_size"] or 0) > 0:
            chosen = [w for _, w in sorted(by_set.get(r["set_id"], []))]
        else:
            chosen = everything
        if len(chosen) < 3:
            continue
        p1, p2 = _fit([raw[w] for w in chosen])
        for pos, w in enumerate(chosen):
            want[(r["set_id"], pos)] = (w, float(p1[pos]), float(p2[pos]))
    got = {(r.set_id, r.pos): (r.word, r.pc1, r.pc2)
           for r in embeddings.project_word_sets(spark, tables, f"{work_dir}/p").collect()}
    assert set(got) == set(want)
    for key, (w, p1, p2) in want.items():
        assert got[key][0] == w and abs(got[key][1] - p1) < 1e-6 and abs(got[key][2] - p2) < 1e-6
