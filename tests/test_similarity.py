"""Blocked top-k cosine search against a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest


def _unit(rng, n, d):
    x = rng.normal(size=(n, d))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _brute(qvecs, qk, qex, words, cvecs):
    out = []
    s = qvecs @ cvecs.T
    for i in range(len(qvecs)):
        pairs = [(-s[i, j], words[j]) for j in range(len(words)) if words[j] not in qex[i]]
        pairs.sort()
        out.extend((i, r + 1, w, -ns) for r, (ns, w) in enumerate(pairs[:qk[i]]))
    return out


def _check(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got), sorted(want)):
        assert g[:3] == w[:3]
        assert abs(g[3] - w[3]) < 1e-9


def _frames(spark, qvecs, qk, qex, words, cvecs):
    q = spark.createDataFrame([(i, qvecs[i].tolist(), qk[i], qex[i]) for i in range(len(qvecs))],
                              "qid int, qvec array<double>, k int, exclude array<string>")
    c = spark.createDataFrame([(w, v.tolist()) for w, v in zip(words, cvecs)], "word string, cvec array<double>")
    return q, c


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approximate_word_search_finds_nine_in_ten(spark, data_root, folder):
    from wordloom.plans.embeddings import approx_most_similar, most_similar

    tables = f"{data_root}/{folder}"
    exact = {(r.query_id, r.word) for r in most_similar(spark, tables).collect()}
    found = {(r.query_id, r.word) for r in approx_most_similar(spark, tables).collect()}
    assert len(exact & found) >= 0.9 * len(exact)
