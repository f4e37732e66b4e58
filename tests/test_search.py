"""Keyword search against SQL that compares all pairs, and the pruning of postings."""

from __future__ import annotations

import random

import pytest

from wordloom.operators import search as sr
from wordloom.plans.search import keyword_search
from wordloom.plans.search_sql import KEYWORD_SEARCH_SQL

from .oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyword_search_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    ok, msg = compare(keyword_search(spark, tables), tables, KEYWORD_SEARCH_SQL)
    assert ok, msg


def test_pruned_search_equals_full_scores(spark):
    rng = random.Random(3)
    docs = [(d, f, rng.choice([0.1, 0.2, 0.5, 0.9])) for d in range(300) for f in rng.sample(range(12), 4)]
    questions = [(q, k, f, rng.choice([0.3, 0.6])) for q, k in enumerate([1, 3, 10, 500, 0]) for f in rng.sample(range(14), 3)]
    postings = spark.createDataFrame(docs, "doc long, feature int, weight double")
    asked = spark.createDataFrame(questions, "question long, k int, feature int, weight double")
    want = set()
    for q, k in {(q, k) for q, k, _, _ in questions}:
        scores = {}
        for d, f, w in docs:
            for _, _, _, v in (x for x in questions if x[0] == q and x[2] == f):
                scores[d] = scores.get(d, 0) + w * v
        ranked = sorted(scores, key=lambda d: (-round(scores[d], 9), d))[:k]
        want |= {(q, i + 1, d, round(scores[d], 9)) for i, d in enumerate(ranked)}
    got = sr.search(postings, asked).collect()
    assert {(r.question, r.rank, r.doc, round(r.score, 9)) for r in got} == want


def test_hopeless_documents_are_left_out(spark):
    """One rare word decides: of the frequent word's list only the best entries can matter."""
    postings = spark.createDataFrame([(d, 1, 0.1) for d in range(1000)] + [(d, 2, 0.9) for d in range(5)],
                                     "doc long, feature int, weight double")
    asked = spark.createDataFrame([(1, 3, 1, 0.2), (1, 3, 2, 0.9)], "question long, k int, feature int, weight double")
    bounds = {r.feature: r for r in sr._with_bounds(asked, postings, 3).collect()}
    assert bounds[1].floor == pytest.approx(0.81) and bounds[1].others == pytest.approx(0.81)
    assert bounds[2].others == pytest.approx(0.02)
