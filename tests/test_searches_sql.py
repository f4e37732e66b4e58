"""Exact word-vector searches against brute-force DuckDB SQL."""

from __future__ import annotations

import pytest

from wordloom.plans import embeddings
from wordloom.plans import embeddings_sql as sql

from .oracle import compare

CASES = [
    (embeddings.most_similar, sql.MOST_SIMILAR_SQL),
    (embeddings.least_similar, sql.LEAST_SIMILAR_SQL),
    (embeddings.most_similar_combined, sql.MOST_SIMILAR_COMBINED_SQL),
    (embeddings.analogy, sql.ANALOGY_SQL),
    (embeddings.odd_one_out, sql.ODD_ONE_OUT_SQL),
    (embeddings.all_words_nearest_neighbours, sql.ALL_WORDS_NEIGHBOURS_SQL),
    (embeddings.embedding_question_answers, sql.QUESTION_ANSWERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql(spark, data_root, folder, job, query):
    tables = f"{data_root}/{folder}"
    ok, msg = compare(job(spark, tables), tables, query)
    assert ok, msg
