"""Word-table and bag-of-words jobs against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from wordloom.plans import embeddings, embeddings_sql, tfidf, tfidf_sql

from .oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vector_table_and_sampling(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    for job, query in [(tfidf.tfidf_document_vectors, tfidf_sql.TFIDF_DOCUMENT_VECTORS_SQL),
                       (embeddings.sample_words, embeddings_sql.SAMPLE_WORDS_SQL)]:
        ok, msg = compare(job(spark, tables), tables, query)
        assert ok, (job.__name__, msg)
