"""Hashed TF-IDF jobs against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import pytest

from wordloom.plans import tfidf
from wordloom.plans import tfidf_sql as sql

from .oracle import compare

CASES = [
    (tfidf.hashing_tf, sql.HASHING_TF_SQL),
    (tfidf.fit_idf, sql.FIT_IDF_SQL),
    (tfidf.apply_idf, sql.APPLY_IDF_SQL),
    (tfidf.tfidf_fit_transform, sql.TFIDF_FIT_TRANSFORM_SQL),
    (tfidf.count_documents, sql.COUNT_DOCUMENTS_SQL),
    (tfidf.hash_collision_check, sql.HASH_COLLISION_CHECK_SQL),
    (tfidf.bucket_term_listing, sql.BUCKET_TERM_LISTING_SQL),
    (tfidf.top_tfidf_terms, sql.TOP_TFIDF_TERMS_SQL),
    (tfidf.write_feature_report, sql.FEATURE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, query):
    tables = f"{data_root}/{folder}"
    ok, msg = compare(job(spark, tables), tables, query)
    assert ok, msg
