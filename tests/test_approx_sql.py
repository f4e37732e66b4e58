"""Approximate statistics against exact counts from DuckDB SQL."""

from __future__ import annotations

import pytest

from wordloom.plans import crawl_text_sql, sql_parts

from .oracle import duckdb_rows


HOST_DISTINCT_SQL = (
    f"WITH {sql_parts.EXPLODED_TERMS} SELECT host, count(DISTINCT term) AS n FROM terms "
    "WHERE host IS NOT NULL GROUP BY host")
HOST_TOKEN_COUNTS_SQL = (
    f"WITH {sql_parts.DOCS} SELECT host, len({sql_parts.tokens('text', sql_parts.NON_DELIM)}) AS n "
    "FROM docs WHERE host IS NOT NULL")


def test_run_metrics_record(spark, sf001, work_dir):
    from wordloom.plans import tfidf

    got = tfidf.write_run_metrics(spark, sf001, f"{work_dir}/m").select(
        "n_docs", "vocab_size", "num_features", "collisions_expected").collect()
    _, docs = duckdb_rows(sf001, "SELECT count(DISTINCT doc_key) FROM crawl_records")
    _, vocab = duckdb_rows(sf001, crawl_text_sql.VOCABULARY_SIZE_SQL)
    assert [tuple(r) for r in got] == [(docs[0][0], vocab[0][0], 20000, 20000 < vocab[0][0])]
