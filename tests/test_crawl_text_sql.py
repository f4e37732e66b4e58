"""Crawl-text jobs against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import pytest

from wordloom.plans import crawl_text as ct
from wordloom.plans import crawl_text_sql as sql

from .oracle import compare

CASES = [
    (ct.tokenize_whitespace, sql.WHITESPACE_TOKENS_SQL),
    (ct.tokenize_word_punct, sql.WORD_PUNCT_TOKENS_SQL),
    (ct.tokenize_delimited, sql.DELIMITED_TOKENS_SQL),
    (ct.remove_stopwords_tokens, sql.FILTERED_TOKENS_SQL),
    (ct.remove_stopwords_text, sql.USER_STOPWORDS_TEXT_SQL),
    (ct.compare_tokenizers, sql.TOKENIZER_COMPARISON_SQL),
    (ct.explode_terms_job, sql.EXPLODED_TERMS_SQL),
    (ct.vocabulary_size, sql.VOCABULARY_SIZE_SQL),
    (ct.text_preview, sql.PREVIEW_SQL),
    (ct.limit_corpus, sql.SMALLEST_KEYS_SQL),
    (ct.corpus_statistics, sql.HOST_STATISTICS_SQL),
    (ct.tokenizer_vocabulary_comparison, sql.TOKENIZER_VOCABULARY_SQL),
    (ct.stopword_share, sql.STOPWORD_SHARE_SQL),
    (ct.term_frequencies, sql.TERM_FREQUENCIES_SQL),
    (ct.host_term_statistics, sql.HOST_TOP_TERMS_SQL),
    (ct.host_vocabulary_growth, sql.HOST_VOCABULARY_GROWTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, query):
    tables = f"{data_root}/{folder}"
    ok, msg = compare(job(spark, tables), tables, query)
    assert ok, msg
