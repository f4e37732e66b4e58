"""DuckDB SQL stating what the jobs of :mod:`wordloom.plans.tfidf` return.

The bucket of a term is MurmurHash3 x86 32-bit (seed 42) written out in SQL
by :func:`wordloom.plans.sql_parts.murmur_bucket`.
"""

from __future__ import annotations

from ..functions.text import ASCII_LETTERS
from .sql_parts import DOCS, FILTERED_DOCS, WORD_PUNCT, murmur_bucket, tokens

WIDTH = 20000
FIT_CUTOFF = "2026-02-01 00:00:00"

# Every filtered token of every document, one-character tokens included,
# with its hash bucket.
_HASHED = (FILTERED_DOCS + ", occ AS (SELECT doc_key, unnest(ftoks) AS term FROM filt), "
           "dterms AS (SELECT DISTINCT term FROM occ), " + murmur_bucket("dterms", WIDTH) + ", "
           "tf AS (SELECT doc_key, bucket, count(*) AS tf FROM occ JOIN buckets USING (term) "
           "GROUP BY doc_key, bucket)")

HASHING_TF_SQL = (f"WITH {_HASHED} SELECT doc_key, CAST(bucket AS INTEGER) AS bucket, "
                  "CAST(tf AS BIGINT) AS tf FROM tf")


def _weights(fit_docs: str) -> str:
    """``weights(bucket, doc_freq, idf)`` fitted on the documents of ``fit_docs``."""
    return (f"fitn AS (SELECT count(*) AS n FROM {fit_docs}), "
            f"dfreq AS (SELECT bucket, count(*) AS doc_freq FROM tf WHERE doc_key IN (SELECT doc_key FROM {fit_docs}) "
            "GROUP BY bucket), "
            f"weights AS (SELECT CAST(b.range AS INTEGER) AS bucket, CAST(coalesce(doc_freq, 0) AS BIGINT) AS doc_freq, "
            f"ln((fitn.n + 1) / (coalesce(doc_freq, 0) + 1)) AS idf FROM range({WIDTH}) b "
            "LEFT JOIN dfreq ON dfreq.bucket = b.range, fitn)")


FIT_IDF_SQL = f"WITH {_HASHED}, {_weights('filt')} SELECT bucket, doc_freq, idf FROM weights"

_APPLY = ("SELECT doc_key, CAST(tf.bucket AS INTEGER) AS bucket, tf * idf AS tfidf "
          "FROM tf JOIN weights ON weights.bucket = tf.bucket")

TFIDF_FIT_TRANSFORM_SQL = f"WITH {_HASHED}, {_weights('filt')} {_APPLY}"

# The fitted-and-transformed rows as a CTE ``rows(doc_key, bucket, tfidf)``.
TFIDF_ROWS = f"{_HASHED}, {_weights('filt')}, rows AS ({_APPLY})"

APPLY_IDF_SQL = (f"WITH {_HASHED}, early AS (SELECT doc_key FROM filt "
                 f"WHERE crawled_at < TIMESTAMP '{FIT_CUTOFF}'), {_weights('early')} {_APPLY}")

COUNT_DOCUMENTS_SQL = ("SELECT CAST(count(*) AS BIGINT) AS n_loaded, CAST(count(DISTINCT doc_key) AS BIGINT) "
                       "AS n_documents, CAST(count(DISTINCT doc_key) AS BIGINT) AS n_transformed FROM crawl_records")

# Distinct hashed terms (one-character ones included) and how they share buckets.
_SHARING = (FILTERED_DOCS + ", dterms AS (SELECT DISTINCT unnest(ftoks) AS term FROM filt), "
            + murmur_bucket("dterms", WIDTH) + ", "
            "per_bucket AS (SELECT bucket, count(*) AS n_terms, count(*) FILTER (WHERE length(term) > 1) AS n_long, "
            "list_sort(list(term)) AS terms FROM buckets GROUP BY bucket)")

HASH_COLLISION_CHECK_SQL = (
    f"WITH {_SHARING} SELECT CAST(coalesce(sum(n_long), 0) AS BIGINT) AS vocab_size, "
    f"CAST({WIDTH} AS INTEGER) AS num_features, {WIDTH} < coalesce(sum(n_long), 0) AS collisions_expected, "
    "CAST(count(*) AS BIGINT) AS used_buckets, CAST(count(*) FILTER (WHERE n_terms >= 2) AS BIGINT) "
    "AS shared_buckets FROM per_bucket")

BUCKET_TERM_LISTING_SQL = (f"WITH {_SHARING} SELECT CAST(bucket AS INTEGER) AS bucket, "
                           "CAST(n_terms AS BIGINT) AS n_terms, terms FROM per_bucket WHERE n_terms >= 2")

TOP_TFIDF_TERMS_SQL = (
    f"WITH {FILTERED_DOCS}, n AS (SELECT count(*) AS n FROM filt), "
    "occ AS (SELECT doc_key, unnest(ftoks) AS term FROM filt), "
    "c AS (SELECT doc_key, term, count(*) AS k FROM occ GROUP BY doc_key, term), "
    "d AS (SELECT term, count(*) AS df FROM c GROUP BY term), "
    "s AS (SELECT doc_key, term, k * ln((n.n + 1) / (df + 1)) AS score FROM c JOIN d USING (term), n), "
    "r AS (SELECT doc_key, term, score, row_number() OVER (PARTITION BY doc_key ORDER BY score DESC, term) AS rank "
    "FROM s) SELECT doc_key, CAST(rank AS INTEGER) AS rank, term, score FROM r WHERE rank <= 10")

COUNT_VECTORS_SQL = (
    f"WITH {DOCS}, t AS (SELECT doc_key, crawled_at, {tokens('text', WORD_PUNCT)} AS toks FROM docs), "
    f"vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_idx FROM "
    f"(SELECT DISTINCT unnest(toks) AS term FROM t WHERE crawled_at < TIMESTAMP '{FIT_CUTOFF}')), "
    "occ AS (SELECT doc_key, unnest(toks) AS term FROM t) "
    "SELECT doc_key, CAST(term_idx AS BIGINT) AS term_idx, CAST(count(*) AS BIGINT) AS tf "
    "FROM occ JOIN vocab USING (term) GROUP BY doc_key, term_idx")

CUSTOM_TOKENIZER_COUNTS_SQL = (
    f"WITH {DOCS}, occ AS (SELECT doc_key, unnest({tokens('text', ASCII_LETTERS, lowercase=False)}) AS term "
    "FROM docs), vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_idx "
    "FROM (SELECT DISTINCT term FROM occ)) "
    "SELECT doc_key, CAST(term_idx AS BIGINT) AS term_idx, CAST(count(*) AS BIGINT) AS tf "
    "FROM occ JOIN vocab USING (term) GROUP BY doc_key, term_idx")

TFIDF_DOCUMENT_VECTORS_SQL = (
    f"WITH {TFIDF_ROWS}, v AS (SELECT doc_key, list(CAST(bucket AS INTEGER) ORDER BY bucket) AS idx, "
    "list(tfidf ORDER BY bucket) AS val FROM rows GROUP BY doc_key) "
    "SELECT f.doc_key, d.text, f.toks AS tokens, f.ftoks AS filtered_tokens, "
    f"CAST({WIDTH} AS INTEGER) AS num_features, coalesce(v.idx, CAST([] AS INTEGER[])) AS indices, "
    'coalesce(v.val, CAST([] AS DOUBLE[])) AS "values" '
    "FROM filt f JOIN docs d USING (doc_key) LEFT JOIN v USING (doc_key)")

FEATURE_REPORT_SQL = (
    f"WITH {TFIDF_ROWS}, first AS (SELECT doc_key, text FROM docs ORDER BY doc_key LIMIT 20), "
    "v AS (SELECT doc_key, list(bucket ORDER BY bucket) AS b, list(tfidf ORDER BY bucket) AS t FROM rows "
    "WHERE doc_key IN (SELECT doc_key FROM first) GROUP BY doc_key) "
    "SELECT CAST(row_number() OVER (ORDER BY doc_key) AS INTEGER) AS record_no, doc_key, "
    "substring(coalesce(text, ''), 1, 100) || '...' AS preview, "
    f"'({WIDTH},[' || array_to_string(coalesce(b, []), ',') || '],[' || "
    "array_to_string(list_transform(coalesce(t, []), lambda x: printf('%.6f', x)), ',') || '])' AS vector_text "
    "FROM first LEFT JOIN v USING (doc_key)")
