"""DuckDB SQL stating what :mod:`wordloom.plans.search` returns: every text is compared with every document."""

from __future__ import annotations

from .sql_parts import FILTERED_DOCS, NON_DELIM, filtered, murmur_bucket, tokens
from .tfidf_sql import WIDTH

KEYWORD_SEARCH_SQL = (
    f"WITH {FILTERED_DOCS}, occ AS (SELECT doc_key, unnest(ftoks) AS term FROM filt), "
    "asked AS (SELECT query_id, coalesce(topn, 10) AS k, "
    f"unnest({filtered(tokens('array_to_string(positive, chr(32))', NON_DELIM))}) AS term FROM neighbour_queries), "
    "dterms AS (SELECT term FROM occ UNION SELECT term FROM asked), " + murmur_bucket("dterms", WIDTH) + ", "
    "tf AS (SELECT doc_key, bucket, count(*) AS n FROM occ JOIN buckets USING (term) GROUP BY ALL), "
    "qf AS (SELECT query_id, k, bucket, count(*) AS n FROM asked JOIN buckets USING (term) GROUP BY ALL), "
    "df AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket), total AS (SELECT count(*) AS docs FROM filt), "
    "dw AS (SELECT doc_key, bucket, n * ln((docs + 1) / (df + 1)) AS w FROM tf JOIN df USING (bucket), total), "
    "qw AS (SELECT query_id, k, bucket, n * ln((docs + 1) / (coalesce(df, 0) + 1)) AS w "
    "FROM qf LEFT JOIN df USING (bucket), total), "
    "dn AS (SELECT doc_key, sqrt(sum(w * w)) AS dn FROM dw GROUP BY doc_key), "
    "qn AS (SELECT query_id, sqrt(sum(w * w)) AS qn FROM qw GROUP BY query_id), "
    "s AS (SELECT query_id, k, doc_key, sum(qw.w * dw.w) AS dot FROM qw JOIN dw USING (bucket) GROUP BY ALL), "
    "c AS (SELECT query_id, k, doc_key, dot / (qn * dn) AS score FROM s JOIN dn USING (doc_key) JOIN qn USING (query_id) "
    "WHERE dot > 0), r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, doc_key) "
    "AS rank FROM c) SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_key, score FROM r WHERE rank <= k")
