"""DuckDB SQL stating what the jobs of :mod:`wordloom.plans.doc_vectors` return."""

from __future__ import annotations

from . import tfidf_sql as _tfidf
from .embeddings_sql import CHECKED, NORM
from .sql_parts import FILTERED_DOCS

_UNITS = (f"{CHECKED}, units AS (SELECT word AS term, list_transform(vector, lambda x: CAST(x AS DOUBLE) / "
          f"{NORM}) AS unit FROM chk WHERE valid)")

VOCABULARY_COVERAGE_SQL = (
    f"WITH {FILTERED_DOCS}, {_UNITS}, h AS (SELECT * FROM filt WHERE host IS NOT NULL), "
    "occ AS (SELECT host, unnest(ftoks) AS term FROM h), "
    "per_host AS (SELECT host, count(*) AS n_documents, sum(len(ftoks)) AS n_tokens FROM h GROUP BY host), "
    "terms AS (SELECT host, term, count(*) AS n, term IN (SELECT term FROM units) AS known "
    "FROM occ GROUP BY host, term), "
    "ts AS (SELECT host, sum(CASE WHEN known THEN n ELSE 0 END) AS n_known, "
    "count(*) FILTER (WHERE NOT known) AS n_unknown_distinct FROM terms GROUP BY host) "
    "SELECT host, CAST(n_documents AS BIGINT) AS n_documents, CAST(n_tokens AS BIGINT) AS n_tokens, "
    "CAST(coalesce(n_known, 0) AS BIGINT) AS n_known, "
    "CASE WHEN n_tokens > 0 THEN coalesce(n_known, 0) / n_tokens END AS coverage, "
    "CAST(coalesce(n_unknown_distinct, 0) AS BIGINT) AS n_unknown_distinct "
    "FROM per_host LEFT JOIN ts USING (host)")

DOCUMENT_EMBEDDINGS_SQL = (
    f"WITH {FILTERED_DOCS}, {_UNITS}, occ AS (SELECT doc_key, unnest(ftoks) AS term FROM filt), "
    "k AS (SELECT doc_key, unit FROM occ JOIN units USING (term)), "
    "dims AS (SELECT doc_key, unnest(generate_series(1, 100)) AS d, unnest(unit) AS x FROM k), "
    "m AS (SELECT doc_key, d, avg(x) AS x FROM dims GROUP BY doc_key, d), "
    "v AS (SELECT doc_key, list(x ORDER BY d) AS vector FROM m GROUP BY doc_key), "
    "nk AS (SELECT doc_key, count(*) AS n_known FROM k GROUP BY doc_key) "
    "SELECT doc_key, CAST(len(ftoks) AS BIGINT) AS n_tokens, CAST(coalesce(n_known, 0) AS BIGINT) AS n_known, "
    "vector FROM filt LEFT JOIN nk USING (doc_key) LEFT JOIN v USING (doc_key)")

# Every document pair scored: shared buckets give the dot product, the rest
# score 0, so documents with few overlapping neighbours still get k rows.
SIMILAR_DOCUMENTS_SQL = (
    f"WITH {_tfidf.TFIDF_ROWS}, w AS (SELECT doc_key, bucket, tfidf FROM rows WHERE tfidf <> 0), "
    "nrm AS (SELECT doc_key, sqrt(sum(tfidf * tfidf)) AS n FROM w GROUP BY doc_key), "
    "dotp AS (SELECT a.doc_key AS d1, b.doc_key AS d2, sum(a.tfidf * b.tfidf) AS s FROM w a JOIN w b "
    "ON a.bucket = b.bucket AND a.doc_key <> b.doc_key GROUP BY 1, 2), "
    "pairs AS (SELECT x.doc_key AS d1, y.doc_key AS d2, x.n AS n1, y.n AS n2 FROM nrm x JOIN nrm y "
    "ON x.doc_key <> y.doc_key), "
    "sc AS (SELECT d1, d2, coalesce(s, 0) / (n1 * n2) AS score FROM pairs LEFT JOIN dotp USING (d1, d2)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY d1 ORDER BY score DESC, d2) AS rank FROM sc) "
    "SELECT d1 AS doc_key, CAST(rank AS INTEGER) AS rank, d2 AS other_key, score FROM r WHERE rank <= 10")
