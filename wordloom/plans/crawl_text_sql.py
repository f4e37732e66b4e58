"""DuckDB SQL stating what the jobs of :mod:`wordloom.plans.crawl_text` return."""

from __future__ import annotations

from .sql_parts import DOCS, EXPLODED_TERMS, FILTERED_DOCS, NON_DELIM, NON_SPACE, WORD_PUNCT, filtered, lower, tokens


def _positions(token_sql: str) -> str:
    return (f"WITH {DOCS}, t AS (SELECT doc_key, {token_sql} AS toks FROM docs) "
            "SELECT doc_key, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, "
            "unnest(toks) AS term FROM t")


WHITESPACE_TOKENS_SQL = _positions(tokens("text", NON_SPACE))
WORD_PUNCT_TOKENS_SQL = _positions(tokens("text", WORD_PUNCT))
DELIMITED_TOKENS_SQL = _positions(tokens("text", NON_DELIM))
FILTERED_TOKENS_SQL = _positions(filtered(tokens("text", NON_DELIM)))

EXPLODED_TERMS_SQL = f"WITH {EXPLODED_TERMS} SELECT doc_key, pos, term FROM terms"

VOCABULARY_SIZE_SQL = f"WITH {EXPLODED_TERMS} SELECT CAST(count(DISTINCT term) AS BIGINT) AS vocab_size FROM terms"

TOKENIZER_COMPARISON_SQL = (
    f"WITH {DOCS}, t AS (SELECT doc_key, {tokens('text', NON_SPACE)} AS ws, "
    f"{tokens('text', WORD_PUNCT)} AS wp FROM docs) "
    "SELECT doc_key, CAST(len(ws) AS BIGINT) AS n_whitespace, CAST(len(wp) AS BIGINT) AS n_word_punct, "
    "ws = wp AS same_tokens FROM t")

PREVIEW_SQL = f"WITH {DOCS} SELECT doc_key, substring(coalesce(text, ''), 1, 137) AS preview FROM docs"

SMALLEST_KEYS_SQL = f"WITH {DOCS} SELECT doc_key, text FROM docs ORDER BY doc_key LIMIT 1000"

HOST_STATISTICS_SQL = (
    f"WITH {DOCS}, t AS (SELECT host, len({tokens('text', NON_DELIM)}) AS nt, "
    "length(coalesce(text, '')) AS nc FROM docs) "
    "SELECT host, CAST(count(*) AS BIGINT) AS n_documents, CAST(count(*) FILTER (WHERE nt = 0) AS BIGINT) AS n_empty, "
    "CAST(sum(nt) AS BIGINT) AS n_tokens, sum(nt) / count(*) AS avg_tokens, CAST(max(nt) AS BIGINT) AS max_tokens, "
    "CAST(sum(nc) AS BIGINT) AS n_chars FROM t GROUP BY host")

STOPWORD_SHARE_SQL = (
    f"WITH {FILTERED_DOCS} SELECT doc_key, CAST(len(toks) AS BIGINT) AS n_tokens, "
    "CAST(len(ftoks) AS BIGINT) AS n_kept, CAST(len(toks) - len(ftoks) AS BIGINT) AS n_removed, "
    "CASE WHEN len(toks) > 0 THEN (len(toks) - len(ftoks)) / len(toks) END AS share FROM filt")

TERM_FREQUENCIES_SQL = (
    f"WITH {EXPLODED_TERMS} SELECT term, CAST(count(*) AS BIGINT) AS n_occurrences, "
    "CAST(count(DISTINCT doc_key) AS BIGINT) AS n_documents FROM terms GROUP BY term")

HOST_TOP_TERMS_SQL = (
    f"WITH {EXPLODED_TERMS}, c AS (SELECT host, term, count(*) AS n FROM terms WHERE host IS NOT NULL "
    "GROUP BY host, term), r AS (SELECT host, term, n, row_number() OVER (PARTITION BY host ORDER BY n DESC, term) AS rank "
    "FROM c) SELECT host, CAST(rank AS INTEGER) AS rank, term, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 20")

TOKENIZER_VOCABULARY_SQL = (
    f"WITH {DOCS}, t AS (SELECT doc_key, {tokens('text', NON_SPACE)} AS ws, {tokens('text', WORD_PUNCT)} AS wp, "
    f"{tokens('text', NON_DELIM)} AS dl FROM docs), "
    f"l AS (SELECT 'whitespace' AS tokenizer, ws AS toks FROM t UNION ALL SELECT 'word_punct', wp FROM t "
    f"UNION ALL SELECT 'delimited', dl FROM t UNION ALL SELECT 'delimited_no_stopwords', {filtered('dl')} FROM t), "
    "s AS (SELECT tokenizer, sum(len(toks)) AS n_tokens, count(*) FILTER (WHERE len(toks) = 0) AS n_empty FROM l "
    "GROUP BY tokenizer), d AS (SELECT tokenizer, count(DISTINCT term) AS n_distinct FROM "
    "(SELECT tokenizer, unnest(toks) AS term FROM l) GROUP BY tokenizer) "
    "SELECT s.tokenizer, CAST(n_tokens AS BIGINT) AS n_tokens, CAST(coalesce(n_distinct, 0) AS BIGINT) AS n_distinct, "
    "CAST(n_empty AS BIGINT) AS n_empty_documents FROM s LEFT JOIN d USING (tokenizer)")

USER_STOPWORDS_TEXT_SQL = (
    f"WITH {DOCS}, s AS (SELECT coalesce(list(DISTINCT word), []) AS sw FROM stopword_sets "
    "WHERE set_name = 'short_list' AND word IS NOT NULL) "
    f"SELECT doc_key, array_to_string(list_filter({tokens('text', NON_SPACE, lowercase=False)}, "
    f"lambda p: NOT list_contains(sw, {lower('p')})), ' ') AS text FROM docs, s")

HOST_VOCABULARY_GROWTH_SQL = (
    f"WITH {EXPLODED_TERMS}, d AS (SELECT doc_key, host, CAST(crawled_at AS DATE) AS day FROM filt "
    "WHERE host IS NOT NULL AND crawled_at IS NOT NULL), "
    "f AS (SELECT d.host, term, min(day) AS day FROM terms JOIN d USING (doc_key) GROUP BY d.host, term), "
    "n AS (SELECT host, day, count(*) AS new_terms FROM f GROUP BY host, day), "
    "p AS (SELECT host, day, count(*) AS n_documents FROM d GROUP BY host, day) "
    "SELECT host, day, CAST(n_documents AS BIGINT) AS n_documents, "
    "CAST(coalesce(new_terms, 0) AS BIGINT) AS new_terms, "
    "CAST(sum(coalesce(new_terms, 0)) OVER (PARTITION BY host ORDER BY day) AS BIGINT) AS vocabulary_size "
    "FROM p LEFT JOIN n USING (host, day)")
