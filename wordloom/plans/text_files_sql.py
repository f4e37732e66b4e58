"""DuckDB SQL stating what the jobs of :mod:`wordloom.plans.text_files` return."""

from __future__ import annotations

from .sql_parts import DECODED_FILES, NON_SPACE, WORD_PUNCT, tokens

_BLANK_LINE = "chr(10) || chr(10)"

READ_TEXT_CORPUS_SQL = f"WITH {DECODED_FILES} SELECT file_id, path, text FROM files"

# Every paragraph of every decoded file, numbered from 0.
_PARAGRAPHS = (f"{DECODED_FILES}, sp AS (SELECT file_id, string_split(text, {_BLANK_LINE}) AS ps FROM files), "
               "paras AS (SELECT file_id, CAST(unnest(generate_series(0, len(ps) - 1)) AS INTEGER) AS pos, "
               "unnest(ps) AS paragraph FROM sp)")

SPLIT_PARAGRAPHS_SQL = f"WITH {_PARAGRAPHS} SELECT file_id, pos, paragraph FROM paras WHERE pos < 88"

FIT_VOCABULARY_SQL = (
    f"WITH {DECODED_FILES}, t AS (SELECT DISTINCT unnest({tokens('text', WORD_PUNCT)}) AS term FROM files) "
    "SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_idx FROM t")

BAG_OF_WORDS_SQL = (
    f"WITH {_PARAGRAPHS}, occ AS (SELECT file_id, pos, unnest({tokens('paragraph', WORD_PUNCT)}) AS term "
    "FROM paras), vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_idx "
    "FROM (SELECT DISTINCT term FROM occ)) "
    "SELECT file_id, pos, CAST(term_idx AS BIGINT) AS term_idx, CAST(count(*) AS BIGINT) AS tf "
    "FROM occ JOIN vocab USING (term) GROUP BY file_id, pos, term_idx")

TOKENIZER_REPORT_SQL = (
    f"WITH {DECODED_FILES}, t AS (SELECT file_id, substring(text, 1, 137) AS preview, "
    f"{tokens('text', NON_SPACE)} AS ws, {tokens('text', WORD_PUNCT)} AS wp FROM files) "
    "SELECT file_id, preview, CAST(len(ws) AS BIGINT) AS n_whitespace, CAST(len(wp) AS BIGINT) AS n_word_punct, "
    "CAST(len(list_distinct(ws)) AS BIGINT) AS distinct_whitespace, "
    "CAST(len(list_distinct(wp)) AS BIGINT) AS distinct_word_punct, ws = wp AS same_tokens FROM t")

FILE_PARAGRAPH_STATISTICS_SQL = (
    f"WITH {DECODED_FILES}, t AS (SELECT file_id, string_split(text, {_BLANK_LINE}) AS ps, "
    f"{tokens('text', WORD_PUNCT)} AS wp FROM files) "
    "SELECT file_id, CAST(len(ps) AS BIGINT) AS n_paragraphs, "
    f"CAST(len(list_filter(ps, lambda p: len({tokens('p', WORD_PUNCT)}) = 0)) AS BIGINT) AS n_empty_paragraphs, "
    "CAST(len(wp) AS BIGINT) AS n_tokens, CAST(len(list_distinct(wp)) AS BIGINT) AS n_distinct FROM t")

DOCUMENT_TERM_MATRIX_SQL = (
    f"WITH {_PARAGRAPHS}, p AS (SELECT file_id, pos, {tokens('paragraph', WORD_PUNCT)} AS toks FROM paras "
    "WHERE pos < 88), vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS i "
    "FROM (SELECT DISTINCT unnest(toks) AS term FROM p)), "
    "c AS (SELECT file_id, pos, i, count(*) AS n FROM (SELECT file_id, pos, unnest(toks) AS term FROM p) "
    "JOIN vocab USING (term) GROUP BY file_id, pos, i), "
    "grid AS (SELECT file_id, pos, r.range AS i FROM p LEFT JOIN range((SELECT count(*) FROM vocab)) r ON true) "
    "SELECT g.file_id, g.pos, coalesce(list(CAST(coalesce(c.n, 0) AS BIGINT) ORDER BY g.i) "
    "FILTER (WHERE g.i IS NOT NULL), []) AS counts "
    "FROM grid g LEFT JOIN c ON c.file_id = g.file_id AND c.pos = g.pos AND c.i = g.i "
    "GROUP BY g.file_id, g.pos")
