"""Shared pieces of the DuckDB SQL that states what the jobs return.

The SQL runs over the input tables registered as views under their own
names. It is a specification for tests, written without Spark, so it must
reproduce two Java lower-casing rules that DuckDB's ``lower`` lacks: a
capital sigma at the end of a word becomes a final sigma, and a capital I
with a dot becomes ``i`` plus a combining dot.
"""

from __future__ import annotations

from ..functions import text as tx

NON_SPACE = tx.NON_SPACE
WORD_PUNCT = tx.WORD_PUNCT
NON_DELIM = tx.NON_DELIM


def sql_str(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def lower(x: str) -> str:
    """Lower-case as Java (and so Spark) does, for the characters in use."""
    return (r"lower(regexp_replace(replace(" + x + r", 'İ', 'i' || chr(775)), "
            r"'(\p{L}\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g'))")


def tokens(x: str, pattern: str, lowercase: bool = True) -> str:
    t = f"coalesce({x}, '')"
    return f"regexp_extract_all({lower(t) if lowercase else t}, {sql_str(pattern)})"


# Spark's default English stop words as a DuckDB list literal.
STOP_LIST = "[" + ", ".join(sql_str(w) for w in tx.ENGLISH_STOP_WORDS) + "]"


def filtered(toks: str) -> str:
    return f"list_filter({toks}, lambda w: NOT list_contains({STOP_LIST}, w))"


# One row per distinct document; repeated deliveries are identical copies.
DOCS = ("docs AS (SELECT doc_key, any_value(url) AS url, any_value(host) AS host, any_value(text) AS text, "
        "any_value(crawled_at) AS crawled_at, any_value(ingested_at) AS ingested_at "
        "FROM crawl_records GROUP BY doc_key)")

# Documents with their delimited and stop-word-filtered tokens.
FILTERED_DOCS = (DOCS + ", tok AS (SELECT doc_key, host, crawled_at, "
                 + tokens("text", NON_DELIM) + " AS toks FROM docs), "
                 "filt AS (SELECT doc_key, host, crawled_at, toks, " + filtered("toks") + " AS ftoks FROM tok)")

# Filtered tokens longer than one character, with positions in the filtered list.
EXPLODED_TERMS = (FILTERED_DOCS + ", terms AS (SELECT * FROM (SELECT doc_key, host, "
                  "CAST(unnest(generate_series(0, len(ftoks) - 1)) AS INTEGER) AS pos, unnest(ftoks) AS term "
                  "FROM filt) WHERE length(term) > 1)")

# Decoded corpus files: valid UTF-8 only, line breaks unified.
DECODED_FILES = (r"files AS (SELECT file_id, path, modified_at, "
                 r"regexp_replace(try(decode(payload)), '\r\n?', chr(10), 'g') AS text "
                 r"FROM text_files WHERE try(decode(payload)) IS NOT NULL)")


def murmur_bucket(term_rel: str, width: int = 20000) -> str:
    """``(term, bucket)``: MurmurHash3 x86 32-bit, seed 42, of each term's
    UTF-8 bytes, non-negative remainder modulo ``width``, for a relation
    ``term_rel(term)`` of distinct terms."""
    return f"""
h0 AS (SELECT term, strlen(term) AS n, hex(encode(term)) || '00000000' AS x FROM {term_rel}),
h1 AS (SELECT term, n, list_transform(range(n // 4 + 1), lambda i:
         (('0x' || x[8*i+7:8*i+8] || x[8*i+5:8*i+6] || x[8*i+3:8*i+4] || x[8*i+1:8*i+2])
          ::BIGINT::HUGEINT * 3432918353) % 4294967296) AS k FROM h0),
h2 AS (SELECT term, n, list_transform(k, lambda v:
         ((v * 32768 % 4294967296 + v // 131072) * 461845907) % 4294967296) AS k FROM h1),
h3 AS (SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, k[1:n // 4]), lambda a, v:
         ((xor(a, v) * 8192 % 4294967296 + xor(a, v) // 524288) * 5 + 3864292196) % 4294967296),
         k[-1]), n::HUGEINT) AS h FROM h2),
h4 AS (SELECT term, xor(h, h // 65536) * 2246822507 % 4294967296 AS h FROM h3),
h5 AS (SELECT term, xor(h, h // 8192) * 3266489909 % 4294967296 AS h FROM h4),
h6 AS (SELECT term, xor(h, h // 65536) AS h FROM h5),
buckets AS (SELECT term, (((h - h // 2147483648 * 4294967296) % {width} + {width}) % {width})::INT AS bucket
            FROM h6)"""
