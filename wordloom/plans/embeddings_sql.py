"""DuckDB SQL stating what the word-table jobs of :mod:`wordloom.plans.embeddings` return."""

from __future__ import annotations

# One row per distinct word (repeated rows are identical copies).
WORDS = "wv AS (SELECT word, any_value(vector) AS vector FROM word_vectors GROUP BY word)"

# A vector is usable: exactly 100 entries, all finite, not all zero.
VALID = ("(vector IS NOT NULL AND len(vector) = 100 "
         "AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x))) "
         "AND list_bool_or(list_transform(vector, lambda x: x <> 0)))")

NORM = "sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))))"

CHECKED = f"{WORDS}, chk AS (SELECT word, vector, {VALID} AS valid FROM wv)"

LOAD_EMBEDDINGS_SQL = (f"WITH {CHECKED} SELECT word, CAST(len(vector) AS INTEGER) AS dim, "
                       f"CASE WHEN valid THEN {NORM} END AS norm, valid FROM chk")

NORMALIZE_EMBEDDINGS_SQL = (
    f"WITH {CHECKED}, n AS (SELECT word, vector, {NORM} AS norm FROM chk WHERE valid) "
    "SELECT word, norm, list_transform(vector, lambda x: CAST(x AS DOUBLE) / norm) AS unit FROM n")

EMBEDDING_LOOKUP_SQL = (
    f"WITH {WORDS}, e AS (SELECT set_id, CAST(unnest(generate_series(0, len(words) - 1)) AS INTEGER) AS pos, "
    "unnest(words) AS word FROM projection_sets WHERE words IS NOT NULL) "
    "SELECT set_id, pos, word, vector FROM e JOIN wv USING (word)")

UNKNOWN_QUESTION_WORDS_SQL = (
    f"WITH {CHECKED}, q AS ("
    "SELECT 'neighbour_queries' AS source, query_id AS qid, unnest(list_concat(coalesce(positive, []), "
    "coalesce(negative, []))) AS word FROM neighbour_queries "
    "UNION ALL SELECT 'analogy_triples', triple_id, unnest([x1, x2, y1]) FROM analogy_triples "
    "UNION ALL SELECT 'word_groups', group_id, unnest(words) FROM word_groups "
    "UNION ALL SELECT 'projection_sets', set_id, unnest(words) FROM projection_sets), "
    "bad AS (SELECT DISTINCT source, qid, word FROM q WHERE word IS NOT NULL "
    "AND word NOT IN (SELECT word FROM chk WHERE valid)) "
    "SELECT source, word, CAST(count(*) AS BIGINT) AS n_questions FROM bad GROUP BY source, word")

_UNITS = (f"{CHECKED}, units AS (SELECT word, list_transform(vector, lambda x: CAST(x AS DOUBLE) / {NORM}) "
          "AS unit FROM chk WHERE valid)")

GROUP_PAIR_SIMILARITY_SQL = (
    f"WITH {_UNITS}, g AS (SELECT DISTINCT group_id, unnest(words) AS word FROM word_groups), "
    "k AS (SELECT group_id, word, unit FROM g JOIN units USING (word)) "
    "SELECT a.group_id, a.word AS word_a, b.word AS word_b, "
    "list_sum(list_transform(list_zip(a.unit, b.unit), lambda p: p[1] * p[2])) AS score "
    "FROM k a JOIN k b ON a.group_id = b.group_id AND a.word < b.word")

_DOT = "list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1] * p[2]))"


def _dot(a: str, b: str) -> str:
    return _DOT.format(a=a, b=b)


def _signed_search(entries: str, keys: str) -> str:
    """Best words for signed sums of unit vectors.

    ``entries`` is a relation ``(qid, word, sign)`` of question entries and
    ``keys`` a relation ``(qid, k)``; questions with an unknown entry or a
    zero sum are left out, and entries are excluded from the answers.
    """
    return (
        f"ej AS (SELECT e.qid, e.word, e.sign, u.unit FROM ({entries}) e LEFT JOIN units u USING (word)), "
        "ok AS (SELECT qid FROM ej GROUP BY qid HAVING count(*) FILTER (WHERE unit IS NULL) = 0), "
        "qd AS (SELECT qid, d, sum(sign * x) AS x FROM (SELECT qid, sign, unnest(generate_series(1, 100)) AS d, "
        "unnest(unit) AS x FROM ej WHERE qid IN (SELECT qid FROM ok)) GROUP BY qid, d), "
        "qv AS (SELECT qid, list(x ORDER BY d) AS q FROM qd GROUP BY qid), "
        "qn AS (SELECT qid, q, sqrt(list_sum(list_transform(q, lambda t: t * t))) AS n FROM qv), "
        "ex AS (SELECT DISTINCT qid, word FROM ej), "
        f"sc AS (SELECT qn.qid, u.word, {_dot('u.unit', 'qn.q')} / qn.n AS score FROM qn CROSS JOIN units u "
        "WHERE qn.n > 0 AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.qid = qn.qid AND ex.word = u.word)), "
        "rk AS (SELECT qid, word, score, row_number() OVER (PARTITION BY qid ORDER BY score DESC, word) AS rank "
        f"FROM sc), best AS (SELECT rk.* FROM rk JOIN ({keys}) kk USING (qid) WHERE rank <= kk.k)")


def _neighbour_sql(where: str) -> str:
    nq = (f"SELECT query_id AS qid, coalesce(positive, []) AS pos, coalesce(negative, []) AS neg, "
          f"coalesce(topn, 10) AS k FROM neighbour_queries WHERE {where}")
    entries = ("SELECT qid, unnest(pos) AS word, 1.0 AS sign FROM nq "
               "UNION ALL SELECT qid, unnest(neg), -1.0 FROM nq")
    return (f"WITH {_UNITS}, nq AS ({nq}), {_signed_search(entries, 'SELECT qid, k FROM nq')} "
            "SELECT qid AS query_id, CAST(rank AS INTEGER) AS rank, word, score FROM best")


_ONE = "len(coalesce({0}, [])) = 1 AND len(coalesce({1}, [])) = 0"
MOST_SIMILAR_SQL = _neighbour_sql(_ONE.format("positive", "negative"))
LEAST_SIMILAR_SQL = _neighbour_sql(_ONE.format("negative", "positive"))
MOST_SIMILAR_COMBINED_SQL = _neighbour_sql("true")

ANALOGY_SQL = (
    f"WITH {_UNITS}, t AS (SELECT triple_id AS qid, x1, x2, y1 FROM analogy_triples), "
    + _signed_search("SELECT qid, x1 AS word, -1.0 AS sign FROM t UNION ALL SELECT qid, x2, 1.0 FROM t "
                     "UNION ALL SELECT qid, y1, 1.0 FROM t", "SELECT qid, 1 AS k FROM t")
    + " SELECT qid AS triple_id, x1, x2, y1, word AS answer, score FROM best JOIN t USING (qid)")

ODD_ONE_OUT_SQL = (
    f"WITH {_UNITS}, e AS (SELECT group_id, unnest(words) AS word FROM word_groups), "
    "k AS (SELECT group_id, word, unit FROM e JOIN units USING (word)), "
    "cd AS (SELECT group_id, d, avg(x) AS x FROM (SELECT group_id, unnest(generate_series(1, 100)) AS d, "
    "unnest(unit) AS x FROM k) GROUP BY group_id, d), "
    "c AS (SELECT group_id, list(x ORDER BY d) AS c FROM cd GROUP BY group_id), "
    "cn AS (SELECT group_id, c, sqrt(list_sum(list_transform(c, lambda t: t * t))) AS n FROM c), "
    f"s AS (SELECT DISTINCT k.group_id, k.word, {_dot('k.unit', 'cn.c')} / cn.n AS score FROM k "
    "JOIN cn USING (group_id) WHERE cn.n > 0), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY score, word) AS rn FROM s) "
    "SELECT group_id, word AS answer, score FROM r WHERE rn = 1")

ALL_WORDS_NEIGHBOURS_SQL = (
    f"WITH {_UNITS}, s AS (SELECT a.word, b.word AS neighbour, {_dot('a.unit', 'b.unit')} AS score "
    "FROM units a JOIN units b ON a.word <> b.word), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY score DESC, neighbour) AS rank FROM s) "
    "SELECT word, CAST(rank AS INTEGER) AS rank, neighbour, score FROM r WHERE rank <= 10")

SAMPLE_WORDS_SQL = (
    f"WITH {CHECKED}, nw AS (SELECT word, row_number() OVER (ORDER BY word) - 1 AS idx FROM chk WHERE valid), "
    "dr AS (SELECT set_id, unnest(generate_series(0, sample_size - 1)) AS draw FROM projection_sets "
    "WHERE words IS NULL AND sample_size > 0), "
    "h AS (SELECT set_id, draw, CAST('0x' || substr(md5(CAST(set_id AS VARCHAR) || ':' || CAST(draw AS VARCHAR)), "
    "1, 8) AS BIGINT) AS hv FROM dr) "
    "SELECT set_id, CAST(draw AS INTEGER) AS draw, word FROM h JOIN nw ON nw.idx = h.hv % (SELECT count(*) FROM nw)")

QUESTION_ANSWERS_SQL = (
    f"SELECT 'neighbour' AS kind, query_id AS question_id, rank, word, score FROM ({MOST_SIMILAR_COMBINED_SQL}) "
    f"UNION ALL SELECT 'analogy', triple_id, CAST(1 AS INTEGER), answer, score FROM ({ANALOGY_SQL}) "
    f"UNION ALL SELECT 'odd_one_out', group_id, CAST(1 AS INTEGER), answer, score FROM ({ODD_ONE_OUT_SQL})")
