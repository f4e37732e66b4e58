"""DuckDB SQL stating what :mod:`wordloom.plans.articles` returns."""

from __future__ import annotations

from .sql_parts import NON_DELIM, filtered, tokens

# Every pair of terms of every article is written out and counted.
TERM_ASSOCIATIONS_SQL = (
    f"WITH occ AS (SELECT DISTINCT article_id, term FROM (SELECT article_id, unnest({filtered(tokens('body', NON_DELIM))}) "
    "AS term FROM news_articles) WHERE length(term) > 1), "
    "n AS (SELECT term, count(*) AS n FROM occ GROUP BY term HAVING count(*) >= 5), "
    "kept AS (SELECT article_id, term, n FROM occ JOIN n USING (term)), "
    "p AS (SELECT a.term AS a, b.term AS b, any_value(a.n) AS na, any_value(b.n) AS nb, count(*) AS nab "
    "FROM kept a JOIN kept b ON a.article_id = b.article_id AND a.term <> b.term GROUP BY 1, 2 HAVING count(*) >= 5), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY nab / nb DESC, nab DESC, b) AS rank FROM p) "
    "SELECT a AS term, CAST(rank AS INTEGER) AS rank, b AS related_term, CAST(nab AS BIGINT) AS n_both, "
    "ln((SELECT count(*) FROM news_articles) * nab / (na * nb)) AS score FROM r WHERE rank <= 10")
