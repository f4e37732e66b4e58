"""Token tables: per-document token arrays and their long (one row per token) form.

Tokenizing runs as built-in regular-expression functions inside the scan's
whole-stage code-generated stage; nothing leaves the JVM. The long form comes
from ``posexplode``, a generator that needs no shuffle.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx

TOKENIZERS: dict[str, Callable[[Column], Column]] = {
    "whitespace": tx.whitespace_tokens,
    "word_punct": tx.word_punct_tokens,
    "delimited": tx.delimited_tokens,
}


def add_tokens(df: DataFrame, tokenizer: Callable[[Column], Column] | str = "delimited",
               text_col: str = "text", out_col: str = "tokens") -> DataFrame:
    """Add an ``array<string>`` column of tokens; null text gives ``[]``."""
    fn = TOKENIZERS[tokenizer] if isinstance(tokenizer, str) else tokenizer
    return df.withColumn(out_col, fn(F.col(text_col)))


def add_filtered_tokens(df: DataFrame, tokens_col: str = "tokens", out_col: str = "filtered_tokens",
                        stop_words=tx.ENGLISH_STOP_WORDS) -> DataFrame:
    """Add the tokens left after stop-word removal, order and repeats kept."""
    return df.withColumn(out_col, tx.remove_stop_tokens(F.col(tokens_col), stop_words))


def token_rows(df: DataFrame, keys: str | list[str], tokens: Column, term_col: str = "term",
               with_pos: bool = True) -> DataFrame:
    """One row per token of a token-array expression: ``(*keys, [pos,] term)``.

    Uses the outer generator and drops the one null row an empty array
    gives. With the plain generator Spark infers a ``size(tokens) > 0``
    filter and pushes it below the projection, which evaluates the tokenizer
    a second time for every row. Token arrays hold no nulls, so the rows are
    the same.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    gen = (F.posexplode_outer(tokens).alias("pos", term_col) if with_pos
           else F.explode_outer(tokens).alias(term_col))
    return df.select(*ks, gen).where(F.col(term_col).isNotNull())


def explode_tokens(df: DataFrame, key: str | list[str], tokens_col: str = "tokens",
                   min_length: int | None = None) -> DataFrame:
    """One row per token: ``(*key, pos int, term string)``; pos counts from 0.

    With ``min_length``, tokens shorter than that many code points are dropped
    after numbering, so ``pos`` stays the position in the full list.
    """
    out = token_rows(df, key, F.col(tokens_col))
    if min_length:
        out = out.where(F.length("term") >= min_length)
    return out


def token_counts(df: DataFrame, key: str | list[str], tokens_col: str = "tokens") -> DataFrame:
    """``(*key, term, n)``: occurrences of each term per key, map-side combined."""
    keys = [key] if isinstance(key, str) else list(key)
    return (token_rows(df, keys, F.col(tokens_col), with_pos=False)
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n")))
