"""Shared building blocks of the crawl-corpus jobs.

Every crawl job works on *documents*: distinct ``doc_key`` values of the
record table, with null text read as an empty document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators.tokens import token_rows
from ..sources.crawl import documents, read_crawl_records

# Cut-off of the "earlier documents" that fit models applied to all documents.
FIT_CUTOFF = "2026-02-01 00:00:00"


def crawl_documents(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct documents of the record table, with the given columns."""
    return documents(read_crawl_records(spark, base_dir), columns or ["doc_key", "text"])


def with_token_columns(docs: DataFrame) -> DataFrame:
    """Add ``tokens`` (delimited) and ``filtered_tokens`` (stop words removed)."""
    return (docs.withColumn("tokens", tx.delimited_tokens("text"))
            .withColumn("filtered_tokens", tx.remove_stop_tokens(F.col("tokens"))))


def filtered_token_docs(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """``(doc_key, *extra, filtered_tokens)`` for every document."""
    docs = crawl_documents(spark, base_dir, ["doc_key", "text"] + list(extra or []))
    return docs.select("doc_key", *(extra or []),
                       tx.remove_stop_tokens(tx.delimited_tokens("text")).alias("filtered_tokens"))


def fit_set(docs: DataFrame) -> DataFrame:
    """Documents crawled before :data:`FIT_CUTOFF` (null crawl time excluded)."""
    return docs.where(F.col("crawled_at") < F.to_timestamp(F.lit(FIT_CUTOFF)))


def explode_terms(docs_with_filtered: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, pos, term)``: filtered tokens longer than one character.

    ``pos`` is the position in the stop-word-filtered list, counted before
    one-character tokens are dropped.
    """
    ks = keys or ["doc_key"]
    return token_rows(docs_with_filtered, ks, F.col("filtered_tokens")).where(F.length("term") > 1)
