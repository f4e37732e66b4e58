"""Labelled documents for fitting a classifier, with a fixed fold held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(fold: tuple[int, int]) -> Column:
    """Whether ``doc_id`` is in the fold ``(n, i)``: its checksum leaves ``i`` when divided by ``n``."""
    n, i = fold
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == i


def labelled_sample(docs: DataFrame, labels: DataFrame, fold: tuple[int, int], rows: int) -> DataFrame:
    """At most ``rows`` of the labelled documents outside of ``fold``, with their ``label``.

    The ids are chosen by their hash, so the choice is the same in every run. There are
    few enough to send them to the documents instead of moving texts.
    """
    chosen = (labels.where(~held_out(fold) & F.col("label").isNotNull())
              .select("doc_id", F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.join(F.broadcast(chosen), "doc_id")
