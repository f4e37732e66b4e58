"""Keyword search over the crawl corpus."""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import hashing as hs
from ..operators.search import search, unit_features
from ..session import new_work_dir, read_table, stored
from .corpus import filtered_token_docs

DEFAULT_ANSWERS = 10


def search_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(query_id, k, filtered_tokens)`` of each neighbour question, its positive words read as a text."""
    rows = read_table(spark, base_dir, "neighbour_queries")
    text = F.concat_ws(" ", "positive")
    return rows.select("query_id", F.coalesce("topn", F.lit(DEFAULT_ANSWERS)).alias("k"),
                       tx.remove_stop_tokens(tx.delimited_tokens(text)).alias("filtered_tokens"))


def keyword_search(spark: SparkSession, base_dir: str, index_dir: str | None = None,
                   num_features: int = hs.DEFAULT_NUM_FEATURES) -> DataFrame:
    """For every search text, the documents with the most similar TF-IDF vectors.

    Weights are fitted on all documents. The inverted index is written to
    ``index_dir``, so texts and vectors are not read again for the search.
    """
    docs = filtered_token_docs(spark, base_dir)
    counts = stored(hs.add_hashed_tf(docs, "filtered_tokens", "counts", num_features).select("doc_key", "counts"))
    model = IDF(inputCol="counts", outputCol="features").fit(counts)
    path = index_dir or new_work_dir(spark, "keyword_index")
    unit_features(model.transform(counts), ["doc_key"]).withColumnRenamed("doc_key", "doc").write.parquet(path)
    texts = hs.add_hashed_tf(search_texts(spark, base_dir), "filtered_tokens", "counts", num_features)
    questions = unit_features(model.transform(texts), ["query_id", "k"]).withColumnRenamed("query_id", "question")
    found = search(spark.read.parquet(path), questions)
    return found.select(F.col("question").alias("query_id"), "rank", F.col("doc").alias("doc_key"), "score")
