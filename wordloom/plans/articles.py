"""What a collection of news articles is about: related terms and groups of similar articles."""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import hashing as hs
from ..operators.associations import associated_terms
from ..operators.clusters import cluster_directions
from ..operators.tokens import token_rows
from ..session import new_work_dir, read_table, stored


def article_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(article_id, filtered_tokens)`` of every article."""
    articles = read_table(spark, base_dir, "news_articles")
    return articles.select("article_id", tx.remove_stop_tokens(tx.delimited_tokens("body")).alias("filtered_tokens"))


def term_associations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each term, the ``k`` terms most strongly tied to it by the articles they share."""
    terms = F.array_distinct(F.filter("filtered_tokens", lambda t: F.length(t) > 1))
    docs = stored(article_tokens(spark, base_dir).select(F.col("article_id").alias("doc"), terms.alias("terms")))
    return associated_terms(docs, k)


def heaviest_terms(docs: DataFrame, clusters: DataFrame, idf: DataFrame, num_features: int, n: int = 10) -> DataFrame:
    """``(cluster, rank, term, weight)``: the terms with the largest share of each cluster's unit vectors.

    ``docs`` has each article's ``filtered_tokens`` and the ``norm`` of its vector, ``idf`` the
    weight of each bucket. Counts are added up per cluster before they are weighed.
    """
    counts = (token_rows(docs.join(clusters.select("article_id", "cluster"), "article_id"), ["cluster", "norm"],
                         F.col("filtered_tokens"), with_pos=False)
              .groupBy("cluster", "term").agg(F.sum(1 / F.col("norm")).alias("n")))
    weighed = hs.term_buckets(counts, "term", num_features).join(F.broadcast(idf), "bucket").select(
        "cluster", "term", (F.col("n") * F.col("idf")).alias("weight"))
    best = Window.partitionBy("cluster").orderBy(F.col("weight").desc(), "term")
    return weighed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "cluster", "rank", "term", "weight")


def document_clusters(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 20,
                      num_features: int = hs.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Sort the articles into ``k`` groups of similar content by their TF-IDF vectors.

    Writes ``clusters`` (article, cluster, cosine with its centre) and ``terms`` (the ten
    heaviest terms of each cluster) under ``out_dir`` and returns the clusters.
    """
    out = out_dir or new_work_dir(spark, "document_clusters")
    docs = stored(hs.add_hashed_tf(article_tokens(spark, base_dir), "filtered_tokens", "counts", num_features))
    model = IDF(inputCol="counts", outputCol="features").fit(docs)
    vectors = model.transform(docs)
    cluster_directions(vectors, "article_id", k).write.parquet(f"{out}/clusters")
    clusters = spark.read.parquet(f"{out}/clusters")

    idf = spark.createDataFrame(list(enumerate(model.idf.toArray().tolist())), "bucket int, idf double")
    _, weights = hs.sparse_parts("features")
    norm = F.sqrt(F.aggregate(weights, F.lit(0.0), lambda total, w: total + w * w))
    heaviest_terms(vectors.withColumn("norm", norm), clusters, idf, num_features).write.parquet(f"{out}/terms")
    return clusters
