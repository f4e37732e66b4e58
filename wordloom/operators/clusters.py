"""Groups of similar documents: k-means on the directions of sparse vectors.

A cluster's centre is the mean of its documents' unit vectors. MLlib moves the centres until
they stay put; the documents are then assigned once more and the centres are taken from that
final assignment, so scores and members belong together. Only the centres, clusters x features
numbers, leave the tasks.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .hashing import sparse_parts

#: Centres that move less than this have settled; the number of moves is only a safety net.
SETTLED, MOST_MOVES = 1e-9, 200


def cluster_directions(vectors: DataFrame, key: str, k: int, seed: int = 1) -> DataFrame:
    """``(key, cluster int, score double)``: the cluster of each vector and its cosine with the centre.

    ``vectors`` has ``key`` and sparse ``features``; zero vectors give no row, equal vectors
    get the same cluster.
    """
    _, values = sparse_parts("features")
    filled = vectors.where(F.exists(values, lambda v: v != 0))
    units = stored(Normalizer(inputCol="features", outputCol="unit").transform(filled).select(key, "unit"))
    if units.isEmpty():
        return units.select(key, F.lit(0).alias("cluster"), F.lit(0.0).alias("score"))
    model = KMeans(k=k, featuresCol="unit", predictionCol="cluster", distanceMeasure="cosine", seed=seed,
                   maxIter=MOST_MOVES, tol=SETTLED).fit(units)
    assigned = stored(model.transform(units))
    centres = assigned.groupBy("cluster").agg(Summarizer.mean(F.col("unit")).alias("mean"))
    centres = Normalizer(inputCol="mean", outputCol="centre").transform(centres)
    # One row per cluster, each as long as the features are wide.
    joined = assigned.join(F.broadcast(centres.select("cluster", vector_to_array("centre").alias("centre"))), "cluster")
    at, weight = sparse_parts("unit")
    products = F.zip_with(at, weight, lambda i, w: w * F.get("centre", i))
    return joined.select(key, "cluster", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("score"))
