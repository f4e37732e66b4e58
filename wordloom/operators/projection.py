"""Two-component PCA per group of rows, fitted without gathering the rows.

For each group (a projection request) the fit needs the mean and the
scatter matrix of the group's vectors. Both are sums, so they are computed
as distributed aggregations: the mean with MLlib's ``Summarizer``, the
centred scatter matrix as per-partition partial sums (NumPy inside
``mapInPandas``) that ``Summarizer`` then adds up per group. Only the
``d x d`` matrix of each group reaches the eigen-decomposition, never the
rows, so a group may hold the whole embedding table.

Axes are the top two eigenvectors of the scatter matrix, each signed so
that its largest-magnitude loading is positive; coordinates are the centred
vectors projected on them, so they have mean 0 within a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import vectors as vx


def group_means(rows: DataFrame, key: str, vec: str = "vec") -> DataFrame:
    """``(key, n, mean array<double>)`` per group."""
    agg = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                Summarizer.mean(array_to_vector(F.col(vec))).alias("_m"))
    return agg.select(key, "n", vector_to_array("_m").alias("mean"))


# Groups whose partial scatter matrices one task holds at a time; more are
# emitted early, since partial sums are added up per group afterwards anyway.
MAX_OPEN_GROUPS = 256


def _partial_scatter(key: str, dim: int):
    """Upper triangles of the groups' scatter matrices, which are symmetric."""
    upper = np.triu_indices(dim)

    def emit(acc):
        return pd.DataFrame({key: list(acc.keys()), "scatter": list(acc.values())})

    def fn(batches):
        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            for k, g in pdf.groupby(key, sort=False):
                x = np.stack(g["centred"].to_numpy()).astype(np.float64)
                s = (x.T @ x)[upper]
                acc[k] = acc[k] + s if k in acc else s
                if len(acc) >= MAX_OPEN_GROUPS:  # a batch may have thousands of small groups
                    yield emit(acc)
                    acc = {}
        if acc:
            yield emit(acc)
    return fn


def _signed(v: np.ndarray) -> np.ndarray:
    i = int(np.argmax(np.abs(v)))
    return -v if v[i] < 0 else v


def _eigen(key: str, dim: int):
    upper = np.triu_indices(dim)

    def fn(batches):
        for pdf in batches:
            axes1, axes2, ev1, ev2, trace = [], [], [], [], []
            for flat in pdf["scatter"]:
                s = np.zeros((dim, dim))
                s[upper] = flat
                s.T[upper] = flat
                w, v = np.linalg.eigh(s)
                order = np.argsort(w)[::-1]
                w = np.clip(w[order], 0.0, None)
                v = v[:, order]
                axes1.append(_signed(v[:, 0]))
                axes2.append(_signed(v[:, 1]))
                ev1.append(float(w[0]))
                ev2.append(float(w[1]))
                trace.append(float(np.trace(s)))
            yield pd.DataFrame({key: pdf[key], "axis1": axes1, "axis2": axes2,
                                "eig1": ev1, "eig2": ev2, "trace": trace})
    return fn


def fit_pca(rows: DataFrame, key: str, vec: str = "vec", dim: int = 100) -> DataFrame:
    """Per group: ``(key, n, mean, axis1, axis2, eig1, eig2, trace)``."""
    means = group_means(rows, key, vec)
    centred = (rows.select(key, vec).join(means.select(key, "mean"), key)
               .select(key, vx.subtract(vec, "mean").alias("centred")))
    key_type = rows.schema[key].dataType
    part_schema = T.StructType([T.StructField(key, key_type), T.StructField("scatter", T.ArrayType(T.DoubleType()))])
    partial = centred.mapInPandas(_partial_scatter(key, dim), part_schema)
    total = (partial.groupBy(key).agg(Summarizer.sum(array_to_vector("scatter")).alias("_s"))
             .select(key, vector_to_array("_s").alias("scatter")))
    arr = T.ArrayType(T.DoubleType())
    eig_schema = T.StructType([T.StructField(key, key_type), T.StructField("axis1", arr),
                               T.StructField("axis2", arr), T.StructField("eig1", T.DoubleType()),
                               T.StructField("eig2", T.DoubleType()), T.StructField("trace", T.DoubleType())])
    eig = total.mapInPandas(_eigen(key, dim), eig_schema)
    return means.join(eig, key)


def project(rows: DataFrame, model: DataFrame, key: str, vec: str = "vec") -> DataFrame:
    """Add ``pc1``, ``pc2``: ``(vec - mean)`` projected on each group's axes."""
    m = model.select(key, F.col("mean").alias("_mean"), F.col("axis1").alias("_a1"), F.col("axis2").alias("_a2"))
    c = vx.subtract(vec, "_mean")
    return (rows.join(m, key).withColumn("_c", c)
            .withColumn("pc1", vx.dot("_c", "_a1")).withColumn("pc2", vx.dot("_c", "_a2"))
            .drop("_mean", "_a1", "_a2", "_c"))


def project_with(rows: DataFrame, mean: list[float], axis1: list[float], axis2: list[float],
                 vec: str = "vec") -> DataFrame:
    """Add ``pc1``, ``pc2`` with one fitted model given as plain numbers.

    A fitted model is three vectors of the embedding width, so it travels in
    the plan as literals, like the matrix of MLlib's ``PCAModel``.
    """
    lit = lambda xs: F.array(*[F.lit(float(x)) for x in xs])
    c = vx.subtract(vec, lit(mean))
    return (rows.withColumn("_c", c)
            .withColumn("pc1", vx.dot("_c", lit(axis1))).withColumn("pc2", vx.dot("_c", lit(axis2)))
            .drop("_c"))
