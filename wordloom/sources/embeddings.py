"""Word-embedding tables: load, validate and normalise.

A usable vector has exactly the expected number of entries, all finite, and
is not all zero. Arithmetic is in double precision. Repeated rows of a word
are identical copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vectors as vx
from ..session import read_table

DIM = 100


def read_word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "word_vectors")


def validated(word_vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """One row per distinct word with ``vector``, ``dim``, ``valid``, ``reason``
    and ``norm`` (null unless valid)."""
    w = word_vectors.select("word", "vector").dropDuplicates(["word"])
    v = F.col("vector")
    size = F.when(v.isNotNull(), F.size(v))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    nonzero = F.exists(v, lambda x: x != 0)
    reason = (F.when(v.isNull(), F.lit("null_vector"))
              .when(size != dim, F.lit("wrong_dimension"))
              .when(~finite, F.lit("not_finite"))
              .when(~nonzero, F.lit("all_zero")))
    out = w.select("word", "vector", size.alias("dim"), reason.alias("reason"))
    out = out.withColumn("valid", F.col("reason").isNull())
    return out.withColumn("norm", F.when(F.col("valid"), vx.norm(vx.as_double("vector"))))


def load_embeddings(word_vectors: DataFrame, dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """``(report, quarantine)``: per word its dim, norm and validity; and the
    invalid words with their reason."""
    v = validated(word_vectors, dim)
    report = v.select("word", "dim", "norm", "valid")
    quarantine = v.where(~F.col("valid")).select("word", "dim", "reason")
    return report, quarantine


def unit_vectors(word_vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """``(word, norm, unit array<double>)`` for every usable word."""
    v = validated(word_vectors, dim).where("valid")
    d = vx.as_double("vector")
    return v.select("word", "norm", vx.divide(d, F.col("norm")).alias("unit"))


def raw_vectors(word_vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """``(word, vec array<double>)`` for every usable word, not normalised."""
    return validated(word_vectors, dim).where("valid").select("word", vx.as_double("vector").alias("vec"))
