"""Ranked search over sparse vectors through an inverted index.

The index has a row per document and feature (a *posting*) with the weight that the feature has
in the document's unit vector. A question is a sparse unit vector as well, so the score of a
document, the cosine, is the sum of products over the features they share.

Most documents that share a feature with a question cannot be among its best ``k``, and are
left out before anything is added up:

* the ``k``-th largest weight of any one list, times the question's weight, is a score that at
  least ``k`` documents reach. The best of these is the question's *floor*;
* the largest weight of each list bounds what it can add. A posting whose own share plus all
  other bounds stays below the floor belongs to a hopeless document.

A document that reaches the floor keeps all its postings, so its score is complete and the
answer is exact. The list of a frequent feature is cut down in every task before it is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .hashing import sparse_parts

#: Scores that differ by no more are ties; bounds are loosened by as much.
TIE = 1e-9


def unit_features(vectors: DataFrame, keys: list[str], vector_col: str = "features") -> DataFrame:
    """``(*keys, feature int, weight double)``: the unit vector of each row; zero vectors give no row."""
    indices, values = sparse_parts(vector_col)
    entries = F.filter(F.arrays_zip(indices.alias("feature"), values.alias("value")), lambda e: e["value"] != 0)
    norm = F.sqrt(F.aggregate("entries.value", F.lit(0.0), lambda total, v: total + v * v))
    rows = vectors.select(*keys, entries.alias("entries")).select(*keys, "entries", norm.alias("norm"))
    return rows.select(*keys, "norm", F.inline("entries")).select(*keys, "feature", (F.col("value") / F.col("norm")).alias("weight"))


def _rounded(score: str) -> Column:
    return F.round(score, 9)


def _with_bounds(questions: DataFrame, postings: DataFrame, longest: int) -> DataFrame:
    """``questions`` with the ``floor`` of each question and, per feature, what the ``others`` can add."""
    by_weight = Window.partitionBy("feature").orderBy(F.col("weight").desc())
    lists = (postings.select("feature", "weight").withColumn("place", F.row_number().over(by_weight))
             .where(F.col("place") <= longest).withColumnRenamed("weight", "list_weight"))
    asked = questions.join(lists, "feature").where("place = 1 or place = k")
    share = F.col("weight") * F.col("list_weight")
    bounds = asked.groupBy("question", "k", "feature", "weight").agg(
        F.max(share).alias("most"), F.max(F.when(F.col("place") == F.col("k"), share)).alias("reached"))
    whole = Window.partitionBy("question")
    return bounds.select("question", "k", "feature", "weight",
                         F.coalesce(F.max("reached").over(whole), F.lit(0.0)).alias("floor"),
                         (F.sum("most").over(whole) - F.col("most")).alias("others"))


def search(postings: DataFrame, questions: DataFrame) -> DataFrame:
    """``question, rank, doc, score``: the best ``k`` documents of each question with a score above 0.

    ``postings`` has ``doc, feature, weight``; ``questions`` has ``question, k, feature, weight``.
    Ranks go by falling score, ties by ``doc``.
    """
    longest = questions.agg(F.max("k")).first()[0] or 0
    # Distinct features are bounded by the feature width.
    features = questions.where("k > 0").select("feature").distinct()
    asked = postings.join(F.broadcast(features), "feature", "left_semi")
    bounded = _with_bounds(questions.where("k > 0"), asked, longest).withColumnRenamed("weight", "asked_weight")
    share = F.col("weight") * F.col("asked_weight")
    scores = (asked.join(bounded, "feature").where(share + F.col("others") >= F.col("floor") - 2 * TIE)
              .groupBy("question", "k", "doc").agg(F.sum(share).alias("score")).where("score > 0"))
    best = Window.partitionBy("question").orderBy(_rounded("score").desc(), "doc")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= longest)
    return ranked.where("rank <= k").select("question", "rank", "doc", "score")
