"""Toxicity scores from a factorization machine over hashed terms.

Each distinct word of a text sets one hashed term, and every term of the labelled texts is
a feature. The machine moves all weights at the same pace, however rare a term is, and so
would learn its texts by heart from the words that only one of them has. Features therefore
have values that grow with the evidence that a term depends on the label: many rare words
add up, and a common insult counts at once. Besides a weight per feature the machine learns
a short vector per feature; the products of these vectors weigh pairs, so an insult together
with the mention of a group can count for more than both do alone.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of
their ids; every document is scored, over its whole text.

Null and empty texts have no features and get the base rate. Rows that are repeated get
equal scores. Labels that are null, belong to no document or are held out are not used.
Without any usable label every score is 0. Without documents there are no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordloom.llm.labels import held_out, labelled_sample
from wordloom.llm.words import letter_words
from wordloom.session import read_table

N_TERMS = 1 << 20
#: Chi-squared statistic at which a term has an eighth of the highest value.
EIGHTH_CHI_SQUARED = 10.0
#: Value of a term that occurs as often in toxic texts as in others.
LEAST_VALUE = 0.01
TRAINING_ROWS = 20_000
#: The machine sums up a weight for every term per partition and step, so few are best.
TRAINING_PARTITIONS = 4
HELD_OUT_FOLD = (5, 0)


@dataclass(frozen=True)
class ToxicityModel:
    """The terms that serve as features, in ascending order, their values, and the machine that weighs them."""

    terms: np.ndarray
    values: np.ndarray
    machine: FMClassificationModel | None


def hashed_terms(text: bytes | None) -> list[int]:
    """The distinct terms of the lower-cased words of a text, in ascending order."""
    return sorted({xxh64_intdigest(w) % N_TERMS for w in set(letter_words(text))})


def all_terms(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([hashed_terms(t.as_py()) for t in texts], pa.list_(pa.int32()))

    return terms(text.cast("binary"))


def term_values(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every term of ``terms`` and its value, which grows with the term's dependence on ``label``."""
    n, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counts = labelled.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(
        F.count("*").alias("k"), F.sum("label").alias("k_toxic")).orderBy("term").toArrow()  # N_TERMS rows at most
    terms, k, k_toxic = (counts[c].to_numpy() for c in ("term", "k", "k_toxic"))
    gap = k_toxic - k * (n_toxic / max(n, 1))
    spread = k * (n - k) * (n_toxic * (n - n_toxic))
    chi_squared = np.divide(gap * gap * float(n) ** 3, spread, out=np.zeros(len(k)), where=spread > 0)
    return terms, LEAST_VALUE + (chi_squared / (chi_squared + EIGHTH_CHI_SQUARED)) ** 3


def feature_vector(terms: Column, known: np.ndarray, values: np.ndarray) -> Column:
    """Sparse vector with the value of each of ``terms`` that is ``known``."""

    @F.arrow_udf(VectorUDT())
    def vectors(lists: pa.Array) -> pa.Array:
        own = lists.flatten().to_numpy()
        at = np.searchsorted(known, own)
        found = np.append(known, -1)[at] == own
        ends = np.cumsum(lists.value_lengths().to_numpy())
        offsets = np.append(0, np.append(0, np.cumsum(found))[ends]).astype(np.int32)
        at = at[found].astype(np.int32)
        return pa.StructArray.from_arrays([
            pa.array(np.zeros(len(lists), np.int8)),
            pa.array(np.full(len(lists), len(known) + 1, np.int32)),  # one more, as a vector cannot have size 0
            pa.ListArray.from_arrays(offsets, at),
            pa.ListArray.from_arrays(offsets, values[at]),
        ], ["type", "size", "indices", "values"])

    return vectors(terms)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (0 or 1)."""
    rows = labelled.select("label", all_terms(F.col("text")).alias("terms")).repartition(TRAINING_PARTITIONS).cache()
    try:
        terms, values = term_values(rows)
        if rows.isEmpty():
            return ToxicityModel(terms, values, None)
        # More steps learn the rare words of single texts by heart.
        machine = FMClassifier(factorSize=4, regParam=0.01, stepSize=0.1, maxIter=25, seed=1)
        vectors = rows.select("label", feature_vector(F.col("terms"), terms, values).alias("features"))
        return ToxicityModel(terms, values, machine.fit(vectors))
    finally:
        rows.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic."""
    if model.machine is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    features = feature_vector(all_terms(F.col("text")), model.terms, model.values)
    vectors = docs.select("doc_id", features.alias("features"))
    return model.machine.transform(vectors).select("doc_id", vector_to_array("probability")[1].alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``, with a fifth of the labels held out of the fit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_toxicity(labelled_sample(docs, labels, HELD_OUT_FOLD, TRAINING_ROWS)))
    return scored.select("doc_id", held_out(HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
