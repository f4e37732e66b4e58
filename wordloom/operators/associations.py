"""Terms that occur in the same documents more often than chance would have it.

Counting shared documents for all pairs of terms would shuffle a row per pair and document.
Instead, terms are numbered by rising frequency, and a pair is counted where the documents of
its rarer term meet: each document sends, for each of its terms, the list of its more frequent
ones. Pairs are only written out after that shuffle, counted in place, and dropped at once if
they are too rare. A frequent term has many documents but few terms above it; its documents
are split into parts of bounded size, whose counts are added up afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .tokens import token_rows
from .vocabulary import number_in_order

#: Documents of one term that are counted in one place.
PART_DOCUMENTS = 100_000


def shared_documents(docs: DataFrame, least: int = 5, part_documents: int = PART_DOCUMENTS) -> DataFrame:
    """``a, b, n_a, n_b, n_both``: each pair of terms, once, that at least ``least`` documents share.

    ``docs`` has a unique ``doc`` and its distinct ``terms``.
    """
    rows = token_rows(docs, "doc", F.col("terms"), with_pos=False)
    frequent = stored(rows.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    terms = stored(number_in_order(frequent, ["n", "term"], "place"))
    lists = rows.join(terms, "term").groupBy("doc").agg(F.sort_array(F.collect_list("place")).alias("places"))

    split = terms.where(F.col("n") > part_documents).agg(F.min("place"), F.max("n")).first()
    parts = math.ceil((split[1] or 1) / part_documents)
    part = F.when(F.col("rarer") >= (math.inf if split[0] is None else split[0]), F.pmod(F.xxhash64("doc"), F.lit(parts))).otherwise(0)
    above = F.slice("places", F.col("at") + 2, F.size("places"))
    sent = (lists.select("doc", "places", F.posexplode("places").alias("at", "rarer"))
            .select("rarer", part.alias("part"), above.alias("above")).where(F.size("above") > 0))
    counts = (sent.repartition("rarer", "part").select("rarer", "part", F.explode("above").alias("other"))
              .groupBy("rarer", "part", "other").agg(F.count("*").alias("n")))
    if parts > 1:
        counts = counts.groupBy("rarer", "other").agg(F.sum("n").alias("n"))
    pairs = counts.where(F.col("n") >= least).select("rarer", "other", F.col("n").alias("n_both"))
    a, b = (terms.select(F.col("place").alias(key), F.col("term").alias(name), F.col("n").alias(f"n_{name}"))
            for key, name in (("rarer", "a"), ("other", "b")))
    return pairs.join(a, "rarer").join(b, "other").select("a", "b", "n_a", "n_b", "n_both")


def associated_terms(docs: DataFrame, k: int = 10, least: int = 5, part_documents: int = PART_DOCUMENTS) -> DataFrame:
    """``term, rank, related_term, n_both, score``: the ``k`` terms most strongly tied to each term.

    ``score`` is the logarithm of how much more often the two share a document than if they
    were independent. Ties go to the pair with more shared documents, then by code point.
    """
    n_docs = docs.count()
    pairs = shared_documents(docs, least, part_documents)
    both = pairs.union(pairs.select("b", "a", "n_b", "n_a", "n_both")).toDF("term", "related_term", "n", "n_related", "n_both")
    # For one term, scores are in the order of this share, which is equal whenever the exact fractions are.
    share = F.col("n_both") / F.col("n_related")
    best = Window.partitionBy("term").orderBy(share.desc(), F.col("n_both").desc(), "related_term")
    score = F.log(F.lit(float(n_docs)) * F.col("n_both") / (F.col("n").cast("double") * F.col("n_related")))
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("term", "rank", "related_term", "n_both", score.alias("score")))
