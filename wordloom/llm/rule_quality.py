"""Text quality scores from a sparse ensemble of rules.

A few statistics are counted over each whole text. Shallow trees fitted on labelled
documents propose conditions on them: every path from a tree's root is a rule, such as
``symbol_share > 0.02 and n_words > 40``. A logistic regression with a lasso penalty then
weighs the rules and drops most of them. What remains is one column expression that can be
read, stored and run without the model.

At most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their ids, take part in the
fit; every document is scored.

Null and empty texts have zero for every statistic and are scored by the same rules.
Repeated rows get equal scores. Labels that are null, belong to no document or are held out
are not used; labels of a single value give no rule and a constant score, and without any label
every score is one half. Without documents there are no rows.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.labels import held_out, labelled_sample
from wordloom.llm.text_statistics import STATISTICS, text_statistics
from wordloom.session import new_work_dir, read_table

TRAINING_ROWS = 20_000
HELD_OUT_FOLD = (4, 2)

#: A rule: conditions ``(statistic, above, threshold)`` that must all hold.
Rule = tuple[tuple[str, bool, float], ...]

_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)")


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text, with ``label`` if there is one."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def count(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t.as_py()) for t in texts]
        return pa.array(rows, pa.struct([(name, pa.float64()) for name in STATISTICS]))

    columns = [c for c in ("doc_id", "label") if c in docs.columns]
    counted = docs.select(*columns, count(F.col("text").cast("binary")).alias("counts"))
    return counted.select(*columns, "counts.*")


def tree_rules(description: str) -> list[Rule]:
    """The paths from the root to every node of the trees in an MLlib model's description."""
    rules, path = [], []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree "):
            path = []
        if branch := _BRANCH.match(line):
            indent, feature, sign, threshold = branch.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), (STATISTICS[int(feature)], sign == ">", float(threshold))))
            rules.append(tuple(sorted(condition for _, condition in path)))
    return list(dict.fromkeys(rules))


def rule_column(rule: Rule) -> Column:
    return reduce(and_, (F.col(name) > t if above else F.col(name) <= t for name, above, t in rule))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[Rule, float]]:
    """Intercept and weighted rules, fitted on the statistics and ``label`` (0 or 1)."""
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(labelled).cache()
    try:
        if rows.isEmpty():
            return 0.0, {}
        forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, seed=1).fit(rows)
        rules = tree_rules(forest.toDebugString)
        held = F.array(*(rule_column(rule).cast("double") for rule in rules)) if rules else F.array(F.lit(0.0))
        lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=penalty, standardization=False)
        model = lasso.fit(rows.select("label", array_to_vector(held).alias("rules")))
        weights = model.coefficients.toArray().tolist()
        return model.intercept, {rule: w for rule, w in zip(rules, weights) if w}
    finally:
        rows.unpersist()


def quality_score(intercept: float, rules: dict[Rule, float]) -> Column:
    """The probability of label 1 as an expression over the statistics."""
    total = reduce(lambda s, r: s + F.when(rule_column(r[0]), r[1]).otherwise(0.0), rules.items(), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``, with a quarter of the labels held out of the fit.

    The statistics are written once and read for both the fit and the scores.
    """
    path = new_work_dir(spark, "statistics")
    with_statistics(read_table(spark, tables_dir, "documents")).write.parquet(path)
    counted = spark.read.parquet(path)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    intercept, rules = fit_rules(labelled_sample(counted, labels, HELD_OUT_FOLD, TRAINING_ROWS))
    score = quality_score(intercept, rules)
    return counted.select("doc_id", held_out(HELD_OUT_FOLD).alias("held_out"), score.alias("score"),
                          (score >= 0.7).cast("int").alias("predicted"))
