"""Quality and toxicity models: held-out accuracy, and odd rows."""

import pytest
from pyspark.sql import functions as F

from wordloom.llm import rule_quality, toxicity
from wordloom.llm.text_statistics import STATISTICS


def accuracy(scored, labels):
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "label").collect()
    return sum(r.predicted == r.label for r in rows) / len(rows)


@pytest.mark.parametrize("job, column", [(rule_quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, sf001, job, column):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col(column).alias("label"))
    scored = job(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert accuracy(scored, labels) > 0.95


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    tables = f"{data_root}/sf0.1"
    toxic = spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 1").select("doc_id")
    languages = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(toxic, "doc_id").join(languages, "doc_id")
    recall = {r.lang: r.recall for r in found.groupBy("lang").agg(F.avg("predicted").alias("recall")).collect()}
    assert set(recall) == {"en", "de", "fr", "es"} and min(recall.values()) >= 0.8, recall


def test_many_rare_words_add_up(spark):
    # Made up for the test: each insult is in five toxic texts only, too few to tell by itself.
    def text(kind, i):
        return f"you {kind}{i % 40} and {kind}{(i * 7 + 3) % 40} of today"

    rows = [(text(kind, i), label) for kind, label in (("insult", 1.0), ("flower", 0.0)) for i in range(100)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label double"))
    docs = [(i + at, f"{kind}{i} {kind}{(i + 11) % 40}") for kind, at in (("insult", 0), ("flower", 40)) for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert min(scores[i] for i in range(40)) > 0.5 > max(scores[i] for i in range(40, 80))


def test_paths_of_a_tree_become_rules():
    description = """Model
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     Predict: 0.0
    Else (feature 0 > 2.5)
     If (feature 3 <= 1.0E-4)
      Predict: 1.0
     Else (feature 3 > 1.0E-4)
      Predict: 0.0
"""
    size, symbols = STATISTICS[0], STATISTICS[3]
    assert rule_quality.tree_rules(description) == [
        ((size, False, 2.5),), ((size, True, 2.5),), ((size, True, 2.5), (symbols, False, 1e-4)),
        ((size, True, 2.5), (symbols, True, 1e-4))]


def test_pairs_of_terms_and_texts_without_words(spark):
    # Made up for the test: only both words together are toxic.
    texts = {"grumble people": 1, "grumble weather": 0, "nice people": 0, "nice weather": 0}
    rows = [(t, float(y)) for t, y in texts.items() for _ in range(60)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label double"))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[0] > 0.5 > max(scores[i] for i in (1, 2, 3)) and scores[4] == scores[5]


@pytest.mark.parametrize("folder", ["documents", "labels"])
def test_no_documents_and_no_labels(spark, sf001, work_dir, folder):
    for name in ("documents", "labels"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows.limit(0) if name == folder else rows.where("doc_id < 50")).write.parquet(f"{work_dir}/{name}.parquet")
    quality = {r.score for r in rule_quality.document_quality(spark, work_dir).collect()}
    toxic = {r.score for r in toxicity.document_toxicity(spark, work_dir).collect()}
    assert (quality, toxic) == ((set(), set()) if folder == "documents" else ({0.5}, {0.0}))
