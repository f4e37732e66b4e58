"""Related terms and article groups against SQL over all pairs and against plain NumPy."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from wordloom.operators.associations import shared_documents
from wordloom.operators.clusters import cluster_directions
from wordloom.plans import articles, tfidf
from wordloom.plans.articles_sql import TERM_ASSOCIATIONS_SQL

from .oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_term_associations_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    ok, msg = compare(articles.term_associations(spark, tables), tables, TERM_ASSOCIATIONS_SQL)
    assert ok, msg


@pytest.mark.parametrize("part_documents", [1000, 20])
def test_split_terms_count_like_whole_ones(spark, part_documents):
    rng = random.Random(2)
    docs = [(d, sorted({"all"} | {rng.choice("abcdefgh") * 2 for _ in range(4)})) for d in range(100)]
    want = Counter(pair for _, terms in docs for pair in combinations(terms, 2))
    rows = shared_documents(spark.createDataFrame(docs, "doc long, terms array<string>"), 5, part_documents).collect()
    assert {tuple(sorted((r.a, r.b))): r.n_both for r in rows} == {p: n for p, n in want.items() if n >= 5}
    assert len(rows) == len({frozenset((r.a, r.b)) for r in rows})


def unit_vectors(spark, tables):
    """Article ids and dense unit vectors of all articles with any weight."""
    docs = articles.article_tokens(spark, tables).withColumnRenamed("article_id", "doc_key")
    model, per_doc = tfidf.fit_documents_idf(docs)
    rows = tfidf.transform_documents(model, per_doc).where("tfidf > 0").collect()
    ids = sorted({r.doc_key for r in rows})
    vectors = np.zeros((len(ids), 20000))
    for r in rows:
        vectors[ids.index(r.doc_key), r.bucket] = r.tfidf
    return ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres_of(vectors, clusters):
    means = np.array([vectors[clusters == c].mean(axis=0) if (clusters == c).any() else np.zeros(vectors.shape[1]) for c in range(20)])
    return means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-300)


def random_grouping(vectors, rng):
    """The mean score of plain k-means from 20 documents drawn at random."""
    centres = vectors[rng.choice(len(vectors), 20, replace=False)]
    clusters = None
    while clusters is None or (new != clusters).any():
        clusters = (vectors @ centres.T).argmax(axis=1)
        centres = centres_of(vectors, clusters)
        new = (vectors @ centres.T).argmax(axis=1)
    return (vectors @ centres.T).max(axis=1).mean()


def test_clusters_are_settled_and_as_good_as_random_starts(spark, data_root, work_dir):
    tables = f"{data_root}/sf0.1"
    ids, vectors = unit_vectors(spark, tables)
    found = {r.article_id: r for r in articles.document_clusters(spark, tables, f"{work_dir}/out").collect()}
    assert sorted(found) == ids
    clusters, scores = (np.array([found[i][c] for i in ids]) for c in ("cluster", "score"))
    cosines = vectors @ centres_of(vectors, clusters).T
    assert np.allclose(cosines[np.arange(len(ids)), clusters], scores, atol=1e-9)
    assert (cosines.max(axis=1) <= scores + 1e-6).mean() >= 0.99
    assert len({tuple(v) for v in np.column_stack([np.unique(vectors, axis=0, return_inverse=True)[1].ravel(), clusters])}) == len(np.unique(vectors, axis=0))
    rng = np.random.default_rng(1)
    assert scores.mean() >= 0.85 * max(random_grouping(vectors, rng) for _ in range(10))
    terms = spark.read.parquet(f"{work_dir}/out/terms").groupBy("cluster").count().collect()
    assert {r.cluster for r in terms} == set(clusters.tolist()) and all(r["count"] == 10 for r in terms)


def test_few_and_no_documents(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(1, Vectors.sparse(4, {0: 2.0})), (2, Vectors.sparse(4, {0: 1.0})), (3, Vectors.sparse(4, {}))]
    vectors = spark.createDataFrame(rows, ["id", "features"])
    first, second = sorted(cluster_directions(vectors, "id", 20).collect())
    assert (first.id, second.id, first.score) == (1, 2, 1.0) and first.cluster == second.cluster
    assert cluster_directions(vectors.where("id = 3"), "id", 20).count() == 0
