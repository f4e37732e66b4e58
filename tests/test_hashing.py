"""Feature hashing and IDF weights against a plain-Python statement."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wordloom.operators import hashing as hs


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit in plain Python, following the published algorithm."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data)
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & mask
    for i in range(0, n - n % 4, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (rotl((k * c1) & mask, 15) * c2) & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[n - n % 4:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= (rotl((k * c1) & mask, 15) * c2) & mask
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(term: str, width: int) -> int:
    return murmur3_32(term.encode("utf-8")) % width


TERMS = ["a", "ab", "abc", "abcd", "abcde", "straße", "日本語", "", "x" * 37, "don't", "ǅ"]


def test_term_buckets_match_murmur3(spark):
    df = spark.createDataFrame([(t,) for t in TERMS], "term string")
    for width in (20000, 7, 1 << 20):
        got = {r.term: r.bucket for r in hs.term_buckets(df, num_features=width).collect()}
        assert got == {t: bucket(t, width) for t in TERMS}


def test_hashed_tf_counts_per_bucket(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "c"]), (2, []), (3, ["a"])],
                                 "doc_key bigint, filtered_tokens array<string>")
    width = 3
    got = sorted((r.doc_key, r.bucket, r.tf) for r in hs.hashed_tf_table(docs, "doc_key", num_features=width).collect())
    want = {}
    for d, toks in [(1, ["b", "a", "b", "c"]), (3, ["a"])]:
        for t in toks:
            want[(d, bucket(t, width))] = want.get((d, bucket(t, width)), 0) + 1
    assert got == sorted((d, b, n) for (d, b), n in want.items())


def test_idf_weights_cover_every_bucket(spark, work_dir):
    tf = spark.createDataFrame([(1, 0, 2), (2, 0, 1), (2, 3, 5)], "doc_key bigint, bucket int, tf bigint")
    model = hs.fit_idf(tf, n_docs=4, num_features=5)
    w = {r.bucket: (r.doc_freq, r.idf) for r in model.weights.collect()}
    assert sorted(w) == [0, 1, 2, 3, 4]
    for b, df_ in {0: 2, 1: 0, 2: 0, 3: 1, 4: 0}.items():
        assert w[b][0] == df_
        assert math.isclose(w[b][1], math.log(5 / (df_ + 1)), rel_tol=1e-12)
    scored = {(r.doc_key, r.bucket): r.tfidf for r in model.transform(tf).collect()}
    assert math.isclose(scored[(2, 3)], 5 * math.log(5 / 2), rel_tol=1e-12)
    path = f"{work_dir}/idf"
    model.save(path)
    back = hs.IdfModel.load(spark, path)
    assert back.n_docs == 4 and back.num_features == 5
    assert sorted(back.weights.collect()) == sorted(model.weights.collect())


def test_weights_lookup_is_broadcast_for_moderate_width(spark):
    tf = spark.createDataFrame([(1, 0, 2)], "doc_key bigint, bucket int, tf bigint")
    model = hs.fit_idf(tf, n_docs=1, num_features=10)
    plan = model.transform(tf.where(F.col("tf") > 0))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
