"""Repeated passages against a comparison of all windows."""

import random

from wordloom.llm import substring_dedup


def slow_result(rows):
    first = {}
    texts = [(d, (t or "").split()) for d, t in rows]
    for doc_id, words in texts:
        for i in range(len(words) - 12):
            key = tuple(words[i:i + 13])
            first[key] = min(doc_id, first.get(key, doc_id))
    result = []
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < doc_id for j in range(i, i + 13)}
        result.append((doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(result)


def test_windows_of_smaller_documents_go(spark):
    rng = random.Random(2)
    words = [f"{a}{i}" for a in ("W", "é", "x.") for i in range(40)]
    passages = [[rng.choice(words) for _ in range(rng.randrange(5, 80))] for _ in range(12)]
    rows = [(i * 7 % 101, "\n ".join(w for _ in range(rng.randrange(6)) for w in
                                    [*rng.choice(passages)[rng.randrange(4):], rng.choice(words)])) for i in range(101)]
    rows += [(200, None), (201, ""), (202, "a " * 40), (203, "a " * 13), (203, "a " * 13), (204, "a " * 12)]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, bucket int, kept string")
    got = substring_dedup.drop_repeated_passages(docs)
    assert sorted(map(tuple, got.collect())) == slow_result(rows)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 20), (5, "a " * 20)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in substring_dedup.drop_repeated_passages(docs).collect()} == {(None, 0), (5, 0)}
    assert substring_dedup.drop_repeated_passages(docs.limit(0)).count() == 0
