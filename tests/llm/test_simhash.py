"""SimHash groups against a comparison of every pair."""

import random

import numpy as np
import pytest
import xxhash

from wordloom.llm import simhash


def slow_fingerprint(text):
    words = [w for w in (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split() if w]
    parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(p, 42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, radius):
    """Smallest index reachable over links between any two."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def made_up_texts():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "BCDfgh" for b in ("a", "é", "o1", "u,")]
    texts = [None, "", " \t\n", "one", "One", "one two three", "日本 語 x y z w"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(20, 400))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            base = [*base]
            base[rng.randrange(len(base))] = "edited"
            texts.append("\n".join(base))
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string, root int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [got[i][0] for i in range(len(texts))] == prints
    assert [got[i][1] for i in range(len(texts))] == slow_groups(prints, 4)


@pytest.mark.parametrize("tile_size", [7, 2048])
def test_links_join_all_near_fingerprints(spark, tile_size):
    rng = np.random.default_rng(3)
    prints = set()
    for start in rng.integers(0, 2**63, 6).tolist():
        for _ in range(40):  # a walk whose steps are within the radius, its ends are not
            start ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 6), False))
            prints.add(start)
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = simhash.fingerprint_links(frame, 4, tile_size)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert [prints.index(roots.get(p, p)) for p in prints] == slow_groups(prints, 4)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(3, text), (1, text + " end"), (1, text + " end"), (None, text), (7, "other words"), (9, None), (10, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, text), (1, text + " end"), (7, "other words"), (9, None)]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).count() == simhash.drop_near_duplicates(empty).count() == 0
