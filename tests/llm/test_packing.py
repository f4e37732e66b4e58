"""Packing: every token is placed once, in full sequences where lengths allow it."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordloom.llm import packing


def check_placement(rows, docs, size):
    """Pieces cover every document once and sequences without gaps; returns the number of sequences."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == {d for d, *_ in docs}
    for doc_id, text, *_ in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == size for r in own[1:]) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return len(by_sequence)


def test_every_token_has_one_place(spark):
    words = "alpha beta, gamma! Über 東京 12 \n\n  x<|endoftext| y<|endoftext|>z".split(" ")
    docs = [(i, " ".join(words[j % len(words)] for j in range(i, i + i * i % 90))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "one " * 500), (203, " " * 3000), (204, "a" * 5000)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, length string, bucket int")
    check_placement(packing.pack_documents(frame, size=64).collect(), docs, 64)


@pytest.mark.parametrize("text", [
    "end<|endoftext|>next", "<|endoftext|>", "a  <|endoftext|>  b", "<|endoftext|><|endoftext|>\n", "<|endoftext|",
])
def test_added_tokens_keep_their_id(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text.encode(), packing.read_vocabulary()).tolist() == [*expected, packing.END_ID]


@pytest.mark.parametrize("text", ["a b" + " " * 120_000 + "c", "x" + "\n" * 120_000, " " * 120_000 + "<|endoftext|>",
                                  "\u3000 " * 60_000 + "\n."])
def test_long_white_space_keeps_its_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.token_ids(text.encode(), packing.read_vocabulary()).tolist() == [*expected, packing.END_ID]


def test_very_long_texts_of_one_character():
    for text in (b" " * 2_000_000 + b"end", b"a" * 1_000_000, b"\n" * 1_500_000):
        assert len(packing.token_ids(text, packing.read_vocabulary())) > 1000


def test_tables_are_packed_nearly_full(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows = packing.pack_corpus(spark, sf001).collect()
    n = check_placement(rows, docs, 1024)
    assert n <= 1.01 * -(-sum(r.length for r in rows) // 1024)


def test_no_documents_give_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_are_packed_each_time(spark):
    frame = spark.createDataFrame([(1, "a b c")] * 5, "doc_id long, text string")
    rows = packing.pack_documents(frame, size=8).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_up_the_counts(seed):
    rng = np.random.default_rng(seed)
    counts = {int(x): int(n) for x, n in zip(rng.choice(np.arange(1, 257), 80, False), rng.integers(1, 10**9, 80))}
    plan = packing.plan_sequences(counts, 256)
    used = {}
    for times, need in plan:
        assert sum(x * n for x, n in need.items()) <= 256
        for x, n in need.items():
            used[x] = used.get(x, 0) + times * n
    assert used == counts
    assert len(plan) < 3 * 256


def test_gaps_are_filled_by_one_two_or_three_pieces():
    plan = packing.plan_sequences({90: 3, 10: 1, 4: 1, 6: 1, 3: 2}, 100)
    full = [need for times, need in plan if sum(x * n for x, n in need.items()) == 100]
    assert {90: 1, 10: 1} in full and {90: 1, 4: 1, 6: 1} in full
