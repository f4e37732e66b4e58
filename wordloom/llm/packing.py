"""Pack tokenised documents into training sequences of a fixed size.

A document becomes its token ids and an end mark. One that is longer than a sequence is
cut into full pieces, with the shorter rest as its first piece. Pieces are then combined
so that as many sequences as possible are full to the last token: the number of pieces of
each length serves as an index in which the single length, the pair and the triple that
exactly fill a gap are looked up; what no exact combination takes is packed best fit.

Which piece of a length goes where makes no difference, so the plan is made from the
counts alone. It has at most ``SEQUENCE_LENGTH`` entries to read and a few thousand to
write, whatever the size of the corpus. Pieces find their place by their number among the
pieces of their length; those numbers are dealt out in parallel, also for a length that
most pieces share.

Null and empty texts have the end mark as their only token. Repeated rows are packed as
often as they occur. Without documents there are no pieces.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.session import new_work_dir, read_table

SEQUENCE_LENGTH = 1024
END_ID = 2
#: Vocabulary file in the tokenizer folder: one token in base 64 and its id per line.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Description of the same tokenizer; lists the tokens that stand outside its merges.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the vocabulary's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern knows it, in runs that would be too long for it.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{100000,}")


class Vocabulary(NamedTuple):
    """The lines of the vocabulary file, and the added tokens, which a text holds as they are written."""

    merged: bytes
    added: tuple[tuple[str, int], ...]


@lru_cache(maxsize=2)
def _encoding(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = (line.split() for line in vocabulary.merged.splitlines())
    ranks = {base64.b64decode(token): int(number) for token, number in lines}
    added = dict(vocabulary.added)
    return tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)


def _without_long_space(text: str, vocabulary: Vocabulary) -> Iterator[tuple[str, str]]:
    """``text`` in parts, each with its split pattern.

    The split pattern looks ahead in white space, which fails on very long runs. It always
    takes a run as one piece, without the last character if a word follows; so does this.
    """
    start = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not any(text.startswith(token, end) for token, _ in vocabulary.added):
            end -= 1
        yield text[start:run.start()], SPLIT_PATTERN
        yield text[run.start():end], r"\s+"
        start = end
    yield text[start:], SPLIT_PATTERN


def token_ids(text: bytes | None, vocabulary: Vocabulary) -> np.ndarray:
    """Ids of a text and the end mark, as unsigned 32-bit numbers."""
    parts = _without_long_space((text or b"").decode("utf-8", "replace"), vocabulary)
    ids = [_encoding(vocabulary, pattern).encode_to_numpy(part, allowed_special="all") for part, pattern in parts]
    return np.append(np.concatenate(ids), END_ID).astype("<u4")


def piece_starts(n_tokens: int, size: int = SEQUENCE_LENGTH) -> list[int]:
    """Where the pieces of a document start; only the first may be shorter than ``size``."""
    rest = n_tokens % size
    return ([0] if rest else []) + list(range(rest, n_tokens, size))


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary in ``tokenizer_dir`` (by default the folder that TOKENIZER_DIR names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as f:
        merged = f.read()
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as f:
        added = json.load(f)["added_tokens"]
    return Vocabulary(merged, tuple((token["content"], token["id"]) for token in added))


def document_pieces(docs: DataFrame, vocabulary: Vocabulary, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one fixed file of under 1 MB

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            ids = token_ids(text.as_py(), shared.value)
            starts = piece_starts(len(ids), size)
            rows.append([{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                         for a, b in zip(starts, [*starts[1:], len(ids)])])
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32")])))

    cut = docs.select("doc_id", F.posexplode(pieces(F.col("text").cast("binary"))).alias("piece", "at"))
    return cut.select("doc_id", "piece", "at.*")


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[tuple[int, dict[int, int]]]:
    """How often to build which sequence: ``(times, {length: pieces of that length})``.

    Uses up ``counts`` exactly. Every entry leaves some length with too few pieces to
    repeat it, so the plan stays short however large the counts are. In small corpora exact
    combinations can use up the short pieces that others need more, so plans with triples,
    with pairs and with single complements only are compared.
    """
    plans = [_plan(counts, size, most_parts) for most_parts in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _plan(counts: dict[int, int], size: int, most_parts: int) -> list[tuple[int, dict[int, int]]]:
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def build(lengths: list[int]) -> bool:
        need = Counter(lengths)
        times = min(int(left[x]) // n for x, n in need.items())
        if times:
            plan.append((times, dict(need)))
            for x, n in need.items():
                left[x] -= times * n
        return times > 0

    for longest in range(size, 0, -1):
        gap = size - longest
        if left[longest]:
            build([longest, gap] if gap else [longest])
        for parts in range(2, most_parts + 1):
            if left[longest]:
                _fill_exactly(left, longest, gap, parts, build)
    for longest in range(size, 0, -1):
        while left[longest]:
            _fill_best(left, longest, size, build)
    return plan


def _fill_exactly(left: np.ndarray, longest: int, gap: int, parts: int, build) -> None:
    """Build sequences of ``longest`` and ``parts`` more pieces that fill ``gap``, while there are any."""
    thirds = [0] if parts == 2 else np.flatnonzero(left[:gap // 3 + 1]).tolist()
    for a in thirds:
        low = np.arange(max(a, 1), (gap - a) // 2 + 1)
        for b in low[(left[low] > 0) & (left[gap - a - low] > 0)].tolist():
            build([x for x in (longest, a, b, gap - a - b) if x])
            if not left[longest]:
                return


def _fill_best(left: np.ndarray, longest: int, size: int, build) -> None:
    """Build sequences of ``longest`` and, again and again, the piece that leaves the smallest gap."""
    lengths, gap = [longest], size - longest
    spare = left.copy()
    spare[longest] -= 1
    while len(fitting := np.flatnonzero(spare[:gap + 1])):
        best = int(fitting[-1])
        n = min(gap // best, int(spare[best]))
        lengths += [best] * n
        spare[best] = 0
        gap -= n * best
    build(lengths)


def plan_slots(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """``length, first, last, sequence, at, n``: pieces number ``first`` to ``last`` of a length go,
    ``n`` to each, into sequences from ``sequence`` on, from place ``at`` on."""
    slots, used, sequence = [], Counter(), 0
    for times, need in plan:
        at = 0
        for length, n in need.items():
            slots.append((length, used[length], used[length] + times * n - 1, sequence, at, n))
            used[length] += times * n
            at += n * length
        sequence += times
    return slots


def numbered_by_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """``pieces`` with ``number``, counting from 0 within each length.

    Pieces are dealt into about the square root of their number of buckets; they are
    numbered within a bucket, and the buckets' counts are added up.
    """
    buckets = math.isqrt(n_pieces) + 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    cells = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32"))
    return (dealt.withColumn("within", within)
            .join(cells.select("length", "bucket", before.alias("before")), ["length", "bucket"])
            .withColumn("number", F.col("before") + F.col("within") - 1)
            .drop("bucket", "before", "within"))


def pack_documents(docs: DataFrame, size: int = SEQUENCE_LENGTH, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and its place,
    ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    document_pieces(docs, read_vocabulary(tokenizer_dir), size).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan_slots(plan_sequences(counts, size)),
        "length bigint, first bigint, last bigint, sequence bigint, at bigint, n bigint")
    index = F.col("number") - F.col("first")
    return (numbered_by_length(pieces, sum(counts.values()))
            .join(F.broadcast(slots), "length")  # bounded by the sequence length
            .where(F.col("number").between(F.col("first"), F.col("last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(index / F.col("n"))).alias("sequence_id"),
                    (F.col("at") + index % F.col("n") * F.col("length")).alias("offset")))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every piece of every document of ``documents`` in a sequence of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
