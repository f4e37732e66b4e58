"""Find and remove benchmark passages in training documents.

Every run of ``window`` consecutive words of a benchmark item is an entry of a hash
set that all tasks share; an item with fewer words is one entry as a whole. Documents
are scanned once. Words that no item uses rule out most positions; the rest are looked
up, and since the entries are exact word sequences a hit is a verified hit.

The set grows with the benchmark, not with the corpus. Its size is counted before it is
sent out; a benchmark beyond ``max_broadcast_words`` is cut into groups of items, each
within the bound, and each group is scanned for in turn.

Null and empty texts have no words and no hits. Repeated items share their entries and
count once per distinct id; items with a null id still mark words but are not listed.
Repeated document rows are judged alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.words import covered, letter_word_spans, letter_words
from wordloom.session import read_table

MAX_BROADCAST_WORDS = 2_000_000


class WindowSet:
    """The distinct word windows of some benchmark items."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.entries: dict[int, dict[bytes, set]] = {}
        for item_id, text in items:
            words = letter_words(text.encode() if text else None)
            if not words:
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int32)
            length = min(window, len(words))
            for i in range(len(words) - length + 1):
                self.entries.setdefault(length, {}).setdefault(ids[i:i + length].tobytes(), set()).add(item_id)

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an entry's occurrence, and the items of those entries."""
        hit, items = np.zeros(len(words), bool), set()
        number = self.numbers.get
        ids = np.fromiter((number(w, -1) for w in words), np.int32, len(words))
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        for length, entries in self.entries.items():
            if len(words) < length:
                continue
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            found = [(i, e) for i in starts.tolist() if (e := entries.get(ids[i:i + length].tobytes()))]
            if found:
                hit |= covered(np.array([i for i, _ in found]), length, len(words))
                items.update(*(e for _, e in found))
        return hit, items - {None}


def item_groups(benchmark: DataFrame, max_words: int = MAX_BROADCAST_WORDS) -> Iterator[list[tuple]]:
    """The items with their texts, in groups of at most ``max_words`` words each (or one item)."""
    sized = benchmark.select("item_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    n_groups = -(-total // max_words) or 1  # a word has at least one character
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_groups))
    for g in range(n_groups):
        yield [(r.item_id, r.text) for r in sized.where(group == g).select("item_id", "text").distinct().collect()]


def _scanner(windows, out_type: str, answer):
    @F.arrow_udf(out_type)
    def scan(texts: pa.Array) -> pa.Array:
        return answer(windows.value, texts)

    return scan.asNondeterministic()  # else a filter on the hits scans every text twice


def mark_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   max_broadcast_words: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """All columns of ``docs`` in ``row``, with ``n_words``, the positions ``hits`` of words
    inside benchmark windows, and the ``items`` those windows come from."""
    spark = docs.sparkSession

    def answer(windows: WindowSet, texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = letter_words(text.as_py())
            hit, items = windows.scan(words)
            rows.append({"n_words": len(words), "hits": np.flatnonzero(hit), "items": sorted(map(str, items))})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())),
                                         ("items", pa.list_(pa.string()))]))

    text = F.col("text").cast("binary")
    scans = [_scanner(spark.sparkContext.broadcast(WindowSet(group, window)),
                      "n_words bigint, hits array<bigint>, items array<string>", answer)(text)
             for group in item_groups(benchmark, max_broadcast_words)]
    marked = docs.select(F.struct("*").alias("row"), F.array(*scans).alias("scans"))
    return marked.select(
        "row", F.col("scans")[0]["n_words"].alias("n_words"),
        F.array_distinct(F.flatten("scans.hits")).alias("hits"),
        F.array_distinct(F.flatten("scans.items")).alias("items"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_hit_share: float = 0.2) -> DataFrame:
    """``docs`` without benchmark passages, same columns.

    The passages are cut out of the text, from the first to the last character of each
    run of hit words; a document of which they make up more than ``max_hit_share`` is
    dropped as a whole.
    """
    marked = mark_documents(docs, benchmark, window).where(
        (F.size("hits") == 0) | (F.size("hits") <= max_hit_share * F.col("n_words")))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([without_words(t.as_py(), h.as_py()) for t, h in zip(texts, hits)], pa.string())

    text = F.when(F.size("hits") == 0, F.col("row.text")).otherwise(cut(F.col("row.text").cast("binary"), F.col("hits")))
    return marked.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def without_words(text: bytes | None, hits: list[int]) -> str | None:
    """The text without the spans of the letter words at ``hits``."""
    if not text or not hits:
        return text.decode("utf-8", "replace") if text is not None else None
    spans = letter_word_spans(text)
    kept, at, hits = [], 0, sorted(hits)
    for i, h in enumerate(hits):
        if i == 0 or hits[i - 1] != h - 1:
            kept.append(text[at:spans[h][0]])
        at = spans[h][1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, its words inside 10-word windows of ``benchmark`` items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_documents(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return marked.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
