"""Remove passages that an earlier document already holds.

A window is a run of ``WINDOW`` consecutive words. A word goes if it lies in a window whose
word sequence also occurs in a document with a smaller ``doc_id``; so every repeated
passage of at least that length goes, up to its last word. Windows are judged on the texts as
they came in.

Every window of every document is hashed to 64 bits. Tasks deal the hashes of many
documents at once into buckets, as packed arrays, so a window costs little more than its
hash to shuffle. A bucket holds all equal windows of its range; the smallest document of
each is found by sorting. A passage that very many documents share is spread over as many
buckets as it has windows. The number of buckets follows from the size of the corpus.
Windows with equal hashes count as equal and are not compared word by word.

Null and empty texts have no words. Rows without ``doc_id`` lose nothing and are no earlier
document. Rows that repeat a ``doc_id`` do not count as earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordloom.llm.words import covered, space_words
from wordloom.session import read_table

WINDOW = 13
#: Bytes of text whose windows one bucket holds on average.
BUCKET_BYTES = 8 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: list[bytes], size: int = WINDOW) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    n = max(0, len(words) - size + 1)
    hashes = np.zeros(n, np.uint64)
    if n:
        single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
        for i in range(size):
            hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR + single[i:i + n]
    return hashes


def deal_windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """``bucket`` with the packed hashes of its windows and, for each, the document's ``doc_id``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_hashes(space_words(t.as_py()), size)) for t in batch["text"]]
            owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
            hashes = np.concatenate([*found, np.zeros(0, np.uint64)])
            bucket = ((hashes >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            hashes, owner, bucket = hashes[order], owner[order], bucket[order]
            edges = np.flatnonzero(np.diff(bucket, prepend=-1))
            ids = batch["doc_id"].to_numpy().astype("<i8")
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(bucket)]):
                own, index = np.unique(owner[a:b], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([bucket[a]], pa.int64()),
                    "hashes": pa.array([hashes[a:b].tobytes()], pa.binary()),
                    "owners": pa.array([index.astype("<u2" if len(own) < 1 << 16 else "<u4").tobytes()], pa.binary()),
                    "ids": pa.array([ids[own].tobytes()], pa.binary())})

    return docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(
        deal, "bucket long, hashes binary, owners binary, ids binary")


def _later_windows(table: pa.Table) -> pa.Table:
    """The windows of one bucket that a smaller document holds too, per document."""
    hashes, docs = [], []
    for packed, owners, ids in zip(*(table[c] for c in ("hashes", "owners", "ids"))):
        hashes.append(np.frombuffer(packed.as_py(), np.uint64))
        kind = "<u2" if len(owners.as_py()) == 2 * len(hashes[-1]) else "<u4"
        docs.append(np.frombuffer(ids.as_py(), "<i8")[np.frombuffer(owners.as_py(), kind)])
    hashes, docs = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.diff(hashes, prepend=~hashes[:1]) != 0
    first = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = docs > first
    return _packed_by_shard(hashes[later], docs[later], table["shards"][0].as_py())


def _packed_by_shard(hashes: np.ndarray, docs: np.ndarray, shards: int) -> pa.Table:
    """One row per shard of documents instead of one per document."""
    shard = docs.view(np.uint64) * _FACTOR >> np.uint64(20)
    shard = (shard % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((docs, shard))
    hashes, docs, shard = hashes[order], docs[order], shard[order]
    edges = np.flatnonzero(np.diff(shard, prepend=-1)).tolist()
    spans = list(zip(edges, [*edges[1:], len(shard)]))
    return pa.table({"shard": pa.array(shard[edges], pa.int64()),
                     "docs": pa.array([docs[a:b].tobytes() for a, b in spans], pa.binary()),
                     "hashes": pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary())})


def _by_document(table: pa.Table) -> pa.Table:
    """The packed windows of one shard as a row per document."""
    docs = np.frombuffer(b"".join(table["docs"].to_pylist()), "<i8")
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), "<i8")
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order]
    edges = np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1))
    offsets = pa.array(np.append(edges, len(docs)), pa.int32())
    return pa.table({"doc_id": pa.array(docs[edges], pa.int64()),
                     "repeated": pa.ListArray.from_arrays(offsets, pa.array(hashes))})


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, repeated``: the hashes of a document's windows that a smaller one holds too."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = n_bytes // BUCKET_BYTES + 1
    dealt = deal_windows(docs, size, buckets).withColumn("shards", F.lit(buckets))
    later = dealt.groupBy("bucket").applyInArrow(_later_windows, "shard long, docs binary, hashes binary")
    return later.groupBy("shard").applyInArrow(_by_document, "doc_id long, repeated array<long>")


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed`` and ``kept``, the remaining words joined by spaces."""

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, hashes in zip(texts, repeated):
            words, gone = space_words(text.as_py()), 0
            n = len(words)
            if hashes.is_valid:
                starts = np.flatnonzero(np.isin(window_hashes(words, size), hashes.values.to_numpy().view(np.uint64)))
                remove = covered(starts, size, n)
                words, gone = [w for w, r in zip(words, remove.tolist()) if not r], int(remove.sum())
            rows.append({"n_words": n, "n_removed": gone, "kept": b" ".join(words).decode("utf-8", "replace")})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    docs = docs.select("doc_id", "text")
    joined = docs.join(repeated_windows(docs, size), "doc_id", "left")
    return joined.select("doc_id", cut(F.col("text").cast("binary"), F.col("repeated")).alias("cut")).select("doc_id", "cut.*")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, those in repeated passages, and a checksum of the rest."""
    cut = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
