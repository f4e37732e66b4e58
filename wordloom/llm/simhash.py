"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of the document's word
shingles. Documents whose fingerprints differ in at most ``radius`` bits are linked, and
linked documents form groups.

Fingerprints are compared exactly, in tiles: exclusive-or and bit counts over two arrays
of fingerprints at once. A difference of ``r`` bits leaves at least two of ``r + 2`` parts
of the fingerprint as they are, so only fingerprints that agree in two parts are put
into the same tiles; this loses no link and keeps the work near linear. Where many agree,
they are dealt into tiles by population count, and two tiles whose counts differ by more
than the radius are not compared. Equal fingerprints are compared once. A comparison
returns one link per fingerprint, enough to keep linked ones together, not every pair.

Null and empty texts have the fingerprint 0. Repeated rows have the same fingerprint and
so the same group. A null ``doc_id`` never names a group unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, repeat
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wordloom.llm.components import connected_components
from wordloom.llm.words import space_words
from wordloom.session import new_work_dir, read_table

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE_SIZE = 2048
_VOTES_AT_ONCE = 1 << 16


def shingles(text: bytes | None, size: int) -> Iterator[bytes]:
    """Every run of ``size`` lower-cased words; a shorter text is one shingle."""
    words = space_words(text and text.lower())
    if not words:
        return iter(())
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    joined = b" ".join(words)
    return (joined[a:b - 1] for a, b in zip(starts, ends[min(size, len(words)) - 1:]))


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number."""
    hashes = np.fromiter(map(xxh64_intdigest, shingles(text, size), repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _VOTES_AT_ONCE):
        part = hashes[i:i + _VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every document, the fingerprint as a signed number."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.select("doc_id", prints(F.col("text").cast("binary")).alias("fingerprint"))


def tile_links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep together what ``a`` and ``b`` link: each fingerprint with the smallest it reaches."""
    near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
    rows, columns = near.any(axis=1), near.any(axis=0)
    a, b, near = a[rows], b[columns], near[np.ix_(rows, columns)]
    if not len(a):
        return a, a
    top = np.iinfo(np.int64).max
    root_a, root_b = a, b
    while True:
        new_b = np.minimum(root_b, np.where(near, root_a[:, None], top).min(axis=0))
        new_a = np.minimum(root_a, np.where(near, new_b[None, :], top).min(axis=1))
        if np.array_equal(new_a, root_a) and np.array_equal(new_b, root_b):
            break
        root_a, root_b = new_a, new_b
    nodes, roots = np.concatenate([a, b]), np.concatenate([root_a, root_b])
    return nodes[nodes != roots], roots[nodes != roots]


def _part_masks(radius: int) -> list[int]:
    """Masks of every two of ``radius + 2`` parts of a fingerprint, as signed numbers."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = (reduce(or_, pair) for pair in combinations(parts, 2))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE) -> DataFrame:
    """``node, root`` links between the distinct values of ``fingerprint`` within ``radius`` bits."""

    @F.arrow_udf("struct<node: array<bigint>, root: array<bigint>>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [tile_links(x.values.to_numpy(), y.values.to_numpy(), radius) for x, y in zip(a, b)]
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], kind) for i in (0, 1)], names=["node", "root"])

    value = F.col("fingerprint")
    agreeing = prints.select(value, F.explode(F.array(*(
        F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(mask))) for i, mask in enumerate(_part_masks(radius))
    ))).alias("parts"))
    sizes = agreeing.groupBy("parts").agg(F.count("*").alias("n")).where("n > 1")
    deals = F.ceil(F.col("n") / tile_size)
    tile = F.when(deals == 1, 0).otherwise(F.bit_count(value) * deals + F.pmod(F.xxhash64(value), deals))
    tiles = agreeing.join(sizes, "parts").groupBy("parts", (deals > 1).alias("many"), tile.alias("tile")).agg(
        F.collect_list(value).alias("a"), F.min(F.bit_count(value)).alias("bits"))
    others = tiles.where("many").select("parts", F.col("tile").alias("tile_b"), F.col("a").alias("b"),
                                        F.col("bits").alias("bits_b"))
    across = (tiles.where("many").join(others, "parts")
              .where((F.col("tile") < F.col("tile_b")) & (F.col("bits_b") - F.col("bits") <= radius)))
    pairs = tiles.select("a", F.col("a").alias("b")).union(across.select("a", "b"))
    links = pairs.select(compare("a", "b").alias("links"))
    return links.select(F.explode(F.arrays_zip("links.node", "links.root")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row; the last is the smallest ``doc_id`` of its group."""
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "fingerprints")
    with_fingerprints(docs, shingle_words).write.parquet(f"{path}/documents")
    marked = spark.read.parquet(f"{path}/documents")
    marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    roots = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay; of rows that repeat one, a single row stays.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), shingle_words, radius)
    surplus = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():  # the usual case, which needs no second shuffle of the texts
        return kept
    return kept.where("doc_id is null").union(kept.where("doc_id is not null").dropDuplicates(["doc_id"]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``documents``."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
