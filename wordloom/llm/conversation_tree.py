"""Arrange conversations by their shared beginnings.

Every distinct sequence of first turns is a node of a tree, from the empty sequence at the
root; a conversation belongs to all nodes it starts with. The tree shows which prompts and
openings repeat, and how much text they would save if they were processed once.

The tree is peeled from its deepest level upwards. At each level the conversations that
end there meet the nodes that are left from the level below; then every node loses its last
turn, and equal ones are merged, which finds the nodes of the next level and adds up what
lies below them in the same step. Turns that only one distinct conversation reaches are
peeled off at once, so there are as many steps as the longest shared beginning has turns.

Only a hash and a length of each turn are moved. Copies of a conversation are counted before
they are shuffled, and each level combines its rows before the shuffle, so one beginning may
hold most conversations. The hashes of one conversation, some 50 bytes a turn, are held
together.

Null roles and texts count as empty ones. Turns without a number come first; turns with equal
numbers are in the order of their role, then of a hash of their text. Repeated rows are turns
of their own. Rows without ``conv_id`` are left out, extra columns are ignored, and without
conversations there are no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.llm.runs import pieces, record_batches, runs, sorted_rows
from wordloom.session import new_work_dir, stored

#: The key of the empty sequence.
ROOT = b""
_PATH = T.ArrayType(T.StructType([T.StructField("key", T.BinaryType()), T.StructField("upto", T.LongType())]))
_NODE = ("key", "parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


@F.arrow_udf(_PATH)
def _with_keys(turns: pa.Array) -> pa.Array:
    """For each turn, a key of the turns up to it and their length."""
    lengths = turns.value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    rows = turns.flatten()
    digests = iter(rows.field("digest").to_pylist())
    keys = []
    for n in lengths:
        state = blake2b(digest_size=16)
        for _ in range(n):
            state.update(next(digests))
            keys.append(state.digest())
    upto = np.append(0, np.cumsum(rows.field("chars").to_numpy()))
    upto = upto[1:] - np.repeat(upto[ends - lengths], lengths)
    offsets = pa.array(np.append(0, ends), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(keys, pa.binary()), pa.array(upto, pa.int64())], ["key", "upto"]))


def _last_key(path: Column) -> Column:
    return F.coalesce(F.try_element_at(path, F.lit(-1))["key"], F.lit(ROOT))


def _upto(path: Column, depth: Column) -> Column:
    """The length of the first ``depth`` turns."""
    return F.when(depth > 0, F.get(path, depth - 1)["upto"]).otherwise(0)


def conversation_paths(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and ``end``, the key of all turns, of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull(), "turn", role, F.unhex(F.md5(F.concat_ws(
        ":", F.length(role).cast("string"), role, text))).alias("digest"), F.length(text).alias("chars"))
    rows = turns.select("conv_id", turn.alias("turn"))
    no_turn = F.lit(None).cast(rows.schema["turn"].dataType)
    rows = rows.union(conversations.select("conv_id", no_turn)).where("conv_id is not null")
    paths = rows.groupBy("conv_id").agg(_with_keys(F.array_sort(F.collect_list("turn"))).alias("path"))
    return paths.select("conv_id", "path", _last_key(F.col("path")).alias("end"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = ((end, piece["conv_id"].to_pylist()) for end, piece in pieces(batches, "end"))
    yield from record_batches(((end, ids[0], ",".join(map(str, ids))) for end, ids in found), ("end", "first", "ids"))


def _digest(parts: Iterator[pa.RecordBatch]) -> str:
    state, comma = sha256(), b""
    for part in parts:
        for ids in part["ids"].to_pylist():
            state.update(comma + ids.encode())
            comma = b","
    return state.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from record_batches(((end, _digest(parts)) for end, parts in runs(batches, "end")), ("end", "ends_sha256"))


def member_digests(paths: DataFrame) -> DataFrame:
    """Per ``end``, the SHA-256 of its ascending conversation ids, joined by commas.

    The ids are sorted and joined piece by piece in many tasks; only the hash itself, which
    has to read them in order, runs through all ids of an ``end``.
    """
    ranged = paths.select("end", "conv_id").repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id")
    joined = ranged.mapInArrow(_joined_ids, "end binary, first long, ids string")
    return sorted_rows(joined, "end", "first").mapInArrow(_digests, "end binary, ends_sha256 string")


def distinct_sequences(paths: DataFrame) -> DataFrame:
    """A row per distinct conversation: its members, and how many of its first turns others share."""
    sequences = stored(paths.groupBy("end").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("path").alias("path")))
    places = sequences.select("end", F.explode("path.key").alias("key"))
    own = places.groupBy("key").agg(F.count("*").alias("n"), F.min("end").alias("end")).where("n = 1")
    own = own.groupBy("end").agg(F.count("*").cast("int").alias("own"))
    size = F.size("path")
    return (sequences.join(own, "end", "left").join(member_digests(paths), "end")
            .select("n_convs", "conv_id", "path", "ends_sha256", (size - F.coalesce("own", F.lit(0))).alias("shared")))


def _own_nodes(sequences: DataFrame) -> DataFrame:
    """The nodes that only one distinct conversation reaches."""
    last = F.col("depth") == F.size("path")
    rows = sequences.select("*", F.posexplode("path").alias("at", "turn")).where("at >= shared").withColumn(
        "depth", F.col("at") + 1)
    below = F.element_at("path", -1)["upto"] - _upto(F.col("path"), F.col("at"))
    return rows.select(
        F.col("turn.key").alias("key"),
        F.when(F.col("at") == F.col("shared"), F.when(F.col("at") == 0, F.lit(ROOT)).otherwise(
            F.get("path", F.col("at") - 1)["key"])).alias("parent_key"),
        "conv_id", "depth", "n_convs", F.when(last, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"),
        ((F.col("n_convs") - 1) * below).alias("saved_tokens"), F.when(last, F.col("ends_sha256")).alias("ends_sha256"))


def _arriving(sequences: DataFrame, depth: int) -> DataFrame:
    """The conversations that end at ``depth``, or whose own turns begin below it."""
    length, path = F.size("path"), F.col("path")
    below = length > depth
    return sequences.where(F.col("shared") == depth).select(
        F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs", below.cast("int").alias("n_children"),
        below.cast("int").alias("n_leaves"),
        F.when(below, (F.col("n_convs") - 1) * (F.element_at(path, -1)["upto"] - _upto(path, F.lit(depth)))
               ).otherwise(0).alias("saved_tokens"),
        F.when(~below, F.col("ends_sha256")).alias("ends_sha256"))


def _merged(rows: DataFrame, depth: int) -> DataFrame:
    """The nodes at ``depth`` of conversations and nodes cut down to as many turns."""
    path, d = F.col("path"), F.lit(depth)
    nodes = rows.groupBy(_last_key(path).alias("key")).agg(
        F.any_value("path").alias("path"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.max("ends_sha256").alias("ends_sha256"))
    own = (F.col("n_convs") - 1) * (_upto(path, d) - _upto(path, F.greatest(d - 1, F.lit(0))))
    return nodes.withColumn("saved_tokens", F.col("below") + own).drop("below")


def _shared_nodes(sequences: DataFrame) -> DataFrame:
    """The nodes that several distinct conversations reach, and the root."""
    spark, path = sequences.sparkSession, new_work_dir(sequences.sparkSession, "conversation-tree")
    sequences.write.partitionBy("shared").parquet(f"{path}/sequences")
    deepest = sequences.agg(F.max("shared")).first()[0] or 0
    read = spark.read.schema(sequences.schema).parquet(f"{path}/sequences")
    left = None
    for depth in range(deepest, -1, -1):
        rows = _arriving(read, depth)
        if left is not None:
            rows = rows.unionByName(left.select(
                F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves",
                "saved_tokens", F.lit(None).cast("string").alias("ends_sha256")))
        _merged(rows, depth).write.parquet(f"{path}/nodes/depth={depth}")
        left = spark.read.parquet(f"{path}/nodes/depth={depth}")
    parent = F.when(F.col("depth") > 0, F.when(F.col("depth") == 1, F.lit(ROOT)).otherwise(
        F.get("path", F.col("depth") - 2)["key"]))
    return spark.read.parquet(f"{path}/nodes").withColumn("parent_key", parent).select(*_NODE)


def shared_beginnings(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """A row per node of the tree.

    ``conversations`` names every conversation by ``conv_id``, also those without turns;
    ``turns`` has ``conv_id, turn, role, text``. A node is called by ``conv_id``, its smallest
    member, and its ``depth``. ``n_convs`` counts its members, ``n_children`` and ``n_leaves``
    the nodes right below and the childless ones at or below it. ``saved_tokens`` is the text,
    in characters, that its members repeat at or below it, and ``ends_sha256`` a checksum of
    the members without further turns.
    """
    paths = stored(conversation_paths(conversations, turns))
    sequences = stored(distinct_sequences(paths))
    own, shared = _own_nodes(sequences), _shared_nodes(sequences)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = own.where("parent_key is not null").unionByName(shared.where("depth > 0")).join(parents, "parent_key")
    others = own.where("parent_key is null").withColumn("parent_conv_id", F.col("conv_id")).unionByName(
        shared.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    numbers = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return below_shared.unionByName(others).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id",
        *(F.col(n).cast("bigint").alias(n) for n in numbers),
        F.coalesce("ends_sha256", F.sha2(F.lit(ROOT), 256)).alias("ends_sha256"))
