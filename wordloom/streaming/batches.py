"""Exactly-once table output from ``foreachBatch``.

Each micro-batch writes its rows into ``<table>/batch=<id>`` with overwrite.
When a batch is replayed after a failure it rewrites the same folder, so no
row is lost or doubled; the checkpoint records which batches are committed.

A :class:`MergedTable` keeps one row per key. Batches add increments, and every
few batches the increments are merged into a snapshot of the whole table.
Readers take the newest finished snapshot and only the increments after it, so
reading does not get slower as batches pile up.

Jobs that keep their own state in such a table read only what batches older
than the one being written have added, so a replayed batch sees the same
state as its first attempt.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")


def batch_writer(out_dir: str, make: Callable[[DataFrame, int], dict[str, DataFrame]],
                 merged: tuple[MergedTable, ...] = ()):
    """A ``foreachBatch`` function writing each named output of ``make``.

    Outputs with the name of a ``merged`` table are added to it. A batch
    with several outputs is kept until all are written, so it is read once.
    """
    tables = {table.name: table for table in merged}

    def run(batch_df: DataFrame, batch_id: int) -> None:
        outputs = make(batch_df, batch_id)
        if len(outputs) > 1:
            batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, df in outputs.items():
                if name in tables:
                    tables[name].add(df, out_dir, batch_id)
                else:
                    write_batch(df, f"{out_dir}/{name}", batch_id)
        finally:
            batch_df.unpersist()

    return run


def read_table_or_empty(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All batch folders of a table, with a ``batch`` column."""
    try:
        return spark.read.schema(f"{schema}, batch int").parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch int")


def read_before(spark: SparkSession, table_dir: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id``."""
    return read_table_or_empty(spark, table_dir, schema).where(F.col("batch") < batch_id)


@dataclass(frozen=True)
class MergedTable:
    """A table with one row per key below ``<out_dir>/<name>``.

    ``merge`` reduces rows of several batches to one row per key with the same
    columns; rows that are merged already can be merged with further ones.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    #: Batches from one snapshot to the next.
    snapshot_every: int = 10

    def add(self, rows: DataFrame, out_dir: str, batch_id: int) -> None:
        """Write the increments of a batch, and a snapshot when one is due."""
        write_batch(rows, f"{out_dir}/{self.name}/increments", batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            spark, path = rows.sparkSession, f"{out_dir}/{self.name}"
            added = spark.read.schema(self.schema).parquet(f"{path}/increments/batch={batch_id}")
            whole = self.merge(self.read(spark, out_dir, before=batch_id).unionByName(added))
            whole.write.mode("overwrite").parquet(f"{path}/snapshots/upto={batch_id}")
            # Only a snapshot that is listed here is complete.
            write_batch(spark.range(1), f"{path}/finished", batch_id)

    def read(self, spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
        """The current table, or the one that batches older than ``before`` left."""
        path = f"{out_dir}/{self.name}"
        batches = F.lit(True) if before is None else F.col("batch") < before
        finished = read_table_or_empty(spark, f"{path}/finished", "id bigint").where(batches)
        upto = finished.agg(F.max("batch")).first()[0]
        rows = read_table_or_empty(spark, f"{path}/increments", self.schema).where(batches)
        if upto is not None:
            snapshot = spark.read.schema(self.schema).parquet(f"{path}/snapshots/upto={upto}")
            return self.merge(rows.where(F.col("batch") > upto).drop("batch").unionByName(snapshot))
        return self.merge(rows.drop("batch"))


def summed(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge by adding up ``values`` per key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])


def greatest(keys: list[str], values: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping the ``values`` of each key's row that is last in ``order``."""
    def merge(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("last"))
        return last.select(*keys, *[F.col("last")[v].alias(v) for v in values])
    return merge


def run_available(query_builder, checkpoint_dir: str, query_name: str | None = None) -> None:
    """Start a query that processes everything available now, and wait."""
    w = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
