"""Session and storage helpers.

Jobs that write intermediate or output tables put them under the shared
folder named by the session's ``spark.checkpoint.dir`` setting; on a cluster
that is a shared file system or object store, so every executor and a
restarted application see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "wordloom",
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE with skew-join
    splitting, Arrow transfer, RocksDB streaming state, no UI).

    ``master`` and ``shuffle_partitions`` are left to the launcher and the
    cluster's defaults unless given; adaptive execution coalesces small
    shuffle partitions and splits skewed ones at run time.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Streaming state (seen document keys, per-url versions) lives in
        # RocksDB on local disk, not on the JVM heap, so it can outgrow memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a folder
    that only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str = "shared-step") -> DataFrame:
    """``rows`` written to a fresh work folder and read back.

    For steps that several parts of one job read. Unlike a cached table the copy
    survives lost executors, and later jobs of the session do not pick it up.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet input table in a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str):
    return spark.read.parquet(table_path(base_dir, name))
