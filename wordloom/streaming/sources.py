"""Streaming sources: crawl records and corpus-file listings landing as
Parquet files in a folder.

Files are taken oldest first, ``files_per_trigger`` at a time, so
micro-batches follow arrival order. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.crawl import CRAWL_SCHEMA

TEXT_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])


def parquet_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                   files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def crawl_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Crawl records arriving as Parquet files."""
    return parquet_stream(spark, landing_dir, CRAWL_SCHEMA, files_per_trigger)


def text_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Corpus-file listings arriving as Parquet files."""
    return parquet_stream(spark, landing_dir, TEXT_FILE_SCHEMA, files_per_trigger)
