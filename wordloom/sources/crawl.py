"""Crawl-record sources: the record table, its documents, and JSON-lines shards.

A crawl record can be delivered more than once; copies repeat the whole row.
A *document* is one distinct ``doc_key``. :func:`documents` collapses repeated
deliveries with an aggregate on the key, which Spark pre-aggregates on the
map side, so even a key delivered millions of times shuffles only one row per
input partition. Text columns make it a sort-based aggregate; jobs that need
little of a text use :func:`distinct_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import read_table

# The declared schema of a crawl record; JSON shards are read with it, never
# with inference.
CRAWL_SCHEMA = T.StructType([
    T.StructField("doc_key", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("shard", T.StringType()),
])

CRAWL_COLUMNS = [f.name for f in CRAWL_SCHEMA.fields]


def read_crawl_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The crawl-record table of a folder of Parquet tables."""
    return read_table(spark, base_dir, "crawl_records")


def with_arrival_order(records: DataFrame) -> DataFrame:
    """Add ``arrival``: the row's position in its Parquet file (table order).

    Uses the scan's ``_metadata.row_index``, so no sort or window is needed.
    Positions are unique within one file, which is how the record table is
    delivered.
    """
    return records.select("*", F.col("_metadata.row_index").alias("arrival"))


def documents(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``doc_key``.

    Repeated deliveries are identical, so keeping any copy is exact. Only the
    requested columns travel through the shuffle. The result is hash
    partitioned by ``doc_key``, so later per-document grouping (a key that
    starts with ``doc_key``) needs no further shuffle; copies of a hot key
    are dropped on the map side before the shuffle.
    """
    cols = columns or CRAWL_COLUMNS
    if "doc_key" not in cols:
        cols = ["doc_key"] + list(cols)
    return records.select(*cols).dropDuplicates(["doc_key"])


def distinct_documents(summaries: DataFrame) -> DataFrame:
    """One row per ``doc_key`` of rows computed from single records.

    Copies of a record give equal rows, so jobs with small results per document
    compute them first and shuffle those instead of texts.
    """
    return summaries.dropDuplicates(["doc_key"])


def write_json_shards(records: DataFrame, out_dir: str) -> None:
    """Write records as gzipped JSON lines, one folder of files per shard value.

    Timestamps are ISO-8601 with microseconds in UTC; nulls are written as
    JSON null so that a read with the declared schema restores them.
    """
    (records.select(*CRAWL_COLUMNS, F.col("shard").alias("shard_part"))
     .write.mode("errorifexists")
     .partitionBy("shard_part")
     .option("compression", "gzip")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreNullFields", "false")
     .json(out_dir))


def read_json_shards(spark: SparkSession, path: str, with_corrupt: bool = False) -> DataFrame:
    """Read JSON-lines crawl shards with the declared schema (no inference).

    With ``with_corrupt`` a ``_corrupt_record`` column keeps lines that fail to
    parse; otherwise such lines arrive with null fields. Partition folders
    written by :func:`write_json_shards` are not read back as a column.
    """
    schema = CRAWL_SCHEMA
    if with_corrupt:
        schema = T.StructType(CRAWL_SCHEMA.fields + [T.StructField("_corrupt_record", T.StringType())])
    reader = (spark.read.schema(schema)
              .option("mode", "PERMISSIVE")
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
              .option("recursiveFileLookup", "true"))
    if with_corrupt:
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.json(path)
