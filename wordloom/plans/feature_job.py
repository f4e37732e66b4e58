"""End-to-end hashed TF-IDF job over gzipped JSON-lines crawl shards.

Reads the shards with the declared record schema (no inference), collapses
repeated deliveries by ``doc_key``, treats malformed lines and missing text
as empty documents, tokenizes once, fits IDF weights on the corpus and
writes, under one output folder:

- ``idf/``: the fitted weights with ``N`` and the width, for later scoring;
- ``features/``: ``(doc_key, bucket, tfidf)`` rows;
- ``metrics/``: the one-record run summary (JSON);
- ``report/``: the text report of the first 20 documents;
- ``parse_errors/``: the number of lines that did not parse into a keyed record.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..sources.crawl import documents, read_json_shards
from .tfidf import (METRICS_SCHEMA, NUM_FEATURES, fit_documents_idf, read_feature_report, report_rows,
                    run_metrics, transform_documents, write_report)


def tfidf_feature_job(spark: SparkSession, shards_path: str, out_dir: str,
                      num_features: int = NUM_FEATURES, report_size: int = 20) -> DataFrame:
    """Hashed TF-IDF over JSON-lines crawl shards: writes weights, features,
    run metrics, report and parse errors under ``out_dir`` and returns the
    feature table read back."""
    records = read_json_shards(spark, shards_path, with_corrupt=True)
    unkeyed = records.where(F.col("doc_key").isNull() | F.col("_corrupt_record").isNotNull())
    unkeyed.agg(F.count(F.lit(1)).alias("n_unparsed")).write.mode("errorifexists").json(f"{out_dir}/parse_errors")
    docs = documents(records.where(F.col("doc_key").isNotNull()), ["doc_key", "text"]) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    filtered = docs.select("doc_key", tx.remove_stop_tokens(tx.delimited_tokens("text")).alias("filtered_tokens"))
    t0 = time.time()
    model, per_doc = fit_documents_idf(filtered, num_features)
    model.save(f"{out_dir}/idf")
    fit_s = time.time() - t0
    t0 = time.time()
    transform_documents(model, per_doc).write.mode("errorifexists").parquet(f"{out_dir}/features")
    transform_s = time.time() - t0
    features = spark.read.parquet(f"{out_dir}/features")
    (run_metrics(filtered, per_doc.count(), round(fit_s, 3), round(transform_s, 3), num_features)
     .coalesce(1).write.mode("errorifexists").json(f"{out_dir}/metrics"))
    write_report(report_rows(docs, features, report_size, num_features), f"{out_dir}/report")
    return features


def read_job_metrics(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).json(f"{out_dir}/metrics")


def read_job_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_feature_report(spark, f"{out_dir}/report")
