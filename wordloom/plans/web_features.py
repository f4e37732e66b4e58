"""Hashed TF-IDF features of JSON-lines text, whatever its fields are called."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tx
from ..operators import hashing as hs
from ..session import stored


def json_text_features(spark: SparkSession, path: str, schema: T.StructType | str, text_field: str, key_field: str,
                       out_dir: str, num_features: int = hs.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Write and return ``(doc_id string, bucket int, tfidf double)``.

    ``schema`` describes the lines below ``path``; ``text_field`` and ``key_field`` name the
    text and the record key, with dots for nested fields (``page.content``). Records with the
    same key count once, one without text is an empty document. Lines without a key, such as
    broken ones, are left out; their number is written to ``<out_dir>/left_out``.

    Texts are cut and hashed where they are read, so repeated records are found by shuffling
    keys and counts only.
    """
    records = spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
    tokens = records.select(F.col(key_field).cast("string").alias("doc_id"),
                            tx.remove_stop_tokens(tx.delimited_tokens(F.col(text_field))).alias("filtered_tokens"))
    hashed = hs.add_hashed_tf(tokens, "filtered_tokens", "counts", num_features)
    docs = stored(hashed.groupBy("doc_id").agg(F.count("*").alias("records"), F.any_value("counts").alias("counts")))
    unkeyed = docs.where("doc_id is null").agg(F.coalesce(F.sum("records"), F.lit(0)).alias("lines"))
    unkeyed.write.json(f"{out_dir}/left_out")

    keyed = docs.where("doc_id is not null")
    buckets, counts = hs.sparse_parts("counts")
    tf = keyed.select("doc_id", F.inline(F.arrays_zip(buckets.alias("bucket"), counts.alias("tf"))))
    model = hs.fit_idf(tf, keyed.count(), num_features)
    model.transform(tf).select("doc_id", "bucket", "tfidf").write.parquet(f"{out_dir}/features")
    return spark.read.parquet(f"{out_dir}/features")
