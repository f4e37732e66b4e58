"""Feature hashing and inverse document frequency, as tables and as vectors.

Bucket of a token: MurmurHash3 x86 32-bit of its UTF-8 bytes with seed 42,
read as a signed integer, non-negative remainder modulo the width. This is
the hash MLlib's ``HashingTF`` uses, so the hashing runs in that JVM
transformer; Spark SQL's ``hash`` treats trailing bytes differently and would
give other buckets.

Weights: ``idf = ln((N + 1) / (doc_freq + 1))`` and ``tfidf = tf * idf``, with
no normalisation. ``N`` counts every document, also those with no tokens; a
bucket never seen in fitting weighs ``ln(N + 1)``. The weight table always
has one row per bucket, so it is bounded by the feature width, not by the
data, and can be broadcast when the width is moderate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_NUM_FEATURES = 20000

# Widths up to this many buckets are broadcast when weights are applied
# (about 12 bytes a bucket); wider weight tables are joined by shuffle.
BROADCAST_MAX_FEATURES = 4_000_000


def add_hashed_tf(df: DataFrame, tokens_col: str = "filtered_tokens", out_col: str = "tf_vec",
                  num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Add a sparse count vector of width ``num_features`` (MLlib vector)."""
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=num_features).transform(df)


def sparse_parts(vec_col: str) -> tuple:
    """``(indices, values)`` array columns of a sparse MLlib vector column."""
    u = F.unwrap_udt(F.col(vec_col))
    return u.getField("indices"), u.getField("values")


def hashed_tf_table(df: DataFrame, key: str | list[str], tokens_col: str = "filtered_tokens",
                    num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(*key, bucket int, tf bigint)``: one row per document and used bucket.

    Counting happens inside each row's vector, so no shuffle is needed.
    """
    keys = [key] if isinstance(key, str) else list(key)
    v = add_hashed_tf(df.select(*keys, tokens_col), tokens_col, "_tf", num_features)
    idx, vals = sparse_parts("_tf")
    return (v.select(*keys, F.inline(F.arrays_zip(idx.alias("bucket"), vals.alias("tf"))))
            .select(*keys, F.col("bucket").cast("int"), F.col("tf").cast("bigint")))


def term_buckets(terms: DataFrame, term_col: str = "term",
                 num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Add ``bucket int``: the hash bucket of each term."""
    v = add_hashed_tf(terms.withColumn("_one", F.array(F.col(term_col))), "_one", "_tf", num_features)
    idx, _ = sparse_parts("_tf")
    return v.withColumn("bucket", idx.getItem(0).cast("int")).drop("_one", "_tf")


@dataclass(frozen=True)
class IdfModel:
    """Fitted IDF weights: ``weights(bucket int, doc_freq bigint, idf double)``
    with one row per bucket, and the number of documents fitted on."""

    weights: DataFrame
    n_docs: int
    num_features: int

    def lookup(self) -> DataFrame:
        """``(bucket, idf)``, broadcast when the width is within bounds."""
        w = self.weights.select("bucket", "idf")
        return F.broadcast(w) if self.num_features <= BROADCAST_MAX_FEATURES else w

    def transform(self, tf_table: DataFrame) -> DataFrame:
        """``tf_table`` with ``tfidf = tf * idf(bucket)``; zero weights kept."""
        return (tf_table.join(self.lookup(), "bucket", "inner")
                .withColumn("tfidf", F.col("tf") * F.col("idf")).drop("idf"))

    def save(self, path: str) -> None:
        """Store the weights with ``N`` and the width, for later scoring."""
        (self.weights.withColumn("n_docs", F.lit(self.n_docs).cast("bigint"))
         .withColumn("num_features", F.lit(self.num_features))
         .coalesce(1).write.mode("errorifexists").parquet(path))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IdfModel":
        t = spark.read.parquet(path)
        head = t.select("n_docs", "num_features").limit(1).collect()
        if not head:
            raise ValueError(f"no IDF weights at {path}")
        return IdfModel(t.select("bucket", "doc_freq", "idf"), int(head[0][0]), int(head[0][1]))


def idf_weights(spark: SparkSession, doc_freq: DataFrame, n_docs: int,
                num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket ``0..num_features-1``.

    ``doc_freq`` is a ``(bucket, doc_freq)`` table; missing buckets get 0.
    """
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    n = F.lit(float(n_docs))
    return (buckets.join(doc_freq, "bucket", "left")
            .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"))
            .withColumn("idf", F.log((n + 1.0) / (F.col("doc_freq") + 1.0))))


def fit_idf(tf_table: DataFrame, n_docs: int, num_features: int = DEFAULT_NUM_FEATURES) -> IdfModel:
    """Fit IDF weights on a ``(doc, bucket, tf)`` table of ``n_docs`` documents.

    Each (document, bucket) row is unique, so the document frequency is a row
    count per bucket, which Spark combines on the map side: at most
    ``num_features`` rows per partition cross the shuffle.
    """
    spark = tf_table.sparkSession
    df = tf_table.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    return IdfModel(idf_weights(spark, df, n_docs, num_features), n_docs, num_features)
