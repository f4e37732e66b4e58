"""Hashed TF-IDF jobs over the crawl corpus.

The flow is tokenize (delimited) -> drop stop words -> hash into a fixed
number of buckets -> fit document frequencies -> weight. Token lists are
computed once per document and persisted between fitting and transforming.
The weight table has exactly one row per bucket, so its size is set by the
feature width and it is broadcast to the tasks that apply it.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import hashing as hs
from ..operators.tokens import token_rows
from ..operators.vocabulary import CountVectorizer, fit_vocabulary
from ..session import new_work_dir, stored
from ..sources.crawl import read_crawl_records
from .corpus import crawl_documents, explode_terms, filtered_token_docs

NUM_FEATURES = hs.DEFAULT_NUM_FEATURES


def hashing_tf(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(doc_key, bucket, tf)``: filtered tokens counted per hash bucket."""
    return hs.hashed_tf_table(filtered_token_docs(spark, base_dir), "doc_key", "filtered_tokens", num_features)


def _tf_rows(per_doc: DataFrame) -> DataFrame:
    return (per_doc.select("doc_key", F.inline("bt"))
            .select("doc_key", F.col("bucket").cast("int"), F.col("tf").cast("bigint")))


def fit_documents_idf(docs: DataFrame, num_features: int = NUM_FEATURES,
                      cutoff: str | None = None) -> tuple[hs.IdfModel, DataFrame]:
    """Fit IDF weights on ``(doc_key, filtered_tokens[, crawled_at])`` rows.

    Returns the model and the persisted per-document bucket counts of all
    documents, so they can be transformed without tokenizing again. With
    ``cutoff`` only documents crawled before it are fitted on (null crawl time
    excluded); all documents are still kept for the transform.
    """
    fit_flag = (F.coalesce(F.col("crawled_at") < F.to_timestamp(F.lit(cutoff)), F.lit(False))
                if cutoff is not None else F.lit(True))
    flagged = docs.select("doc_key", "filtered_tokens", fit_flag.alias("_fit"))
    v = hs.add_hashed_tf(flagged, "filtered_tokens", "_tf", num_features)
    idx, vals = hs.sparse_parts("_tf")
    per_doc = (v.select("doc_key", "_fit", F.arrays_zip(idx.alias("bucket"), vals.alias("tf")).alias("bt"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    fit_docs = per_doc.where("_fit")
    n_docs = fit_docs.count()
    model = hs.fit_idf(_tf_rows(fit_docs), n_docs, num_features)
    return model, per_doc


def fit_corpus_idf(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES,
                   cutoff: str | None = None) -> tuple[hs.IdfModel, DataFrame]:
    """:func:`fit_documents_idf` over the crawl corpus of a table folder."""
    cols = ["crawled_at"] if cutoff is not None else []
    return fit_documents_idf(filtered_token_docs(spark, base_dir, cols), num_features, cutoff)


def transform_documents(model: hs.IdfModel, per_doc: DataFrame) -> DataFrame:
    """``(doc_key, bucket, tfidf)`` rows of persisted per-document counts."""
    return model.transform(_tf_rows(per_doc)).select("doc_key", "bucket", "tfidf")


def fit_idf(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(bucket, doc_freq, idf)`` for every bucket, fitted on all documents."""
    model, _ = fit_corpus_idf(spark, base_dir, num_features)
    return model.weights


def apply_idf(spark: SparkSession, base_dir: str, cutoff: str = "2026-02-01 00:00:00",
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Weights fitted on documents crawled before ``cutoff``, applied to all."""
    model, per_doc = fit_corpus_idf(spark, base_dir, num_features, cutoff=cutoff)
    return model.transform(_tf_rows(per_doc)).select("doc_key", "bucket", "tfidf")


def tfidf_fit_transform(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Fit on the whole corpus and transform the same corpus.

    The documents are tokenized and hashed once; both the fit and the
    transform read the persisted counts.
    """
    model, per_doc = fit_corpus_idf(spark, base_dir, num_features)
    return model.transform(_tf_rows(per_doc)).select("doc_key", "bucket", "tfidf")


def count_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows as loaded, distinct documents, and documents the transform returns."""
    records = read_crawl_records(spark, base_dir)
    loaded = records.agg(F.count(F.lit(1)).alias("n_loaded"),
                         F.count_distinct("doc_key").alias("n_documents"))
    _, vectors = tfidf_vectors(spark, base_dir)
    n_transformed = vectors.count()
    return loaded.select(F.col("n_loaded").cast("bigint"), F.col("n_documents").cast("bigint"),
                         F.lit(n_transformed).cast("bigint").alias("n_transformed"))


def _hashed_terms(spark: SparkSession, base_dir: str, num_features: int) -> DataFrame:
    """Distinct filtered tokens (one-character ones included) with their bucket."""
    docs = filtered_token_docs(spark, base_dir)
    terms = token_rows(docs, [], F.col("filtered_tokens"), with_pos=False).distinct()
    return hs.term_buckets(terms, "term", num_features)


def hash_collision_check(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Whether the width is below the vocabulary, and measured bucket sharing.

    One pass: distinct hashed terms are grouped per bucket, then summed into
    a single row.
    """
    per_bucket = (_hashed_terms(spark, base_dir, num_features)
                  .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(F.length("term") > 1).alias("n_long")))
    return (per_bucket.agg(F.coalesce(F.sum("n_long"), F.lit(0)).cast("bigint").alias("vocab_size"),
                           F.count(F.lit(1)).cast("bigint").alias("used_buckets"),
                           F.count_if(F.col("n") >= 2).cast("bigint").alias("shared_buckets"))
            .select("vocab_size", F.lit(num_features).alias("num_features"),
                    (F.lit(num_features) < F.col("vocab_size")).alias("collisions_expected"),
                    "used_buckets", "shared_buckets"))


def bucket_term_listing(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Buckets shared by two or more distinct terms, with those terms sorted."""
    per_bucket = (_hashed_terms(spark, base_dir, num_features)
                  .groupBy("bucket").agg(F.count(F.lit(1)).cast("bigint").alias("n_terms"),
                                         F.sort_array(F.collect_list("term")).alias("terms")))
    return per_bucket.where(F.col("n_terms") >= 2)


def top_tfidf_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per document, the ``k`` terms with the highest unhashed TF-IDF score.

    Term counts per document are combined first; document frequencies come
    from those rows; the join on ``term`` is skew-split by adaptive execution
    for frequent terms; the ranking window is partitioned by document.
    """
    docs = stored(filtered_token_docs(spark, base_dir))
    n_docs = docs.count()
    counts = (token_rows(docs, "doc_key", F.col("filtered_tokens"), with_pos=False)
              .groupBy("doc_key", "term").agg(F.count(F.lit(1)).alias("n")))
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = F.lit(float(n_docs))
    scored = counts.join(dfreq, "term").select(
        "doc_key", "term", (F.col("n") * F.log((n + 1.0) / (F.col("df") + 1.0))).alias("score"))
    w = Window.partitionBy("doc_key").orderBy(F.col("score").desc(), F.col("term"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("doc_key", "rank", "term", "score"))


def tfidf_vectors(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES,
                  docs: DataFrame | None = None):
    """The transformed corpus in vector form, fitted with MLlib's ``IDF``.

    Returns ``(idf_model, df)`` where ``df`` has one row per document with its
    text, token lists and sparse ``features`` vector. MLlib fits document
    frequencies with a tree aggregation of per-partition counts, so only
    ``num_features`` numbers per partition travel.
    """
    base = docs if docs is not None else crawl_documents(spark, base_dir)
    d = base.select("doc_key", "text", tx.delimited_tokens("text").alias("tokens"))
    d = d.withColumn("filtered_tokens", tx.remove_stop_tokens(F.col("tokens")))
    d = hs.add_hashed_tf(d, "filtered_tokens", "raw_features", num_features).persist(StorageLevel.MEMORY_AND_DISK)
    model = IDF(inputCol="raw_features", outputCol="features").fit(d)
    return model, model.transform(d)


def tfidf_document_vectors_frame(vectors: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    idx, vals = hs.sparse_parts("features")
    return vectors.select("doc_key", "text", "tokens", "filtered_tokens",
                          F.lit(num_features).alias("num_features"),
                          idx.alias("indices"), vals.alias("values"))


def tfidf_document_vectors(spark: SparkSession, base_dir: str, num_features: int = NUM_FEATURES,
                           out_dir: str | None = None) -> DataFrame:
    """Write the vector table (one row per document) and return it read back."""
    _, vectors = tfidf_vectors(spark, base_dir, num_features)
    out = out_dir or new_work_dir(spark, "tfidf_vectors")
    tfidf_document_vectors_frame(vectors, num_features).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def vector_text(indices, values, num_features: int = NUM_FEATURES):
    """``(width,[i1,i2,...],[v1,v2,...])`` with values at six decimals."""
    return F.format_string("(%d,[%s],[%s])", F.lit(num_features),
                           F.array_join(F.transform(indices, lambda i: i.cast("string")), ","),
                           F.array_join(F.transform(values, lambda v: F.format_string("%.6f", v)), ","))


# Text report of the first records: a record is separated from the next by
# the ASCII record separator, so previews may hold line breaks.
REPORT_RECORD_SEP = "\x1e"
_REPORT_PATTERN = r"(?s)^Record (\d+) \(doc_key (-?\d+)\)\nTF-IDF Vector: ([^\n]*)\nOriginal Text: (.*)$"


def report_rows(docs: DataFrame, features: DataFrame, n: int = 20,
                num_features: int = NUM_FEATURES) -> DataFrame:
    """``(record_no, doc_key, preview, vector_text)`` for the ``n`` smallest keys.

    ``docs`` holds ``(doc_key, text)``; ``features`` the ``(doc_key, bucket,
    tfidf)`` rows. Only the chosen documents' rows are gathered, at most
    ``num_features`` per document.
    """
    first = docs.select("doc_key", "text").orderBy("doc_key").limit(n)
    vec = (features.join(first.select("doc_key"), "doc_key", "left_semi")
           .groupBy("doc_key").agg(F.array_sort(F.collect_list(F.struct("bucket", "tfidf"))).alias("e")))
    j = first.join(vec, "doc_key", "left")
    idx = F.coalesce(F.col("e.bucket"), F.array().cast("array<int>"))
    vals = F.coalesce(F.col("e.tfidf"), F.array().cast("array<double>"))
    # At most n rows reach this window: it numbers the report's own records.
    w = Window.orderBy("doc_key")
    return j.select(F.row_number().over(w).alias("record_no"), "doc_key",
                    F.concat(tx.preview("text", 100), F.lit("...")).alias("preview"),
                    vector_text(idx, vals, num_features).alias("vector_text"))


def write_report(rows: DataFrame, out: str) -> None:
    """Write report rows as a text file, one record per separator."""
    text = F.format_string("Record %d (doc_key %d)\nTF-IDF Vector: %s\nOriginal Text: %s",
                           "record_no", "doc_key", "vector_text", "preview")
    (rows.orderBy("record_no").select(text.alias("value")).coalesce(1)
     .write.mode("errorifexists").option("lineSep", REPORT_RECORD_SEP).text(out))


def write_feature_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, n: int = 20,
                         num_features: int = NUM_FEATURES) -> DataFrame:
    """Write the report of the first ``n`` documents as a text file and return
    its records read back. Weights are fitted on the whole corpus."""
    docs = stored(crawl_documents(spark, base_dir))
    filtered = docs.select("doc_key", tx.remove_stop_tokens(tx.delimited_tokens("text")).alias("filtered_tokens"))
    model, per_doc = fit_documents_idf(filtered, num_features)
    out = out_dir or new_work_dir(spark, "feature_report")
    write_report(report_rows(docs, transform_documents(model, per_doc), n, num_features), out)
    return read_feature_report(spark, out)


def read_feature_report(spark: SparkSession, path: str) -> DataFrame:
    recs = spark.read.option("lineSep", REPORT_RECORD_SEP).text(path)
    p = _REPORT_PATTERN
    return recs.select(F.regexp_extract("value", p, 1).cast("int").alias("record_no"),
                       F.regexp_extract("value", p, 2).cast("bigint").alias("doc_key"),
                       F.regexp_extract("value", p, 4).alias("preview"),
                       F.regexp_extract("value", p, 3).alias("vector_text"))


def run_metrics(docs: DataFrame, n_docs: int, fit_seconds: float | None = None,
                transform_seconds: float | None = None, num_features: int = NUM_FEATURES) -> DataFrame:
    """One row: documents, vocabulary size, width, collision note, durations.

    ``docs`` holds ``(doc_key, filtered_tokens)``.
    """
    vocab = (explode_terms(docs).select("term").distinct()
             .agg(F.count(F.lit(1)).cast("bigint").alias("vocab_size")))
    return vocab.select(F.lit(n_docs).cast("bigint").alias("n_docs"), "vocab_size",
                        F.lit(num_features).alias("num_features"),
                        (F.lit(num_features) < F.col("vocab_size")).alias("collisions_expected"),
                        F.lit(fit_seconds).cast("double").alias("fit_seconds"),
                        F.lit(transform_seconds).cast("double").alias("transform_seconds"))


METRICS_SCHEMA = ("n_docs bigint, vocab_size bigint, num_features int, collisions_expected boolean, "
                  "fit_seconds double, transform_seconds double")


def write_run_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      num_features: int = NUM_FEATURES) -> DataFrame:
    """Fit and transform the corpus, timing both, then write the run summary
    as a one-record JSON file and return it read back."""
    docs = stored(filtered_token_docs(spark, base_dir))
    t0 = time.time()
    model, per_doc = fit_documents_idf(docs, num_features)
    model.weights.persist(StorageLevel.MEMORY_AND_DISK).count()
    fit_s = time.time() - t0
    t0 = time.time()
    features = transform_documents(model, per_doc).persist(StorageLevel.MEMORY_AND_DISK)
    features.count()
    transform_s = time.time() - t0
    out = out_dir or new_work_dir(spark, "run_metrics")
    run_metrics(docs, per_doc.count(), round(fit_s, 3), round(transform_s, 3), num_features) \
        .coalesce(1).write.mode("errorifexists").json(out)
    features.unpersist()
    model.weights.unpersist()
    return spark.read.schema(METRICS_SCHEMA).json(out)


def write_pipeline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run summary without the durations, which differ from run to run;
    the written file has them."""
    return write_run_metrics(spark, base_dir).select("n_docs", "vocab_size", "num_features", "collisions_expected")


def count_vectors(spark: SparkSession, base_dir: str, cutoff: str = "2026-02-01 00:00:00") -> DataFrame:
    """Word-punctuation counts of every document against a vocabulary fitted
    on the documents crawled before ``cutoff``; unknown tokens are ignored."""
    docs = crawl_documents(spark, base_dir, ["doc_key", "text", "crawled_at"])
    toks = docs.select("doc_key", "crawled_at", tx.word_punct_tokens("text").alias("tokens")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_vocabulary(toks.where(F.col("crawled_at") < F.to_timestamp(F.lit(cutoff))))
    return model.transform(toks, "doc_key")


def _ascii_letter_runs(text: str) -> list[str]:
    """A user-style tokenizer: runs of ASCII letters, case kept."""
    import re

    return re.findall(r"[A-Za-z]+", text)


def custom_tokenizer_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag-of-words with a plain Python tokenizer used for fit and transform."""
    docs = crawl_documents(spark, base_dir)
    _, counts = CountVectorizer(_ascii_letter_runs, python=True).fit_transform(docs)
    return counts
