"""Streaming and incremental jobs over crawl records and corpus-file listings.

Every ``run_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder, processes everything available and returns; running it
again later continues from the checkpoint with only the new input. Every
``read_*`` function returns the job's current result from its output folder.

Repeated deliveries of a crawl record repeat the whole row and may arrive
at any later time, so deduplication keeps every document key seen in the
streaming state store (checkpointed with the query; use the RocksDB state
store provider for large key sets). When the feed is known to deliver first
copies in rising arrival time, ``dedup_deliveries(stream, delay=...)`` bounds
that state with a watermark instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import hashing as hs
from ..operators.tokens import token_rows
from ..operators.vocabulary import number_in_order
from ..sources.crawl import CRAWL_COLUMNS
from ..sources.text_files import with_decoded
from .batches import MergedTable, batch_writer, greatest, read_before, read_table_or_empty, run_available, summed

LATE_AFTER = "INTERVAL 48 HOURS"


def dedup_deliveries(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop repeated deliveries of crawl records.

    Without ``delay`` every key stays in state, which is exact for any
    arrival order. With ``delay``, keys are kept only while their arrival time
    is within ``delay`` of the newest one; copies behind the watermark are
    dropped as late, which is exact only when first deliveries arrive in
    rising arrival time.
    """
    if delay is None:
        return stream.dropDuplicates(["doc_key"])
    return stream.withWatermark("ingested_at", delay).dropDuplicates(["doc_key", "ingested_at"])


def _filtered_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("filtered_tokens", tx.remove_stop_tokens(tx.delimited_tokens("text")))


def _too_late() -> F.Column:
    return F.col("crawled_at").isNull() | (F.col("crawled_at") < F.col("ingested_at") - F.expr(LATE_AFTER))


# ------------------------------------------------------------ deduplication

def run_dedup_records(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append each record's first delivery to ``<out_dir>/records``.

    The Parquet file sink commits files together with the checkpoint, so a
    restart neither loses nor repeats rows.
    """
    q = (dedup_deliveries(stream).select(*CRAWL_COLUMNS).writeStream.format("parquet")
         .option("path", f"{out_dir}/records").outputMode("append"))
    run_available(q, checkpoint_dir)


def read_dedup_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/records")


# ------------------------------------------------------------- TF-IDF stream

def run_tfidf_features(stream: DataFrame, model: hs.IdfModel, out_dir: str, checkpoint_dir: str) -> None:
    """Weight each new document's hashed counts with stored IDF weights and
    append ``(doc_key, bucket, tfidf)`` rows to ``<out_dir>/features``."""
    docs = _filtered_tokens(dedup_deliveries(stream).select("doc_key", "ingested_at", "text"))
    tf = hs.hashed_tf_table(docs, "doc_key", "filtered_tokens", model.num_features)
    out = model.transform(tf).select("doc_key", "bucket", "tfidf")
    q = out.writeStream.format("parquet").option("path", f"{out_dir}/features").outputMode("append")
    run_available(q, checkpoint_dir)


def read_tfidf_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/features")


# ----------------------------------------------------- windowed term counts

DAILY_TERMS = MergedTable("counts", "window_start timestamp, term string, n bigint", summed(["window_start", "term"], ["n"]))
LATE_RECORDS = MergedTable("late", "day date, n_late bigint", summed(["day"], ["n_late"]))


def _daily_term_increments(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    late = batch.where(_too_late())
    kept = _filtered_tokens(batch.where(~_too_late()).select("crawled_at", "text"))
    days = kept.select(F.date_trunc("day", "crawled_at").alias("window_start"), "filtered_tokens")
    terms = (token_rows(days, "window_start", F.col("filtered_tokens"), with_pos=False)
             .where(F.length("term") > 1))
    return {
        "counts": terms.groupBy("window_start", "term").agg(F.count(F.lit(1)).alias("n")),
        "late": late.groupBy(F.to_date("ingested_at").alias("day")).agg(F.count(F.lit(1)).alias("n_late")),
    }


def run_daily_term_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Per UTC day of crawl time and term, occurrences over the stream.

    Records crawled more than 48 hours before they arrived (or without a
    crawl time) are dropped and counted per arrival day in ``late``. Each
    micro-batch writes its increments; the result is their sum.
    """
    q = dedup_deliveries(stream).writeStream.foreachBatch(
        batch_writer(out_dir, _daily_term_increments, (DAILY_TERMS, LATE_RECORDS)))
    run_available(q, checkpoint_dir)


def read_daily_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return DAILY_TERMS.read(spark, out_dir)


def read_late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return LATE_RECORDS.read(spark, out_dir)


HOST_HOURS = MergedTable("counts", "host string, window_start timestamp, n_documents bigint, n_tokens bigint",
                         summed(["host", "window_start"], ["n_documents", "n_tokens"]))


def _host_hour_increments(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    kept = batch.where(~_too_late() & F.col("host").isNotNull())
    per = kept.select("host", F.date_trunc("hour", "crawled_at").alias("window_start"),
                      F.size(tx.delimited_tokens("text")).alias("nt"))
    return {"counts": per.groupBy("host", "window_start").agg(
        F.count(F.lit(1)).alias("n_documents"), F.sum("nt").cast("bigint").alias("n_tokens"))}


def run_host_hourly_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Per host and hour of crawl time: documents and delimited tokens.

    Increments are combined per (host, hour) inside each micro-batch before
    they are written, so a host with a large share of the stream writes one
    row per hour and batch.
    """
    q = dedup_deliveries(stream).writeStream.foreachBatch(
        batch_writer(out_dir, _host_hour_increments, (HOST_HOURS,)))
    run_available(q, checkpoint_dir)


def read_host_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return HOST_HOURS.read(spark, out_dir)


# ------------------------------------------------------------ new terms

SEEN_TERMS = MergedTable("seen", "term string, first_day date",
                         lambda rows: rows.groupBy("term").agg(F.min("first_day").alias("first_day")))


def _new_terms_maker(out_dir: str):
    def make(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        docs = _filtered_tokens(batch.select(F.to_date("ingested_at").alias("day"), "text"))
        terms = (token_rows(docs, "day", F.col("filtered_tokens"), with_pos=False).where(F.length("term") > 1)
                 .groupBy("term").agg(F.min("day").alias("first_day")))
        seen = SEEN_TERMS.read(spark, out_dir, before=batch_id).withColumnRenamed("first_day", "_prev")
        changed = (terms.join(seen, "term", "left")
                   .where(F.col("_prev").isNull() | (F.col("first_day") < F.col("_prev")))
                   .select("term", "first_day"))
        return {"seen": changed,
                "days": batch.select(F.to_date("ingested_at").alias("day")).distinct()}
    return make


def run_new_terms_daily(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Record each term's earliest arrival day.

    The seen terms are the job's state, kept as a table: a batch writes a
    term only when no earlier batch has seen it, or has seen it only on a later
    day (records may arrive out of day order).
    """
    q = stream.writeStream.foreachBatch(batch_writer(out_dir, _new_terms_maker(out_dir), (SEEN_TERMS,)))
    run_available(q, checkpoint_dir)


def read_new_terms_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per arrival day: new terms and the vocabulary size up to that day."""
    from pyspark.sql import Window

    first = SEEN_TERMS.read(spark, out_dir)
    new = first.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_terms"))
    days = read_table_or_empty(spark, f"{out_dir}/days", "day date").select("day").distinct()
    # One row per calendar day: a small table, ordered in one partition.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(new, "day", "left")
            .select("day", F.coalesce("new_terms", F.lit(0)).cast("bigint").alias("new_terms"))
            .withColumn("cumulative_terms", F.sum("new_terms").over(w).cast("bigint")))


# ---------------------------------------------------------- page upserts

# A later batch has counted more versions of a url, whatever its current one is.
PAGES = MergedTable("pages", "url string, doc_key bigint, crawled_at timestamp, n_terms bigint, n_versions bigint",
                    greatest(["url"], ["doc_key", "crawled_at", "n_terms", "n_versions"], ["n_versions"]))


def run_page_features(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep one current row per url: the version with the latest crawl time
    (then arrival time, then key) and the number of versions seen.

    Repeated deliveries are dropped first (document keys seen are kept in
    state), so a streaming aggregation keyed by url only needs a fixed-size
    state per url: its current version and a version count, however often
    the url is re-crawled. Each micro-batch merges the urls it changed into
    the page table.
    """
    recs = _filtered_tokens(dedup_deliveries(stream).where(F.col("url").isNotNull()))
    recs = recs.withColumn("n_terms", F.size(F.filter("filtered_tokens", lambda t: F.length(t) > 1)))
    agg = recs.groupBy("url").agg(
        F.max_by(F.struct("doc_key", "crawled_at", "n_terms"),
                 F.struct("crawled_at", "ingested_at", "doc_key")).alias("cur"),
        F.count(F.lit(1)).alias("n_versions"))
    rows = agg.select("url", F.col("cur.doc_key").alias("doc_key"), F.col("cur.crawled_at").alias("crawled_at"),
                      F.col("cur.n_terms").cast("bigint").alias("n_terms"),
                      F.col("n_versions").cast("bigint").alias("n_versions"))
    q = rows.writeStream.outputMode("update").foreachBatch(
        batch_writer(out_dir, lambda b, i: {"pages": b}, (PAGES,)))
    run_available(q, checkpoint_dir)


def read_page_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return PAGES.read(spark, out_dir)


# ---------------------------------------------------------- IDF increments

#: The number of documents is stored with the frequencies, under the bucket -1, so both are always of the same batches.
DOC_FREQUENCIES = MergedTable("doc_freq", "bucket int, doc_freq bigint", summed(["bucket"], ["doc_freq"]))
ALL_DOCUMENTS = -1


def _idf_increments(num_features: int):
    def make(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        docs = _filtered_tokens(batch.select("doc_key", "text"))
        tf = hs.hashed_tf_table(docs, "doc_key", "filtered_tokens", num_features)
        n_docs = batch.agg(F.lit(ALL_DOCUMENTS).alias("bucket"), F.count(F.lit(1)).alias("doc_freq"))
        return {"doc_freq": tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq")).union(n_docs)}
    return make


def run_idf_update(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                   num_features: int = hs.DEFAULT_NUM_FEATURES) -> None:
    """Add each batch's new documents to stored bucket document frequencies.

    Every document key ever counted stays in the deduplication state.
    """
    q = dedup_deliveries(stream).writeStream.foreachBatch(
        batch_writer(out_dir, _idf_increments(num_features), (DOC_FREQUENCIES,)))
    run_available(q, checkpoint_dir)


def read_idf_weights(spark: SparkSession, out_dir: str, num_features: int = hs.DEFAULT_NUM_FEATURES) -> hs.IdfModel:
    """The current IDF model, from the stored frequencies and document count."""
    df = DOC_FREQUENCIES.read(spark, out_dir)
    n = df.where(F.col("bucket") == ALL_DOCUMENTS).agg(F.sum("doc_freq")).first()[0] or 0
    return hs.IdfModel(hs.idf_weights(spark, df, int(n), num_features), int(n), num_features)


# -------------------------------------------------------- corpus files

_VOCAB_SCHEMA = "term string, term_idx bigint, first_day date"


def _vocabulary_maker(out_dir: str):
    def make(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        d = with_decoded(batch).where("valid_utf8")
        days = d.select(F.to_date("modified_at").alias("day"), tx.word_punct_tokens("text").alias("toks"))
        terms = (token_rows(days, "day", F.col("toks"), with_pos=False)
                 .groupBy("term").agg(F.min("day").alias("first_day")))
        known = read_before(spark, f"{out_dir}/vocabulary", _VOCAB_SCHEMA, batch_id)
        offset = known.count()
        new = terms.join(known.select("term"), "term", "left_anti")
        numbered = number_in_order(new, ["first_day", "term"], "_i")
        return {"vocabulary": numbered.select("term", (F.col("_i") + F.lit(offset)).alias("term_idx"), "first_day")}
    return make


def run_vocabulary_append(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Give terms first seen in new files the next free ids.

    Within a batch new terms are numbered by (first day, term), so feeding the
    files day by day, or several days at once, gives the same ids; ids given
    by earlier batches never change.
    """
    q = stream.writeStream.foreachBatch(batch_writer(out_dir, _vocabulary_maker(out_dir)))
    run_available(q, checkpoint_dir)


def read_vocabulary(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table_or_empty(spark, f"{out_dir}/vocabulary", _VOCAB_SCHEMA).drop("batch")


FILE_VERSIONS = MergedTable(
    "versions", "path string, file_id bigint, modified_at timestamp, text string",
    greatest(["path"], ["file_id", "modified_at", "text"], ["modified_at", "file_id"]))


def _file_versions(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    d = with_decoded(batch)
    return {"versions": d.where("valid_utf8").select("path", "file_id", "modified_at", "text"),
            "quarantine": d.where(~F.col("valid_utf8")).select(
                "file_id", "path", "modified_at", F.lit("invalid_utf8").alias("reason"))}


def run_text_file_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Decode new listings, quarantine invalid ones, merge valid ones into the table of current files."""
    q = stream.writeStream.foreachBatch(batch_writer(out_dir, _file_versions, (FILE_VERSIONS,)))
    run_available(q, checkpoint_dir)


def read_text_files_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per path, its valid version with the latest modification time (then
    the larger listing id)."""
    return FILE_VERSIONS.read(spark, out_dir)
