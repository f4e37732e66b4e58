"""Tokenizer, stop-word and corpus-statistics jobs over the crawl corpus.

Each function takes a session and the folder that holds the input tables and
returns a DataFrame; nothing is collected to the driver. Per-document work
(tokenizing, counting, comparing) happens in one narrow stage after the
shuffle that collapses repeated deliveries; aggregations over terms or hosts
are combined on the map side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators.tokens import token_rows
from ..session import read_table
from ..sources.crawl import distinct_documents, read_crawl_records
from .corpus import crawl_documents, explode_terms, filtered_token_docs

# Stop lists larger than this are applied with a join instead of as a literal.
MAX_LITERAL_STOP_WORDS = 100_000


def _token_rows(spark, base_dir, tokenizer) -> DataFrame:
    docs = crawl_documents(spark, base_dir)
    return token_rows(docs, "doc_key", tokenizer("text"))


def tokenize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per white-space token of each document: ``(doc_key, pos, term)``."""
    return _token_rows(spark, base_dir, tx.whitespace_tokens)


def tokenize_word_punct(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word-or-punctuation token: ``(doc_key, pos, term)``."""
    return _token_rows(spark, base_dir, tx.word_punct_tokens)


def tokenize_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delimited token: ``(doc_key, pos, term)``."""
    return _token_rows(spark, base_dir, tx.delimited_tokens)


def remove_stopwords_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delimited tokens without Spark's English stop words; pos among kept tokens."""
    docs = filtered_token_docs(spark, base_dir)
    return token_rows(docs, "doc_key", F.col("filtered_tokens"))


def stop_set(spark: SparkSession, base_dir: str, set_name: str) -> DataFrame:
    """Entries of one user stop list, exactly as stored, nulls dropped."""
    sw = read_table(spark, base_dir, "stopword_sets")
    return sw.where((F.col("set_name") == set_name) & F.col("word").isNotNull()).select("word").distinct()


def remove_stopwords_text(spark: SparkSession, base_dir: str, set_name: str = "short_list") -> DataFrame:
    """Each document's text without the user's stop words, case kept.

    A stop list is small user input; after checking its size it is inlined as
    a literal hash set, so documents are filtered without any join. A list over
    :data:`MAX_LITERAL_STOP_WORDS` entries is applied with a join on the
    lower-cased piece instead.
    """
    words_df = stop_set(spark, base_dir, set_name)
    n = words_df.count()
    docs = crawl_documents(spark, base_dir)
    if n <= MAX_LITERAL_STOP_WORDS:
        words = [r[0] for r in words_df.collect()]
        return docs.select("doc_key", tx.remove_stop_words_text("text", words).alias("text"))
    pieces = token_rows(docs, "doc_key", tx.extract_tokens("text", tx.NON_SPACE, lowercase=False), "piece")
    kept = pieces.join(words_df, F.lower(pieces.piece) == words_df.word, "left_anti")
    joined = (kept.groupBy("doc_key")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))),
                                            lambda s: s["piece"]), " ").alias("text")))
    return (docs.select("doc_key").join(joined, "doc_key", "left")
            .select("doc_key", F.coalesce("text", F.lit("")).alias("text")))


def compare_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, sizes of the white-space and word-punctuation token lists
    and whether the two lists are equal."""
    records = read_crawl_records(spark, base_dir)
    t = records.select("doc_key", tx.whitespace_tokens("text").alias("ws"), tx.word_punct_tokens("text").alias("wp"))
    return distinct_documents(t.select(
        "doc_key", F.size("ws").cast("bigint").alias("n_whitespace"),
        F.size("wp").cast("bigint").alias("n_word_punct"), (F.col("ws") == F.col("wp")).alias("same_tokens")))


def explode_terms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop-word-filtered tokens longer than one character: ``(doc_key, pos, term)``."""
    return explode_terms(filtered_token_docs(spark, base_dir))


def vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct filtered terms longer than one character."""
    terms = explode_terms(filtered_token_docs(spark, base_dir))
    return terms.select("term").distinct().agg(F.count(F.lit(1)).cast("bigint").alias("vocab_size"))


def text_preview(spark: SparkSession, base_dir: str, n: int = 137) -> DataFrame:
    """The first ``n`` characters (code points) of every document."""
    records = read_crawl_records(spark, base_dir)
    return distinct_documents(records.select("doc_key", tx.preview("text", n).alias("preview")))


def limit_corpus(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` documents with the smallest ``doc_key``, a repeatable subset.

    The keys are chosen first, as a top-k in which each partition keeps its
    ``n`` smallest; only the texts of those ``n`` documents are moved.
    """
    records = read_crawl_records(spark, base_dir).select("doc_key", "text")
    keys = records.select("doc_key").distinct().orderBy("doc_key").limit(n)
    return distinct_documents(records.join(F.broadcast(keys), "doc_key"))


def corpus_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host: documents, empty documents and delimited-token statistics.

    Each document becomes one small row of counts before the group-by, and
    the aggregation is combined on the map side, so a host holding a large
    share of the corpus costs no more than any other.
    """
    records = read_crawl_records(spark, base_dir)
    per_doc = distinct_documents(records.select(
        "doc_key", "host", F.size(tx.delimited_tokens("text")).alias("nt"),
        F.length(tx.empty_if_null("text")).alias("nc")))
    return (per_doc.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(F.col("nt") == 0).alias("n_empty"),
        F.sum("nt").cast("bigint").alias("n_tokens"),
        F.max("nt").cast("bigint").alias("max_tokens"),
        F.sum("nc").cast("bigint").alias("n_chars"))
        .select("host", "n_documents", "n_empty", "n_tokens",
                (F.col("n_tokens") / F.col("n_documents")).alias("avg_tokens"), "max_tokens", "n_chars"))


def tokenizer_vocabulary_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, distinct terms and empty documents of each tokenizer.

    All four token lists are made in one pass over the documents and feed a
    single aggregation keyed by (tokenizer, term), combined on the map side.
    An empty token list leaves one null term, so the same counts also give
    the empty documents.
    """
    docs = crawl_documents(spark, base_dir)
    delim = tx.delimited_tokens("text")
    lists = docs.select(F.array(
        F.struct(F.lit("whitespace").alias("tokenizer"), tx.whitespace_tokens("text").alias("toks")),
        F.struct(F.lit("word_punct").alias("tokenizer"), tx.word_punct_tokens("text").alias("toks")),
        F.struct(F.lit("delimited").alias("tokenizer"), delim.alias("toks")),
        F.struct(F.lit("delimited_no_stopwords").alias("tokenizer"), tx.remove_stop_tokens(delim).alias("toks")),
    ).alias("lists")).select(F.inline_outer("lists"))
    per_term = (lists.select("tokenizer", F.explode_outer("toks").alias("term"))
                .groupBy("tokenizer", "term").agg(F.count(F.lit(1)).alias("n")))
    known = F.col("term").isNotNull()
    return per_term.groupBy("tokenizer").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count_if(known).cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("n_empty_documents"))


def stopword_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, delimited tokens before and after stop-word removal."""
    t = read_crawl_records(spark, base_dir).select("doc_key", tx.delimited_tokens("text").alias("toks"))
    t = distinct_documents(t.select(
        "doc_key", F.size("toks").cast("bigint").alias("n_tokens"),
        F.size(tx.remove_stop_tokens(F.col("toks"))).cast("bigint").alias("n_kept")))
    return t.select("doc_key", "n_tokens", "n_kept", (F.col("n_tokens") - F.col("n_kept")).alias("n_removed"),
                    F.when(F.col("n_tokens") > 0, (F.col("n_tokens") - F.col("n_kept")) / F.col("n_tokens"))
                    .alias("share"))


def term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filtered term: occurrences and number of documents holding it.

    A document's first occurrence of a term is marked inside its row, so one
    aggregation per term, combined on the map side, counts both.
    """
    terms = F.filter("filtered_tokens", lambda t: F.length(t) > 1)
    docs = filtered_token_docs(spark, base_dir).select(terms.alias("terms"))
    marked = F.array(F.struct(F.col("terms").alias("terms"), F.lit(0).alias("first")),
                     F.struct(F.array_distinct("terms").alias("terms"), F.lit(1).alias("first")))
    rows = token_rows(docs.select(F.inline_outer(marked)), "first", F.col("terms"), with_pos=False)
    return rows.groupBy("term").agg(F.count_if(F.col("first") == 0).cast("bigint").alias("n_occurrences"),
                                    F.sum("first").cast("bigint").alias("n_documents"))


def host_term_statistics(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent filtered terms per host.

    Counts are combined per (host, term) first; the ranking window has a
    literal limit, which Spark plans as a group limit applied before and after
    the shuffle, so a host with a large share of the corpus sends only its
    local top rows to the final ranking.
    """
    docs = filtered_token_docs(spark, base_dir, ["host"]).where(F.col("host").isNotNull())
    counts = explode_terms(docs, ["host"]).groupBy("host", "term").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("host").orderBy(F.col("n").desc(), F.col("term"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("host", "rank", "term", F.col("n").cast("bigint")))


def host_vocabulary_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per host and UTC day of crawl time: documents, filtered terms (longer
    than one character) the host shows for the first time that day, and the
    host's vocabulary size up to that day.

    Shows which sites keep bringing new vocabulary and which repeat
    themselves. Documents without host or crawl time take no part. The first
    day of each (host, term) is a minimum combined on the map side, and
    grouping by (host, term) spreads even a host with a large share of the
    corpus over all tasks; the running total is a window over one row per
    host and day.
    """
    docs = (filtered_token_docs(spark, base_dir, ["host", "crawled_at"])
            .where(F.col("host").isNotNull() & F.col("crawled_at").isNotNull())
            .withColumn("day", F.to_date("crawled_at")))
    first = (explode_terms(docs, ["host", "day"]).groupBy("host", "term")
             .agg(F.min("day").alias("day")))
    new = first.groupBy("host", "day").agg(F.count(F.lit(1)).alias("new_terms"))
    per_day = docs.groupBy("host", "day").agg(F.count(F.lit(1)).cast("bigint").alias("n_documents"))
    w = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.join(new, ["host", "day"], "left")
            .select("host", "day", "n_documents",
                    F.coalesce("new_terms", F.lit(0)).cast("bigint").alias("new_terms"))
            .withColumn("vocabulary_size", F.sum("new_terms").over(w).cast("bigint")))
