"""Word-vector jobs: validation, lookups, neighbour questions, analogies,
odd-one-out, pair similarities, sampling and PCA projections.

Questions come as tables and are answered in batches against the whole
embedding table. Scoring follows the vector-offset method: with
``u(w) = v(w) / |v(w)|`` a question vector is a signed sum of unit vectors
and a candidate's score is ``u(w) . q / |q|``. Words match exactly (case and
spaces matter). A question with a null, unknown or unusable word, with no
words, or with ``|q| = 0`` is left out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vectors as vx
from ..operators import projection as pj
from ..operators.similarity import ivf_top_k_cosine, top_k_cosine
from ..operators.vocabulary import number_in_order
from ..session import new_work_dir, read_table
from ..sources import embeddings as emb

DEFAULT_TOPN = 10
# A sum of unit vectors this short, per vector added, is 0 but for rounding.
ZERO_NORM = 1e-12
# Digits that count when scores are compared; later ones are rounding noise.
SCORE_DIGITS = 12


def _units(spark: SparkSession, base_dir: str) -> DataFrame:
    return emb.unit_vectors(emb.read_word_vectors(spark, base_dir)).select("word", "unit") \
        .persist(StorageLevel.MEMORY_AND_DISK)


def _size0(c: str):
    return F.coalesce(F.size(F.col(c)), F.lit(0))


# ---------------------------------------------------------------- validation

def load_embeddings(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per distinct word: ``(word, dim, norm, valid)``; invalid words are
    written with their reason to ``quarantine_dir``."""
    report, quarantine = emb.load_embeddings(emb.read_word_vectors(spark, base_dir))
    quarantine.write.mode("errorifexists").parquet(quarantine_dir or new_work_dir(spark, "vector_quarantine"))
    return report


def normalize_embeddings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unit-length table ``(word, norm, unit)`` and the quarantine;
    return the unit table read back."""
    out = out_dir or new_work_dir(spark, "unit_vectors")
    wv = emb.read_word_vectors(spark, base_dir)
    emb.unit_vectors(wv).write.mode("errorifexists").parquet(f"{out}/unit")
    _, quarantine = emb.load_embeddings(wv)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/unit")


def embedding_lookup(spark: SparkSession, base_dir: str, unmatched_dir: str | None = None) -> DataFrame:
    """Stored vector of every entry of each explicit projection word list,
    in list order with repeats: ``(set_id, pos, word, vector)``.

    Entries that match no word are written to ``unmatched_dir``.
    """
    sets = read_table(spark, base_dir, "projection_sets").where(F.col("words").isNotNull())
    entries = sets.select("set_id", F.posexplode("words").alias("pos", "word"))
    vectors = emb.read_word_vectors(spark, base_dir).select("word", "vector").dropDuplicates(["word"])
    entries.join(vectors, "word", "left_anti").write.mode("errorifexists") \
        .parquet(unmatched_dir or new_work_dir(spark, "lookup_unmatched"))
    return entries.join(vectors, "word", "inner").select("set_id", "pos", "word", "vector")


# ----------------------------------------------------------------- questions

def signed_questions(entries: DataFrame, units: DataFrame, qkey: str = "qid") -> DataFrame:
    """Build question vectors from ``(qkey, word, sign)`` entry rows.

    Returns ``(qkey, qvec, exclude, status)``: ``qvec`` is the unit-length
    signed sum (null unless ``status`` is ``'ok'``), ``exclude`` the distinct
    input words. Status is ``'unknown_word'`` when an entry is null or has no
    usable vector and ``'zero_vector'`` when the sum is 0. The signs of a word
    are added up first, so words that cancel out leave no rounding residue.
    Each question's entries are few, so they are gathered per question.
    """
    net = entries.groupBy(qkey, "word").agg(F.sum("sign").alias("sign"))
    joined = net.join(units, "word", "left")
    # An unknown word spoils its question anyway; it adds a zero vector, as
    # the vector sum accepts no nulls.
    signed = array_to_vector(F.when(F.col("unit").isNotNull(), vx.scale("unit", F.col("sign").cast("double")))
                             .otherwise(F.array_repeat(F.lit(0.0), emb.DIM)))
    g = joined.groupBy(qkey).agg(
        F.count_if(F.col("unit").isNull()).alias("_bad"),
        F.collect_set("word").alias("exclude"),
        F.sum(F.abs("sign")).alias("_weight"),
        Summarizer.sum(signed).alias("_s"))
    q = g.withColumn("_q", F.when(F.col("_bad") == 0, vector_to_array("_s")))
    n = vx.norm("_q")
    status = (F.when(F.col("_bad") > 0, F.lit("unknown_word"))
              .when(n <= ZERO_NORM * F.col("_weight"), F.lit("zero_vector")).otherwise(F.lit("ok")))
    return q.select(qkey, F.when(status == "ok", vx.scale("_q", 1.0 / n)).alias("qvec"), "exclude",
                    status.alias("status"))


def _neighbour_entries(nq: DataFrame) -> DataFrame:
    pos = nq.select("query_id", F.explode("positive").alias("word"), F.lit(1).alias("sign"))
    neg = nq.select("query_id", F.explode("negative").alias("word"), F.lit(-1).alias("sign"))
    return pos.unionByName(neg)


def _answer_neighbours(spark: SparkSession, base_dir: str, which: str) -> DataFrame:
    nq = read_table(spark, base_dir, "neighbour_queries")
    if which == "positive":
        nq = nq.where((_size0("positive") == 1) & (_size0("negative") == 0))
    elif which == "negative":
        nq = nq.where((_size0("negative") == 1) & (_size0("positive") == 0))
    k = F.coalesce(F.col("topn"), F.lit(DEFAULT_TOPN))
    nq = nq.withColumn("k", k).where(F.col("k") > 0)
    units = _units(spark, base_dir)
    qs = signed_questions(_neighbour_entries(nq), units, "query_id").where(F.col("status") == "ok")
    qs = qs.join(nq.select("query_id", "k"), "query_id")
    return top_k_cosine(qs, units.withColumnRenamed("unit", "cvec"), "query_id", "word")


def approx_most_similar(spark: SparkSession, base_dir: str, probe_fraction: float = 0.25) -> DataFrame:
    """Nearest words for every one-positive-word question, searching only the
    inverted-file lists nearest to each question (exact scores, bounded
    recall loss)."""
    nq = read_table(spark, base_dir, "neighbour_queries")
    nq = nq.where((_size0("positive") == 1) & (_size0("negative") == 0))
    nq = nq.withColumn("k", F.coalesce(F.col("topn"), F.lit(DEFAULT_TOPN))).where(F.col("k") > 0)
    units = _units(spark, base_dir)
    qs = signed_questions(_neighbour_entries(nq), units, "query_id").where(F.col("status") == "ok")
    qs = qs.join(nq.select("query_id", "k"), "query_id")
    return ivf_top_k_cosine(qs, units.withColumnRenamed("unit", "cvec"), "query_id", "word",
                            probe_fraction=probe_fraction)


def approx_most_similar_recall(spark: SparkSession, base_dir: str, probe_fraction: float = 0.25) -> DataFrame:
    """How much of the exact answer the inverted-file search finds.

    Per answered one-positive-word question: the exact top-k rows, how many
    of their words the approximate search returns, and that share. Both
    searches run over the whole tables; the comparison is an equi-join on
    (question, word), so it costs no more than the searches.
    """
    exact = most_similar(spark, base_dir).select("query_id", "word")
    approx = approx_most_similar(spark, base_dir, probe_fraction).select("query_id", "word",
                                                                          F.lit(1).alias("_hit"))
    per_q = (exact.join(approx, ["query_id", "word"], "left").groupBy("query_id")
             .agg(F.count(F.lit(1)).cast("bigint").alias("n_exact"),
                  F.count("_hit").cast("bigint").alias("n_found")))
    return per_q.withColumn("recall", F.col("n_found") / F.col("n_exact"))


def most_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest words for every one-positive-word question."""
    return _answer_neighbours(spark, base_dir, "positive")


def least_similar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest words to the negated vector for every one-negative-word question."""
    return _answer_neighbours(spark, base_dir, "negative")


def most_similar_combined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest words to the signed sum of every neighbour question's words."""
    return _answer_neighbours(spark, base_dir, "all")


def _analogy_questions(units: DataFrame, triples: DataFrame) -> DataFrame:
    entries = triples.select("triple_id", F.explode(F.array(
        F.struct(F.col("x1").alias("word"), F.lit(-1).alias("sign")),
        F.struct(F.col("x2").alias("word"), F.lit(1).alias("sign")),
        F.struct(F.col("y1").alias("word"), F.lit(1).alias("sign")))).alias("e")).select("triple_id", "e.*")
    return signed_questions(entries, units, "triple_id")


def _analogy_answers(units: DataFrame, triples: DataFrame) -> DataFrame:
    qs = _analogy_questions(units, triples).where(F.col("status") == "ok").withColumn("k", F.lit(1))
    return top_k_cosine(qs, units.withColumnRenamed("unit", "cvec"), "triple_id", "word")


def analogy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best word for ``y1 + x2 - x1`` for every triple."""
    triples = read_table(spark, base_dir, "analogy_triples")
    best = _analogy_answers(_units(spark, base_dir), triples)
    return (triples.join(best, "triple_id")
            .select("triple_id", "x1", "x2", "y1", F.col("word").alias("answer"), "score"))


def _odd_one_out(units: DataFrame, groups: DataFrame) -> DataFrame:
    known = (groups.select("group_id", F.explode("words").alias("word"))
             .join(units, "word", "inner"))
    # A vector sum per group, combined on the map side: no group's vectors
    # are gathered in one place.
    centre = (known.groupBy("group_id").agg(Summarizer.sum(array_to_vector("unit")).alias("_s"))
              .select("group_id", vector_to_array("_s").alias("_c")))
    centre = centre.withColumn("_cn", vx.norm("_c")).where(F.col("_cn") > 0)
    scored = known.join(centre, "group_id").select(
        "group_id", "word", (vx.dot("unit", "_c") / F.col("_cn")).alias("score"))
    # The two words of a pair always tie; the smaller word then wins.
    best = scored.groupBy("group_id").agg(
        F.min(F.struct(F.round("score", SCORE_DIGITS).alias("rounded"), "word", "score")).alias("b"))
    return best.select("group_id", F.col("b.word").alias("answer"), F.col("b.score").alias("score"))


def odd_one_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word of each group least similar to the group's mean direction.

    The mean of unit vectors points the same way as their sum, so the sum is
    used; repeated entries count each time.
    """
    return _odd_one_out(_units(spark, base_dir), read_table(spark, base_dir, "word_groups"))


def group_pair_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine of every pair of distinct known words within each group."""
    units = _units(spark, base_dir)
    groups = read_table(spark, base_dir, "word_groups")
    known = (groups.select("group_id", F.explode(F.array_distinct("words")).alias("word"))
             .join(units, "word", "inner"))
    a = known.select("group_id", F.col("word").alias("word_a"), F.col("unit").alias("ua"))
    b = known.select("group_id", F.col("word").alias("word_b"), F.col("unit").alias("ub"))
    return (a.join(b, "group_id").where(F.col("word_a") < F.col("word_b"))
            .select("group_id", "word_a", "word_b", vx.dot("ua", "ub").alias("score")))


def all_words_nearest_neighbours(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other words of every usable word."""
    units = _units(spark, base_dir)
    qs = units.select("word", F.col("unit").alias("qvec"), F.lit(k).alias("k"),
                      F.array("word").alias("exclude"))
    cands = units.select(F.col("word").alias("neighbour"), F.col("unit").alias("cvec"))
    return top_k_cosine(qs, cands, "word", "neighbour").select("word", "rank", "neighbour", "score")


def unknown_question_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question words without a usable vector, per question table, with the
    number of questions each one breaks."""
    valid = emb.validated(emb.read_word_vectors(spark, base_dir)).where("valid").select("word")
    nq = read_table(spark, base_dir, "neighbour_queries")
    at = read_table(spark, base_dir, "analogy_triples")
    wg = read_table(spark, base_dir, "word_groups")
    ps = read_table(spark, base_dir, "projection_sets")
    words = (nq.select(F.lit("neighbour_queries").alias("source"), F.col("query_id").alias("qid"),
                       F.explode(F.concat(F.coalesce("positive", F.array().cast("array<string>")),
                                          F.coalesce("negative", F.array().cast("array<string>")))).alias("word"))
             .unionByName(at.select(F.lit("analogy_triples").alias("source"), F.col("triple_id").alias("qid"),
                                    F.explode(F.array("x1", "x2", "y1")).alias("word")))
             .unionByName(wg.select(F.lit("word_groups").alias("source"), F.col("group_id").alias("qid"),
                                    F.explode("words").alias("word")))
             .unionByName(ps.select(F.lit("projection_sets").alias("source"), F.col("set_id").alias("qid"),
                                    F.explode("words").alias("word"))))
    bad = words.where(F.col("word").isNotNull()).distinct().join(valid, "word", "left_anti")
    return bad.groupBy("source", "word").agg(F.count(F.lit(1)).cast("bigint").alias("n_questions"))


def embedding_question_answers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer all neighbour, analogy and odd-one-out questions against one
    validated embedding table; write the answers and the left-out questions
    with their reason, and return the answers read back."""
    out = out_dir or new_work_dir(spark, "question_answers")
    units = _units(spark, base_dir)
    cands = units.withColumnRenamed("unit", "cvec")
    nq = read_table(spark, base_dir, "neighbour_queries").withColumn(
        "k", F.coalesce(F.col("topn"), F.lit(DEFAULT_TOPN)))
    nqs = signed_questions(_neighbour_entries(nq), units, "query_id")
    ok = nqs.where(F.col("status") == "ok").join(nq.where(F.col("k") > 0).select("query_id", "k"), "query_id")
    neighbours = top_k_cosine(ok, cands, "query_id", "word").select(
        F.lit("neighbour").alias("kind"), F.col("query_id").alias("question_id"), "rank", "word", "score")
    triples = read_table(spark, base_dir, "analogy_triples")
    analogies = _analogy_answers(units, triples).select(
        F.lit("analogy").alias("kind"), F.col("triple_id").alias("question_id"), "rank", "word", "score")
    groups = read_table(spark, base_dir, "word_groups")
    odd = _odd_one_out(units, groups).select(
        F.lit("odd_one_out").alias("kind"), F.col("group_id").alias("question_id"), F.lit(1).alias("rank"),
        F.col("answer").alias("word"), "score")
    answers = neighbours.unionByName(analogies).unionByName(odd)
    answers.write.mode("errorifexists").parquet(f"{out}/answers")
    empty = nq.join(nqs.select("query_id"), "query_id", "left_anti").select(
        F.lit("neighbour").alias("kind"), F.col("query_id").alias("question_id"), F.lit("empty_question").alias("reason"))
    bad = nqs.where(F.col("status") != "ok").select(
        F.lit("neighbour").alias("kind"), F.col("query_id").alias("question_id"), F.col("status").alias("reason"))
    bad_triples = _analogy_questions(units, triples).where(F.col("status") != "ok").select(
        F.lit("analogy").alias("kind"), F.col("triple_id").alias("question_id"), F.col("status").alias("reason"))
    answered = odd.select(F.col("question_id").alias("group_id"))
    bad_groups = groups.join(answered, "group_id", "left_anti").select(
        F.lit("odd_one_out").alias("kind"), F.col("group_id").alias("question_id"),
        F.lit("no_usable_word").alias("reason"))
    left_out = empty.unionByName(bad).unionByName(bad_triples).unionByName(bad_groups)
    left_out.write.mode("errorifexists").parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/answers")


# --------------------------------------------------------------- projections

def numbered_words(raw: DataFrame) -> DataFrame:
    """Usable words numbered 0..V-1 in code-point order: ``(word, idx)``."""
    return number_in_order(raw.select("word"), "word", "idx")


def sample_draws(requests: DataFrame, numbered: DataFrame, n_words: int) -> DataFrame:
    """Draws ``0..sample_size-1`` of each request: ``(set_id, draw, word)``.

    Draw ``d`` of request ``s`` picks word number
    ``int(md5('<s>:<d>')[:8], 16) mod V``: with replacement and repeatable.
    """
    if n_words == 0:
        return requests.select("set_id", F.lit(0).alias("draw"), F.lit("").alias("word")).limit(0)
    draws = requests.select("set_id", F.explode(F.sequence(F.lit(0), F.col("sample_size") - 1)).alias("draw"))
    h = F.conv(F.substring(F.md5(F.concat(F.col("set_id").cast("string"), F.lit(":"),
                                          F.col("draw").cast("string"))), 1, 8), 16, 10).cast("bigint")
    draws = draws.withColumn("idx", F.pmod(h, F.lit(n_words)))
    return draws.join(numbered, "idx").select("set_id", F.col("draw").cast("int"), "word")


def sample_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random draws for every request with a sample size and no word list."""
    raw = emb.raw_vectors(emb.read_word_vectors(spark, base_dir))
    numbered = numbered_words(raw).persist(StorageLevel.MEMORY_AND_DISK)
    n = numbered.count()
    req = read_table(spark, base_dir, "projection_sets").where(
        F.col("words").isNull() & (F.col("sample_size") > 0))
    return sample_draws(req, numbered, n)


def chosen_rows(spark: SparkSession, base_dir: str, explicit_only: bool = False):
    """Rows to project per request and the left-out requests.

    Returns ``(rows, left_out)``: ``rows`` is ``(set_id, pos, word, vec)``;
    ``left_out`` is ``(set_id, reason)``. Requests for all words have the same
    rows and hence the same fit: one of them stands for all in both tables
    until :func:`for_all_words_requests` repeats what was found for it.
    """
    raw = emb.raw_vectors(emb.read_word_vectors(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    sets = read_table(spark, base_dir, "projection_sets")
    explicit = sets.where(F.col("words").isNotNull())
    entries = explicit.select("set_id", F.posexplode("words").alias("pos", "word")).join(raw, "word", "left")
    bad = entries.where(F.col("vec").isNull()).select("set_id").distinct()
    rows = entries.join(bad, "set_id", "left_anti").select("set_id", "pos", "word", "vec")
    left = bad.select("set_id", F.lit("unknown_word").alias("reason"))
    if not explicit_only:
        numbered = numbered_words(raw).persist(StorageLevel.MEMORY_AND_DISK)
        n = numbered.count()
        sampled_req = sets.where(F.col("words").isNull() & (F.col("sample_size") > 0))
        sampled = (sample_draws(sampled_req, numbered, n).join(raw, "word")
                   .select("set_id", F.col("draw").alias("pos"), "word", "vec"))
        requests = all_words_requests(sets)
        words = numbered.join(raw, "word").select(F.col("idx").cast("int").alias("pos"), "word", "vec")
        every = words.crossJoin(F.broadcast(requests.select(F.col("first").alias("set_id")).distinct()))
        rows = rows.unionByName(sampled).unionByName(every)
        sets = sets.join(requests.where("set_id != first"), "set_id", "left_anti")
    counts = rows.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    small = counts.where(F.col("n") < 3).select("set_id")
    target = sets.where(F.col("words").isNotNull()) if explicit_only else sets
    none = target.select("set_id").join(rows.select("set_id").distinct(), "set_id", "left_anti").join(
        bad, "set_id", "left_anti")
    left = (left.unionByName(small.select("set_id", F.lit("fewer_than_3_rows").alias("reason")))
            .unionByName(none.select("set_id", F.lit("fewer_than_3_rows").alias("reason"))))
    return rows.join(small, "set_id", "left_anti"), left


def all_words_requests(sets: DataFrame) -> DataFrame:
    """``set_id`` of every request for all usable words, and the ``first`` of them."""
    ids = sets.where(F.col("words").isNull() & (F.coalesce("sample_size", F.lit(0)) <= 0)).select("set_id")
    return ids.crossJoin(F.broadcast(ids.agg(F.min("set_id").alias("first"))))


def for_all_words_requests(found: DataFrame, requests: DataFrame) -> DataFrame:
    """``found`` with the rows of the first request for all words repeated for each such request."""
    copies = F.broadcast(requests.select(F.col("set_id").alias("copy"), "first"))  # two ids per request
    return found.join(copies, F.col("set_id") == F.col("first"), "left").select(
        *(F.coalesce("copy", "set_id").alias(c) if c == "set_id" else c for c in found.columns))


def project_word_sets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a two-component PCA per request and return every chosen row's
    coordinates; coordinates and left-out requests are written to
    ``out_dir``."""
    out = out_dir or new_work_dir(spark, "projections")
    rows, left = chosen_rows(spark, base_dir)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    fits = pj.fit_pca(rows, "set_id")
    coords = pj.project(rows, fits, "set_id").select("set_id", F.col("pos").cast("int"), "word", "pc1", "pc2")
    requests = all_words_requests(read_table(spark, base_dir, "projection_sets"))
    for_all_words_requests(coords, requests).write.mode("errorifexists").parquet(f"{out}/coordinates")
    for_all_words_requests(left, requests).write.mode("errorifexists").parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/coordinates")


def pca_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """PCA coordinates for every explicit word list."""
    rows, _ = chosen_rows(spark, base_dir, explicit_only=True)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    fits = pj.fit_pca(rows, "set_id")
    return pj.project(rows, fits, "set_id").select("set_id", F.col("pos").cast("int"), "word", "pc1", "pc2")


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of variance of the two components, per explicit word list."""
    rows, _ = chosen_rows(spark, base_dir, explicit_only=True)
    fits = pj.fit_pca(rows, "set_id")
    return fits.select("set_id", F.when(F.col("trace") > 0, F.col("eig1") / F.col("trace")).otherwise(0.0).alias("ratio1"),
                       F.when(F.col("trace") > 0, F.col("eig2") / F.col("trace")).otherwise(0.0).alias("ratio2"))


def pca_project_all_words(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on the explicit list with the smallest ``set_id`` and project every
    usable word; the fitted mean and axes are stored in ``model_dir``."""
    rows, _ = chosen_rows(spark, base_dir, explicit_only=True)
    first = rows.agg(F.min("set_id")).collect()[0][0]
    raw = emb.raw_vectors(emb.read_word_vectors(spark, base_dir))
    if first is None:
        return raw.select("word", F.lit(0.0).alias("pc1"), F.lit(0.0).alias("pc2")).limit(0)
    fit = pj.fit_pca(rows.where(F.col("set_id") == first), "set_id")
    fit.write.mode("errorifexists").parquet(model_dir or new_work_dir(spark, "pca_model"))
    m = fit.select("mean", "axis1", "axis2").collect()[0]
    return pj.project_with(raw, m["mean"], m["axis1"], m["axis2"]).select("word", "pc1", "pc2")
