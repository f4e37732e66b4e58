"""Question vectors that cancel out, and ties between the words of a pair."""

from pyspark.sql import functions as F

from wordloom.plans import crawl_text, embeddings


def units(spark):
    rows = [("a", 0.1, 0.7), ("b", 0.3, 0.2), ("c", 0.9, 0.4), ("d", 0.6, 0.5)]
    vectors = [(w, [x, y] + [x * y / (i + 3) for i in range(98)]) for w, x, y in rows]
    norms = [(w, sum(x * x for x in v) ** 0.5, v) for w, v in vectors]
    return spark.createDataFrame([(w, [x / n for x in v]) for w, n, v in norms], "word string, unit array<double>")


def test_words_that_cancel_out_give_no_vector(spark):
    entries = [(1, "a", 1), (1, "b", 1), (1, "b", -1), (1, "a", -1), (2, "a", 1), (2, "b", 1), (2, "a", -1),
               (3, "c", 1), (3, "c", -1), (4, "x", 1), (4, "x", -1)]
    questions = embeddings.signed_questions(spark.createDataFrame(entries, "qid int, word string, sign int"), units(spark))
    assert {r.qid: r.status for r in questions.collect()} == {
        1: "zero_vector", 2: "ok", 3: "zero_vector", 4: "unknown_word"}


def test_smaller_word_of_a_pair_is_the_odd_one(spark):
    pairs = [(i, [x, y]) for i, (x, y) in enumerate((x, y) for x in "abcd" for y in "abcd" if x != y)]
    answers = embeddings._odd_one_out(units(spark), spark.createDataFrame(pairs, "group_id int, words array<string>"))
    assert {r.group_id: r.answer for r in answers.collect()} == {i: min(words) for i, words in pairs}


def test_small_results_leave_texts_where_they_are(spark, sf001):
    for job in (crawl_text.text_preview, crawl_text.corpus_statistics, crawl_text.compare_tokenizers, crawl_text.stopword_share):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        above_projection = plan[:plan.index("Relation")].rsplit("Project", 1)[0]
        assert "text#" not in above_projection, job.__name__
