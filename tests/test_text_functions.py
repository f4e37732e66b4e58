"""Column text functions against plain-Python statements of the same rules."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from wordloom.functions import text as tx

# Small texts made up for the tests, with nulls, empty and odd spacing.
TEXTS = [
    None,
    "",
    "   ",
    "Hello, World! It's (fine).",
    "tab\tsep\nnew line\r\nend",
    "naïve café — ÜBER straße",
    "no break space",
    "A__b c3po x_y ½ 2nd",
    "repeated repeated REPEATED",
    'quotes "inside" and semi;colons?yes',
]


def _rows(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")


def _collect(df, col):
    return {r["id"]: list(r[col]) for r in df.collect()}


def _py_whitespace(t):
    return (t or "").lower().split()


def _py_word_punct(t):
    return re.findall(r"[^\W]+|[^\w\s]", (t or "").lower())


def _py_delimited(t):
    return [p for p in re.split(r"""[ \t\n\x0b\x0c\r.,;!?()"']+""", (t or "").lower()) if p]


@pytest.mark.parametrize("fn,py", [
    (tx.whitespace_tokens, _py_whitespace),
    (tx.word_punct_tokens, _py_word_punct),
    (tx.delimited_tokens, _py_delimited),
])
def test_tokenizers_match_python_rules(spark, fn, py):
    got = _collect(_rows(spark).select("id", fn("text").alias("toks")), "toks")
    for i, t in enumerate(TEXTS):
        assert got[i] == py(t), (t, got[i])


def test_no_break_space_does_not_split_delimited(spark):
    got = _collect(_rows(spark).select("id", tx.delimited_tokens("text").alias("t")), "t")
    assert got[6] == ["no break", "space"]


def test_stop_token_removal_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(0, ["the", "cat", "And", "the", "cat", "hat"]), (1, []), (2, None)],
                               "id int, toks array<string>")
    got = {r.id: r.f for r in df.select("id", tx.remove_stop_tokens("toks").alias("f")).collect()}
    assert got[0] == ["cat", "cat", "hat"]
    assert got[1] == []
    assert got[2] is None


def test_stop_words_text_keeps_case_and_attached_punctuation(spark):
    df = spark.createDataFrame([(0, "The cat. the dog A b"), (1, None), (2, "  the  ")], "id int, text string")
    out = {r.id: r.t for r in df.select("id", tx.remove_stop_words_text("text", ["the", "a"]).alias("t")).collect()}
    assert out == {0: "cat. dog b", 1: "", 2: ""}
    sw = df.withColumn("sw", F.array(F.lit("the"), F.lit("a")))
    out2 = {r.id: r.t for r in sw.select("id", tx.remove_stop_words_text_col("text", "sw").alias("t")).collect()}
    assert out2 == out


def test_preview_paragraphs_and_newlines(spark):
    df = spark.createDataFrame([(0, "héllo world"), (1, None), (2, "a\r\n\r\nb\rc\n\n")], "id int, text string")
    rows = {r.id: r for r in df.select(
        "id", tx.preview("text", 5).alias("p"),
        tx.paragraphs(tx.normalize_newlines(tx.empty_if_null("text"))).alias("paras")).collect()}
    assert rows[0].p == "héllo" and rows[1].p == ""
    assert rows[1].paras == [""]
    assert rows[2].paras == ["a", "b\nc", ""]


def test_is_blank(spark):
    df = spark.createDataFrame([(0, ""), (1, " \t \n"), (2, " x "), (3, None)], "id int, text string")
    got = {r.id: r.b for r in df.select("id", tx.is_blank("text").alias("b")).collect()}
    assert got == {0: True, 1: True, 2: False, 3: None}


def test_english_stop_words_list():
    assert len(tx.ENGLISH_STOP_WORDS) == 181
    assert len(set(tx.ENGLISH_STOP_WORDS)) == 181
