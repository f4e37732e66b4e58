"""Find license notices in documents by a set-similarity join with templates.

A template is a short text that stands for a license. Documents are cut into overlapping
blocks of words; a block contains a template when at least the template's share of its
distinct words, ``containment``, occurs in the block. All such blocks are found without
comparing every block with every template:

* the words of the templates are ordered by their count in all documents, rarest first.
  A block that contains a template has one of the template's first few words, its *prefix*;
* the block must have enough template words at all (*length*), and template and block both
  need enough words from the *position* of the shared word on;
* what is left is verified on all words of the template.

Everyday prose can hold most words of a notice by chance, so at least the share ``IN_ORDER`` of
the template's neighbouring words must be neighbours in the block as well. A template with ``exact`` set must then also stand in the block word for word. Only those
places are counted and give a position; the others add a label.

Null and empty texts have no words and no labels. Repeated rows get equal results. A null
``doc_id`` is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import read_table

BLOCK_WORDS = 64
IN_ORDER = 0.5
#: Everything but ASCII digits, ASCII letters and characters beyond ASCII separates words.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Lower-case words of a notice; at most ``BLOCK_WORDS`` of them."""

    label: str
    text: str
    containment: float = 0.8
    exact: bool = False


#: Names of licenses, which have to stand word for word.
PHRASES = (
    Template("gpl", "gnu general public license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("cc-by", "cc by", 1.0, True),
    Template("mit", "mit license", 1.0, True),
)
#: Opening sentences of license texts, which are often reworded a little.
NOTICES = (
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("apache-notice", "you may not use this file except in compliance with the license you may obtain a copy of"),
    Template("cc-notice", "this work is licensed under a creative commons attribution international license"),
)


def text_words(text: Column) -> Column:
    """The words of a text; A to Z are lower-cased, nothing else is."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, NO_WORD), lambda w: w != "")


def word_blocks(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc, start, words`` of the overlapping blocks that hold a word of ``vocabulary``.

    Every run of up to ``BLOCK_WORDS`` words starts in the first half of exactly one block.
    """
    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words), F.lit(BLOCK_WORDS))
        cut = F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, 2 * BLOCK_WORDS).alias("words")))
        return F.filter(cut, lambda b: F.exists(b["words"], lambda w: w.isin(vocabulary)))

    # Bound by a lambda, the text is split once and not once per block.
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    cut = docs.select(doc, F.explode(F.flatten(F.transform(F.array(text_words(F.col("text"))), blocks))).alias("block"))
    return cut.select("doc", "block.*")


def word_counts(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often the words of ``vocabulary`` occur in all documents."""
    words = docs.select(F.explode(F.filter(text_words(F.col("text")), lambda w: w.isin(vocabulary))).alias("word"))
    return {r.word: r.n for r in words.groupBy("word").agg(F.count("*").alias("n")).collect()}


def template_table(spark: SparkSession, templates: tuple[Template, ...], counts: dict[str, int]) -> DataFrame:
    """One row per template and word of its prefix."""
    order = sorted({w for t in templates for w in t.text.split()}, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for t in templates:
        phrase = t.text.split()
        words = sorted(set(phrase), key=order.index)
        least = max(1, -int(-t.containment * len(words) // 1))
        pairs = sorted({f"{a} {b}" for a, b in pairwise(phrase)})
        rows += [(w, order[:order.index(w)], t.label, phrase, words, pairs, least, t.exact)
                 for w in words[:len(words) - least + 1]]
    return spark.createDataFrame(rows, "word string, rarer array<string>, label string, phrase array<string>, "
                                       "template array<string>, pairs array<string>, least int, exact boolean")


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """``doc, label, exact, share, places`` of every block that contains a template.

    ``places`` holds the starts of the exact phrase, counted in words from 0.
    """
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    table = template_table(docs.sparkSession, templates, word_counts(docs, vocabulary))
    rare = sorted({r.word for r in table.select("word").collect()})
    blocks = word_blocks(docs, rare).withColumn(
        "known", F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary))))
    # A template's prefix leaves it enough words by its length; the block has only its words that are not rarer.
    pairs = blocks.select("*", F.explode(F.filter("known", lambda w: w.isin(rare))).alias("word")).join(
        F.broadcast(table), "word").where((F.size("known") >= F.col("least"))
                                          & (F.size(F.array_except("known", "rarer")) >= F.col("least")))
    common = F.array_intersect("template", "known")
    neighbours = F.zip_with("words", F.slice("words", 2, 2 * BLOCK_WORDS), lambda a, b: F.concat_ws(" ", a, b))
    contained = pairs.where((F.size(common) >= F.col("least")) & (common[0] == F.col("word"))).where(
        F.size(F.array_intersect("pairs", neighbours)) >= IN_ORDER * F.size("pairs"))
    n = F.size("phrase")
    starts = F.filter(F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1)), lambda i: (
        (F.get("words", i) == F.col("phrase")[0]) & (F.slice("words", i + 1, n) == F.col("phrase"))))
    placed = contained.select("doc", "label", "exact", (F.size(common) / F.size("template")).alias("share"), F.when(
        F.col("exact"), F.transform(starts, lambda i: (F.col("start") + i).cast("long"))).alias("places"))
    return placed.where(~F.col("exact") | (F.size("places") > 0))


def scan_documents(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Per row of ``docs``: its words, the exact places of license names, and all labels.

    ``score`` is 1 where a name stands word for word, else the best share of a template's
    words found in a block, and 0 without a label.
    """
    places = F.flatten(F.collect_list("places"))
    found = find_notices(docs, templates).groupBy("doc").agg(
        F.size(places).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), F.max("share").alias("score"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"))
    counted = docs.select("doc_id", F.size(text_words(F.col("text"))).cast("long").alias("n_words"),
                          F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"))
    return counted.join(found, "doc", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.concat_ws(",", "base_labels").alias("base_labels"), F.concat_ws(",", "labels").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look for license notices in every document of ``documents``."""
    return scan_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
