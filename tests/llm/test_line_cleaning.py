"""Line rules and counts on small texts, against plain counting."""

import pyarrow as pa
import pytest

from wordloom.llm import line_cleaning as lc


def prose(n, start=0):
    return " ".join(f"word{i}" for i in range(start, start + n))


def test_counts_and_verdicts(spark):
    texts = {
        1: None, 2: "", 3: prose(49), 4: prose(50), 5: "same words here " * 40,
        6: f"{prose(60)}\nHome | News | About | Contact\n\n{prose(5)}\n{prose(5)}",
        7: "\n".join(" ".join(f"w{i}{j}###" for j in range(10)) for i in range(9)),
        8: f"a b c x a b c {prose(60)}", 9: "é" * 100_000,
    }
    docs = spark.createDataFrame([(i, t, "s", True) for i, t in texts.items()], "doc_id long, text string, v string, kept boolean")
    got = {r.doc_id: r for r in lc.judge_documents(docs).collect()}
    assert {i for i, r in got.items() if r.kept} == {4, 6, 8}
    assert {i for i, r in got.items() if r.base_failed} == {1, 2, 3, 5, 9}
    for i, text in texts.items():
        words = (text or "").split()
        assert (got[i].n_words, got[i].word_chars) == (len(words), sum(map(len, words)))
    assert got[5].n_repeat_words == 120 and got[8].n_repeat_words == 6 and got[4].n_repeat_words == 0
    assert got[6].n_dup_lines == 1 and got[7].n_symbols == 270
    cleaned = {r.doc_id: r for r in lc.clean_documents(docs).collect()}
    assert cleaned[6].text == f"{prose(60)}\n\n{prose(5)}\n{prose(5)}" and cleaned[4].text == texts[4]
    assert (cleaned[4].v, cleaned[4].kept) == ("s", True) and set(cleaned) == {4, 6, 8}


@pytest.mark.parametrize("line", [
    "She keeps a blog in English.", "The catalog in the hall lists them.", "Many people share this belief.",
    "You can read more about the siege in the third chapter.", "Élog in", "The court found the privacy policy of the firm too vague.",
])
def test_sentences_with_a_phrase_are_content(line):
    assert lc.failed_rule(line.encode()) is None


@pytest.mark.parametrize("line", [
    "All rights reserved.", "© 2024 Acme Inc. All rights reserved.", "“Read more…”", "Log in or sign up", "Click here to read more",
    "Privacy Policy, Terms of Use", "Please enable JavaScript.",
])
def test_page_furniture_is_boilerplate(line):
    assert lc.failed_rule(line.encode()) == "boilerplate"


RECIPE = """# Lemon cake

This cake keeps for a week in a closed tin, and most people like it best on the second day.
• 3 fresh eggs
• 200 g flour / starch
• 1 lemon
• 150 g sugar
• 1 pinch of salt
• 100 g butter
• 2 spoons of milk

1. Beat the eggs with the sugar until the mixture is pale.
2. Stir in the soft butter, the milk, the juice and the grated peel of the lemon.
3. Fold in the flour...
Bake for forty minutes at medium heat!"""


def test_lists_and_headings_are_content():
    assert lc.clean_text(RECIPE.encode())["clean_text"] == RECIPE and lc.clean_text(RECIPE.encode())["kept"]
    for line in ("# Usage", "## Getting started", "Q&A", "Price: $5", "Well...", "- item", "a > b", "What?!"):
        assert lc.failed_rule(line.encode()) is None, line
    for line in ("Home | News | About", "• Home › News › Sport", "WIN!! BIG!! NOW!!", "a### b$$$ c&&&"):
        assert lc.failed_rule(line.encode()), line


def test_texts_are_judged_once(spark):
    docs = spark.createDataFrame([(1, prose(60))], "doc_id long, text string")
    plan = lc.clean_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_no_documents(spark):
    assert lc.clean_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_few_verdicts_are_held_at_a_time(spark):
    texts = [f"document {i} " + "with plain words " * (i % 40) for i in range(1203)]
    kind = lc._COUNTS
    judge = lc._verdicts(kind, lc.CleaningRules()).func
    parts = list(judge(iter([pa.array([t.encode() for t in texts])])))
    assert max(map(len, parts)) <= lc.STEP_DOCUMENTS
    assert [v["n_words"] for part in parts for v in part.to_pylist()] == [len(t.split()) for t in texts]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.n_words for r in lc.judge_documents(docs).collect()}
    assert found == {i: len(t.split()) for i, t in enumerate(texts)}
