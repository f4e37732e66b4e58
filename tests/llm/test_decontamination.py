"""Benchmark passages against a search for every window."""

import random
import re

from wordloom.llm import decontamination as dc


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_hits(text, items):
    words, hit, found = slow_words(text), set(), set()
    for item_id, item in items:
        own = slow_words(item)
        n = min(10, len(own))
        for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
    return len(words), sorted(hit), sorted(found)


def made_up_tables(spark):
    rng = random.Random(4)
    words = [f"{a}{i}" for a in ("W", "é", "x-") for i in range(9)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 30)))) for i in range(2, 14)]
    items += [(20, None), (21, "!?"), (3, items[1][1])]
    docs = [(i, ", ".join([*rng.choices(words, k=rng.randrange(40)), rng.choice(items[:12])[1], *rng.choices(words, k=9)]))
            for i in range(50)] + [(90, None), (91, "")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, row string, hits int")
    return docs, frame, items, spark.createDataFrame(items, "item_id long, text string")


def test_hits_equal_those_of_all_windows(spark):
    docs, frame, items, benchmark = made_up_tables(spark)
    for most_words in (2_000_000, 200):  # in one set, and in several
        got = {r.row.doc_id: (r.n_words, sorted(r.hits), sorted(r["items"]))
               for r in dc.mark_documents(frame, benchmark, max_broadcast_words=most_words).collect()}
        assert got == {i: slow_hits(t, items) for i, t in docs}


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, f"{clean}. {item.upper()}! {clean}"), (2, item), (3, clean), (4, None)],
                                 "doc_id long, text string")
    kept = dc.remove_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"{clean}. ! {clean}", 3: clean, 4: None}
    assert dc.remove_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 4
