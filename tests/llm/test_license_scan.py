"""License names against a word-by-word search."""

import random
import re

from wordloom.llm import license_scan

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def slow_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def check(spark, docs):
    got = {r.doc_id: r for r in license_scan.scan_documents(docs).collect()}
    rows = docs.collect()
    assert len(got) == len({r.doc_id for r in rows})
    for r in rows:
        own = got[r.doc_id]
        assert (own.n_words, own.n_base, own.first_word, own.last_word, own.base_labels) == slow_places(r.text)
        assert set(filter(None, own.base_labels.split(","))) <= set(filter(None, own.labels.split(",")))
    return got


def test_names_are_found_at_every_place(spark):
    notice = "Permission is hereby GRANTED, free of charge, to any man obtaining a copy of the software"
    texts = [None, "", "GNU General\nPublic-License", "MIT License " * 200, "license apache license", "İ CC-BY 4.0 K",
             "w " * 62 + "gnu general public license", "w " * 127 + "gnu general public license cc", "cc", notice,
             "mit " * 500, "x " * 5000 + "apache license"]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, label string, start int")
    got = check(spark, docs)
    assert got[9].labels == "mit-notice" and 0.8 <= got[9].score < 1 and got[8].score == 0


def test_everyday_prose_with_the_words_of_a_notice_has_no_label(spark):
    texts = ["The evening is free, and it begins under this roof. You can modify your program, or redistribute the rest of "
             "it, in terms that suit you; the software comes later.",
             "To any person: a copy is here, of course granted. This permission to charge for software, obtaining it free, "
             "is hereby the talk of town.",
             "You may, with the exception of this, obtain the file at noon. In compliance, use a license; except for a copy, "
             "not much of it is left."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    loose = license_scan.IN_ORDER
    assert {r.labels for r in license_scan.scan_documents(docs).collect()} == {""}
    try:  # by their words alone they would match
        license_scan.IN_ORDER = 0
        assert sorted(r.labels for r in license_scan.scan_documents(docs).collect()) == ["apache-notice", "gpl-notice", "mit-notice"]
    finally:
        license_scan.IN_ORDER = loose


def slow_labels(text, containment=0.8):
    """Labels of the notices that any block of the text contains, by plain counting."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    found = set()
    for start in range(0, len(words) + 1, license_scan.BLOCK_WORDS):
        block = words[start:start + 2 * license_scan.BLOCK_WORDS]
        pairs = set(zip(block, block[1:]))
        for notice in license_scan.NOTICES:
            own = notice.text.split()
            own_pairs = set(zip(own, own[1:]))
            if (len(set(own) & set(block)) >= containment * len(set(own)) - 1e-9
                    and len(own_pairs & pairs) >= license_scan.IN_ORDER * len(own_pairs)):
                found.add(notice.label)
    return found


def test_notices_are_those_of_a_full_comparison(spark):
    """Made-up texts of notices with words changed, swapped and left out."""
    rng = random.Random(8)
    texts = []
    for i in range(150):
        notice = rng.choice(license_scan.NOTICES).text.split()
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(notice))
            notice[at:at + rng.randrange(3)] = rng.choices(["the", "this", "work", "software", "x"], k=rng.randrange(2))
            notice = notice or ["x"]
        texts.append(" ".join(["w"] * rng.randrange(130) + notice + ["of", "the"] * rng.randrange(9)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: set(filter(None, r.labels.split(","))) for r in license_scan.scan_documents(docs).collect()}
    assert got == {i: slow_labels(t) for i, t in enumerate(texts)} and 30 < sum(map(bool, got.values())) < 140


def test_tables(spark, odd):
    check(spark, spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"))


def test_no_documents(spark):
    assert license_scan.scan_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
