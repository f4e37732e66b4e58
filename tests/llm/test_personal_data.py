"""Personal data against the plain expressions, and learning from made-up surroundings."""

import hashlib
import random
import re

from wordloom.llm import personal_data as pd

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def slow_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(map(int, str(int(d) * 2)))
    return total % 10 == 0


def slow_spans(text):
    found = []
    for kind, (name, expression) in enumerate(EXPRESSIONS.items()):
        for match in re.finditer(expression, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (name == "email" or name == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or name == "card" and 12 <= len(digits) <= 19 and slow_luhn(digits)
                    or name == "phone" and 9 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_known_spans_equal_those_of_the_expressions():
    rng = random.Random(12)
    parts = ["a.b", "@", "@x-y.org", "1.2.3.4", "256.1.1.1", "0004.03.2.1", "4111 1111 1111 1111", "79927398713",
             "4111-1111", "+1 (017) 555-7713", "+49", " ", "-", ".", "é", "5", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert pd.known_spans(text) == slow_spans(text), text


def test_very_long_words_are_read_in_one_pass():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "0" * 9000 + ".0.0.1", "1.1." * 200_000, "@" * 300_000, "a@" * 300_000, "+1" + " " * 500_000,
                 "x at " * 100_000, "12 " * 300_000):
        pd._finds(text)


def made_up_documents():
    """Made-up phone numbers and addresses, some in forms that the expressions miss."""
    docs = [(i, f"Please call me at +1 (202) 555-{i:04} today.") for i in range(8)]
    docs += [(10 + i, f"Please write to ann{i}@example.org soon.") for i in range(8)]
    docs += [(20, "Please call me at 202-555-0199 today."), (21, "Please write to bob (at) example (dot) org soon.")]
    docs += [(30 + i, f"We sold about {i}23456 or +1 202 555 {i}000 of them.") for i in range(8)]
    return docs + [(40, None), (41, ""), (42, "The number 202-555-0199 was busy."), (42, "The number 202-555-0199 was busy.")]


def test_new_forms_are_learned_from_known_surroundings(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in made_up_documents()], "doc_id long, text string, finds string, kind int")
    rows = pd.personal_data(docs).select("doc_id", pd.span_list("known").alias("known"), pd.span_list("spans").alias("spans")).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.spans for r in rows if r.spans != r.known} == {
        20: "phone:18:30", 21: "email:16:42", 42: "phone:11:23"}
    assert pd.personal_data(docs.limit(0)).count() == 0


def test_counts_and_checksums_by_document(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    for r in pd.document_personal_data(spark, sf001).collect():
        spans = slow_spans(texts[r.doc_id])
        listed = ",".join(f"{pd.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for _, k, _ in spans) for kind in range(4)]
