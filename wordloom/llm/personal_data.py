"""Find personal data, and learn from its surroundings how else it is written.

Expressions for mail addresses, IP addresses, payment cards and international phone numbers
find most personal data. These finds are seeds: the words around them, such as ``call me at``,
become patterns, and what else stands in the same places is likely personal data in a form
that no expression covers, such as a local phone number or ``ann (at) example.org``.

Patterns and *instances* (the distinct numbers and addresses) form a graph. In turns, each
pattern is scored by the share of its instances that are known to be of one kind, and each
unknown instance by its best pattern. Patterns need ``LEAST_INSTANCES`` distinct known
instances and a share of ``LEAST_SHARE``, so places where any number may stand teach nothing.
An instance that is found counts wherever it occurs.

Texts are read once; only the finds and hashes of their surroundings are moved. Instances are
made distinct before patterns are counted, so copies of a document add nothing, and the counts
are combined before they are shuffled, so a pattern may have any number of instances.

Null texts are empty. Repeated rows get equal results. Empty tables give no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from wordloom.session import read_table, stored

#: The kinds of personal data; a span holds their place in this list.
KINDS = ("email", "ip", "card", "phone")
LEAST_INSTANCES, LEAST_SHARE, TURNS = 5, 0.8, 3

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Further ways to write an address, and any number of 6 to 20 digits.
_SPELLED_AT_HOST = re.compile(
    r" ?(?:[(\[]at[)\]]|(?<= )at(?= )) ?[A-Za-z0-9-]+(?: ?(?:[(\[]dot[)\]]|(?<= )dot(?= )|\.) ?[A-Za-z0-9-]{2,})+")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])\(?[0-9](?:[ ().:/-]{0,2}[0-9]){5,}(?![A-Za-z0-9])")

Span = tuple[int, int, int]


def _addresses(text: str, at_host: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses around each match of ``at_host``; linear in the text, however long its words are."""
    free = 0
    for match in at_host.finditer(text):
        length = _LOCAL_PART.match(text[free:match.start()][::-1]).end()
        if length:
            yield match.start() - length, match.end()
            free = match.end()
        else:
            free = match.start() + 1


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def known_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of all personal data that the expressions find."""
    found = [(a, 0, b) for a, b in _addresses(text, _AT_HOST)] if "@" in text else []
    found += ((m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(_is_byte(part) for part in m[0].split(".")))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0]) if len(match[0]) < 40 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    found += ((m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15)
    return sorted(found)


def possible_spans(text: str, known: Iterable[Span]) -> list[tuple[int, int]]:
    """Start and end of numbers and spelled-out addresses that do not touch a known span."""
    found = list(_addresses(text, _SPELLED_AT_HOST)) if "at" in text else []
    found += (m.span() for m in _NUMBER.finditer(text) if len(_NOT_DIGIT.sub("", m[0])) <= 20)
    taken = [(a, b) for a, _, b in known]
    free = []
    for a, b in sorted(found):
        while taken and taken[0][1] <= a:
            taken.pop(0)
        if not (taken and taken[0][0] < b) and not (free and free[-1][1] > a):
            free.append((a, b))
    return free


def _surroundings(text: str, start: int, end: int) -> list[int]:
    """Hashes of the words right before and after a span."""
    before = ["", "", *text[max(0, start - 80):start].lower().split()][-2:]
    after = [*text[end:end + 40].lower().split(), ""][0]
    places = (f"{before[0]} {before[1]} _", f"{before[1]} _ {after}")
    return [xxh64_intdigest(place) - (1 << 63) for place in places] if before[1] else []


_FIND = T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("instance", T.LongType()), T.StructField("patterns", T.ArrayType(T.LongType()))])


def _finds(text: str) -> list[dict]:
    known = known_spans(text)
    spans = known + [(a, None, b) for a, b in possible_spans(text, known)]
    return [{"start": a, "kind": kind, "end": b, "instance": xxh64_intdigest(text[a:b].lower()) - (1 << 63),
             "patterns": _surroundings(text, a, b)} for a, kind, b in spans]


@F.arrow_udf(T.ArrayType(_FIND))
def finds(texts: pa.Array) -> pa.Array:
    """Known and possible personal data of each text; ``kind`` is null for the latter."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                               ("instance", pa.int64()), ("patterns", pa.list_(pa.int64()))]))
    return pa.array([_finds(text.as_py() or "") for text in texts], kind)


def learned_instances(found: DataFrame) -> DataFrame:
    """``instance, kind`` of the unknown instances that confident patterns surround.

    ``found`` has a row per find, with ``instance``, ``kind`` and ``patterns``.
    """
    edges = found.select("instance", "kind", F.explode("patterns").alias("pattern")).distinct()
    known = F.count("kind") >= LEAST_INSTANCES
    totals = edges.groupBy("pattern").agg(F.count("*").alias("n"), known.alias("taught")).where("taught").drop("taught")
    edges = stored(edges.join(totals, "pattern"))
    seeds, open_edges = edges.where("kind is not null"), edges.where("kind is null").drop("kind")
    learned = None
    for _ in range(TURNS):
        weighed = seeds.select("pattern", "n", "kind", F.lit(1.0).alias("score"))
        if learned is not None:
            weighed = weighed.union(open_edges.join(learned, "instance").select("pattern", "n", "kind", "score"))
        score = F.sum("score") / F.first("n")
        patterns = weighed.groupBy("pattern", "kind").agg(score.alias("score"), F.sum("score").alias("known")).where(
            (F.col("score") >= LEAST_SHARE) & (F.col("known") >= LEAST_INSTANCES))
        best = F.max(F.struct("score", -F.col("kind")))
        learned = stored(open_edges.join(patterns, "pattern").groupBy("instance").agg(best.alias("best")).select(
            "instance", (-F.col("best.col2")).alias("kind"), "best.score"))
    return learned.select("instance", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the ``known`` and all ``spans`` of each text, as sorted ``(start, kind, end)``."""
    key = F.struct("doc_id", F.xxhash64("text")).alias("doc")
    read = stored(docs.select("doc_id", key, finds("text").alias("finds")))
    found = read.select("doc", F.explode("finds").alias("find")).select("doc", "find.*")
    span = F.struct("start", "kind", "end")
    added = (found.where("kind is null").drop("kind").join(learned_instances(found), "instance")
             .groupBy("doc").agg(F.collect_set(span).alias("added")))
    known = F.transform(F.filter("finds", lambda f: f["kind"].isNotNull()),
                        lambda f: F.struct(f["start"].alias("start"), f["kind"].alias("kind"), f["end"].alias("end")))
    rows = read.select("doc_id", "doc", known.alias("known")).join(added, "doc", "left")
    return rows.select("doc_id", "known", F.array_sort(F.concat("known", F.coalesce("added", F.array().cast(
        added.schema["added"].dataType)))).alias("spans"))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: what the expressions find, and all spans with the learned ones."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(span_list("known"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))
