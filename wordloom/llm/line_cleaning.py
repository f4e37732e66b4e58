"""Line-first cleaning of documents.

Every line is judged alone by three rules: unusual punctuation, navigation menus
and boilerplate phrases. Failing lines are taken out, and a document that loses too
large a share of its words is rejected as a whole. Very short documents and documents
that mostly repeat themselves are rejected before any line is judged.

Everything about a document is decided from its own text, so the work is one pass
without a shuffle. Null and empty texts have no words and are rejected; repeated rows
are judged alike; other columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.text_statistics import SYMBOLS, repeated_lines, repeated_words, symbol_count
from wordloom.session import read_table

#: Phrases of page furniture; a line that says little else is no content.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy", "accept cookies",
    "enable javascript", "click here", "read more", "sign up", "log in", "subscribe to our newsletter", "share this",
    "back to top", "skip to content",
)
#: Characters that separate the entries of a menu.
SEPARATORS = ("|", "»", "›", "·", "•", "/", ">")

#: A bullet, number or heading mark at the start of a line says nothing about the rest.
_LEADING_MARK = re.compile("^\\s*(?:[-*#>+•·»›]+|[0-9]{1,3}[.)])\\s+".encode())
#: A word's closing run of punctuation or symbols; three dots are ordinary.
_MARK_RUN = re.compile(rb"(?!\.\.\.(?:\s|$))(?<![!?.,;:~=_" + re.escape(SYMBOLS) + rb"])[!?.,;:~=_"
                       + re.escape(SYMBOLS) + rb"]{2,}(?=\s|$)")
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)).encode())
_WHOLE_PHRASE = re.compile(rf"(?<![\w-])(?:{'|'.join(map(re.escape, BOILERPLATE))})(?![\w-])")
_LETTER_WORD = re.compile(r"[^\W\d_]+")
_SEPARATORS = frozenset(s.encode() for s in SEPARATORS)


@dataclass(frozen=True)
class CleaningRules:
    """Limits of the rules; shares run from 0 to 1."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    #: Share of a line's words that may end in a run of punctuation or symbols.
    max_marked_share: float = 0.3
    #: Share of a line's characters that may be symbols.
    max_symbol_share: float = 0.1
    #: Marked words or symbols below which a line's punctuation is never unusual.
    min_marks: int = 3
    #: Share of a line's words that may be menu separators.
    max_separator_share: float = 0.2
    #: Separators between its entries that make a line a menu.
    min_separators: int = 2
    #: Share of a line's words, years and signs aside, that may belong to boilerplate phrases.
    max_boilerplate_share: float = 0.5
    #: Share of a document's words that its failing lines may hold.
    max_lost_share: float = 0.3


def boilerplate_share(line: bytes) -> float:
    """Share of the words of a line, years and signs aside, that belong to boilerplate phrases."""
    lowered = line.lower()
    if not _BOILERPLATE.search(lowered):  # true of nearly all lines, and cheap to see
        return 0.0
    text = lowered.decode("utf-8", "replace")
    return sum(len(phrase.split()) for phrase in _WHOLE_PHRASE.findall(text)) / len(_LETTER_WORD.findall(text))


def failed_rule(line: bytes, rules: CleaningRules = CleaningRules()) -> str | None:
    """The first rule that a line fails, or None; lines without a word fail none."""
    line = _LEADING_MARK.sub(b"", line)
    words = line.split()
    if not words:
        return None
    if sum(w in _SEPARATORS for w in words[1:-1]) >= max(rules.min_separators, rules.max_separator_share * len(words)):
        return "navigation"
    if (len(_MARK_RUN.findall(line)) >= max(rules.min_marks, rules.max_marked_share * len(words))
            or symbol_count(line) >= max(rules.min_marks, rules.max_symbol_share * len(line))):
        return "punctuation"
    if boilerplate_share(line) > rules.max_boilerplate_share:
        return "boilerplate"
    return None


def clean_text(text: bytes | None, rules: CleaningRules = CleaningRules()) -> dict:
    """Verdict, counts and remaining text of one document."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    n_repeated = repeated_words(words)
    base_failed = len(words) < rules.min_words or n_repeated > rules.max_repeated_share * len(words)
    faults = [failed_rule(line, rules) for line in lines]
    n_lost = sum(len(line.split()) for line, fault in zip(lines, faults) if fault)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode("utf-8", "replace")),
        "n_symbols": symbol_count(text),
        "n_dup_lines": repeated_lines(lines),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": not base_failed and n_lost <= rules.max_lost_share * len(words),
        "n_lost_words": n_lost,
        "n_navigation_lines": faults.count("navigation"),
        "n_punctuation_lines": faults.count("punctuation"),
        "n_boilerplate_lines": faults.count("boilerplate"),
        "clean_text": b"\n".join(line for line, fault in zip(lines, faults) if not fault).decode("utf-8", "replace"),
    }


_VERDICT = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_())]
    + [(name, pa.int64()) for name in ("n_lost_words", "n_navigation_lines", "n_punctuation_lines",
                                       "n_boilerplate_lines")]
    + [("clean_text", pa.string())]
)
_COUNTS = pa.struct([field for field in _VERDICT if field.name != "clean_text"])


#: Documents whose verdicts and remaining texts a task holds at a time.
STEP_DOCUMENTS = 500


def _verdicts(kind: pa.StructType, rules: CleaningRules):
    fields = [(f.name, "string" if f.type == pa.string() else "boolean" if f.type == pa.bool_() else "bigint")
              for f in kind]

    @F.arrow_udf(", ".join(f"{name} {type_}" for name, type_ in fields))
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start in range(0, len(texts), STEP_DOCUMENTS):
                yield pa.array([clean_text(t.as_py(), rules) for t in texts.slice(start, STEP_DOCUMENTS)], kind)

    return judge.asNondeterministic()  # else a filter on the verdict judges every text twice


def judge_documents(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """One row per document: ``doc_id``, its counts and whether it is kept."""
    judged = docs.select("doc_id", _verdicts(_COUNTS, rules)(F.col("text").cast("binary")).alias("verdict"))
    return judged.select("doc_id", "verdict.*")


def clean_documents(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The kept documents, all columns, with ``text`` cut down to its good lines."""
    row = docs.select(F.struct("*").alias("row"), _verdicts(_VERDICT, rules)(F.col("text").cast("binary")).alias("v"))
    kept = row.where("v.kept")
    return kept.select(*(F.col("v.clean_text").alias(c) if c == "text" else F.col("row")[c].alias(c)
                         for c in docs.columns))


def document_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of ``documents`` line by line."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
