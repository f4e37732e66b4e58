"""Counts over one text that the cleaning rules and the quality model share."""

from __future__ import annotations

import numpy as np

from wordloom.llm.words import covered, numbered

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What ``text_statistics`` returns, in this order.
STATISTICS = ("n_words", "words_per_line", "bytes_per_word", "symbol_share", "capital_share", "distinct_word_share",
              "repeated_word_share", "repeated_line_share")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    ids = numbered(words)
    base = int(ids.max()) + 1
    pairs = np.unique(ids[:-2] * base + ids[1:-1], return_inverse=True)[1]
    _, which, times = np.unique(pairs * base + ids[2:], return_inverse=True, return_counts=True)
    return int(covered(np.flatnonzero(times[which] > 1), 3, len(words)).sum())


def repeated_lines(lines: list[bytes]) -> int:
    """Lines with at least one word that equal an earlier line."""
    filled = [line for line in lines if line.split()]
    return len(filled) - len(set(filled))


def symbol_count(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def text_statistics(text: bytes | None) -> dict[str, float]:
    """Size and shares from 0 to 1 that tell prose from junk; all zero without a word."""
    words = (text or b"").split()
    if not words:
        return dict.fromkeys(STATISTICS, 0.0)
    lines = [line for line in text.split(b"\n") if line.split()]
    n_bytes = sum(map(len, words))
    values = (len(words), len(words) / len(lines), n_bytes / len(words), symbol_count(text) / n_bytes,
              (len(text) - len(text.translate(None, CAPITALS))) / n_bytes, len(set(words)) / len(words),
              repeated_words(words) / len(words), repeated_lines(lines) / len(lines))
    return dict(zip(STATISTICS, map(float, values)))
