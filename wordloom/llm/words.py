"""Word splitting on UTF-8 bytes.

Two kinds of words are in use. *Space words* are runs of anything but ASCII
white space. *Letter words* are runs of ASCII digits, ASCII letters (lower-cased)
and all characters beyond ASCII. Both need only byte operations: every byte of a
character beyond ASCII is 0x80 or higher, and ``bytes.split()`` cuts at exactly
the six ASCII white-space characters.
"""

from __future__ import annotations

import re

import numpy as np

_LETTER_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


def space_words(text: bytes | None) -> list[bytes]:
    """The runs of non-white-space characters; none for null."""
    return text.split() if text else []


def letter_words(text: bytes | None) -> list[bytes]:
    """The lower-cased runs of letters, digits and characters beyond ASCII; none for null."""
    return text.translate(_LETTER_BYTES).split() if text else []


def letter_word_spans(text: bytes) -> list[tuple[int, int]]:
    """Start and end of each letter word, in bytes."""
    return [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_LETTER_BYTES))]


def numbered(words: list[bytes]) -> np.ndarray:
    """Each word as a small integer, equal for equal words of this list."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def covered(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``length`` words at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, n_words), -1)
    return np.cumsum(edges[:-1]) > 0
