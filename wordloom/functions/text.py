"""Column-level text functions: tokenizers, stop words, previews and paragraphs.

Every function here maps Columns to Columns with built-in Spark SQL
expressions, so it runs inside whole-stage code generation on the executors
and can be used in ``select``/``withColumn`` over any text column.

Null text is treated as an empty document by the tokenizers: they return an
empty array instead of null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.split()`` understands it: U+0009-U+000D,
# U+001C-U+001F, U+0020, U+0085 and every character of Unicode category Z.
WHITESPACE_CLASS = r"\t-\r\x1c-\x20\x85\p{Z}"

# A maximal run of non-white-space characters.
NON_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]+"

# A run of word characters (letters, numbers, underscore), or any single
# other character that is not white space.
WORD_PUNCT = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\t-\r\x1c-\x20\x85\p{Z}]"

# A maximal run of characters that are neither ASCII white space nor one of
# the delimiters . , ; ! ? ( ) " '
NON_DELIM = r"""[^ \t-\r.,;!?()"']+"""

# A maximal run of ASCII letters, case kept.
ASCII_LETTERS = r"[A-Za-z]+"

# Spark's default English stop-word list (StopWordsRemover, language
# "english"), in the order Spark ships it: 181 words.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the "
    "and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in "
    "out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own "
    "same so than too very s t can will just don should now i'll you'll he'll "
    "she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's "
    "she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't "
    "shouldn't mustn't can't couldn't cannot could here's how's let's ought "
    "that's there's what's when's where's who's why's would"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(text: Column | str) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def extract_tokens(text: Column | str, pattern: str, lowercase: bool = True) -> Column:
    """All matches of ``pattern`` in order; null text gives an empty array."""
    t = empty_if_null(text)
    if lowercase:
        t = F.lower(t)
    return F.regexp_extract_all(t, F.lit(pattern), 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-case, then split at runs of Unicode white space.

    Punctuation stays attached to its word; no empty tokens.
    """
    return extract_tokens(text, NON_SPACE)


def word_punct_tokens(text: Column | str) -> Column:
    """Lower-case; each run of word characters is a token, and each other
    non-space character is a token by itself."""
    return extract_tokens(text, WORD_PUNCT)


def delimited_tokens(text: Column | str) -> Column:
    """Lower-case and split on ASCII white space and . , ; ! ? ( ) " '.

    The delimiters are dropped and no empty token is produced. A no-break
    space does not split.
    """
    return extract_tokens(text, NON_DELIM)


def ascii_letter_tokens(text: Column | str) -> Column:
    """Runs of ASCII letters, case kept (accented letters cut runs)."""
    return extract_tokens(text, ASCII_LETTERS, lowercase=False)


def remove_stop_tokens(tokens: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens whose lower-case form is a stop word; order and repeats kept.

    The stop words are compared after lower-casing them too, as MLlib's
    case-insensitive StopWordsRemover does.
    """
    words = sorted({w.lower() for w in stop_words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def remove_stop_words_text(text: Column | str, stop_words) -> Column:
    """Cut text at white space, drop pieces whose lower-case form is one of
    ``stop_words`` (taken exactly as given), join the rest with one space.

    Case is kept in the output and punctuation stays attached, so ``the.``
    survives a stop word ``the``.
    """
    pieces = extract_tokens(text, NON_SPACE, lowercase=False)
    words = sorted({w for w in stop_words if w is not None})
    if not words:
        return F.array_join(pieces, " ")
    return F.array_join(F.filter(pieces, lambda t: ~F.lower(t).isin(words)), " ")


def remove_stop_words_text_col(text: Column | str, stop_words: Column | str) -> Column:
    """As :func:`remove_stop_words_text` with the stop set in an array column.

    Lets the stop set come from a table (one aggregated row) instead of a
    Python literal.
    """
    pieces = extract_tokens(text, NON_SPACE, lowercase=False)
    sw = F.coalesce(_col(stop_words), F.array().cast("array<string>"))
    return F.array_join(F.filter(pieces, lambda t: ~F.array_contains(sw, F.lower(t))), " ")


def preview(text: Column | str, n: int) -> Column:
    """First ``n`` characters (code points) of the text; empty for null."""
    return F.substring(empty_if_null(text), 1, n)


def normalize_newlines(text: Column | str) -> Column:
    """Replace ``\\r\\n`` and a lone ``\\r`` by ``\\n``."""
    return F.regexp_replace(_col(text), F.lit("\r\n?"), F.lit("\n"))


def paragraphs(text: Column | str) -> Column:
    """Pieces between occurrences of a blank line (``\\n\\n``).

    No trimming; empty pieces are kept, also a trailing one; an empty text
    gives one empty piece.
    """
    return F.split(_col(text), F.lit("\n\n"), -1)


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only white space (null stays null)."""
    return F.regexp_like(_col(text), F.lit(r"^[\t-\r\x1c-\x20\x85\p{Z}]*$"))
