"""Remove lines that nearly repeat an earlier line of any document.

A line's tokens are the hashes of its distinct runs of five lower-cased words; a shorter
line is one token. Two lines match when the Jaccard similarity of their tokens is at least
``THRESHOLD``. Every line with an earlier match is found, without comparing all lines:

* tokens are put in one global order. Matching lines then share a token in their *prefix*,
  the first fifth or so of their tokens. Only lines that share one, in an order by hash
  alone, are looked at further;
* among those, the order puts rare tokens first, so that lines which only have a common
  passage in common do not meet;
* a shared prefix token counts only if the lines' *lengths* allow the similarity, and if
  enough tokens follow its *position* in both lines;
* each line carries 64 parity bits of its tokens. Two lines differ in at least as many
  tokens as parity bits, which rules out most pairs that are close but not close enough;
* what is left is verified on all tokens.

Lines that share a prefix token are first compared with the earliest of them only. In a
group of near copies that settles most lines at a cost that grows with the group and not
with its square; only lines still without a match are compared with others.

Equal lines are compared once; lines and word runs are told apart by 64-bit hashes. Lines
are ordered by ``doc_id`` and then by their place in the text, and every line with an
earlier match goes, whether or not that match goes as well.

Null texts stay null. Lines without a word never match and stay. Rows that repeat a
document are the same document and are treated alike. Rows without ``doc_id`` come first.
Any order of tokens gives the same matches, so how well rare tokens are known changes the
work and never the result.

Texts and token lists are large next to their ids. Before they are moved between machines, a
small shared bitmap of the ids that are needed sorts out nearly all others.

Arrays are exploded with the outer form throughout: for the plain one Spark adds a filter on
the array's size below the steps that build it, and builds it several times. What is known of
a whole text or line is worked out before it is exploded, not again for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import read_table, stored

THRESHOLD = 0.8
#: Counters for the frequency of tokens; tokens share them by hash.
COUNTERS = 1 << 14
#: Rows of 64 bits in the bitmap of needed ids. With tens of millions of ids more of the others pass it, which costs time only.
BITMAP_ROWS = 1 << 20
_SPACE = " \t\x0b\f\r"
_LOW_BITS = (1 << 56) - 1


def document_lines(docs: DataFrame) -> DataFrame:
    """``place`` (document and line number), lower-cased ``line`` and ``line_id`` of every line with a word."""
    split = docs.select(_doc_key(docs).alias("doc"), F.split(F.lower("text"), "\n").alias("lines"))
    lines = split.select("doc", F.posexplode_outer("lines").alias("number", "line"))
    return lines.where(F.col("line").rlike(f"[^{_SPACE}]")).select(
        F.struct("doc", "number").alias("place"), "line", F.xxhash64("line").alias("line_id"))


def with_tokens(lines: DataFrame) -> DataFrame:
    """``lines`` with the distinct hashes of their runs of five words as ``tokens`` in place of ``line``."""
    def joined(runs: str, following: str, distance: int) -> Column:
        """Each run together with the one that starts ``distance`` words later, if any."""
        rest = F.slice(following, distance + 1, F.greatest(F.size(following), F.lit(1)))
        return F.zip_with(runs, rest, lambda a, b: F.xxhash64(a, b))

    others = [c for c in lines.columns if c != "line"]
    # Splitting at one plain character is much faster than at a pattern.
    words = F.array_remove(F.split(F.regexp_replace("line", f"[{_SPACE[1:]}]", " "), " "), "")
    runs = lines.select(*others, F.transform(words, lambda word: F.xxhash64(word)).alias("one")).select("*", joined("one", "one", 1).alias("two"))
    runs = runs.select("*", joined("two", "two", 2).alias("four")).select("*", joined("four", "one", 4).alias("five"))
    whole = F.slice("five", 1, F.greatest(F.size("one") - 4, F.lit(1)))
    return runs.select(*others, F.array_distinct(whole).alias("tokens"))


def with_needed(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` and whether they are ``needed``: true if ``key`` is among the only column of ``ids``, and for few others."""
    def place(value: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        return F.pmod(hashed, F.lit(BITMAP_ROWS)), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int")

    row, bit = place(ids.columns[0])
    bitmap = ids.groupBy(row.alias("bitmap_row")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    row, bit = place(key)
    needed = F.call_function("shiftright", F.col("bits"), bit).bitwiseAND(F.lit(1)) == 1
    return rows.join(F.broadcast(bitmap), row == F.col("bitmap_row"), "left").select(
        *rows.columns, F.coalesce(needed, F.lit(False)).alias("needed"))


def _prefix(threshold: float) -> Column:
    size = F.size("tokens")
    return F.slice("tokens", 1, size - F.ceil(size * threshold - 1e-9).cast("int") + 1)


def lines_sharing_tokens(lines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``line_id`` of the lines that have a token of their prefix in common with another line's prefix."""
    tokens = with_tokens(lines.select("line_id", "line")).select("line_id", F.sort_array("tokens").alias("tokens"))
    same = "over (partition by token)"
    return tokens.select("line_id", F.explode_outer(_prefix(threshold)).alias("token")).select(
        "line_id", F.expr(f"min(line_id) {same} < max(line_id) {same}").alias("shared")).where("shared").select(
        "line_id").distinct()


def rare_first(lines: DataFrame) -> DataFrame:
    """``lines`` with ``tokens`` in an order that puts rare ones first.

    The upper bits of each token become the logarithm of its counter, the rest stays.
    """
    counter = F.pmod("token", F.lit(COUNTERS))
    counts = lines.select(F.explode_outer("tokens").alias("token")).groupBy(counter.alias("counter")).count()
    levels = [0] * COUNTERS
    for row in counts.select("counter", F.floor(4 * F.log2("count")).alias("level")).collect():
        levels[row.counter] = min(row.level, 127)
    known = F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")
    ranked = F.transform("tokens", lambda token: F.shiftleft(
        F.get(known, F.pmod(token, F.lit(COUNTERS)).cast("int")), 56).bitwiseOR(token.bitwiseAND(F.lit(_LOW_BITS))))
    return lines.withColumn("tokens", F.sort_array(ranked))


def prefix_tokens(lines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A row per prefix token that lines share; ``earliest`` is the first line with that token in its prefix."""
    parity = F.aggregate("tokens", F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(F.lit(63)).cast("int"))))
    described = lines.select("number", F.size("tokens").alias("size"), parity.alias("parity"), _prefix(threshold).alias("prefix"))
    rows = described.select("number", "size", "parity", F.posexplode_outer("prefix").alias("position", "token"))
    same = "over (partition by token)"
    return rows.select("*", F.expr(f"min(struct(number, size, parity, position)) {same}").alias("earliest"),
                       F.expr(f"count(*) {same}").alias("n_lines")).where("n_lines > 1").drop("n_lines")


def _may_match(a: str, b: str, threshold: float) -> Column:
    """Whether ``b`` is earlier than ``a``, and both pass the length, position and parity filters."""
    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"{a}.{name}"), F.col(f"{b}.{name}")

    (size_a, size_b), (at_a, at_b), (parity_a, parity_b) = both("size"), both("position"), both("parity")
    total = size_a + size_b
    # A matching pair has its first shared token in both prefixes; all others follow that one.
    return ((F.col(f"{b}.number") < F.col(f"{a}.number"))
            & (F.least(size_a, size_b) >= threshold * F.greatest(size_a, size_b) - 1e-6)
            & (F.least(size_a - at_a, size_b - at_b) >= threshold / (1 + threshold) * total - 1e-6)
            & (F.bit_count(parity_a.bitwiseXOR(parity_b)) <= (1 - threshold) / (1 + threshold) * total + 1e-6))


def _matching(pairs: DataFrame, tokens: DataFrame, threshold: float) -> DataFrame:
    """``number`` of the ``later`` line of those pairs whose similarity is at least ``threshold``."""
    pairs = stored(pairs, "line-pairs")
    numbers = pairs.select(F.explode(F.array("earlier", "later")).alias("number"))
    tokens = with_needed(tokens.select("number", "tokens"), "number", numbers).where("needed").drop("needed")
    sides = pairs.join(tokens.toDF("earlier", "b"), "earlier").join(tokens.toDF("later", "a"), "later")
    common = F.size(F.array_intersect("a", "b"))
    return sides.where(common >= threshold * (F.size("a") + F.size("b") - common) - 1e-9).select(
        F.col("later").alias("number")).distinct()


def near_repeats(lines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``line_id`` of every line that matches another line whose ``first`` place is earlier."""
    numbered = lines.orderBy("first", "line_id").select(
        "line_id", "line", F.monotonically_increasing_id().alias("number"))
    tokens = stored(with_tokens(numbered), "line-tokens")

    prefixes = stored(prefix_tokens(rare_first(tokens), threshold), "line-prefixes")
    pair = F.col("a.number").alias("later"), F.col("b.number").alias("earlier")
    with_earliest = prefixes.select(F.struct("number", "size", "parity", "position").alias("a"),
                                    F.col("earliest").alias("b")).where(_may_match("a", "b", threshold))
    matched = stored(_matching(with_earliest.select(*pair).distinct(), tokens, threshold), "matched-lines")

    # The earliest line with a token has been compared with all others that have it.
    shared = prefixes.where(F.col("earliest.number") != F.col("number")).drop("earliest")
    open_lines = shared.join(matched, "number", "left_anti")
    others = open_lines.alias("a").join(shared.alias("b"), (F.col("a.token") == F.col("b.token")) & _may_match("a", "b", threshold))
    found = matched.union(_matching(others.select(*pair).distinct(), tokens, threshold))
    return tokens.select("number", "line_id").join(found, "number").select("line_id")


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc`` and the ``numbers`` of its lines that match an earlier line."""
    lines = document_lines(docs)
    sharing = stored(lines_sharing_tokens(lines, threshold), "lines-sharing-tokens")
    distinct = with_needed(lines, "line_id", sharing).groupBy("line_id").agg(
        F.min("place").alias("first"), F.count("*").alias("n_places"), F.first(F.when(F.col("needed"), F.col("line"))).alias("line"))
    shared = sharing.withColumn("shared", F.lit(True))
    known = stored(distinct.join(shared, "line_id", "left").where("shared or n_places > 1"), "known-lines")
    near = near_repeats(known.where("shared"), threshold).withColumn("near", F.lit(True))
    repeated = known.select("line_id", "first", "n_places").join(near, "line_id", "left").where("near or n_places > 1")
    later = lines.select("place", "line_id").join(repeated, "line_id").where("near or first < place")
    return later.groupBy("place.doc").agg(F.collect_set("place.number").alias("numbers"))


def _doc_key(docs: DataFrame) -> Column:
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs``, all rows and columns, with ``text`` cut down to its first-seen lines."""
    repeated = repeated_lines(docs.select("doc_id", "text"), threshold)
    joined = docs.select(F.struct("*").alias("row"), _doc_key(docs).alias("doc")).join(repeated, "doc", "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("numbers", i))
    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, and the numbers of those that match an earlier line."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"),
                          _doc_key(docs).alias("doc"))
    return counted.join(repeated_lines(docs), "doc", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("numbers"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_sort(F.coalesce("numbers", F.array().cast("array<int>"))).alias("removed_lines"))
