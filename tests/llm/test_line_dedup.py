"""Line matches against a comparison of every line with every earlier one."""

import random
from pathlib import Path

from wordloom.llm import line_dedup
from wordloom.session import checkpoint_root


def slow_tokens(line):
    words = line.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_result(rows):
    """Texts without the lines that match a line of an earlier document or an earlier line."""
    seen, kept = [], {}
    for doc_id, text in sorted(rows):
        lines = []
        for line in text.split("\n"):
            tokens = slow_tokens(line)
            if not any(tokens and 5 * len(tokens & t) >= 4 * len(tokens | t) for t in seen):
                lines.append(line)
            seen.append(tokens)
        kept[doc_id] = "\n".join(lines)
    return kept


def made_up_rows():
    rng = random.Random(11)
    words = [f"{a}{i}" for a in ("W", "é", "x.") for i in range(30)]
    common = " ".join(rng.choice(words) for _ in range(30))
    lines = ["Short line", "one", " ", "", "a b c d e", "A  b c\td e"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randrange(3, 120))]
        lines.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            near = [*base]
            for _ in range(rng.randrange(1, 3)):
                near[rng.randrange(len(near))] = rng.choice(words)
            lines.append(" ".join(near))
        lines.append(common + " " + " ".join(base[:9]))
    return [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 7)))) for i in range(60)]


def test_later_matches_go(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "s", 5, 1.5) for i, t in rows],
                                 "doc_id long, text string, line string, number int, numbers double")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == slow_result(rows)


def test_nulls_repeated_rows_and_empty_tables(spark):
    line = "the same words stand in this line"
    rows = [(None, line), (1, f"{line}\nnew"), (1, f"{line}\nnew"), (2, None), (3, ""), (4, f"new\n\n{line}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(None, line), (1, "new"), (1, "new"), (2, None), (3, ""), (4, "")], key=str)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_very_long_lines_and_a_passage_that_many_lines_share(spark):
    long = [f"w{i}" for i in range(50_000)]
    shared = " ".join(f"s{i}" for i in range(40))
    rows = [(0, " ".join(long)), (1, " ".join([*long[:-1], "changed"]))]
    rows += [(i, shared + "".join(f" own{i}x{k}" for k in range(30))) for i in range(2, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    repeated = line_dedup.repeated_lines(docs).collect()
    assert [(r.doc.doc_id, r.numbers) for r in repeated] == [(1, [0])]


def test_needed_ids_are_all_marked_and_few_others(spark):
    ids, rows = spark.range(-500, 500), spark.range(-10_000, 10_000).withColumnRenamed("id", "key")
    needed = [r.key for r in line_dedup.with_needed(rows, "key", ids).where("needed").collect()]
    assert set(range(-500, 500)) <= set(needed)
    assert len(needed) < 1_050


def test_token_lists_are_written_once(spark):
    rng = random.Random(5)
    lines = [" ".join(f"{rng.randrange(1 << 40):x}" for _ in range(2_000)) for _ in range(40)]
    docs = spark.createDataFrame([(i, f"{line} end{i}") for i, line in enumerate(lines * 2)], "doc_id long, text string")
    work = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(work.iterdir())
    assert line_dedup.repeated_lines(docs).count() == len(lines)
    written = sum(f.stat().st_size for folder in set(work.iterdir()) - before for f in folder.rglob("*.parquet"))
    # The texts, their tokens and a fifth of these as prefixes.
    assert written < 2.1 * len("".join(lines * 2))
