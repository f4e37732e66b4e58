"""Repairs of made-up, deliberately broken chats against a search through all lists of edits."""

import hashlib
import heapq
import random
import re
from itertools import product

from wordloom.llm import conversation_repair as cr

TURNS = "conv_id long, turn long, role string, text string, kind string, audit int"
SOUND = re.compile(r"(s?(ua)+)?")


def slow_repair(turns):
    """Cost, edits and repaired turns, by trying lists of edits from the cheapest on."""
    seen, kinds = set(), []
    for role, text in turns:
        blank, again = not text.strip(" \t\n\v\f\r"), (role, text) in seen
        kinds.append((blank or again, not text.strip(" \t\n\v\f\r").endswith((".", "!", "?"))))
        seen.add((role, text))
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, edits, i, roles, kept = heapq.heappop(queue)
        if i == len(turns) and SOUND.fullmatch(roles):
            return cost, edits, kept
        if roles and not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and roles != "s":
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", i, roles + role[0], (*kept, (role, ""))))
        if i < len(turns):
            (must_go, cut), (role, text) = kinds[i], turns[i]
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, roles, kept))
            if not must_go:
                heapq.heappush(queue, (cost + 3 * cut, edits + "K", i + 1, roles + (role[:1] or "?"), (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + 3 * cut, edits + "R", i + 1, roles + new[0], (*kept, (new, text))))


def test_edits_equal_those_of_a_full_search():
    rng = random.Random(13)
    for n in [*range(5)] * 40:
        kinds = [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["", "cut", "a.", "b!", "c? \n"]))
                 for _ in range(n)]
        seen, codes = set(), []
        for role, text in kinds:
            fault = cr.BLANK if not text else cr.REPEATED if (role, text) in seen else cr.CUT if text == "cut" else 0
            codes.append("suat".index(role[0]) + fault)
            seen.add((role, text))
        assert cr.cheapest_edits(bytes(codes)) == slow_repair(kinds)[:2]


def test_long_conversations_need_few_edits():
    assert cr.cheapest_edits(bytes([0] + [1, 2] * 50_000)) == (0, "K" * 100_001)
    assert cr.cheapest_edits(bytes([1, 2] * 1000 + [2] + [1, 2] * 1000)) == (3, "K" * 2000 + "IK" + "K" * 2000)


def test_report_and_repaired_turns(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", " ", "", "so", "Why?\n", "x. y", "é" * 20_000 + "."]
    chats = {i: [(rng.choice(["system", "user", "assistant", "bot", ""]), rng.choice(texts)) for _ in range(i % 6)]
             for i in range(1, 60)}
    rows = [(c, 2 * i, role, text, "x", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "a", "x", 1)], TURNS)
    got = {r.conv_id: r for r in cr.repair_report(spark.createDataFrame([(c,) for c in chats], "conv_id long"), turns).collect()}
    assert got.keys() == chats.keys()
    kept = {c: [] for c in chats}
    for r in cr.repaired_turns(turns, cr.repair_plans(turns)).orderBy("conv_id", "turn").collect():
        kept[r.conv_id].append((r.role, r.text))
    for c, chat in chats.items():
        cost, edits, repaired = slow_repair(chat)
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        pairs = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(chat, chat[1:]))
        assert (got[c].cost, got[c].audit, tuple(kept[c])) == (cost, edits, repaired)
        assert got[c].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert (got[c].illegal, got[c].gaps) == (pairs, max(0, len(chat) - 1))


def test_nulls_ties_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "a."), (1, None, "user", None), (2, 3, "user", "b"), (2, 3, "user", "b"), (2, 4, "assistant", "c.")]
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    first, second = (sorted(cr.repair_report(ids, spark.createDataFrame(r, schema)).collect()) for r in (rows, rows[::-1]))
    assert first == second
    assert [(r.conv_id, r.gaps, r.blank, r.duplicate, r.audit) for r in first] == [
        (1, 0, 1, 0, "DKI"), (2, 0, 0, 1, "KDK"), (3, 0, 0, 0, "")]
    assert cr.repair_report(ids.limit(0), spark.createDataFrame([], schema)).count() == 0
