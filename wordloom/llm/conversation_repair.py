"""Repair the structure of conversations with as few changes as possible.

A sound conversation is empty, or holds user and assistant turns in pairs, with at most one
system turn before them. Every turn of a broken one is kept, given another role, or deleted,
and empty turns are inserted where one is missing. Blank turns and turns that repeat an
earlier one must go; a turn that stops in mid-sentence adds to the cost if it stays. Among the
cheapest repairs the one whose list of edits is first in ASCII order is taken.

The costs of finishing from each point are worked out from the last turn to the first, but
only those at about every square root of n-th turn are stored. The walk from the first turn on
works out one block at a time again. A conversation of n turns thus needs one byte a turn, and
costs for some twice the root of n turns.

Turns without a number come first; turns with equal numbers are in the order of their role,
then of a hash of their text. Null roles and texts count as a single space. Rows without
``conv_id`` are left out, extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.runs import record_batches, runs, sorted_rows
from wordloom.session import stored

KEEP, NEW_ROLE, DELETE, INSERT, STAYS_CUT = 0, 3, 4, 3, 3
#: What a turn is, as bits of one byte: its role (0 system, 1 user, 2 assistant, 3 another), and its fault.
ROLES, BLANK, REPEATED, CUT = "sua", 4, 8, 16
_NEVER = 1 << 60
#: Points of a sound conversation: nothing yet, after system, after user, after assistant. For each, the point that
#: a user or assistant turn leads to; only one of the two may follow.
_NEXT = (2, 2, 3, 2)
#: The role of the turn that leads to each point.
NAMES = ("", "system", "user", "assistant")
#: For each point, where a kept turn of each role leads to.
_KEPT = ((1, 2, None, None), (None, 2, None, None), (None, None, 3, None), (None, 2, None, None))
Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> Costs:
    """The costs when turns may also be inserted first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


_AT_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _choices(turn: int, point: int) -> list[tuple[str, int, int]]:
    """What may be done with ``turn``, in ASCII order: the edit, its cost, and the point it leads to."""
    found = [("D", DELETE, point)]
    if not turn & (BLANK | REPEATED):
        stays = STAYS_CUT if turn & CUT else 0
        if _KEPT[point][turn & 3] is not None:
            found.append(("K", KEEP + stays, _KEPT[point][turn & 3]))
        found.append(("R", NEW_ROLE + stays, _NEXT[point]))
    return found


_CHOICES = {turn: tuple(_choices(turn, point) for point in range(4)) for turn in range(32)}


def _before(turn: int, after: Costs) -> Costs:
    """The costs at each point before ``turn``, from those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in choices) for choices in _CHOICES[turn]])


def _next_edit(turn: int, point: int, here: Costs, after: Costs) -> tuple[str, int]:
    """The first edit in ASCII order that reaches the least cost, and the point it leads to."""
    insert = here[point] == INSERT + here[_NEXT[point]]
    for edit, cost, to in _CHOICES[turn][point]:
        if insert and edit > "I":
            break
        if here[point] == cost + after[to]:
            return edit, to
    return "I", _NEXT[point]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and the edits (``D``, ``I``, ``K``, ``R``) of the best repair of ``turns``."""
    step = isqrt(len(turns)) + 1
    checkpoints, costs = {len(turns): _AT_END}, _AT_END
    for i in range(len(turns) - 1, -1, -1):
        costs = _before(turns[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    total, point, edits = costs[0], 0, []
    for first in range(0, len(turns), step):
        block = turns[first:first + step]
        later = [checkpoints[first + len(block)]]
        for turn in reversed(block):
            later.append(_before(turn, later[-1]))
        here = later.pop()
        for turn in block:
            after, edit = later.pop(), "I"
            while edit == "I":
                edit, point = _next_edit(turn, point, here, after)
                edits.append(edit)
            here = after
    while _AT_END[point]:
        edits.append("I")
        point = _NEXT[point]
    return total, "".join(edits)


#: Equal turns of a conversation get the same place, so texts need not be compared.
_ORDER = ("turn", "role", "digest")


def _marked(turns: DataFrame) -> DataFrame:
    """``turns`` without nulls, with the ``digest`` of role and text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))


def _kinds(turns: DataFrame) -> DataFrame:
    """What each turn is, as one byte, in the order of its conversation."""
    initial, text = F.substring("role", 1, 1), F.col("text")
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
             .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(0))
    rows = _marked(turns).select("conv_id", *_ORDER, role.alias("initial"), fault.alias("fault")).repartition("conv_id")
    rows = rows.withColumn("nth", F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")))
    fault = F.when((F.col("nth") > 1) & (F.col("fault") != BLANK), REPEATED).otherwise(F.col("fault"))
    return rows.sortWithinPartitions("conv_id", *_ORDER, "nth").select(
        "conv_id", "turn", (F.col("initial") + fault).cast("tinyint").alias("kind"))


def _plan(parts: Iterator[pa.RecordBatch]) -> tuple:
    kinds, first, last, distinct = bytearray(), None, None, 0
    for part in parts:
        kinds += part["kind"].to_numpy().tobytes()
        numbers = part["turn"].drop_null().to_numpy()
        if len(numbers):
            first = numbers[0] if first is None else first
            distinct += int((numbers[1:] != numbers[:-1]).sum()) + int(numbers[0] != last)
            last = numbers[-1]
    gaps = 0 if first is None else int(last) - int(first) + 1 - distinct
    found = np.frombuffer(kinds, np.int8)
    pairs = (found[:-1] & 3) * 4 + (found[1:] & 3)
    counts = (int((found & fault > 0).sum()) for fault in (BLANK, REPEATED, CUT))
    return gaps, *counts, int((~np.isin(pairs, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))).sum()), *cheapest_edits(bytes(kinds))


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_PLAN_NAMES = tuple(field.split()[0] for field in PLAN.split(", "))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from record_batches(((conv_id, *_plan(parts)) for conv_id, parts in runs(batches, "conv_id")), _PLAN_NAMES)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the ``cost`` and edits (``audit``) of the best repair.

    ``turns`` has ``conv_id, turn, role, text``. ``gaps`` counts the missing turn numbers
    between the first and the last one, ``illegal`` the neighbours whose roles cannot follow
    each other. Texts stay where they are.
    """
    return _kinds(turns).mapInArrow(_plans, PLAN)


def _repaired(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that a conversation has after its repair; its plan comes first."""
    edits, point = None, 0
    for part in parts:
        if edits is None:
            edits, part = iter(part["audit"][0].as_py()), part.slice(1)
        for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist()):
            while (edit := next(edits)) == "I":
                point = _NEXT[point]
                yield NAMES[point], ""
            if edit == "R":
                point = _NEXT[point]
                yield NAMES[point], text
            elif edit == "K":
                point = _KEPT[point][ROLES.find(role[:1])]
                yield role, text
    for _ in edits:
        point = _NEXT[point]
        yield NAMES[point], ""


def _planned(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a row with its plan."""
    marked = _marked(turns)
    no_plan = F.lit(None).cast("string").alias("audit")
    no_turn = (F.lit(None).cast(marked.schema[c].dataType).alias(c) for c in marked.columns[1:])
    rows = plans.select("conv_id", "audit", *no_turn).unionByName(marked.withColumn("audit", no_plan))
    return sorted_rows(rows, "conv_id", F.col("audit").isNull(), *_ORDER).select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, numbered from 0."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, i, *turn) for conv_id, parts in runs(batches, "conv_id")
                for i, turn in enumerate(_repaired(parts)))
        yield from record_batches(rows, ("conv_id", "turn", "role", "text"))

    return _planned(turns, plans).mapInArrow(work, "conv_id long, turn long, role string, text string")


def _checksum(turns: Iterator[tuple[str, str]]) -> str:
    state, line_break = sha256(), ""
    for role, text in turns:
        state.update(f"{line_break}{role}:{text}".encode())
        line_break = "\n"
    return state.hexdigest()


def repair_report(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The plan of every conversation, and a checksum of its repaired turns.

    ``conversations`` names each conversation by ``conv_id``, also those without turns; these
    have no faults and an empty plan. The checksum is taken over ``role:text`` lines.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, _checksum(_repaired(parts))) for conv_id, parts in runs(batches, "conv_id"))
        yield from record_batches(rows, ("conv_id", "repaired_sha256"))

    plans = stored(repair_plans(turns))
    checksums = _planned(turns, plans).mapInArrow(work, "conv_id long, repaired_sha256 string")
    found = (conversations.select("conv_id").where("conv_id is not null").distinct()
             .join(plans, "conv_id", "left").join(checksums, "conv_id", "left"))
    return found.select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in _PLAN_NAMES[1:-1]),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
