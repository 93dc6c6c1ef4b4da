"""Repairs conversations whose turns are missing, blank, repeated, cut off or out of order.

A conversation is sound if an optional system turn is followed by pairs of a user and an assistant turn.
A damaged one is mended by the cheapest edits, one letter each in its audit:

``K``  keep a turn (costs 0)
``R``  give it the role, user or assistant, that fits its place (1)
``D``  delete it (2); blank turns and repeats of an earlier one must go
``I``  insert a turn without text (5)

A turn that stops in mid-sentence costs 5 more unless it is deleted.  Of edits that cost the same, those
whose letters come first in the alphabet win.  The turns of a conversation are taken by turn number, nulls
first, then by role and text.  A null role or text counts as one space, and rows without a ``conv_id`` form
one conversation.  Other columns are ignored, and an empty table gives an empty one.

Edits are found from a few bytes a turn; texts only stream through the second step, one batch at a time, so
a conversation may be far longer than the memory of a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 1, 2, 5, 5

START, SYSTEM, USER, ASSISTANT = range(4)  # the turn before, as far as it matters
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
FILLS = (USER, USER, ASSISTANT, USER)  # what an inserted turn, or one with a new role, must be
SOUND_END = (START, ASSISTANT)
SOUND_PAIRS = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"
BATCH_CHARS = 1 << 22

PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
TURN = "conv_id bigint, turn bigint, role string, text string, edit string"


def _steps(state: int, initial: str, fault: str | None) -> list[tuple[int, str, int]]:
    """What may be done with a turn after ``state``: cost, letter and the state that follows."""
    steps = [(DELETE_COST, DELETE, state)]
    if fault in (BLANK, DUPLICATE):
        return steps
    extra = CUT_OFF_COST if fault == TRUNCATED else 0
    steps.append((REROLE_COST + extra, REROLE, FILLS[state]))
    if initial in FOLLOWS[state]:
        steps.append((extra, KEEP, FOLLOWS[state][initial]))
    return steps


def _with_inserts(costs: list[int]) -> list[int]:
    """Lower each state's cost where it pays to insert turns first; more than two never do."""
    for _ in range(2):
        costs = [min(c, INSERT_COST + costs[FILLS[s]]) for s, c in enumerate(costs)]
    return costs


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the best edits of turns, each given by its role's initial and its fault.

    The search goes depth first over (turns dealt with, state).  ``rest`` bounds from below what the turns
    after a node cost.  A node is left if that bound can't beat the best audit so far, or if an earlier way
    led there for no more: of two that cost the same, the earlier has the smaller audit, as steps are tried by
    bound and letter.
    """
    by_kind = {turn: [_steps(state, *turn) for state in range(4)] for turn in set(turns)}
    options = [by_kind[turn] for turn in turns]
    rest = [_with_inserts([0 if s in SOUND_END else 2 * INSERT_COST for s in range(4)])]
    for steps in reversed(options):
        after = rest[-1]
        rest.append(_with_inserts([min(cost + after[then] for cost, _, then in of_state) for of_state in steps]))
    rest.reverse()

    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], int] = {}
    audit: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        place, state, cost, depth, letter = stack.pop()
        if best and cost + rest[place][state] > best[0] or reached.get((place, state), cost + 1) <= cost:
            continue
        reached[place, state] = cost
        audit[max(depth - 1, 0) :] = letter
        if place == len(turns) and state in SOUND_END:
            found = cost, "".join(audit)
            best = min(best, found) if best else found
            continue
        steps = [(cost + INSERT_COST, INSERT, FILLS[state], place)]
        if place < len(turns):
            steps += [(cost + more, letter, then, place + 1) for more, letter, then in options[place][state]]
        steps.sort(key=lambda s: (s[0] + rest[s[3]][s[2]], s[1]), reverse=True)
        stack += [(at, then, total, depth + 1, letter) for total, letter, then, at in steps]
    return best


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _packed(rows: Iterator[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size; ``columns`` names them with their types."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, columns.split(", "))])
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(100 + (len(value) if isinstance(value, str) else 0) for value in row)
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        seen, turns = set(), []
        first = last = None
        numbers = 0
        for _, turn, role, digest, ending in rows:
            fault = BLANK if not ending else DUPLICATE if (role, digest) in seen else TRUNCATED if ending not in ".!?" else None
            seen.add((role, digest))
            turns.append((role[:1], fault))
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
        faults = [fault for _, fault in turns]
        illegal = sum(a + b not in SOUND_PAIRS for (a, _), (b, _) in pairwise(turns))
        gaps = last - first + 1 - numbers if numbers else 0
        yield conv_id, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(turns)


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with ``digest``, which orders and compares texts like the texts themselves."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    filled = turns.select("conv_id", "turn", role, text)
    return filled.withColumn("digest", F.concat(F.substring("text", 1, 40), F.lit("\0"), F.md5("text")))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns, each counted under its first fault; ``illegal``, the
    neighbouring turns whose roles can't follow each other; ``cost`` and ``audit`` of the edits.
    """
    ending = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    coded = _ordered(turns).select("conv_id", "turn", "role", "digest", ending.alias("ending"))
    return coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").mapInArrow(lambda batches: _packed(_plans(batches), PLAN), PLAN)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        audit, place, state = next(rows)[2], 0, START
        for edit in audit:
            _, role, text = (None, "", "") if edit == INSERT else next(rows)
            if edit == DELETE:
                continue
            if edit == KEEP:
                state = FOLLOWS[state][role[:1]]
            else:
                state = FILLS[state]
                role = "user" if state == USER else "assistant"
            yield conv_id, place, role, text, edit
            place += 1


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Apply the edits of ``plan_repairs`` to the same ``turns``.

    Returns the repaired conversations' ``conv_id, turn, role, text`` with turns numbered from 0, and the
    ``edit`` that each turn owes its place to.  Each conversation's rows lie together in their order.
    """
    audits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    both = audits.unionByName(_ordered(turns).withColumn("part", F.lit(1)))
    laid = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
    return laid.select("conv_id", "role", "text").mapInArrow(lambda batches: _packed(_repaired(batches), TURN), TURN)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
        digest = hashlib.sha256()
        for _, turn, role, text in rows:
            digest.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` lines of each conversation that ``repair_turns`` returned.

    Reads its rows in the order in which that function leaves them, so pass its result on directly.
    """
    columns = "conv_id bigint, sha256 string"
    return repaired.select("conv_id", "turn", "role", "text").mapInArrow(lambda batches: _packed(_digests(batches), columns), columns)
