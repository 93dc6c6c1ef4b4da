"""Conversation repair against a search of every way to edit short conversations.  All turns are made up."""

import hashlib
import random
import re
from itertools import groupby

from linkrank.llm.conversations import cheapest_edits, plan_repairs, repair_turns, transcript_digests

SOUND = re.compile(r"(s?(ua)+)?")
WORDS = ["Hello there.", "What now?", "It works!", "cut off in the", "", " \t\n", "Hello there."]


def faults_of(turns):
    """Initial and first fault of each (role, text)."""
    found, seen = [], []
    for role, text in turns:
        solid = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        found.append((role[:1], fault))
        seen.append((role, text))
    return found


def every_repair(turns, most):
    """All (cost, audit, roles) up to a cost, by trying each edit in each place."""
    found = []

    def go(place, cost, audit, roles):
        if cost > most:
            return
        if place == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, audit, roles))
        for role in "ua":
            go(place, cost + 5, audit + "I", roles + role)
        if place < len(turns):
            initial, fault = turns[place]
            go(place + 1, cost + 2, audit + "D", roles)
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                go(place + 1, cost + more, audit + "K", roles + (initial or "?"))
                for role in "ua":
                    go(place + 1, cost + more + 1, audit + "R", roles + role)

    go(0, 0, "", "")
    return found


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    for _ in range(300):
        turns = [(rng.choice("suuaaax "), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        cost, audit = cheapest_edits(turns)
        assert (cost, audit) == min(every_repair(turns, cost))[:2]


def test_long_conversations_take_linear_time():
    turns = [("u" if i % 2 else "a", "truncated" if i % 7 == 0 else None) for i in range(100_000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit.replace("I", "")) == len(turns) and cost > 0


def test_repaired_conversations(spark):
    rng = random.Random(6)
    rows = []
    for conv in [*range(60), None]:
        for turn in sorted(rng.choices(range(-1, 8), k=rng.randint(1, 6))):
            rows.append((conv, None if turn < 0 else turn, rng.choice(["system", "user", "assistant", "assistant", "tool", "", None]), rng.choice([*WORDS, None]), 1, "x"))
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int, audit string")
    plans = {p.conv_id: p for p in plan_repairs(table).collect()}
    repaired = repair_turns(table, plan_repairs(table))
    texts = {}
    for turn in sorted(repaired.collect(), key=lambda t: (t.conv_id or -1, t.turn)):
        texts.setdefault(turn.conv_id, []).append(f"{turn.role}:{turn.text}")
    digests = {d.conv_id: d.sha256 for d in transcript_digests(repaired).collect()}
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, " " if r[2] is None else r[2], " " if r[3] is None else r[3])
    groups = {conv: list(turns) for conv, turns in groupby(sorted(rows, key=key), lambda r: r[0])}
    assert plans.keys() == groups.keys()
    for conv, turns in groups.items():
        pairs = [(" " if r is None else r, " " if t is None else t) for _, _, r, t, *_ in turns]
        codes, plan = faults_of(pairs), plans[conv]
        numbers = {t[1] for t in turns} - {None}
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [plan.blank, plan.duplicate, plan.truncated] == [[f for _, f in codes].count(f) for f in ("blank", "duplicate", "truncated")]
        assert plan.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:]))
        cost, audit, roles = min(every_repair(codes, plan.cost))
        assert (plan.cost, plan.audit) == (cost, audit)
        left, want = iter(pairs), []
        for edit, place in zip(audit, range(len(audit))):
            role, text = (None, "") if edit == "I" else next(left)
            if edit != "D":
                want.append((edit, role, text))
        named = {"u": "user", "a": "assistant"}
        want = [f"{role if edit == 'K' else named[initial]}:{text}" for (edit, role, text), initial in zip(want, roles)]
        assert texts.get(conv, []) == want
        assert digests.get(conv) == (hashlib.sha256("\n".join(want).encode()).hexdigest() if want else None)


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert plan_repairs(empty).count() == repair_turns(empty, plan_repairs(empty)).count() == 0
