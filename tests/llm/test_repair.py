"""Conversation repair against every possible list of edits. All turns here are made up."""

import hashlib
import random
import re
from itertools import product

import pytest

from adreach.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, repeated string"
GRAMMAR = re.compile(r"(s?(ua)+)?")
INSERTIONS = [roles for n in range(3) for roles in product(("user", "assistant"), repeat=n)]


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(turns):
    """Try all edits of all turns: the least (cost, audit) and its lines."""
    marks, best = faults(turns), (10**9, "", None)

    def go(i, cost, audit, lines):
        nonlocal best
        if cost > best[0]:
            return
        for roles in INSERTIONS:
            spent, letters = cost + 2 * len(roles), audit + "I" * len(roles)
            added = lines + [(r, "") for r in roles]
            if i == len(turns):
                if GRAMMAR.fullmatch("".join(r[:1] for r, _ in added)):
                    best = min(best, (spent, letters, added))
                continue
            _, role, text = turns[i]
            go(i + 1, spent + 3, letters + "D", added)
            if marks[i] not in ("blank", "duplicate"):
                late = marks[i] == "truncated"
                go(i + 1, spent + late, letters + "K", added + [(role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, spent + 2 + late, letters + "R", added + [(other, text)])

    go(0, 0, "", [])
    return best[0], best[1], "\n".join(f"{r}:{t}" for r, t in best[2])


def in_order(rows):
    filled = [(turn, " " if role is None else role, " " if text is None else text) for _, turn, role, text, _ in rows]
    return sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    rows = []
    for conv_id in range(120):
        for turn in range(draw.randint(1, 4)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = draw.choice(["One.", "Two!", "cut of", "", " \n", "Three?", None])
            rows.append((conv_id, draw.choice([turn, turn, turn + 2, None]), role, text, "x"))
    return rows + [(None, 0, "user", "No id.", "x")]


def test_repairs_equal_the_cheapest_of_all_edits(spark, conversations):
    found = {r.conv_id: r for r in repair.repair(spark.createDataFrame(conversations, SCHEMA).repartition(5)).collect()}
    assert len(found) == 121
    for conv_id, row in found.items():
        turns = in_order([r for r in conversations if r[0] == conv_id])
        cost, audit, lines = plain_repair(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(lines.encode()).hexdigest()), turns
        marks = faults(turns)
        assert (row.blank, row.duplicate, row.truncated) == tuple(marks.count(f) for f in ("blank", "duplicate", "truncated"))
        numbers = [t for t, _, _ in turns if t is not None]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repaired_turns_are_those_of_the_digest(spark, conversations):
    table = spark.createDataFrame([r for r in conversations if r[0] is not None], SCHEMA)
    repairs = repair.repair(table)
    lines = {}
    for r in repair.repaired_turns(table, repairs).orderBy("conv_id", "turn").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repairs.collect():
        assert hashlib.sha256("\n".join(lines.get(r.conv_id, [])).encode()).hexdigest() == r.repaired_sha256


def test_long_runs_and_very_long_texts(spark):
    rows = [(1, i, "user", f"Turn {i}.", "x") for i in range(5001)] + [(2, 0, "user", "a " * 500_000 + ".", "x")]
    found = {r.conv_id: r for r in repair.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].cost == 2 * 2500 + 2 and found[1].audit == "KI" + "KR" * 2500
    assert (found[2].cost, found[2].audit) == (2, "KI")


def test_conversations_without_turns_are_reported_on_request(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,), (2,)], "conv_id long")
    turns = spark.createDataFrame([(2, 0, "user", "Hi.", "x"), (2, 1, "assistant", "Hi.", "x")], SCHEMA)
    found = {r.conv_id: r for r in repair.repair(turns, ids).collect()}
    assert set(found) == {1, 2, None}
    assert (found[1].cost, found[1].audit, found[1].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert found[2].audit == "KK"
    assert repair.repair(turns.limit(0)).count() == 0
