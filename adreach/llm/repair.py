"""Repair the turn order of damaged conversations by a generalised LR parse with weighted edits.

A sound conversation is empty, or has an optional system turn and then one or
more pairs of a user and an assistant turn. The parser reads a conversation
turn by turn and may keep, rerole or delete each turn and insert turns
anywhere. All its possible stacks live in one graph whose branches with the
same top are merged: only the one of least (cost, audit) can lead to the
cheapest repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.llm.turns import in_turn_order, record_batches, rows

# What can lie on top of a stack once complete pairs are reduced. Below
# "pairs" there may be a system turn; what follows does not depend on it.
START, SYSTEM, USER, PAIRS = range(4)
SHIFT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): PAIRS,  # shifts the assistant turn and reduces it with the user turn below
    (PAIRS, "u"): USER,
}
COMPLETE = (START, PAIRS)
NAMES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\v\f\r"

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
NOTHING = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}


class Edit(NamedTuple):
    """A way from one stack top to another past one turn, with turns inserted before it."""

    source: int
    target: int
    cost: int
    audit: str
    inserted: tuple[str, ...]
    role: str | None  # the new role, "" for the turn's own, None when it is deleted


def _insertions(top: int) -> Iterator[tuple[int, tuple[str, ...]]]:
    """The tops reached by inserting turns. Three insertions reach every top that any number reaches."""
    inserted: tuple[str, ...] = ()
    yield top, inserted
    for _ in range(3):
        role = "a" if top == USER else "u"
        top, inserted = SHIFT[top, role], (*inserted, NAMES[role])
        yield top, inserted


@lru_cache(maxsize=4096)
def _edits(initial: str, fault: str) -> tuple[Edit, ...]:
    """The cheapest edit between any two tops for a turn of this role and fault."""
    best: dict[tuple[int, int], Edit] = {}
    for source in range(4):
        for top, inserted in _insertions(source):
            ways = [(top, DELETE, "D", None)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                if (top, initial) in SHIFT:
                    ways.append((SHIFT[top, initial], extra, "K", ""))
                ways += [(SHIFT[top, r], REROLE + extra, "R", NAMES[r]) for r in NAMES if (top, r) in SHIFT]
            for target, cost, letter, role in ways:
                edit = Edit(source, target, cost + INSERT * len(inserted), "I" * len(inserted) + letter, inserted, role)
                known = best.get((source, target))
                if known is None or (edit.cost, edit.audit) < (known.cost, known.audit):
                    best[source, target] = edit
    return tuple(best.values())


class Branch(NamedTuple):
    """The best stack with one top."""

    cost: int
    rank: int  # place of its audit among those of all branches, in ASCII order
    digest: hashlib._Hash  # of the repaired turns so far


class Repair:
    """The parse of one conversation.

    Every audit ends with the edit of the last turn read, so none begins
    another, and their order follows from that of the branches they come from
    and the letters added. No audit is therefore compared or copied as text;
    a byte for each branch and turn leads back to it.
    """

    def __init__(self) -> None:
        self.branches = {START: Branch(0, 0, hashlib.sha256())}
        self.steps: list[tuple[tuple[Edit, ...], int]] = []
        self.links = bytearray()
        self.edits_used: dict[Edit, int] = {}

    def read(self, role: str, text: str, fault: str) -> None:
        chosen: dict[int, tuple[tuple[int, int, str], Edit]] = {}
        for edit in _edits(role[:1], fault):
            branch = self.branches.get(edit.source)
            if branch is None:
                continue
            key = (branch.cost + edit.cost, branch.rank, edit.audit)
            if edit.target not in chosen or key < chosen[edit.target][0]:
                chosen[edit.target] = (key, edit)
        order = sorted(chosen, key=lambda top: chosen[top][0][1:])
        self.branches, before = {}, self.branches
        links = bytearray(4)
        for rank, top in enumerate(order):
            (cost, _, _), edit = chosen[top]
            digest = _extended(before[edit.source].digest, edit, role, text)
            self.branches[top] = Branch(cost, rank, digest)
            links[top] = self.edits_used.setdefault(edit, len(self.edits_used))
        self.links += links

    def finish(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the cheapest repair."""
        ends = []
        for source, branch in self.branches.items():
            for top, inserted in _insertions(source):
                if top in COMPLETE:
                    ends.append((branch.cost + INSERT * len(inserted), branch.rank, "I" * len(inserted), source, inserted))
        cost, _, added, top, inserted = min(ends)
        digest = _extended(self.branches[top].digest, Edit(top, top, 0, "", inserted, None), "", "")
        used, audit = list(self.edits_used), [added]
        for at in range(len(self.links) - 4, -1, -4):
            edit = used[self.links[at + top]]
            audit.append(edit.audit)
            top = edit.source
        return cost, "".join(reversed(audit)), digest.hexdigest()


def _extended(digest, edit: Edit, role: str, text: str):
    """The digest with the turns added that ``edit`` inserts and keeps, as lines ``role:text``."""
    if not edit.inserted and edit.role is None:
        return digest
    lines = [f"{name}:" for name in edit.inserted]
    if edit.role is not None:
        lines.append(f"{edit.role or role}:{text}")
    digest = digest.copy()
    digest.update((("" if edit.source == START else "\n") + "\n".join(lines)).encode())
    return digest


def _fault(text: str, repeated: bool) -> str:
    body = text.rstrip(SPACE)
    if not body:
        return "blank"
    if repeated:
        return "duplicate"
    return "" if body[-1] in ".!?" else "truncated"


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """One report for each run of rows (conv_id, turn, role, text, repeated) of a conversation."""
    parse, current = None, None
    for conv_id, turn, role, text, repeated in rows(batches):
        if parse is None or conv_id != current:
            if parse is not None:
                yield _report(current, parse, counts, turns)
            parse, current, previous = Repair(), conv_id, None
            counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
            turns = [None, None, 0]  # smallest, largest, number of distinct ones
        fault = _fault(text, repeated)
        if fault:
            counts[fault] += 1
        if previous is not None and previous + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        previous = role[:1]
        if turn is not None and turn != turns[1]:
            turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        parse.read(role, text, fault)
    if parse is not None:
        yield _report(current, parse, counts, turns)


def _report(conv_id, parse: Repair, counts: dict[str, int], turns: list) -> tuple:
    gaps = 0 if turns[0] is None else turns[1] - turns[0] + 1 - turns[2]
    return (conv_id, gaps, *counts.values(), *parse.finish())


def _report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return record_batches(_reports(batches), REPORT)


def _marked(conversations: DataFrame) -> DataFrame:
    """Turns with ``repeated`` set where role and text were seen earlier in the conversation."""
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", "turn", *filled)
    # The text is part of the key, so a long conversation is spread over tasks here.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return turns.withColumn("repeated", F.row_number().over(earlier) > 1)


def repair(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The cheapest repair of every conversation, with its faults.

    Turns are taken in the order of ``turn``, missing ones first, then by role
    and text. Missing roles and texts count as one space. The first fault of a
    turn counts: ``blank``, ``duplicate`` (its role and text came earlier) or
    ``truncated`` (no sentence end). ``illegal`` counts neighbouring roles that
    cannot follow each other and ``gaps`` the numbers missing between turns.
    ``audit`` has a letter for every edit: K keep, R rerole, D delete, I insert
    an empty turn. Equally cheap repairs are settled by the least audit.
    ``repaired_sha256`` is the digest of the repaired turns as lines
    ``role:text``; :func:`repaired_turns` gives the turns themselves.

    ``ids(conv_id)`` may name conversations that must be reported even if they
    have no turns left. Other columns are not read.
    """
    ordered = in_turn_order(_marked(conversations), "text", "repeated")
    found = ordered.mapInArrow(_report_batches, REPORT)
    if ids is None:
        return found
    wanted = ids.select(F.col("conv_id").alias("wanted_id")).distinct()
    joined = wanted.join(found, F.col("wanted_id").eqNullSafe(F.col("conv_id")), "left")
    columns = [F.coalesce(F.col(c), F.lit(NOTHING.get(c, 0))).alias(c) for c in found.columns[1:]]
    return joined.select(F.col("wanted_id").alias("conv_id"), *columns)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits of their ``audit``: conv_id, turn (from 0), role, text and edit.

    ``repairs`` is what :func:`repair` found for the same conversations.
    """
    order = [F.asc_nulls_first(c) for c in ("turn", "role", "text", "repeated")]
    numbered = _marked(conversations).withColumn("row", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("place", "edit")).where("edit != ''")
    so_far = Window.partitionBy("conv_id").orderBy("place")
    edits = edits.withColumn("row", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)))
    kept = edits.join(numbered.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").where("edit != 'D'")
    first_system = F.max(F.when((F.col("turn") == 0) & (F.col("edit") == "K"), F.col("role").startswith("s"))).over(
        Window.partitionBy("conv_id")
    )
    kept = kept.withColumn("turn", F.row_number().over(so_far) - 1).withColumn("shift", F.coalesce(first_system, F.lit(False)).cast("int"))
    by_place = F.when((F.col("turn") - F.col("shift")) % 2 == 0, "user").otherwise("assistant")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(by_place)
    return kept.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
