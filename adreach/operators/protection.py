"""Audience reports that hide small groups so that totals do not give them away.

The groups of a campaign form a table of genders and age bands with totals at
its edges. Take each row and each column, the totals' own included, as a point
and each hidden count as a line between its row and its column: a hidden count
can be worked out by adding and subtracting exactly when its line is on no
circle of hidden ones. Small counts are therefore closed into circles with as
few and as small others as possible.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = pa.schema(
    [("campaign_id", pa.string()), ("level", pa.string()), ("gender", pa.string()), ("age_band", pa.int32()), ("viewers", pa.int64())]
)
ALL = ("all",)  # the row or column of totals; groups are tuples of one value, which may be None

Line = tuple[tuple, tuple]


def exposed(hidden: Iterable[Line]) -> set[Line]:
    """The hidden counts that can be worked out from the shown ones: lines on no circle."""
    near: dict[tuple, list[tuple]] = {}
    for row, column in hidden:
        near.setdefault(("row", row), []).append(("column", column))
        near.setdefault(("column", column), []).append(("row", row))
    order: dict[tuple, int] = {}
    found = set()

    def visit(point: tuple, source: tuple | None) -> int:
        """The first point in the order of visits that can be reached from here without going back."""
        order[point] = lowest = len(order)
        for other in near[point]:
            if other == source:
                continue
            if other in order:
                lowest = min(lowest, order[other])
                continue
            reached = visit(other, point)
            if reached > order[point]:
                row, column = (point, other) if point[0] == "row" else (other, point)
                found.add((row[1], column[1]))
            lowest = min(lowest, reached)
        return lowest

    for point in near:
        if point not in order:
            visit(point, None)
    return found


def _closing(line: Line, counts: dict[Line, int], hidden: set[Line]) -> set[Line]:
    """The cheapest counts to hide so that ``line`` lies on a circle."""
    near: dict[tuple, list[tuple[tuple, Line]]] = {}
    for other in counts.keys() - {line}:
        ends = ("row", other[0]), ("column", other[1])
        near.setdefault(ends[0], []).append((ends[1], other))
        near.setdefault(ends[1], []).append((ends[0], other))
    queue: list = [(0, 0, ("row", line[0]), [])]
    done, turn = set(), 0
    while queue:
        cost, _, point, path = heapq.heappop(queue)
        if point == ("column", line[1]):
            return set(path)
        if point in done:
            continue
        done.add(point)
        for other, through in sorted(near.get(point, []), key=str):
            turn += 1
            heapq.heappush(queue, (cost + (0 if through in hidden else counts[through]), turn, other, [*path, through]))
    raise AssertionError("every group has a total beside it")


def to_hide(counts: dict[Line, int], minimum: int) -> set[Line]:
    """Which counts of one table, totals included, to hide."""
    small = {line for line, count in counts.items() if count < minimum}
    hidden = set(small)
    while open_lines := exposed(hidden) & small:
        line = min(open_lines, key=lambda x: (counts[x], str(x)))
        hidden |= _closing(line, counts, hidden)
    # Circles may have made each other needless: show again, largest first, what protects nothing.
    for line in sorted(hidden - small, key=lambda x: (-counts[x], str(x))):
        if line in hidden and not exposed(hidden - {line}) & small:
            hidden -= {line}
            hidden -= exposed(hidden)
    return hidden


def _table(groups: list[dict], minimum: int) -> Iterator[tuple]:
    """Rows (level, gender, age_band, viewers) of one campaign."""
    counts: dict[Line, int] = {}
    for group in groups:
        gender, band = (group["gender"],), (group["age_band"],)
        for line in ((gender, band), (gender, ALL), (ALL, band), (ALL, ALL)):
            counts[line] = counts.get(line, 0) + group["viewers"]
    hidden = to_hide(counts, minimum)
    for (gender, band), count in counts.items():
        level = ("campaign" if band is ALL else "age_band") if gender is ALL else "gender" if band is ALL else "group"
        shown = None if (gender, band) in hidden else count
        yield level, None if gender is ALL else gender[0], None if band is ALL else band[0], shown


def protected_audience_report(profile: DataFrame, minimum: int = 10) -> DataFrame:
    """Distinct viewers by gender and age band, with totals, in which no count below ``minimum`` can be found out.

    ``profile`` has campaign_id, gender, age_band and viewers, a row for each
    group; unknown genders and ages are groups too. Hidden counts are null.
    What else is hidden is the least that protects them: showing any more would
    give a small count away. A campaign has as many rows as its groups, so each
    is handled in one piece.
    """
    groups = profile.groupBy("campaign_id").agg(F.sort_array(F.collect_list(F.struct("gender", "age_band", "viewers"))).alias("groups"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(c["campaign_id"], *row) for c in batch.to_pylist() for row in _table(c["groups"], minimum)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), REPORT.types)], schema=REPORT)

    return groups.mapInArrow(run, "campaign_id string, level string, gender string, age_band int, viewers long")
