"""Repeatable random columns for synthetic data, as native Spark expressions.

Every draw is a hash of (seed, tag, row id), so a row's values depend only on
its id -- not on the partition count, the task order or retries -- and
generation is a shuffle-free projection of ``spark.range``. ``tag`` names the
column (``table.column``) so that columns of one row are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_53 = 2**53


def draw(seed: int, tag: str, row_id: str = "id") -> Column:
    """A 64-bit hash of (seed, tag, row id)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), F.col(row_id))


def uniform_int(seed: int, tag: str, lo: int, hi: int, row_id: str = "id") -> Column:
    """Integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(draw(seed, tag, row_id), F.lit(hi - lo + 1))).cast("long")


def uniform_real(seed: int, tag: str, lo: float = 0.0, hi: float = 1.0, row_id: str = "id") -> Column:
    """Real number in [lo, hi), 53 random bits."""
    unit = F.pmod(draw(seed, tag, row_id), F.lit(TWO_53)).cast("double") / float(TWO_53)
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * unit


def choice(seed: int, tag: str, values, row_id: str = "id") -> Column:
    """One of ``values``, each equally likely."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(draw(seed, tag, row_id), F.lit(len(values))) + 1).cast("int"))


def key(prefix: str, width: int, number: Column) -> Column:
    """``prefix`` and the number zero-padded to at least ``width`` digits (CAMP001, CAMP1000)."""
    return F.format_string(f"{prefix}%0{width}d", number)


def foreign_key(seed: int, tag: str, prefix: str, width: int, n_parent: int, row_id: str = "id") -> Column:
    """A parent key drawn uniformly with replacement; parent keys are dense 1..n, so no join is needed."""
    return key(prefix, width, uniform_int(seed, tag, 1, n_parent, row_id))


def timestamp_between(seed: int, tag: str, start: str, end: str, row_id: str = "id") -> Column:
    """Whole-second timestamp_ntz uniformly in [start, end], both ends included."""
    span = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'{start}', TIMESTAMP_NTZ'{end}')")
    offset = F.pmod(draw(seed, tag, row_id), span + F.lit(1))
    return F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(secs=offset)


def phrase(seed: int, tag: str, parts, sep: str = " ", row_id: str = "id") -> Column:
    """Join one uniform pick from each word list; ``parts`` is a sequence of lists."""
    picks = [choice(seed, f"{tag}#{i}", words, row_id) for i, words in enumerate(parts)]
    return F.concat_ws(sep, *picks)
