"""Order a table along a space-filling curve over two columns, so that a filter on either one skips most of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 10  # a column's values fall into 2^10 equal parts of the rows


def _parts(df: DataFrame, column: str) -> DataFrame:
    """For each value, the part of the rows (0 to 2^BITS - 1) at which it begins in the order of values."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(F.lit(0)).orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_n").over(Window.partitionBy(F.lit(0)))
    part = F.floor((F.sum("_n").over(ahead) - F.col("_n")) * (1 << BITS) / total)
    return counts.select(F.col(column).alias(f"_{column}"), part.cast("int").alias(f"_{column}_part"))


def along_curve(df: DataFrame, first: str, second: str) -> DataFrame:
    """Sort the rows along a Z-order curve whose steps hold equal numbers of rows in either column.

    Values are placed by their share of the rows, so a column in which one
    value has a third of them is still divided evenly. Both columns must have
    few distinct values compared with the rows. Nulls come first.
    """
    placed = df
    for column in (first, second):
        parts = _parts(df, column)
        placed = placed.join(parts, F.col(column).eqNullSafe(F.col(f"_{column}")), "left").drop(f"_{column}")
    bits = [
        F.shiftleft(F.shiftright(F.col(f"_{column}_part"), bit).bitwiseAND(F.lit(1)).cast("long"), 2 * bit + 1 - at)
        for bit in range(BITS)
        for at, column in enumerate((first, second))
    ]
    placed = placed.withColumn("_curve", reduce(Column.bitwiseOR, bits))
    order = ["_curve", first, second]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(*df.columns)


def rows_read(pieces: DataFrame, values: DataFrame) -> DataFrame:
    """How many rows a reader filtering on one value cannot skip: value, matching_rows, rows_read.

    ``pieces(low, high, rows)`` has the least and greatest value of each piece,
    ``values(value, matching_rows)`` the values. A piece counts for a value
    unless it ends before or begins after it, so running sums over the order of
    values are enough.
    """
    begins = pieces.select(F.col("low").alias("value"), F.lit(0).alias("step"), "rows", F.lit(None).cast("long").alias("matching_rows"))
    ends = pieces.select(F.col("high").alias("value"), F.lit(2).alias("step"), (-F.col("rows")).alias("rows"), F.lit(None).cast("long").alias("matching_rows"))
    asked = values.select("value", F.lit(1).alias("step"), F.lit(0).cast("long").alias("rows"), "matching_rows")
    so_far = Window.partitionBy(F.lit(0)).orderBy("value", "step").rowsBetween(Window.unboundedPreceding, 0)
    known = begins.unionByName(ends).unionByName(asked).where("value is not null").withColumn("rows_read", F.sum("rows").over(so_far))
    return known.where("step = 1").select("value", "matching_rows", "rows_read")
