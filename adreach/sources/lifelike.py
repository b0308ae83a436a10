"""Generate the synthetic dataset with the uneven frequencies of given tables.

Real delivery is uneven: few ads carry most impressions and few viewers see
most of them. The frequencies of a column are kept as *runs*: all keys that
occur equally often share one row, so a column of n rows has at most about
sqrt(2 n) runs however many keys it holds. Laid end to end in order of
frequency, the runs cover the positions 0 to n - 1. A generated row draws one
position by hashing its own key and takes the value found there. Its values
thus depend on nothing but its key, the seed and the given frequencies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adreach.functions import draws
from adreach.schemas import SCHEMAS
from adreach.sources import generate
from adreach.sources.files import stored_step

#: Columns whose values are taken over as they are.
VALUES = {
    "ads": ("ad_format", "ad_duration"),
    "viewers": ("age", "gender"),
    "exposures": ("device_type",),
    "conversions": ("conversion_type",),
}
#: Columns that name a row of another table.
KEYS = {"ads": ("campaign_id",), "exposures": ("ad_id", "viewer_id"), "conversions": ("viewer_id",)}
#: For each such column its table, and the prefix and least digits of generated keys.
PARENTS = {"campaign_id": ("campaigns", "CAMP", 3), "ad_id": ("ads", "AD", 4), "viewer_id": ("viewers", "VIEW", 5)}
COLUMNS = [(table, column) for table in VALUES for column in (*KEYS.get(table, ()), *VALUES[table])]


def _counted(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, value, n) over the columns of one table that have frequencies."""
    columns = [F.col(column).cast("string").alias(column) for name, column in COLUMNS if name == table]
    names = [column for name, column in COLUMNS if name == table]
    long = df.select(*columns).unpivot([], names, "column_name", "value").where("value is not null")
    return long.groupBy(F.lit(table).alias("table_name"), "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def frequencies(tables: dict[str, DataFrame]) -> DataFrame:
    """How often each value occurs in the given tables, as runs in order of frequency.

    Repeated rows count once; nulls and keys without a row in their own table
    do not count. Returns table_name, column_name, value (null for keys, which
    are numbered instead), n (rows of each value), keys (values in the run),
    and the run's half-open ranges low to high of positions and first to last
    of key numbers, both from 0.
    """
    counts = []
    for table in VALUES:
        key = SCHEMAS[table].fieldNames()[0]
        columns = [column for name, column in COLUMNS if name == table]
        # Copies meet by their own key, which no frequent value can crowd.
        rows = tables[table].select(key, *columns).repartition(key).distinct()
        found = _counted(rows, table)
        counts.append(found.where(F.col("column_name").isin(*VALUES[table])).withColumn("keys", F.lit(1).cast("long")))
        for column in KEYS.get(table, ()):
            parents = tables[PARENTS[column][0]].select(F.col(column).alias("value"))
            known = found.where(F.col("column_name") == column).join(parents, "value", "left_semi")
            runs = known.groupBy("table_name", "column_name", "n").agg(F.count(F.lit(1)).alias("keys"))
            counts.append(runs.withColumn("value", F.lit(None).cast("string")))
    every = reduce(DataFrame.unionByName, counts)
    by = Window.partitionBy("table_name", "column_name").orderBy(F.desc("n"), "value").rowsBetween(Window.unboundedPreceding, 0)
    ends = every.withColumn("high", F.sum(F.col("n") * F.col("keys")).over(by)).withColumn("last", F.sum("keys").over(by))
    return ends.withColumn("low", F.col("high") - F.col("n") * F.col("keys")).withColumn("first", F.col("last") - F.col("keys"))


def _located(df: DataFrame, number: Column, runs: DataFrame, low: str, high: str, total: int, n_runs: int) -> DataFrame:
    """Add the columns of the run whose range holds ``number``, which is in 0 to total - 1.

    Both sides meet in equally wide cells, about four for each run, so each
    row is compared with the few runs of its cell only.
    """
    width = max(total // (4 * n_runs), 1)
    cells = F.sequence(F.floor(F.col(low) / width), F.floor((F.col(high) - 1) / width))
    spread = runs.select("*", F.explode(cells).alias("_cell"))
    placed = df.withColumn("_at", number).withColumn("_cell", F.floor(F.col("_at") / width))
    inside = (F.col("_at") >= F.col(low)) & (F.col("_at") < F.col(high))
    return placed.join(spread, "_cell").where(inside).drop("_cell")


def _run_totals(runs: DataFrame, counts: dict[str, int]) -> dict[tuple[str, str], dict[str, int]]:
    """Per column: runs, keys, counted rows, and the rows of those keys that the generated parent table has room for."""
    room = F.lit(None).cast("long")
    for column, (parent, _, _) in PARENTS.items():
        room = F.when(F.col("column_name") == column, F.lit(counts[parent]).cast("long")).otherwise(room)
    usable = F.greatest(F.least(F.col("keys"), room - F.col("first")), F.lit(0))  # no room given: all keys
    totals = runs.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("runs"), F.max("last").alias("keys"), F.max("high").alias("rows"), F.sum(F.col("n") * usable).alias("usable")
    )
    return {(r.table_name, r.column_name): r.asDict() for r in totals.collect()}


def _generated_key(column: str, number: Column) -> Column:
    _, prefix, width = PARENTS[column]
    return draws.key(prefix, width, number + 1)


def dataset(spark: SparkSession, given: dict[str, DataFrame], counts: dict[str, int], seed: int = 42) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six generated tables, and the shares they were drawn with.

    Columns without counted values in the given tables, such as those of an
    empty table, and all columns that are not listed above are drawn as in
    :func:`adreach.sources.generate.dataset`. If fewer parent rows are asked for
    than the given table has keys in use, the rarest keys are left out. The
    shares are (table_name, column_name, value, given_share), with generated
    keys in place of the given ones.
    """
    runs = stored_step(frequencies(given), "column_frequencies")
    totals = _run_totals(runs, counts)
    tables, shares = generate.dataset(spark, counts, seed), []
    for table, column in COLUMNS:
        total = totals.get((table, column))
        if total is None:
            continue
        own = runs.where((F.col("table_name") == table) & (F.col("column_name") == column))
        kind = SCHEMAS[table][column].dataType
        key = SCHEMAS[table].fieldNames()[0]
        spots = own.select(F.col("value").alias("_value"), "n", "low", "high", "first", "last")
        position = F.pmod(draws.draw(seed, f"{table}.{column}.position", key), F.lit(total["usable"]))
        found = _located(tables[table], position, spots, "low", "high", total["usable"], total["runs"])
        number = F.col("first") + F.floor((F.col("_at") - F.col("low")) / F.col("n"))
        value = _generated_key(column, number) if column in KEYS.get(table, ()) else F.col("_value").cast(kind)
        tables[table] = found.withColumn(column, value).select(*SCHEMAS[table].fieldNames())

        if column in KEYS.get(table, ()):
            numbers = _located(spark.range(total["keys"]), F.col("id"), spots, "first", "last", total["keys"], total["runs"])
            listed = numbers.select(_generated_key(column, F.col("id")).alias("value"), "n")
        else:
            listed = own.select("value", "n")
        share = (F.col("n") / F.lit(total["rows"])).alias("given_share")
        shares.append(listed.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", share))
    empty = spark.createDataFrame([], "table_name string, column_name string, value string, given_share double")
    return tables, reduce(DataFrame.unionByName, shares, empty)


def compared(shares: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``shares`` with the number of generated rows that hold each value."""
    counts = reduce(DataFrame.unionByName, [_counted(tables[table], table) for table in VALUES])
    found = shares.join(counts, ["table_name", "column_name", "value"], "left")
    return found.select(*shares.columns, F.coalesce("n", F.lit(0)).cast("long").alias("generated_rows"))
