"""A layout for two filters, and breaks in delivery against all ways to cut."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adreach.operators import breaks
from adreach.plans import analytics, layout
from adreach.schemas import CAMPAIGN_RAW_COLUMNS
from adreach.sources import catalog

from helpers import data_dir, spark_rows

ODD = data_dir("odd")


def test_either_filter_skips_most_of_the_table(spark):
    raw = analytics.raw(spark, ODD, *CAMPAIGN_RAW_COLUMNS).select(*CAMPAIGN_RAW_COLUMNS)
    stored = layout.store_two_way(raw, "two_way_test")
    assert spark_rows(stored) == spark_rows(raw)
    total, report = raw.count(), layout.two_way_report(spark, "two_way_test").collect()
    by_column = {c: [r for r in report if r.filter_column == c] for c in ("campaign_id", "day")}
    assert sum(r.matching_rows for r in by_column["campaign_id"]) == total
    assert sum(r.matching_rows for r in by_column["day"]) == raw.where("exposure_timestamp is not null").count()
    for rows in by_column.values():
        assert all(r.matching_rows <= r.rows_read <= total for r in rows)
        assert sum(r.rows_read for r in rows) / len(rows) <= total / 5

    # The files' own statistics say the same.
    folder = catalog.stored_location(spark, "two_way_test", layout.STORED).removeprefix("file:")
    groups = []
    for path in pq.ParquetDataset(folder).files:
        meta = pq.ParquetFile(path).metadata
        at = {meta.schema.column(i).name: i for i in range(meta.num_columns)}
        for g in range(meta.num_row_groups):
            columns = [meta.row_group(g).column(at[c]).statistics for c in ("campaign_id", layout.DAY)]
            groups.append((meta.row_group(g).num_rows, *[(s.min, s.max) if s.has_min_max else None for s in columns]))
    for i, (column, rows) in enumerate(by_column.items(), 1):
        for r in random.Random(1).sample(rows, 12):
            value = r.filter_value if column == "campaign_id" else dt.date.fromisoformat(r.filter_value)
            assert r.rows_read == sum(g[0] for g in groups if g[i] and g[i][0] <= value <= g[i][1])

    day = dt.date(2024, 3, 3)
    one = layout.read_slice(spark, "CAMP032", day, "two_way_test")
    assert spark_rows(one) == spark_rows(raw.where((F.col("campaign_id") == "CAMP032") & (F.to_date("exposure_timestamp") == day)))
    plan = one._sc._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "EqualTo(exposure_day," in pushed and "EqualTo(campaign_id,CAMP032)" in pushed


def all_cuts(counts, penalty=3.0):
    n, found = len(counts), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [counts[a:b] for a, b in zip([0, *cuts], [*cuts, n])]
            score = sum(sum(p) * math.log(sum(p) / len(p)) for p in parts if sum(p)) - k * penalty * math.log(n)
            found.append((round(-score, 7), k, list(cuts)))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(40))
def test_cuts_are_the_best_of_all(seed):
    draw = random.Random(seed)
    counts = [draw.choice([0, 1, 5, 30]) if draw.random() < 0.4 else draw.choice([3, 20]) for _ in range(draw.randint(1, 9))]
    assert breaks.best_cuts(np.array(counts)) == all_cuts(counts)


def test_planted_breaks_are_found(spark):
    day = dt.datetime(2024, 1, 1, 12)
    levels = {"steady": [7] * 60, "drop": [40] * 25 + [8] * 30, "pause": [20] * 20 + [0] * 15 + [20] * 20, "once": [3]}
    rows = [(name, day + dt.timedelta(days=i)) for name, counts in levels.items() for i, n in enumerate(counts) for _ in range(n)]
    raw = spark.createDataFrame([*rows, ("once", None)], "campaign_id string, exposure_timestamp timestamp_ntz")
    assert sorted(map(tuple, breaks.delivery_breaks(raw).collect())) == [
        ("drop", dt.date(2024, 1, 26), 40.0, 8.0),
        ("pause", dt.date(2024, 1, 21), 20.0, 0.0),
        ("pause", dt.date(2024, 2, 5), 0.0, 20.0),
    ]
