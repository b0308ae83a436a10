"""Days on which a campaign's delivery changed to a lastingly different level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAKS = "campaign_id string, day date, mean_before double, mean_after double"
SAME = 1e-9  # scores that differ by less, relative to their size, are equal but for rounding


def best_cuts(counts: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Where to cut a series of daily counts into segments of steady level.

    Each segment scores its Poisson log-likelihood, s * ln(s / d) for s
    impressions in d days, and each cut costs ``penalty`` * ln(n). The best cuts
    of every beginning of the series follow from those of shorter ones. Ties go
    to fewer cuts, then to earlier ones.
    """
    n = len(counts)
    total = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    cost = penalty * np.log(n)
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    scores = np.zeros(n + 1)
    for end in range(1, n + 1):
        inside = (total[end] - total[:end]).astype(float)
        length = end - np.arange(end)
        gain = inside * np.log(np.where(inside > 0, inside, 1) / length) * (inside > 0)
        value = scores[:end] + gain - cost * (np.arange(end) > 0)
        top = value.max()
        near = np.flatnonzero(value >= top - SAME * max(1.0, abs(top)))
        options = [best[i][1] + [int(i)] if i else [] for i in near]
        cuts = min(options, key=lambda c: (len(c), c))
        scores[end] = top
        best.append((top, cuts))
    return best[n][1]


def _breaks(days: pd.DataFrame) -> pd.DataFrame:
    """The breaks of one campaign, from one row for each day on which it was shown."""
    first = min(days["day"])
    at = np.array([(d - first).days for d in days["day"]])
    counts = np.zeros(at.max() + 1, np.int64)
    counts[at] = days["impressions"]
    cuts = best_cuts(counts)
    means = [counts[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(counts)])]
    name = days["campaign_id"].iloc[0]
    rows = [(name, first + dt.timedelta(days=cut), means[i], means[i + 1]) for i, cut in enumerate(cuts)]
    return pd.DataFrame(rows, columns=["campaign_id", "day", "mean_before", "mean_after"])


def delivery_breaks(raw: DataFrame) -> DataFrame:
    """Breaks in the daily impressions of each campaign between its first and last day, days without any included.

    Impressions are counted by day first, so a campaign is a few hundred rows
    whatever its size. Undated rows are left out.
    """
    dated = raw.where("exposure_timestamp is not null")
    daily = dated.groupBy("campaign_id", F.to_date("exposure_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("impressions"))
    return daily.groupBy("campaign_id").applyInPandas(_breaks, BREAKS)
