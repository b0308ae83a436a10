"""Order each advertiser's campaigns by the viewers they add: greedy maximum coverage.

Which viewers a campaign adds depends only on how many viewers saw which set of
an advertiser's campaigns, so viewers are counted by that set first. The counts
are far fewer than the viewers, and the order is found from them in rounds over
all advertisers at once. A round looks at each advertiser's strongest campaigns
together, and settles as many positions as no weaker campaign can dispute.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.sources.files import stored_step

PICKS = "advertiser string, place int, campaign_id string, added_viewers long"


def viewers_by_campaign_set(raw: DataFrame) -> DataFrame:
    """Viewers of each advertiser by the set of its campaigns that they saw: advertiser, campaigns, viewers."""
    known = raw.where("advertiser is not null")
    seen = known.groupBy("advertiser", "viewer_id").agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
    return seen.groupBy("advertiser", "campaigns").agg(F.count(F.lit(1)).alias("viewers"))


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Positions of one advertiser that its strongest campaigns take whatever the others are.

    ``group`` has a row for each combination of the strongest campaigns that
    viewers saw, as bits of ``mask``. The best of the other campaigns, at the
    end of the list ``top``, bounds what any of them could add.
    """
    top = list(group["top"].iloc[0])
    size = group["size"].iloc[0]
    masks, viewers = group["mask"].to_numpy(), group["viewers"].to_numpy()
    bound = (-top[size]["viewers"], top[size]["campaign_id"]) if len(top) > size else None
    left, picks = dict(enumerate(t["campaign_id"] for t in top[:size])), []
    while left:
        added, name, bit = min((-int(viewers[masks >> b & 1 == 1].sum()), name, b) for b, name in left.items())
        if not added or (picks and bound and (added, name) > bound):
            break
        picks.append((group["advertiser"].iloc[0], len(picks), name, -added))
        keep = masks >> bit & 1 == 0
        masks, viewers = masks[keep], viewers[keep]
        del left[bit]
    return pd.DataFrame(picks, columns=["advertiser", "place", "campaign_id", "added_viewers"])


def incremental_reach(raw: DataFrame, together: int = 12) -> DataFrame:
    """For each advertiser, its campaigns in the order in which each next one adds the most viewers not reached yet.

    Ties go to the smallest campaign_id, and campaigns that add nobody come
    last. ``together`` is the number of campaigns examined at once; a round
    handles at most 2 to its power rows of an advertiser in one task. Rows
    without an advertiser are left out. Returns advertiser, position,
    campaign_id, reach, added_viewers and total_reach.
    """
    sets = stored_step(viewers_by_campaign_set(raw), "campaign_sets")
    shown = sets.select("advertiser", F.explode("campaigns").alias("campaign_id"), "viewers")
    reach = stored_step(shown.groupBy("advertiser", "campaign_id").agg(F.sum("viewers").alias("reach")), "campaign_reach")
    rounds, counts = [], reach.withColumnRenamed("reach", "viewers")
    while not sets.isEmpty():
        strongest = Window.partitionBy("advertiser").orderBy(F.desc("viewers"), "campaign_id")
        best = counts.withColumn("r", F.row_number().over(strongest)).where(F.col("r") <= together + 1)
        top = best.groupBy("advertiser").agg(F.sort_array(F.collect_list(F.struct("r", "campaign_id", "viewers"))).alias("top"))
        size = F.least(F.size("top"), F.lit(together)).alias("size")
        shows = [F.array_contains("campaigns", F.get("top", F.lit(i))["campaign_id"]) for i in range(together)]
        mask = sum((F.when(seen, 1 << i).otherwise(0) for i, seen in enumerate(shows)), F.lit(0))
        masks = sets.join(top, "advertiser").groupBy("advertiser", mask.alias("mask")).agg(F.sum("viewers").alias("viewers"))
        picks = masks.join(top.select("advertiser", "top", size), "advertiser").groupBy("advertiser").applyInPandas(_settle, PICKS)
        picks = stored_step(picks, "campaign_order")
        rounds.append(picks.withColumn("round", F.lit(len(rounds))))
        done = picks.groupBy("advertiser").agg(F.collect_list("campaign_id").alias("done"))
        sets = sets.join(done, "advertiser").where(~F.arrays_overlap("campaigns", "done")).drop("done")
        sets = stored_step(sets, "campaign_sets")
        shown = sets.select("advertiser", F.explode("campaigns").alias("campaign_id"), "viewers")
        counts = shown.groupBy("advertiser", "campaign_id").agg(F.sum("viewers").alias("viewers"))
    order = rounds[0] if rounds else reach.sparkSession.createDataFrame([], f"{PICKS}, round int")
    for picks in rounds[1:]:
        order = order.unionByName(picks)
    in_order = Window.partitionBy("advertiser").orderBy(F.asc_nulls_last("round"), "place", "campaign_id")
    ranked = reach.join(order, ["advertiser", "campaign_id"], "left").fillna(0, ["added_viewers"])
    return ranked.select(
        "advertiser", F.row_number().over(in_order).alias("position"), "campaign_id", "reach", "added_viewers",
        F.sum("added_viewers").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("total_reach"),
    )
