"""Conversion attribution: credit conversions to the impressions before them.

A *touch* of a conversion is a distinct impression of the same viewer_id,
with a timestamp at or before the conversion, whose ad and campaign exist.

* last touch  -- an as-of lookup: impressions and conversions are merged in
  time order per (viewer, day) and each conversion takes the latest
  impression seen so far; conversions without a same-day touch look back
  over one row per earlier active day. No pairs are formed, and a viewer
  with a huge history is split by day.
* first touch -- the viewer's earliest impression, a plain aggregate, kept
  when it is not later than the conversion.
* linear and time decay -- by definition one row per conversion and touch, a
  range join on viewer_id; the per-conversion normalisation is a window
  partitioned by (viewer_id, conversion_id), which the join's viewer_id
  partitioning already satisfies.

Impressions of viewers that never convert (such as automated clients) are
removed with a semi join before any per-viewer ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adreach.operators.enrich import ad_campaigns, unique_exposures

SECONDS_PER_DAY = 86400
OUTPUT = ["conversion_id", "exposure_id", "campaign_id", "credit", "credited_value"]


def unique_conversions(conversions: DataFrame) -> DataFrame:
    """One row per conversion_id (copies are identical) with a known viewer."""
    return (
        conversions.where(F.col("viewer_id").isNotNull())
        .select("conversion_id", "viewer_id", "timestamp", "value")
        .distinct()
    )


def touch_candidates(exposures: DataFrame, ads: DataFrame, campaigns: DataFrame, repeats: bool = False) -> DataFrame:
    """Distinct impressions with viewer and time whose ad and campaign exist: (exposure_id, viewer_id, ts, campaign_id).

    With ``repeats``, re-delivered impressions stay, which saves a shuffle where they cannot change the result.
    """
    columns = ("exposure_id", "ad_id", "viewer_id", "timestamp")
    e = (exposures.select(*columns) if repeats else unique_exposures(exposures, columns)).where(
        F.col("viewer_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    ac = ad_campaigns(ads, campaigns)
    return e.join(ac, "ad_id", "inner").select(
        "exposure_id", "viewer_id", F.col("timestamp").alias("ts"), "campaign_id"
    )


def _of_converters(touches: DataFrame, conv: DataFrame) -> DataFrame:
    return touches.join(conv.select("viewer_id").distinct(), "viewer_id", "left_semi")


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn("credited_value", F.col("credit") * F.col("value")).select(*OUTPUT)


def last_touch_rows(touches: DataFrame, conv: DataFrame) -> DataFrame:
    """Per conversion: its latest touch (ties: smallest exposure_id), with both timestamps.

    An as-of lookup in two levels, so no task has to order all of one
    viewer's impressions:

    1. within (viewer, day), impressions and conversions are merged in time
       order and each conversion takes the last impression seen so far;
    2. conversions without a same-day touch take the latest touch of an
       earlier day, from a per-viewer sequence of one row per active day
       (plus the viewer's conversions).
    """
    t = _of_converters(touches, conv).withColumn("day", F.to_date("ts"))
    touch = F.struct("exposure_id", "campaign_id", F.col("ts").alias("touch_ts"))
    touch_type = t.select(touch.alias("touch")).schema["touch"].dataType
    imps = t.select(
        "viewer_id",
        "day",
        "ts",
        F.lit(0).alias("kind"),
        "exposure_id",
        touch.alias("touch"),
        F.lit(None).cast("string").alias("conversion_id"),
        F.lit(None).cast("double").alias("value"),
    )
    convs = conv.select(
        "viewer_id",
        F.to_date("timestamp").alias("day"),
        F.col("timestamp").alias("ts"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("exposure_id"),
        F.lit(None).cast(touch_type).alias("touch"),
        "conversion_id",
        "value",
    )
    # At equal times impressions sort before conversions ("at or before"), and
    # equal-time impressions by descending id, so the last one seen is the smallest id.
    in_day = Window.partitionBy("viewer_id", "day").orderBy(F.col("ts"), F.col("kind"), F.col("exposure_id").desc())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One sort serves both levels: each conversion's same-day touch, and each day's latest touch.
    level1 = (
        imps.unionByName(convs)
        .withColumn("last", F.last("touch", ignorenulls=True).over(so_far))
        .withColumn("day_last", F.last("touch", ignorenulls=True).over(whole_day))
    )
    is_day_last = (F.col("kind") == 0) & (F.col("exposure_id") == F.col("day_last.exposure_id"))
    level2 = level1.where((F.col("kind") == 1) | is_day_last).select(
        "viewer_id",
        "day",
        # A conversion sorts before its own day's latest touch, so it looks back at earlier days only.
        F.when(F.col("kind") == 1, 0).otherwise(1).alias("order_in_day"),
        F.when(F.col("kind") == 0, F.col("touch")).alias("daily"),
        "kind",
        "conversion_id",
        "ts",
        "value",
        "last",
    )
    earlier = Window.partitionBy("viewer_id").orderBy("day", "order_in_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    resolved = (
        level2.withColumn("prior", F.last("daily", ignorenulls=True).over(earlier))
        .where(F.col("kind") == 1)
        .withColumn("best", F.coalesce("last", "prior"))
    )
    return resolved.where(F.col("best").isNotNull()).select(
        "conversion_id",
        F.col("best.exposure_id").alias("exposure_id"),
        F.col("best.campaign_id").alias("campaign_id"),
        F.col("ts").alias("conversion_ts"),
        F.col("best.touch_ts").alias("touch_ts"),
        "value",
    )


def last_touch(touches: DataFrame, conv: DataFrame) -> DataFrame:
    return _finish(last_touch_rows(touches, conv).withColumn("credit", F.lit(1.0)))


def first_touch(touches: DataFrame, conv: DataFrame) -> DataFrame:
    t = _of_converters(touches, conv)
    first = t.groupBy("viewer_id").agg(F.min(F.struct("ts", "exposure_id", "campaign_id")).alias("f"))
    joined = conv.join(first, "viewer_id").where(F.col("f.ts") <= F.col("timestamp"))
    return _finish(
        joined.select(
            "conversion_id",
            F.col("f.exposure_id").alias("exposure_id"),
            F.col("f.campaign_id").alias("campaign_id"),
            F.lit(1.0).alias("credit"),
            "value",
        )
    )


def touch_pairs(touches: DataFrame, conv: DataFrame) -> DataFrame:
    """Every (conversion, touch) pair: touches of the same viewer at or before the conversion."""
    t = _of_converters(touches, conv)
    c = conv.select("viewer_id", "conversion_id", F.col("timestamp").alias("conversion_ts"), "value")
    return c.join(t, "viewer_id").where(F.col("ts") <= F.col("conversion_ts"))


def linear(touches: DataFrame, conv: DataFrame) -> DataFrame:
    per_conversion = Window.partitionBy("viewer_id", "conversion_id")
    pairs = touch_pairs(touches, conv)
    return _finish(pairs.withColumn("credit", 1.0 / F.count(F.lit(1)).over(per_conversion)))


def time_decay(touches: DataFrame, conv: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Weight 2^(-d/h) for a touch d seconds before the conversion, normalised per conversion.

    Weights are taken relative to the conversion's latest touch, which leaves
    the credits unchanged but keeps them from underflowing for old touches.
    """
    h = float(half_life_days) * SECONDS_PER_DAY
    per_conversion = Window.partitionBy("viewer_id", "conversion_id")
    pairs = touch_pairs(touches, conv).withColumn(
        "d", F.expr("timestampdiff(SECOND, ts, conversion_ts)").cast("double")
    )
    rel = pairs.withColumn("w", F.pow(F.lit(2.0), -(F.col("d") - F.min("d").over(per_conversion)) / h))
    return _finish(rel.withColumn("credit", F.col("w") / F.sum("w").over(per_conversion)))


MODELS = {
    "last_touch": last_touch,
    "first_touch": first_touch,
    "linear": linear,
    "time_decay": time_decay,
}


def credits(touches: DataFrame, conv: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Every (conversion, touch) pair with its credit under each of the four models, in a column of the model's name."""
    per_conversion = Window.partitionBy("viewer_id", "conversion_id")
    since = F.expr("timestampdiff(MICROSECOND, ts, conversion_ts)")
    pairs = touch_pairs(touches, conv).withColumn("since", since)
    newest, oldest = F.struct("since", "exposure_id"), F.struct((-F.col("since")).alias("until"), "exposure_id")
    age = (F.col("since") - F.min("since").over(per_conversion)) / 1e6
    weighed = pairs.withColumn("w", F.pow(F.lit(2.0), -age / (half_life_days * SECONDS_PER_DAY)))
    return weighed.select(
        "conversion_id", "exposure_id", "campaign_id", "value",
        (newest == F.min(newest).over(per_conversion)).cast("double").alias("last_touch"),
        (oldest == F.min(oldest).over(per_conversion)).cast("double").alias("first_touch"),
        (1.0 / F.count("*").over(per_conversion)).cast("double").alias("linear"),
        (F.col("w") / F.sum("w").over(per_conversion)).alias("time_decay"),
    )


def model_comparison(touches: DataFrame, conv: DataFrame) -> DataFrame:
    """Credited conversions and value per campaign under the four models, side by side, from one pass over the pairs."""
    sums = []
    for m in MODELS:
        sums.append(F.sum(m).alias(f"{m}_conversions"))
        sums.append(F.coalesce(F.sum(F.col(m) * F.col("value")), F.lit(0.0)).alias(f"{m}_value"))
    return credits(touches, conv).groupBy("campaign_id").agg(*sums)


def attribution_audit(
    attributions: DataFrame, conversions: DataFrame, exposures: DataFrame, ads: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Check delivered attributions against the conversion, impression and model they name.

    Returns one row for each attribution: the weight delivered, the weight
    that the model gives this impression (0 if none, null for a model not
    known here) and the first objection, or ``ok``. Delivered weights are
    rounded to four decimals, so differences up to 0.00006 pass.
    """
    named = attributions.select("conversion_id").distinct()
    conv = conversions.join(named, "conversion_id", "left_semi")
    given = credits(touch_candidates(exposures, ads, campaigns), unique_conversions(conv))
    asked = attributions.select("conversion_id", "exposure_id").distinct()
    given = given.join(asked, ["conversion_id", "exposure_id"], "left_semi").drop("campaign_id", "value")
    c = conv.groupBy("conversion_id").agg(F.first("viewer_id").alias("c_viewer"), F.first("timestamp").alias("c_ts"), F.lit(True).alias("c_known"))
    shown = exposures.join(asked.select("exposure_id").distinct(), "exposure_id", "left_semi")
    e = shown.groupBy("exposure_id").agg(F.first("viewer_id").alias("e_viewer"), F.first("timestamp").alias("e_ts"), F.lit(True).alias("e_known"))
    rows = attributions.join(c, "conversion_id", "left").join(e, "exposure_id", "left").join(given, ["conversion_id", "exposure_id"], "left")
    expected = F.lit(None).cast("double")
    for m in MODELS:
        expected = F.when(F.col("attribution_model") == m, F.coalesce(m, F.lit(0.0))).otherwise(expected)
    rows = rows.withColumn("expected_weight", expected)
    same_viewer = F.coalesce(F.col("c_viewer") == F.col("e_viewer"), F.lit(False))
    in_time = F.coalesce(F.col("e_ts") <= F.col("c_ts"), F.lit(False))
    close = F.coalesce(F.abs(F.col("attribution_weight") - F.col("expected_weight")) <= 0.00006, F.lit(False))
    verdict = (
        F.when(F.col("expected_weight").isNull(), "unknown_model")
        .when(F.col("c_known").isNull(), "unknown_conversion")
        .when(F.col("e_known").isNull(), "unknown_exposure")
        .when(~same_viewer, "other_viewer")
        .when(~in_time, "after_conversion")
        .when(F.col("expected_weight") == 0, "no_credit")
        .when(~close, "wrong_weight")
        .otherwise("ok")
    )
    return rows.select("attribution_id", "attribution_weight", "expected_weight", verdict.alias("verdict"))


def viewer_journeys(touches: DataFrame, conv: DataFrame) -> DataFrame:
    """Per converting viewer and conversion: the campaigns of its touches in time order."""
    pairs = touch_pairs(touches, conv)
    grouped = pairs.groupBy("conversion_id", "viewer_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "exposure_id", "campaign_id"))).alias("steps")
    )
    return grouped.select(
        "conversion_id",
        "viewer_id",
        F.size("steps").cast("long").alias("touches"),
        F.transform("steps", lambda s: s["campaign_id"]).alias("path"),
    )


def time_to_conversion(touches: DataFrame, conv: DataFrame) -> DataFrame:
    rows = last_touch_rows(touches, conv).withColumn(
        "hours", F.expr("timestampdiff(SECOND, touch_ts, conversion_ts)") / 3600.0
    )
    return rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
        F.count(F.when(F.col("hours") <= 24, 1)).alias("within_day"),
    )


def attributed_value_by_campaign(
    attributions: DataFrame, conversions: DataFrame, exposures: DataFrame, ads: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Delivered attribution weights and weighted value per campaign and model, weights taken as given."""
    conv = conversions.select("conversion_id", "value").distinct()
    exp = unique_exposures(exposures, ("ad_id",))
    linked = (
        attributions.join(conv, "conversion_id")
        .join(exp, "exposure_id")
        .join(ad_campaigns(ads, campaigns), "ad_id")
    )
    return linked.groupBy("campaign_id", "attribution_model").agg(
        F.count(F.lit(1)).alias("attributions"),
        F.coalesce(F.sum("attribution_weight"), F.lit(0.0)).alias("weight_sum"),
        F.coalesce(F.sum(F.col("attribution_weight") * F.col("value")), F.lit(0.0)).alias("attributed_value"),
    )


def campaign_conversion_rate(raw: DataFrame, conversions: DataFrame) -> DataFrame:
    """Share of each campaign's reached viewers who converted at or after first seeing it.

    Per viewer, the campaigns' first-seen times and the viewer's conversions
    are merged newest first; a running count gives, for every campaign, the
    conversions at or after its first-seen time -- no campaign x conversion
    pairs. A conversion belongs to one viewer, so summing those counts over
    a campaign's viewers counts its distinct conversions.
    """
    per_viewer = raw.groupBy("campaign_id", "viewer_id").agg(F.min("exposure_timestamp").alias("first_seen"))
    conv = unique_conversions(conversions)
    probes = per_viewer.where(F.col("first_seen").isNotNull()).select(
        "viewer_id", F.col("first_seen").alias("ts"), F.lit(0).alias("is_conversion"), "campaign_id"
    )
    events = probes.unionByName(
        conv.select("viewer_id", F.col("timestamp").alias("ts"), F.lit(1).alias("is_conversion"), F.lit(None).cast("string").alias("campaign_id"))
    )
    # Newest first; at equal times conversions come first, as "at or after" includes equality.
    newest_first = Window.partitionBy("viewer_id").orderBy(F.col("ts").desc(), F.col("is_conversion").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after = events.withColumn("after", F.sum("is_conversion").over(newest_first)).where(F.col("is_conversion") == 0)
    converted = after.groupBy("campaign_id").agg(
        F.count(F.when(F.col("after") > 0, 1)).alias("converters"), F.sum("after").alias("conversions")
    )
    reach = per_viewer.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reach"))
    out = reach.join(converted, "campaign_id", "left").fillna(0, ["converters", "conversions"])
    return out.select(
        "campaign_id",
        "reach",
        F.col("converters").cast("long").alias("converters"),
        (F.col("converters") / F.col("reach")).alias("conversion_rate"),
        F.col("conversions").cast("long").alias("conversions"),
    )


def conversions_daily(conversions: DataFrame) -> DataFrame:
    conv = conversions.select("conversion_id", "viewer_id", "conversion_type", "timestamp", "value").distinct()
    return conv.groupBy(F.to_date("timestamp").alias("day"), "conversion_type").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.countDistinct("viewer_id").alias("converters"),
        F.sum("value").alias("total_value"),
        F.avg("value").alias("avg_value"),
    )


def device_conversion_mix(exposures: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per device type: exposed viewers, those who converted at any time, and the rate."""
    seen = exposures.where(F.col("viewer_id").isNotNull())
    pairs = seen.select("device_type", "viewer_id").distinct()
    converters = (
        conversions.where(F.col("viewer_id").isNotNull()).select("viewer_id").distinct().withColumn("converted", F.lit(1))
    )
    flagged = pairs.join(converters, "viewer_id", "left")
    out = flagged.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("converted").alias("converters")
    )
    return out.withColumn("conversion_rate", F.col("converters") / F.col("viewers"))


def attribution_coverage(touches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per conversion type: conversions, those with at least one touch, and the share.

    Conversions without a viewer count as conversions that no touch explains.

    A conversion has a touch exactly when its viewer's earliest touch is not
    later than it, so coverage is an aggregate per viewer and a join -- no
    pairs and no per-viewer ordering.
    """
    conv = conversions.select("conversion_id", "viewer_id", "conversion_type", "timestamp").distinct()
    first = touches.groupBy("viewer_id").agg(F.min("ts").alias("first_ts"))
    flagged = conv.join(first, "viewer_id", "left").withColumn(
        "touched", F.col("first_ts").isNotNull() & (F.col("first_ts") <= F.col("timestamp"))
    )
    out = flagged.groupBy("conversion_type").agg(
        F.count(F.lit(1)).alias("conversions"), F.count(F.when(F.col("touched"), 1)).alias("with_touch")
    )
    return out.withColumn("coverage", F.col("with_touch") / F.col("conversions"))
