"""Conversion propensity: score exposed viewers with a cross-fitted logistic model.

Features come from the viewer's profile and exposure behaviour only, never
from conversions. Viewers are split into k folds by a hash of viewer_id;
the score of a viewer comes from the model fitted on the other folds, so no
viewer is scored by a model that saw its label. Feature building is a
Spark aggregation per viewer; fitting is Spark ML's distributed L-BFGS.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach import schemas
from adreach.operators.enrich import unique_exposures
from adreach.session import checkpoint_root

FEATURES = [
    "age_clipped",
    "age_unknown",
    "is_m",
    "is_f",
    "is_other_gender",
    "log_exposures",
    "log_ads",
    "log_active_days",
    "share_smart_tv",
    "share_mobile",
    "share_tablet",
    "share_desktop",
    "span_days",
]


def viewer_features(exposures: DataFrame, viewers: DataFrame) -> DataFrame:
    """One row per viewer with at least one exposure: profile and behaviour features."""
    e = unique_exposures(exposures, ("ad_id", "viewer_id", "timestamp", "device_type")).where(
        F.col("viewer_id").isNotNull()
    )
    device = F.lower(F.trim(F.col("device_type")))
    behaviour = e.groupBy("viewer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("ad_id").alias("ads"),
        F.countDistinct(F.to_date("timestamp")).alias("days"),
        F.count(F.when(device == "smart_tv", 1)).alias("smart_tv"),
        F.count(F.when(device == "mobile", 1)).alias("mobile"),
        F.count(F.when(device == "tablet", 1)).alias("tablet"),
        F.count(F.when(device == "desktop", 1)).alias("desktop"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    lo, hi = schemas.AGE_RANGE
    valid_age = F.col("age").between(lo, hi)
    gender = F.upper(F.trim(F.col("gender")))
    joined = viewers.join(behaviour, "viewer_id")
    span = F.expr("timestampdiff(SECOND, first_ts, last_ts)") / 86400.0
    return joined.select(
        "viewer_id",
        F.when(valid_age, F.col("age")).otherwise(F.lit((lo + hi) / 2)).cast("double").alias("age_clipped"),
        F.when(valid_age, 0.0).otherwise(1.0).alias("age_unknown"),
        F.when(gender == "M", 1.0).otherwise(0.0).alias("is_m"),
        F.when(gender == "F", 1.0).otherwise(0.0).alias("is_f"),
        F.when(gender == "OTHER", 1.0).otherwise(0.0).alias("is_other_gender"),
        F.log1p("n").alias("log_exposures"),
        F.log1p("ads").alias("log_ads"),
        F.log1p("days").alias("log_active_days"),
        (F.col("smart_tv") / F.col("n")).alias("share_smart_tv"),
        (F.col("mobile") / F.col("n")).alias("share_mobile"),
        (F.col("tablet") / F.col("n")).alias("share_tablet"),
        (F.col("desktop") / F.col("n")).alias("share_desktop"),
        F.coalesce(span, F.lit(0.0)).alias("span_days"),
    )


def labelled(features: DataFrame, conversions: DataFrame) -> DataFrame:
    converters = conversions.where(F.col("viewer_id").isNotNull()).select("viewer_id").distinct().withColumn("_c", F.lit(1))
    return features.join(converters, "viewer_id", "left").withColumn(
        "label", F.coalesce(F.col("_c"), F.lit(0)).cast("int")
    ).drop("_c")


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )


def cross_fitted_scores(data: DataFrame, folds: int = 5) -> DataFrame:
    """(viewer_id, label, score) with each fold scored by a model fitted on the others."""
    with_fold = data.withColumn("_fold", F.pmod(F.xxhash64("viewer_id"), F.lit(folds)))
    parts = []
    for k in range(folds):
        model = _pipeline().fit(with_fold.where(F.col("_fold") != k).withColumn("label", F.col("label").cast("double")))
        scored = model.transform(with_fold.where(F.col("_fold") == k).withColumn("label", F.col("label").cast("double")))
        parts.append(
            scored.select(
                "viewer_id",
                F.col("label").cast("int").alias("label"),
                vector_to_array("probability")[1].alias("score"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def conversion_propensity(exposures: DataFrame, viewers: DataFrame, conversions: DataFrame, folds: int = 5) -> DataFrame:
    """Cross-fitted scores for every exposed viewer.

    The labelled features are checkpointed once to the shared checkpoint
    folder, so the k fits (each many passes of L-BFGS) read a materialised
    table instead of recomputing the per-viewer aggregation, and a lost
    executor does not replay the whole lineage.
    """
    checkpoint_root(exposures.sparkSession)
    data = labelled(viewer_features(exposures, viewers), conversions).checkpoint(eager=True)
    return cross_fitted_scores(data, folds)


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of score against label, computed distributed by Spark ML."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = scored.select(F.col("score").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(data)
