"""Detect drift in the delay classifier's input features relative to its training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.ml import classifier, training
from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import checkpoint
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import flight_date

# Conventional population stability index (PSI) threshold for a distribution shift.
DRIFT_THRESHOLD = 0.2

# Added to every count to keep the PSI finite when a value appears in only one period.
SMOOTHING = 0.5


def feature_drift(spark: SparkSession, location: str) -> DataFrame:
    """Compute the PSI of each classifier feature, comparing the last week with all earlier days.

    Numeric features are compared using the model's buckets. The PSI is null if either period has no rows.
    """
    split_df = training.hold_out_last_week(
        Datasets(spark, location).delay_features(), flight_date()
    )
    counts = checkpoint(
        training.build_tokenizer(classifier.FEATURES)
        .transform(split_df)
        .select("held_out", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.count_if("held_out").alias("recent"),
            F.count_if(~F.col("held_out")).alias("earlier"),
        )
        .withColumn("feature", training.token_feature_name("token"))
    )
    totals = counts.groupBy("feature").agg(
        F.count("*").alias("value_count"),
        F.sum("earlier").alias("earlier_rows"),
        F.sum("recent").alias("recent_rows"),
    )

    def proportion(period: str) -> Column:
        return (F.col(period) + SMOOTHING) / (
            F.col(f"{period}_rows") + SMOOTHING * F.col("value_count")
        )

    psi_term = (proportion("recent") - proportion("earlier")) * F.log(
        proportion("recent") / proportion("earlier")
    )
    return (
        enrich(counts, totals, ["feature"], "inner")
        .groupBy(*totals.columns)
        .agg(
            F.sum(F.when(F.least("earlier_rows", "recent_rows") > 0, psi_term)).alias(
                "stability_index"
            )
        )
        .withColumn("has_drifted", F.col("stability_index") > DRIFT_THRESHOLD)
    )
