"""Approximate distinct passenger counts and frequent accounts in bag scans, using bounded-size sketches."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.statistics import find_frequent_values
from aerostrata.plans.datasets import Datasets
from aerostrata.sources.tables import TableSpec

DAILY_PASSENGER_SKETCHES = TableSpec(
    "gold", "daily_passenger_sketches", "A sketch of passengers per airport and day"
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8 percent.
SKETCH_LOG_SIZE = 14

MIN_FREQUENT_SHARE = Fraction(2, 1000)


def build_daily_sketches(scans: DataFrame) -> DataFrame:
    """Return the scan count and a HyperLogLog sketch of passenger IDs per airport and day."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs here.
    sketch = F.hll_sketch_agg(F.xxhash64("passenger_id"), SKETCH_LOG_SIZE)
    return (
        scans.dropna(subset=["passenger_id", "event_time_utc"])
        .groupBy("airport_code", F.to_date("event_time_utc").alias("scan_date"))
        .agg(F.count("*").alias("scan_count"), sketch.alias("passengers"))
    )


def approx_distinct_passengers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct passengers per airport and day, per airport (null date) and overall (both keys null).

    Daily sketches are persisted to the gold layer, so they can be merged for any period without rereading the scans.
    """
    datasets = Datasets(spark, location)
    daily_sketches = datasets.store(
        DAILY_PASSENGER_SKETCHES, build_daily_sketches(datasets.bag_scans())
    )
    return daily_sketches.rollup("airport_code", "scan_date").agg(
        F.sum("scan_count").alias("scan_count"),
        F.hll_sketch_estimate(F.hll_union_agg("passengers")).alias(
            "passenger_estimate"
        ),
    )


def approx_frequent_passengers(
    spark: SparkSession, location: str, share: Fraction = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find the passenger accounts with at least ``share`` of all scans, such as crew and group accounts."""
    frequent_passengers = find_frequent_values(
        Datasets(spark, location).bag_scans(), "passenger_id", share
    )
    return frequent_passengers.toDF("passenger_id", "scan_estimate", "total_scans")
