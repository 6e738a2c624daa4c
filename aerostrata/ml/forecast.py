"""Forecast each airport's delayed departures from its schedule and historical delay rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.ml import training
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import flight_date, is_delayed

# Prior strength: the flight count at which a group's delay rate and the overall rate have equal weight.
AIRPORT_PRIOR_FLIGHTS = 60
WEEKDAY_PRIOR_FLIGHTS = 2000


def airport_delay_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast the last week's daily delayed departures per airport from earlier days, alongside the actual counts.

    The forecast is the day's flight count times the airport's delay rate, adjusted for the weekday. Both rates are
    shrunk toward the overall rate, so airports with little or no history still get a reasonable estimate.
    """
    daily_counts = (
        Datasets(spark, location)
        .operated_flights()
        .groupBy("origin_airport", flight_date())
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_delayed()).alias("delayed_count"),
        )
    )
    split_df = training.hold_out_last_week(
        daily_counts, F.col("flight_date")
    ).withColumn("weekday", F.dayofweek("flight_date"))
    train_df = split_df.filter("NOT held_out")
    base_rate = (
        train_df.agg(F.sum("delayed_count") / F.sum("flight_count")).first()[0] or 0.0
    )

    def smoothed_rate(prior_flights: int) -> Column:
        return (F.sum("delayed_count") + prior_flights * base_rate) / (
            F.sum("flight_count") + prior_flights
        )

    airport_rates = train_df.groupBy("origin_airport").agg(
        smoothed_rate(AIRPORT_PRIOR_FLIGHTS).alias("airport_rate")
    )
    weekday_factors = train_df.groupBy("weekday").agg(
        F.try_divide(smoothed_rate(WEEKDAY_PRIOR_FLIGHTS), F.lit(base_rate)).alias(
            "factor"
        )
    )
    expected_rate = F.least(
        F.coalesce("airport_rate", F.lit(base_rate)) * F.coalesce("factor", F.lit(1.0)),
        F.lit(1.0),
    )
    return (
        split_df.filter("held_out")
        .join(airport_rates, "origin_airport", "left")
        .join(weekday_factors, "weekday", "left")
        .select(
            *daily_counts.columns,
            (F.col("flight_count") * expected_rate).alias("forecast_count")
        )
    )
