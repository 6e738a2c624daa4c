"""Flight delay reports: overall, by route, by airline and over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import rounded_ratio
from aerostrata.functions.parsing import code
from aerostrata.plans import feeds
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import (
    ROUTE,
    mergeable_delay_aggregates,
    average_delay,
    flight_date,
    is_cancelled,
    is_delayed,
)

# Bounds the rank error of approximate percentiles to 0.1% of the group size.
PERCENTILE_ACCURACY = 1000


def overall_delay_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return one row with the total, delayed and on-time feature row counts and the percentage delayed."""
    features = Datasets(spark, location).feature_delays()
    return features.agg(
        F.count("*").alias("total_flights"),
        F.count_if(is_delayed()).alias("delayed_flights"),
        F.count_if(~is_delayed()).alias("on_time_flights"),
        _delay_rate_percent(),
    )


def delay_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Return one row with the minimum, maximum and average delay in the feature table."""
    features = Datasets(spark, location).feature_delays()
    return features.agg(
        F.min("delay_minutes").alias("minimum_delay_minutes"),
        F.max("delay_minutes").alias("maximum_delay_minutes"),
        average_delay(),
    )


def route_delay_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate delays per directed route from feature rows, as the summary's rounded averages can't be rolled up."""
    features = Datasets(spark, location).feature_delays()
    return features.groupBy(*ROUTE).agg(
        F.count("*").alias("flight_count"),
        F.count_if(is_delayed()).alias("delayed_flight_count"),
        _delay_rate_percent(),
        average_delay(),
        F.max("delay_minutes").alias("maximum_delay_minutes"),
    )


def delay_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of flight event delay metrics by day, airline and origin, including subtotals.

    ``grouping_level`` is a bitmask of the rolled-up dimensions (day = 4, airline = 2, origin = 1) that distinguishes
    subtotals from null keys. Events are pre-aggregated so only the aggregates expand into the eight grouping sets.
    """
    events = Datasets(spark, location).flight_events()
    pre_aggregated = events.groupBy(
        flight_date(), "airline_code", "origin_airport"
    ).agg(*mergeable_delay_aggregates())
    dimensions = ("flight_date", "airline_code", "origin_airport")
    cube = pre_aggregated.cube(*dimensions).agg(
        F.sum("flights").alias("flight_count"),
        F.sum("delayed").alias("delayed_flight_count"),
        rounded_ratio(F.sum("minutes"), F.sum("flights")).alias(
            "average_delay_minutes"
        ),
        F.max("worst").alias("maximum_delay_minutes"),
        F.grouping_id().cast("int").alias("grouping_level"),
    )
    return cube.select("grouping_level", *cube.columns[:-1])


def route_rolling_delay(spark: SparkSession, location: str, days: int = 7) -> DataFrame:
    """Return the rolling delay rate and average delay over ``days`` calendar days, per route and operating day."""
    flights = (
        Datasets(spark, location)
        .operated_flights()
        .dropna(subset="scheduled_departure_utc")
    )
    daily_metrics = flights.groupBy(*ROUTE, flight_date()).agg(
        *mergeable_delay_aggregates()
    )
    window = (
        Window.partitionBy(*ROUTE)
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    rolling_flight_count = F.sum("flights").over(window)
    return daily_metrics.select(
        *ROUTE,
        "flight_date",
        F.col("flights").alias("flight_count"),
        rolling_flight_count.alias("week_flight_count"),
        (F.sum("delayed").over(window) / rolling_flight_count).alias("week_delay_rate"),
        (F.sum("minutes").over(window) / rolling_flight_count).alias(
            "week_average_delay_minutes"
        ),
    )


def worst_routes_per_airline(
    spark: SparkSession, location: str, top: int = 5
) -> DataFrame:
    """Return each airline's top routes by total delay of delayed flights, with their share of the airline total."""
    delayed_flights = (
        Datasets(spark, location)
        .operated_flights()
        .filter(is_delayed())
        .dropna(subset="airline_code")
    )
    per_route = delayed_flights.groupBy("airline_code", *ROUTE).agg(
        F.count("*").alias("delayed_flight_count"),
        F.sum("delay_minutes").alias("total_delay_minutes"),
    )
    airline_window = Window.partitionBy("airline_code")
    ranked = per_route.select(
        "airline_code",
        F.row_number()
        .over(airline_window.orderBy(F.desc("total_delay_minutes"), *ROUTE))
        .alias("route_rank"),
        *per_route.columns[1:],
        (
            F.col("total_delay_minutes")
            / F.sum("total_delay_minutes").over(airline_window)
        ).alias("delay_share"),
    )
    return ranked.filter(F.col("route_rank") <= top)


def airline_punctuality_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank airlines by on-time rate per week (starting Monday). Cancellations are not on time; ties share a rank."""
    datasets = Datasets(spark, location)
    weekly_ranking = (
        datasets.flights()
        .dropna(subset=["airline_code", "scheduled_departure_utc"])
        .groupBy(F.trunc(flight_date(), "week").alias("week_start"), "airline_code")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_cancelled()).alias("cancelled_count"),
            F.count_if(~is_cancelled() & ~is_delayed()).alias("on_time_count"),
        )
        .withColumn("on_time_rate", F.col("on_time_count") / F.col("flight_count"))
        .withColumn(
            "punctuality_rank",
            F.rank().over(
                Window.partitionBy("week_start").orderBy(F.desc("on_time_rate"))
            ),
        )
    )
    airline_names = (
        datasets.bronze(feeds.AIRLINES)
        .groupBy(code(F.col("airline_code")).alias("airline_code"))
        .agg(F.max("airline_name").alias("airline_name"))
    )
    enriched = weekly_ranking.join(airline_names, "airline_code", "left")
    return enriched.select(
        "week_start", "airline_code", "airline_name", *weekly_ranking.columns[2:]
    )


def approx_delay_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p90 and p99 flight event delays per origin and airline using bounded, mergeable sketches."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "delay_minutes", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    events = Datasets(spark, location).flight_events()
    return events.groupBy("origin_airport", "airline_code").agg(
        F.count("*").alias("event_count"),
        *(
            estimates[index].alias(f"p{percent}_minutes")
            for index, percent in enumerate(percentiles)
        ),
    )


def _delay_rate_percent() -> Column:
    return rounded_ratio(100 * F.count_if(is_delayed()), F.count("*")).alias(
        "delay_rate_percent"
    )
