"""Reports on airport weather and its impact on departures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.timing import minutes_between
from aerostrata.operators.joins import as_of_join
from aerostrata.operators.materialize import checkpoint
from aerostrata.operators.sessions import sessionize, find_time_gaps
from aerostrata.operators.statistics import compute_distribution
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import is_cancelled, is_delayed, get_latest_observations

SEVERE_WEATHER_THRESHOLD = 2

# How long severe weather is assumed to last after an observation.
EPISODE_GAP = timedelta(hours=3)

# The longest acceptable time between two observations of an airport.
COVERAGE_GAP = timedelta(hours=6)


def latest_weather(spark: SparkSession, location: str) -> DataFrame:
    """Return each airport's latest clean observation, using one with a null timestamp only if there is no other."""
    return get_latest_observations(Datasets(spark, location).weather())


def weather_coverage_gaps(
    spark: SparkSession, location: str, longer_than: timedelta = COVERAGE_GAP
) -> DataFrame:
    """Find gaps that exceed ``longer_than`` between an airport's consecutive clean observations."""
    gaps = find_time_gaps(
        Datasets(spark, location).weather(),
        ["airport_code"],
        "observation_time_utc",
        longer_than,
    )
    return gaps.withColumn("gap_minutes", minutes_between("gap_start", "gap_end"))


def severe_weather_episodes(
    spark: SparkSession, location: str, gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize severe weather per airport and count each episode's scheduled, cancelled and delayed departures."""
    datasets = Datasets(spark, location)
    severe_observations = datasets.weather().filter(
        F.col("weather_severity") == SEVERE_WEATHER_THRESHOLD
    )
    episodes = checkpoint(
        sessionize(
            severe_observations, ["airport_code"], "observation_time_utc", gap
        ).select(
            "airport_code",
            F.col("first_at").alias("episode_start"),
            (F.col("last_at") + gap).alias("episode_end"),
            F.col("row_count").alias("observation_count"),
        )
    )
    count_exprs = {
        "flight_count": F.count("*"),
        "cancelled_count": F.count_if(is_cancelled()),
        "delayed_count": F.count_if(~is_cancelled() & is_delayed()),
    }
    departure_counts = (
        datasets.flights()
        .groupBy(
            F.col("origin_airport").alias("airport_code"), "scheduled_departure_utc"
        )
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    counts_by_episode = (
        as_of_join(
            departure_counts,
            episodes,
            ["airport_code"],
            "scheduled_departure_utc",
            "episode_start",
        )
        .filter("scheduled_departure_utc < episode_end")
        .groupBy("airport_code", "episode_start")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    return episodes.join(
        counts_by_episode, ["airport_code", "episode_start"], "left"
    ).fillna(0, list(count_exprs))


def weather_delay_impact(spark: SparkSession, location: str) -> DataFrame:
    """Compute the delay rate and exact delay distribution by weather severity and condition at scheduled departure."""
    group_keys = ["weather_severity", "weather_condition"]
    flights = Datasets(spark, location).departure_features()
    return compute_distribution(
        flights, group_keys, "delay_minutes", [50, 90], delay_rate=is_delayed()
    ).select(
        *group_keys,
        F.col("row_count").alias("flight_count"),
        "delay_rate",
        F.col("average").alias("average_delay_minutes"),
        F.col("p50").alias("median_delay_minutes"),
        F.col("p90").alias("p90_delay_minutes"),
    )
