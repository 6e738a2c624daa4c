"""Intermediate results of the pipeline steps, for debugging how a record was transformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators import ordered
from aerostrata.operators.history import with_effective_intervals
from aerostrata.plans import feeds, gold, marts
from aerostrata.plans.cleaning import (
    AIRCRAFT_CHANGES,
    BAGGAGE,
    CHANGE_ORDER,
    FLIGHTS,
    QUARANTINE_REASON,
    WEATHER,
    is_aircraft_delete,
)
from aerostrata.plans.datasets import Datasets


def standardize_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return all raw flight events, cast and normalized, before validation."""
    return FLIGHTS.standardize(Datasets(spark, location).bronze(feeds.FLIGHT_EVENTS))


def standardize_weather(spark: SparkSession, location: str) -> DataFrame:
    """Return all raw weather observations, cast and normalized, before validation."""
    return WEATHER.standardize(Datasets(spark, location).bronze(feeds.WEATHER_EVENTS))


def standardize_baggage(spark: SparkSession, location: str) -> DataFrame:
    """Return all raw bag scans, cast and normalized, before validation."""
    return BAGGAGE.standardize(Datasets(spark, location).bronze(feeds.BAGGAGE_EVENTS))


def standardize_aircraft_cdc(spark: SparkSession, location: str) -> DataFrame:
    """Return all raw aircraft CDC events, cast and normalized, before validation."""
    return AIRCRAFT_CHANGES.standardize(
        Datasets(spark, location).bronze(feeds.AIRCRAFT_CDC_EVENTS)
    )


def validate_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return the flight events that pass validation, before deduplication."""
    return FLIGHTS.valid(Datasets(spark, location).bronze(feeds.FLIGHT_EVENTS))


def validate_weather(spark: SparkSession, location: str) -> DataFrame:
    """Return the weather observations that pass validation, before deduplication."""
    return WEATHER.valid(Datasets(spark, location).bronze(feeds.WEATHER_EVENTS))


def validate_baggage(spark: SparkSession, location: str) -> DataFrame:
    """Return the bag scans that pass validation, before deduplication."""
    return BAGGAGE.valid(Datasets(spark, location).bronze(feeds.BAGGAGE_EVENTS))


def validate_aircraft_cdc(spark: SparkSession, location: str) -> DataFrame:
    """Return the aircraft CDC events that pass validation, before deduplication."""
    return AIRCRAFT_CHANGES.valid(
        Datasets(spark, location).bronze(feeds.AIRCRAFT_CDC_EVENTS)
    )


def split_invalid_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return each standardized flight event with its quarantine reason, which is null for valid events."""
    return standardize_flights(spark, location).withColumn(
        QUARANTINE_REASON, FLIGHTS.violation()
    )


def scd2_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Return the effective interval of each clean aircraft CDC event; delete intervals are periods out of the fleet."""
    changes = (
        Datasets(spark, location)
        .aircraft_changes()
        .select("aircraft_id", *CHANGE_ORDER, "operation")
    )
    intervals = with_effective_intervals(
        changes,
        ["aircraft_id"],
        CHANGE_ORDER,
        "effective_time_utc",
        is_aircraft_delete(),
    )
    return intervals.drop("effective_time_utc")


def weather_recency_rank(spark: SparkSession, location: str) -> DataFrame:
    """Rank each airport's clean observations by recency. Rank 1 is the latest and is used for features."""
    observations = (
        Datasets(spark, location)
        .weather()
        .select("airport_code", *marts.OBSERVATION_ORDER)
    )
    ranked = ordered.scan(
        observations,
        ["airport_code"],
        marts.OBSERVATION_ORDER,
        from_oldest=ordered.row_number(),
        observation_count=ordered.group_sum(F.lit(1)),
    )
    return ranked.selectExpr(
        *observations.columns, "observation_count - from_oldest + 1 AS recency_rank"
    )


def enrich_route(spark: SparkSession, location: str) -> DataFrame:
    """Return the route features joined to each clean flight event; duplicate routes produce one row per match."""
    datasets = Datasets(spark, location)
    enriched = marts.with_route(datasets.flight_events(), datasets.bronze(feeds.ROUTES))
    return enriched.select("event_id", "route_id", *marts.ROUTE_FEATURES)


def enrich_origin_weather(spark: SparkSession, location: str) -> DataFrame:
    """Return each clean flight event's weather features, taken from the latest observation at its origin."""
    datasets = Datasets(spark, location)
    enriched = marts.with_origin_weather(datasets.flight_events(), datasets.weather())
    return enriched.select("event_id", "origin_airport", *marts.WEATHER_FEATURES)


def summary_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return one row with the operations summary's row count and the number of flight events it aggregates."""
    return gold.compute_summary_totals(Datasets(spark, location).operations_summary())


def delay_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return one row with the class balance of the delay label in the feature table."""
    return gold.compute_label_counts(Datasets(spark, location).delay_features())
