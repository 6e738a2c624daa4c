"""Cleaning rules for flight, weather, baggage and aircraft records, and SCD Type 2 history from aircraft CDC events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.parsing import (
    code,
    float64,
    int32,
    int64,
    iso_date,
    iso_timestamp,
    text,
    trimmed,
)
from aerostrata.operators.dedup import greatest_per_key
from aerostrata.operators.history import build_versions
from aerostrata.operators.quality import FeedCleaner, ValidationRule
from aerostrata.sources.landing import LINEAGE
from aerostrata.sources.partitioning import LOAD_ID

# The statuses that the flight and baggage systems may report.
FLIGHT_STATUSES = (
    "SCHEDULED",
    "BOARDING",
    "DELAYED",
    "DEPARTED",
    "ARRIVED",
    "CANCELLED",
)
BAGGAGE_STATUSES = (
    "CHECKED_IN",
    "SECURITY_CLEARED",
    "LOADED",
    "TRANSFERRED",
    "ARRIVED",
    "MISROUTED",
)

QUARANTINE_REASON = "quarantine_reason"

_BATCH_METADATA_COLUMNS = {"batch_id": int64, "source_system": text}

FLIGHTS = FeedCleaner(
    columns={
        "event_id": trimmed,
        "flight_id": trimmed,
        "airline_code": code,
        "flight_number": trimmed,
        "route_id": trimmed,
        "origin_airport": code,
        "destination_airport": code,
        "aircraft_id": trimmed,
        "scheduled_departure_utc": iso_timestamp,
        "scheduled_arrival_utc": iso_timestamp,
        "gate": code,
        "status": code,
        "delay_minutes": int32,
        "event_time_utc": iso_timestamp,
        **_BATCH_METADATA_COLUMNS,
    },
    # The labels are the quarantine reasons.
    rules=(
        ValidationRule("MISSING_EVENT_ID", "event_id IS NOT NULL"),
        ValidationRule("MISSING_FLIGHT_ID", "flight_id IS NOT NULL"),
        ValidationRule(
            "MISSING_AIRPORT",
            "origin_airport IS NOT NULL AND destination_airport IS NOT NULL",
        ),
        ValidationRule("INVALID_ROUTE", "origin_airport != destination_airport"),
        ValidationRule("INVALID_STATUS", f"status IN {FLIGHT_STATUSES}"),
        ValidationRule("INVALID_DELAY", "delay_minutes >= 0"),
    ),
    key="event_id",
    recency=("event_time_utc", "batch_id"),
    carried=LINEAGE,
)

WEATHER = FeedCleaner(
    columns={
        "weather_event_id": trimmed,
        "airport_code": code,
        "observation_time_utc": iso_timestamp,
        "temperature_f": int32,
        "wind_speed_mph": int32,
        "visibility_miles": int32,
        "precipitation_inches": float64,
        "weather_condition": code,
        "weather_severity": int32,
        **_BATCH_METADATA_COLUMNS,
    },
    rules=(
        ValidationRule("weather_event_id", "weather_event_id IS NOT NULL"),
        ValidationRule("airport_code", "airport_code IS NOT NULL"),
        ValidationRule("weather_severity", "weather_severity IN (0, 1, 2)"),
        ValidationRule("visibility_miles", "visibility_miles >= 0"),
        ValidationRule("wind_speed_mph", "wind_speed_mph >= 0"),
    ),
    key="weather_event_id",
    recency=("observation_time_utc", "batch_id"),
    carried=LINEAGE,
)

BAGGAGE = FeedCleaner(
    columns={
        "baggage_event_id": trimmed,
        "bag_tag_id": trimmed,
        "flight_id": trimmed,
        "passenger_id": trimmed,
        "airport_code": code,
        "baggage_status": code,
        "scan_location": code,
        "event_time_utc": iso_timestamp,
        **_BATCH_METADATA_COLUMNS,
    },
    rules=(
        ValidationRule("baggage_event_id", "baggage_event_id IS NOT NULL"),
        ValidationRule("bag_tag_id", "bag_tag_id IS NOT NULL"),
        ValidationRule("flight_id", "flight_id IS NOT NULL"),
        ValidationRule("airport_code", "airport_code IS NOT NULL"),
        ValidationRule("baggage_status", f"baggage_status IN {BAGGAGE_STATUSES}"),
    ),
    key="baggage_event_id",
    recency=("event_time_utc", "batch_id"),
    carried=LINEAGE,
)

AIRCRAFT_ATTRIBUTES = {
    "tail_number": code,
    "airline_code": code,
    "manufacturer": trimmed,
    "model": trimmed,
    "seat_capacity": int32,
    "operational_status": code,
    "in_service_date": iso_date,
}

# cdc_event_id is neither trimmed nor required: all events with a null ID are deduplicated to a single event.
AIRCRAFT_CHANGES = FeedCleaner(
    columns={
        "cdc_event_id": text,
        "aircraft_id": trimmed,
        **AIRCRAFT_ATTRIBUTES,
        "operation": code,
        "sequence_number": int64,
        "effective_time_utc": iso_timestamp,
        **_BATCH_METADATA_COLUMNS,
    },
    rules=(
        ValidationRule("aircraft_id", "aircraft_id IS NOT NULL"),
        ValidationRule("sequence_number", "sequence_number IS NOT NULL"),
        ValidationRule("effective_time_utc", "effective_time_utc IS NOT NULL"),
    ),
    key="cdc_event_id",
    recency=("effective_time_utc", "batch_id"),
)

AIRCRAFT_SNAPSHOT = FeedCleaner(
    columns={"aircraft_id": trimmed, **AIRCRAFT_ATTRIBUTES},
    rules=(ValidationRule("aircraft_id", "aircraft_id IS NOT NULL"),),
    key="aircraft_id",
)

# The sort order of an aircraft's CDC events, and of the versions that they create.
CHANGE_ORDER = ("sequence_number", "effective_time_utc", "cdc_event_id")
VERSION_ORDER = ("sequence_number", "effective_from", "cdc_event_id")


def get_rejected_flights(raw_df: DataFrame) -> DataFrame:
    """Return the invalid flight events with their quarantine reason and bronze load ID (0 if the input has none)."""
    with_load_id_df = (
        raw_df
        if LOAD_ID in raw_df.columns
        else raw_df.withColumn(LOAD_ID, F.lit(0).cast("bigint"))
    )
    return FLIGHTS.rejected(with_load_id_df, QUARANTINE_REASON, LOAD_ID)


def is_aircraft_delete() -> Column:
    """Return whether a cleaned CDC event deletes its aircraft. A null operation counts as a delete."""
    return F.col("operation").isNull() | (F.col("operation") == "DELETE")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest cleaned CDC event for each aircraft, which determines its current state."""
    return greatest_per_key(changes_df, ["aircraft_id"], CHANGE_ORDER)


def build_aircraft_scd2_history(
    changes_df: DataFrame, is_stored: bool = False
) -> DataFrame:
    """Build SCD Type 2 history from cleaned aircraft CDC events. ``is_stored`` avoids checkpointing them up front."""
    versions_df = build_versions(
        changes_df,
        ["aircraft_id"],
        CHANGE_ORDER,
        "effective_time_utc",
        is_aircraft_delete(),
        is_stored,
    )
    validity_columns = (
        "sequence_number",
        "effective_from",
        "effective_to",
        "is_current",
    )
    return versions_df.select(
        *AIRCRAFT_SNAPSHOT.columns,
        *validity_columns,
        "cdc_event_id",
        *_BATCH_METADATA_COLUMNS,
    )
