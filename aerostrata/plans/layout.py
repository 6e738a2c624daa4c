"""Table definitions for the silver, monitoring and gold layers.

Event tables are partitioned by day. Incoming batches cover the last few days, so a merge rewrites only a few
partitions, and each day's summary depends only on that day's flight reports.
"""

from functools import partial

from aerostrata.sources.partitioning import (
    BY_LOAD,
    SINGLE_PARTITION,
    Partitioning,
    by_day,
    by_hash,
)
from aerostrata.sources.tables import TableSpec

BY_DEPARTURE_DAY = by_day("scheduled_departure_utc")
BY_OBSERVATION_DAY = by_day("observation_time_utc")
BY_EVENT_DAY = by_day("event_time_utc")
BY_AIRCRAFT = by_hash("aircraft_id")

# Event-level tables account for most of the storage, so they use zstd for its higher compression ratio.
_event_table = partial(TableSpec, compression="zstd")

FLIGHT_EVENTS_CLEAN = _event_table(
    "silver",
    "flight_events_clean",
    "One valid row per flight report",
    BY_DEPARTURE_DAY,
    sorted_by="event_id",
)
WEATHER_EVENTS_CLEAN = _event_table(
    "silver",
    "weather_events_clean",
    "One valid row per observation",
    BY_OBSERVATION_DAY,
    sorted_by="weather_event_id",
)
BAGGAGE_EVENTS_CLEAN = _event_table(
    "silver",
    "baggage_events_clean",
    "One valid row per bag scan",
    BY_EVENT_DAY,
    sorted_by="baggage_event_id",
)
AIRCRAFT_CHANGES = TableSpec(
    "silver",
    "aircraft_changes_clean",
    "The changes behind the history",
    BY_AIRCRAFT,
    sorted_by="cdc_event_id",
)
AIRCRAFT_HISTORY = TableSpec(
    "silver", "aircraft_history", "One row per version of an aircraft", BY_AIRCRAFT
)
AIRCRAFT_MASTER = TableSpec(
    "silver",
    "aircraft_master",
    "The fleet snapshot with all changes applied",
    BY_AIRCRAFT,
)

FLIGHT_EVENTS_QUARANTINE = TableSpec(
    "monitoring", "flight_events_quarantine", "Invalid flight reports", BY_LOAD
)
WORKFLOW_RUNS = TableSpec(
    "monitoring", "workflow_runs", "The outcome of each stage of each refresh"
)
MERGED_LOADS = TableSpec(
    "monitoring",
    "merged_loads",
    "The bronze load up to which each feed was merged into silver",
)

FLIGHT_OPERATIONS_SUMMARY = TableSpec(
    "gold",
    "flight_operations_summary",
    "Delays per day, airline, route and status",
    Partitioning("flight_date"),
)
FLIGHT_DELAY_FEATURES = _event_table(
    "gold",
    "flight_delay_features",
    "Flight reports with route, newest weather and delay label",
    BY_DEPARTURE_DAY,
)
LATEST_WEATHER = TableSpec(
    "gold",
    "latest_weather",
    "Each airport's newest clean observation",
    SINGLE_PARTITION,
)
FLIGHT_FEATURES_AS_OF = TableSpec(
    "gold",
    "flight_features_as_of",
    "Flights with route, the weather known at departure and delay label",
    SINGLE_PARTITION,
)

AIRPORT_DIMENSION = TableSpec(
    "gold", "dim_airport", "One row per airport", SINGLE_PARTITION
)
AIRLINE_DIMENSION = TableSpec(
    "gold", "dim_airline", "One row per airline", SINGLE_PARTITION
)
ROUTE_DIMENSION = TableSpec("gold", "dim_route", "One row per route", SINGLE_PARTITION)
FLIGHT_FACTS = TableSpec(
    "gold",
    "fact_flight",
    "One row per flight, with seats and bags",
    Partitioning("flight_date"),
)

SILVER_TABLES = (
    FLIGHT_EVENTS_CLEAN,
    FLIGHT_EVENTS_QUARANTINE,
    WEATHER_EVENTS_CLEAN,
    BAGGAGE_EVENTS_CLEAN,
    AIRCRAFT_HISTORY,
)
GOLD_TABLES = (FLIGHT_OPERATIONS_SUMMARY, FLIGHT_DELAY_FEATURES)
