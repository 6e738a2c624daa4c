"""Business logic for the gold layer, expressed as transformations of clean DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import rounded_ratio
from aerostrata.functions.parsing import int32, text
from aerostrata.functions.timing import add_minutes
from aerostrata.operators.dedup import greatest_per_key
from aerostrata.operators.joins import as_of_join, enrich
from aerostrata.sources.json_lines import recover_parsed_records

# A flight is delayed if it is more than this many minutes late.
DELAY_THRESHOLD_MINUTES = 15

# Ordering columns that determine the latest report per flight and the latest observation per airport.
REPORT_ORDER = ("event_time_utc", "event_id")
OBSERVATION_ORDER = ("observation_time_utc", "weather_event_id")

ROUTE = ("origin_airport", "destination_airport")
CALENDAR_FEATURES = ("departure_hour", "departure_day_of_week")
ROUTE_FEATURES = ("distance_miles", "scheduled_duration_minutes")
WEATHER_FEATURES = (
    "temperature_f",
    "wind_speed_mph",
    "visibility_miles",
    "precipitation_inches",
    "weather_severity",
)


def is_delayed(delay_column: str = "delay_minutes") -> Column:
    """Return whether the delay exceeds the threshold, regardless of status."""
    return F.col(delay_column) > DELAY_THRESHOLD_MINUTES


def delay_label() -> Column:
    """Return the ``is_delayed`` label: 1 if delayed, otherwise 0."""
    return is_delayed().eqNullSafe(True).cast("int").alias("is_delayed")


def is_cancelled() -> Column:
    """Return whether the report's status is CANCELLED."""
    return F.col("status") == "CANCELLED"


def flight_date() -> Column:
    """Return the UTC date of the scheduled departure as ``flight_date``."""
    return F.to_date("scheduled_departure_utc").alias("flight_date")


def expected(scheduled_time_column: str) -> Column:
    """Return the scheduled time plus the flight's delay."""
    return add_minutes(scheduled_time_column, F.col("delay_minutes"))


def average_delay() -> Column:
    """Return the ``average_delay_minutes`` aggregate, rounded to two decimal places."""
    return rounded_ratio(F.sum("delay_minutes"), F.count("delay_minutes")).alias(
        "average_delay_minutes"
    )


def mergeable_delay_aggregates() -> list[Column]:
    """Return partial aggregates that merge exactly: flight count, delayed count, total delay and maximum delay."""
    return [
        F.count("*").alias("flights"),
        F.count_if(is_delayed()).alias("delayed"),
        F.sum("delay_minutes").alias("minutes"),
        F.max("delay_minutes").alias("worst"),
    ]


def get_latest_reports(flight_events: DataFrame) -> DataFrame:
    """Return the latest report for each flight."""
    return greatest_per_key(flight_events, ["flight_id"], REPORT_ORDER)


def get_latest_observations(weather: DataFrame) -> DataFrame:
    """Return the latest observation for each airport."""
    return greatest_per_key(weather, ["airport_code"], OBSERVATION_ORDER)


def operations_summary(flight_events: DataFrame) -> DataFrame:
    """Aggregate counts and delays by day, airline, route and status. Counts are of reports, not distinct flights."""
    return flight_events.groupBy(flight_date(), "airline_code", *ROUTE, "status").agg(
        F.count("*").alias("flight_count"),
        F.count_if(is_delayed()).alias("delayed_flight_count"),
        F.count_if(~is_delayed()).alias("on_time_flight_count"),
        average_delay(),
        F.max("delay_minutes").alias("maximum_delay_minutes"),
    )


def with_route(flight_events: DataFrame, routes: DataFrame) -> DataFrame:
    """Add distance and duration from the raw routes table.

    The join key must match exactly. Duplicate routes cause join fan-out, which reconciliation detects.
    """
    return enrich(flight_events, _select_route_features(routes), ["route_id"])


def with_deduplicated_route(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Add distance and duration, taking the maximum of each across duplicate routes to avoid join fan-out."""
    max_exprs = (F.max(name).alias(name) for name in ROUTE_FEATURES)
    return enrich(
        flights,
        _select_route_features(routes).groupBy("route_id").agg(*max_exprs),
        ["route_id"],
    )


def with_origin_weather(
    flight_events: DataFrame, weather: DataFrame, is_latest: bool = False
) -> DataFrame:
    """Add the origin airport's latest observation, even if it was made after the departure.

    Set ``is_latest`` to skip deduplication when ``weather`` already contains only the latest observation per airport.
    """
    latest_df = weather if is_latest else get_latest_observations(weather)
    origin_weather_df = latest_df.select(
        F.col("airport_code").alias("origin_airport"), *WEATHER_FEATURES
    )
    return enrich(flight_events, origin_weather_df, ["origin_airport"])


def delay_features(
    flight_events: DataFrame,
    routes: DataFrame,
    weather: DataFrame,
    is_latest: bool = False,
) -> DataFrame:
    """Build calendar, route and latest-weather features and the delay label for each report and matching route."""
    enriched_df = with_origin_weather(
        with_route(flight_events, routes), weather, is_latest
    )
    base_columns = (
        "event_id",
        "flight_id",
        "airline_code",
        *ROUTE,
        "aircraft_id",
        "status",
    )
    return enriched_df.select(
        *base_columns,
        *_departure_columns(),
        *ROUTE_FEATURES,
        *WEATHER_FEATURES,
        "delay_minutes",
        delay_label()
    )


def departure_features(
    flights: DataFrame, routes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Build features for each flight with a scheduled departure, using an as-of weather join to avoid data leakage."""
    *measure_columns, severity_column = WEATHER_FEATURES
    weather_columns = (
        "observation_time_utc",
        *measure_columns,
        "weather_condition",
        severity_column,
    )
    base_columns = ("flight_id", "airline_code", *ROUTE)
    with_weather_df = as_of_join(
        flights.select(
            *base_columns, "route_id", "scheduled_departure_utc", "delay_minutes"
        ).dropna(subset="scheduled_departure_utc"),
        weather.select(
            F.col("airport_code").alias("origin_airport"),
            "weather_event_id",
            *weather_columns
        ),
        keys=["origin_airport"],
        fact_time="scheduled_departure_utc",
        state_time="observation_time_utc",
        tie_break=["weather_event_id"],
    )
    enriched_df = with_deduplicated_route(with_weather_df, routes)
    return enriched_df.select(
        *base_columns,
        *_departure_columns(),
        *ROUTE_FEATURES,
        *weather_columns,
        "delay_minutes",
        delay_label()
    )


def _select_route_features(routes: DataFrame) -> DataFrame:
    feature_exprs = (int32(F.col(name)).alias(name) for name in ROUTE_FEATURES)
    return recover_parsed_records(routes, ROUTE_FEATURES).select(
        text(F.col("route_id")).alias("route_id"), *feature_exprs
    )


def _departure_columns() -> list[Column]:
    """Return the scheduled departure with its hour and day of week (1 = Sunday, 7 = Saturday)."""
    departure = F.col("scheduled_departure_utc")
    return [
        departure,
        F.hour(departure).alias("departure_hour"),
        F.dayofweek(departure).alias("departure_day_of_week"),
    ]
