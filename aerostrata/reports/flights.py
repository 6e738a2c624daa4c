"""Flight lifecycle and traffic reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.timing import minutes_between, time_bucket
from aerostrata.operators import ordered
from aerostrata.operators.dedup import deduplicate_by_aggregation
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.layout import FLIGHT_EVENTS_CLEAN
from aerostrata.plans.marts import REPORT_ORDER, expected

# Flight statuses in lifecycle order.
LIFECYCLE_STATUSES = (
    "SCHEDULED",
    "DELAYED",
    "BOARDING",
    "DEPARTED",
    "ARRIVED",
    "CANCELLED",
)

# Flight plan columns whose changes affect passengers and ground staff.
FLIGHT_PLAN_COLUMNS = ("gate", "aircraft_id", "scheduled_departure_utc")

# How long a flight occupies its gate before departure.
GATE_MINUTES = 30


def flight_latest_status(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest event and the event count for each flight."""
    events = Datasets(spark, location).flight_events()
    detail_columns = events.drop("flight_id", "batch_id", "source_system").columns
    event_details = events.select("flight_id", *detail_columns)
    return deduplicate_by_aggregation(
        event_details, ["flight_id"], REPORT_ORDER, F.count("*").alias("event_count")
    )


def flight_milestones(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per flight with its first timestamp for each status, travel time, gate count and maximum delay."""
    first_seen = {
        status: F.min(F.when(F.col("status") == status, F.col("event_time_utc")))
        for status in LIFECYCLE_STATUSES
    }
    events = Datasets(spark, location).flight_events()
    return events.groupBy("flight_id").agg(
        *(
            timestamp.alias(f"{status.lower()}_at")
            for status, timestamp in first_seen.items()
        ),
        minutes_between(first_seen["DEPARTED"], first_seen["ARRIVED"]).alias(
            "travel_minutes"
        ),
        F.count_distinct("gate").alias("gate_count"),
        F.max("delay_minutes").alias("maximum_delay_minutes"),
    )


def flight_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return the count, average duration and total added delay for each flight status transition."""
    datasets = Datasets(spark, location)
    events = datasets.flight_events().dropna(subset="event_time_utc")
    events_with_previous = ordered.scan(
        events.select("flight_id", *REPORT_ORDER, "status", "delay_minutes"),
        ["flight_id"],
        REPORT_ORDER,
        is_stored=datasets.is_stored(FLIGHT_EVENTS_CLEAN),
        before=ordered.lag("event_time_utc", "status", "delay_minutes"),
    )
    return (
        events_with_previous.filter(F.col("before").isNotNull())
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.avg(minutes_between("before.event_time_utc", "event_time_utc")).alias(
                "average_minutes"
            ),
            F.sum(F.col("delay_minutes") - F.col("before.delay_minutes")).alias(
                "added_delay_minutes"
            ),
        )
    )


def flight_plan_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return every gate change, aircraft swap and schedule change, with the minutes of notice before departure.

    Nulls do not count as changes: each non-null value is compared with the previous non-null value.
    """
    datasets = Datasets(spark, location)
    events = (
        datasets.flight_events()
        .dropna(subset="event_time_utc")
        .select("flight_id", *REPORT_ORDER, *FLIGHT_PLAN_COLUMNS)
    )
    previous_values = {
        f"former_{name}": ordered.previous_non_null(F.col(name))
        for name in FLIGHT_PLAN_COLUMNS
    }
    plans = ordered.scan(
        events,
        ["flight_id"],
        REPORT_ORDER,
        is_stored=datasets.is_stored(FLIGHT_EVENTS_CLEAN),
        **previous_values,
    )
    stack_args = ", ".join(
        f"'{name}', string(former_{name}), string({name})"
        for name in FLIGHT_PLAN_COLUMNS
    )
    unpivoted = plans.selectExpr(
        "*",
        f"stack({len(FLIGHT_PLAN_COLUMNS)}, {stack_args}) AS (attribute, old_value, new_value)",
    )
    departure_time = F.coalesce(
        "scheduled_departure_utc", "former_scheduled_departure_utc"
    )
    return unpivoted.filter("old_value != new_value").select(
        "flight_id",
        "event_id",
        F.col("event_time_utc").alias("changed_at"),
        "attribute",
        "old_value",
        "new_value",
        minutes_between("event_time_utc", departure_time).alias("notice_minutes"),
    )


def gate_conflicts(
    spark: SparkSession, location: str, gate_minutes: int = GATE_MINUTES
) -> DataFrame:
    """Find consecutive departures from a gate less than ``gate_minutes`` apart, flagging conflicts caused by delays."""
    flights = (
        Datasets(spark, location)
        .operated_flights()
        .filter("gate != '' AND scheduled_departure_utc IS NOT NULL")
    )
    gate_keys = ["origin_airport", "gate"]
    scheduled_column = "scheduled_departure_utc"
    expected_column = "expected_departure_utc"
    departures = flights.select(
        *gate_keys,
        "flight_id",
        scheduled_column,
        expected(scheduled_column).alias(expected_column),
    )
    previous_departure = ordered.lag("flight_id", scheduled_column, expected_column)
    departures_with_previous = ordered.scan(
        departures, gate_keys, [expected_column, "flight_id"], ahead=previous_departure
    )
    return departures_with_previous.select(
        *gate_keys,
        "flight_id",
        expected_column,
        F.col("ahead.flight_id").alias("previous_flight_id"),
        minutes_between(f"ahead.{expected_column}", expected_column).alias(
            "minutes_apart"
        ),
        (
            F.abs(minutes_between(f"ahead.{scheduled_column}", scheduled_column))
            >= gate_minutes
        ).alias("caused_by_delay"),
    ).filter(F.col("minutes_apart") < gate_minutes)


def airport_hourly_movements(spark: SparkSession, location: str) -> DataFrame:
    """Count scheduled and delay-adjusted departures and arrivals per airport and hourly bucket."""
    movements = {
        "scheduled_departures": ("origin_airport", F.col("scheduled_departure_utc")),
        "scheduled_arrivals": ("destination_airport", F.col("scheduled_arrival_utc")),
        "expected_departures": ("origin_airport", expected("scheduled_departure_utc")),
        "expected_arrivals": ("destination_airport", expected("scheduled_arrival_utc")),
    }
    movement_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(airport_column).alias("airport_code"),
            time_bucket(timestamp, timedelta(hours=1)).alias("hour_start"),
        )
        for kind, (airport_column, timestamp) in movements.items()
    ]
    flights = Datasets(spark, location).operated_flights()
    return (
        flights.select(F.inline(F.array(*movement_structs)))
        .dropna(subset="hour_start")
        .groupBy("airport_code", "hour_start")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in movements))
    )


def peak_airborne_flights(spark: SparkSession, location: str) -> DataFrame:
    """Return each airline's peak number of concurrent flights and the time it was first reached.

    Deltas are summed per timestamp first, so a simultaneous landing and takeoff do not count as an overlap.
    """
    flights = (
        Datasets(spark, location)
        .operated_flights()
        .filter("scheduled_arrival_utc > scheduled_departure_utc")
    )
    takeoff = F.struct(
        expected("scheduled_departure_utc").alias("instant"), F.lit(1).alias("change")
    )
    landing = F.struct(
        expected("scheduled_arrival_utc").alias("instant"), F.lit(-1).alias("change")
    )
    deltas = (
        flights.select("airline_code", F.inline(F.array(takeoff, landing)))
        .groupBy("airline_code", "instant")
        .agg(
            F.sum("change").alias("net_change"),
            F.count_if(F.col("change") == 1).alias("take_offs"),
        )
    )
    running_counts = ordered.scan(
        deltas,
        ["airline_code"],
        ["instant"],
        under_way=ordered.running_sum(F.col("net_change")),
    )
    return running_counts.groupBy("airline_code").agg(
        F.sum("take_offs").alias("flight_count"),
        F.max("under_way").alias("peak_flights"),
        F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias(
            "peak_start"
        ),
    )
