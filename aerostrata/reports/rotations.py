"""Aircraft rotation reports: turnarounds, delay propagation and utilization."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.timing import minutes_between
from aerostrata.operators import ordered
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import ROUTE, expected, is_delayed

LEG_ORDER = ("scheduled_departure_utc", "flight_id")

# A longer scheduled ground time is assumed to absorb any delay of the inbound leg.
DELAY_PROPAGATION_GROUND_MINUTES = 180

# Several times the longest flight ever scheduled.
MAX_LEG_MINUTES = 72 * 60


def select_scheduled_legs(flights: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the inputs of :func:`with_previous_leg` and ``extra_columns`` from flights with both scheduled times."""
    scheduled_flights = flights.dropna(
        subset=["scheduled_departure_utc", "scheduled_arrival_utc"]
    )
    return scheduled_flights.select(
        *LEG_ORDER, "scheduled_arrival_utc", *ROUTE, "delay_minutes", *extra_columns
    )


def with_previous_leg(
    legs: DataFrame, partition_key: str, *extra_columns: str, **scans: ordered.Scan
) -> DataFrame:
    """Add details of the previous leg with the same ``partition_key``, such as an aircraft or bag id.

    Adds ``inbound``, a struct of that leg's id, delay and ``extra_columns``; ``connected``, whether its destination
    is this leg's origin; and the ``scheduled_ground_minutes`` and ``expected_ground_minutes`` between the two.
    Additional ``scans`` over the same partition reuse the sort.
    """
    inbound = ordered.lag(
        "flight_id",
        "destination_airport",
        "scheduled_arrival_utc",
        "delay_minutes",
        *extra_columns
    )
    ground_minutes = minutes_between(
        "inbound.scheduled_arrival_utc", "scheduled_departure_utc"
    )
    return ordered.scan(
        legs, [partition_key], LEG_ORDER, inbound=inbound, **scans
    ).withColumns(
        {
            "connected": F.col("inbound.destination_airport")
            == F.col("origin_airport"),
            "scheduled_ground_minutes": ground_minutes,
            "expected_ground_minutes": ground_minutes
            + F.col("delay_minutes")
            - F.col("inbound.delay_minutes"),
        }
    )


def aircraft_turnarounds(spark: SparkSession, location: str) -> DataFrame:
    """Return each operated leg with the delay of the aircraft's previous leg and the ground time between them."""
    return _load_aircraft_legs(spark, location).select(
        "flight_id",
        "aircraft_id",
        "origin_airport",
        "delay_minutes",
        F.col("inbound.flight_id").alias("previous_flight_id"),
        F.col("inbound.delay_minutes").alias("inbound_delay_minutes"),
        "connected",
        "scheduled_ground_minutes",
        "expected_ground_minutes",
    )


def delay_propagation_chains(spark: SparkSession, location: str) -> DataFrame:
    """Trace each delayed leg back to the first leg in its aircraft's chain of consecutive delays.

    A chain is contiguous in the aircraft's leg order, so its metrics are differences of running totals. Two
    ordered scans therefore handle chains of any length.
    """
    is_propagated = (
        is_delayed("inbound.delay_minutes")
        & F.col("connected")
        & (F.col("scheduled_ground_minutes") <= DELAY_PROPAGATION_GROUND_MINUTES)
    )
    running_totals = {
        "legs_so_far": ordered.row_number(),
        "delay_so_far": ordered.running_sum(F.col("delay_minutes")),
    }
    delayed_legs = (
        _load_aircraft_legs(spark, location, **running_totals)
        .filter(is_delayed())
        .select(
            "aircraft_id",
            *LEG_ORDER,
            "delay_minutes",
            *running_totals,
            (~is_propagated.eqNullSafe(True)).alias("is_root")
        )
    )
    root = ordered.last_non_null(
        F.when(
            F.col("is_root"), F.struct("flight_id", "delay_minutes", *running_totals)
        )
    )
    return ordered.scan(delayed_legs, ["aircraft_id"], LEG_ORDER, root=root).selectExpr(
        "flight_id",
        "aircraft_id",
        "delay_minutes",
        "root.flight_id AS root_flight_id",
        "int(legs_so_far - root.legs_so_far) AS chain_position",
        "delay_so_far - root.delay_so_far + root.delay_minutes AS chain_delay_minutes",
    )


def aircraft_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Return departures and block minutes per aircraft and UTC day, using delay-adjusted times.

    A leg is split at every midnight that it spans. A leg whose duration is not positive or exceeds
    ``MAX_LEG_MINUTES`` has invalid timestamps: it adds no minutes and is counted in ``impossible_count`` on its
    departure date. A daily total above 1,440 minutes indicates overlapping legs.
    """
    flights = select_scheduled_legs(
        Datasets(spark, location).operated_flights().dropna(subset="aircraft_id"),
        "aircraft_id",
    )
    start = expected("scheduled_departure_utc")
    end = expected("scheduled_arrival_utc")
    has_valid_duration = (end > start) & (
        minutes_between(start, end) <= MAX_LEG_MINUTES
    )
    flight_dates = F.sequence(
        F.to_date(start), F.to_date(F.when(has_valid_duration, end).otherwise(start))
    )
    day_start = F.col("flight_date").cast("timestamp")
    is_departure_date = F.col("flight_date") == F.to_date(start)
    block_minutes = minutes_between(
        F.greatest(start, day_start), F.least(end, day_start + timedelta(days=1))
    )
    return (
        flights.withColumn("flight_date", F.explode(flight_dates))
        .filter(is_departure_date | (block_minutes > 0))
        .groupBy("aircraft_id", "flight_date")
        .agg(
            F.count_if(is_departure_date).alias("departure_count"),
            F.sum(F.when(has_valid_duration, block_minutes).otherwise(0)).alias(
                "block_minutes"
            ),
            F.count_if(~has_valid_duration).alias("impossible_count"),
        )
    )


def _load_aircraft_legs(
    spark: SparkSession, location: str, **scans: ordered.Scan
) -> DataFrame:
    flights = Datasets(spark, location).operated_flights().dropna(subset="aircraft_id")
    return with_previous_leg(
        select_scheduled_legs(flights, "aircraft_id"), "aircraft_id", **scans
    )
