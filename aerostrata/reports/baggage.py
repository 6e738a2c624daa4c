"""Baggage reports: journeys, handling times, misrouting rates and connections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.timing import minutes_between
from aerostrata.operators import ordered
from aerostrata.operators.joins import enrich
from aerostrata.operators.statistics import compute_distribution
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.layout import BAGGAGE_EVENTS_CLEAN
from aerostrata.plans.marts import delay_label
from aerostrata.reports.rotations import with_previous_leg, select_scheduled_legs

SCAN_ORDER = ("event_time_utc", "baggage_event_id")

_SCANS_PER_PATH_CHUNK = 10_000


def bag_journeys(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per bag with its scan and flight counts, ordered airport path and last known state.

    Paths are concatenated in bounded chunks first, so even a heavily skewed bag tag needs no more memory than its
    path string.
    """
    datasets = Datasets(spark, location)
    numbered_scans = ordered.scan(
        datasets.bag_scans().select(
            "bag_tag_id", *SCAN_ORDER, "flight_id", "airport_code", "baggage_status"
        ),
        ["bag_tag_id"],
        SCAN_ORDER,
        is_stored=datasets.is_stored(BAGGAGE_EVENTS_CLEAN),
        number=ordered.row_number(),
        after=ordered.lead("airport_code"),
    )
    is_last_scan_at_stop = ~F.col("after.airport_code").eqNullSafe(
        F.col("airport_code")
    )
    last_scan = F.when(
        F.col("after").isNull(), F.struct("baggage_status", "airport_code")
    )
    paths = (
        numbered_scans.filter(is_last_scan_at_stop)
        .groupBy(
            "bag_tag_id",
            F.floor(F.col("number") / _SCANS_PER_PATH_CHUNK).alias("piece"),
        )
        .agg(
            _concat_ordered_path("number", "airport_code").alias("stops"),
            F.max(last_scan).alias("last_scan"),
        )
        .groupBy("bag_tag_id")
        .agg(
            F.max("last_scan.baggage_status").alias("last_status"),
            F.max("last_scan.airport_code").alias("last_airport"),
            _concat_ordered_path("piece", "stops").alias("airport_path"),
        )
    )
    metrics = numbered_scans.groupBy("bag_tag_id").agg(
        F.count("*").alias("scan_count"),
        F.count_distinct("flight_id").alias("flight_count"),
        F.min("event_time_utc").alias("first_scan_at"),
        F.max("event_time_utc").alias("last_scan_at"),
        _any_misrouted().alias("was_misrouted"),
    )
    return metrics.join(paths, "bag_tag_id").select(
        *metrics.columns[:-1], *paths.columns[1:], "was_misrouted"
    )


def baggage_handling_times(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the minutes between a bag's consecutive scans at one airport, by airport and status transition."""
    datasets = Datasets(spark, location)
    scans = datasets.bag_scans().dropna(subset="event_time_utc")
    scans_with_previous = ordered.scan(
        scans.select("bag_tag_id", *SCAN_ORDER, "airport_code", "baggage_status"),
        ["bag_tag_id"],
        SCAN_ORDER,
        is_stored=datasets.is_stored(BAGGAGE_EVENTS_CLEAN),
        before=ordered.lag("event_time_utc", "airport_code", "baggage_status"),
    )
    transitions = scans_with_previous.filter(
        "before.airport_code = airport_code"
    ).select(
        "airport_code",
        F.col("before.baggage_status").alias("from_status"),
        F.col("baggage_status").alias("to_status"),
        minutes_between("before.event_time_utc", "event_time_utc").alias("minutes"),
    )
    group_keys = ["airport_code", "from_status", "to_status"]
    return compute_distribution(transitions, group_keys, "minutes", [90]).select(
        *group_keys,
        F.col("row_count").alias("step_count"),
        *(
            F.col(metric).alias(f"{metric}_minutes")
            for metric in ("average", "p90", "maximum")
        ),
    )


def baggage_misrouting_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return misrouted bags per thousand carried, by airline and delay flag. Either key is null when unknown."""
    datasets = Datasets(spark, location)
    per_flight = (
        _aggregate_bag_legs(datasets.bag_scans())
        .groupBy("flight_id")
        .agg(F.count("*").alias("legs"), F.count_if("misrouted").alias("misrouted"))
    )
    return (
        per_flight.join(
            datasets.flights().select("flight_id", "airline_code", delay_label()),
            "flight_id",
            "left",
        )
        .groupBy("airline_code", "is_delayed")
        .agg(
            F.count("*").alias("flight_count"),
            F.sum("legs").alias("bag_legs"),
            F.sum("misrouted").alias("misrouted_legs"),
            (1000 * F.sum("misrouted") / F.sum("legs")).alias("misrouted_per_thousand"),
        )
    )


def bag_connections(spark: SparkSession, location: str) -> DataFrame:
    """Return the flight pairs with bag transfers, along with their scheduled and delay-adjusted connection times."""
    datasets = Datasets(spark, location)
    legs = enrich(
        _aggregate_bag_legs(datasets.bag_scans()),
        select_scheduled_legs(datasets.flights()),
        ["flight_id"],
        "inner",
    )
    return (
        with_previous_leg(legs, "bag_tag_id", "misrouted")
        .filter("connected")
        .groupBy(
            F.col("inbound.flight_id").alias("inbound_flight_id"),
            F.col("flight_id").alias("outbound_flight_id"),
            F.col("origin_airport").alias("airport_code"),
        )
        .agg(
            F.count("*").alias("bag_count"),
            F.count_if(F.col("misrouted") | F.col("inbound.misrouted")).alias(
                "misrouted_count"
            ),
            F.any_value("scheduled_ground_minutes").alias("scheduled_minutes"),
            F.any_value("expected_ground_minutes").alias("expected_minutes"),
        )
    )


def _aggregate_bag_legs(scans: DataFrame) -> DataFrame:
    """Aggregate scans to one row per bag and flight, with a ``misrouted`` flag."""
    return scans.groupBy("bag_tag_id", "flight_id").agg(
        _any_misrouted().alias("misrouted")
    )


def _any_misrouted() -> Column:
    return F.bool_or(F.col("baggage_status") == "MISROUTED")


def _concat_ordered_path(position: str, part: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(position, part)))[part], ">"
    )
