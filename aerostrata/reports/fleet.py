"""Fleet reports and data quality checks based on the aircraft history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import total
from aerostrata.functions.timing import next_midnight_date
from aerostrata.operators.history import (
    attribute_changes,
    flag_overlaps,
    point_in_time_join,
    build_effective_periods,
)
from aerostrata.operators.materialize import checkpoint
from aerostrata.plans import feeds, layout
from aerostrata.plans.cleaning import AIRCRAFT_ATTRIBUTES, VERSION_ORDER
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import flight_date, is_delayed, with_deduplicated_route


def aircraft_attribute_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per attribute change between consecutive aircraft versions, with the old and new values."""
    history = (
        Datasets(spark, location)
        .aircraft_history()
        .select("aircraft_id", *VERSION_ORDER, *AIRCRAFT_ATTRIBUTES)
    )
    return attribute_changes(
        history, ["aircraft_id"], VERSION_ORDER, list(AIRCRAFT_ATTRIBUTES)
    ).selectExpr(
        "aircraft_id",
        "cdc_event_id",
        "effective_from AS changed_at",
        "attribute",
        "old_value",
        "new_value",
    )


def aircraft_history_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count each aircraft's reversed, empty and overlapping validity intervals, which break a naive range join."""
    history = Datasets(spark, location).aircraft_history()
    versions = history.select(
        "aircraft_id", *VERSION_ORDER, "effective_to", "is_current"
    )
    return (
        flag_overlaps(versions, ["aircraft_id"], VERSION_ORDER)
        .groupBy("aircraft_id")
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(F.col("effective_to") < F.col("effective_from")).alias(
                "reversed_count"
            ),
            F.count_if(F.col("effective_to") == F.col("effective_from")).alias(
                "empty_count"
            ),
            F.count_if("overlaps").alias("overlapping_count"),
            F.bool_or("is_current").alias("has_current"),
        )
    )


def flight_aircraft_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Join each flight event to its aircraft version as of the scheduled departure."""
    datasets = Datasets(spark, location)
    events = datasets.flight_events().select(
        "event_id", "flight_id", "aircraft_id", "scheduled_departure_utc"
    )
    attributes = (
        "tail_number",
        "manufacturer",
        "model",
        "seat_capacity",
        "operational_status",
    )
    is_stored = datasets.is_stored(layout.FLIGHT_EVENTS_CLEAN)
    joined = _join_aircraft_as_of_departure(
        events, datasets.aircraft_history(), *attributes, is_stored=is_stored
    )
    return joined.drop("cdc_event_id", "effective_to")


def departures_by_aircraft_status(spark: SparkSession, location: str) -> DataFrame:
    """Count each airline's operated flights by the aircraft's operational status at scheduled departure.

    Flights on aircraft in storage, in maintenance or not ``in_fleet`` reveal mismatches between flight and fleet data.
    """
    datasets = Datasets(spark, location)
    join_keys = ["aircraft_id", "scheduled_departure_utc"]
    flights = (
        datasets.operated_flights()
        .dropna(subset=join_keys)
        .select(*join_keys, "airline_code", "delay_minutes")
    )
    return (
        _join_aircraft_as_of_departure(
            flights, datasets.aircraft_history(), "operational_status"
        )
        .groupBy(
            "airline_code",
            F.col("effective_from").isNotNull().alias("in_fleet"),
            "operational_status",
        )
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_delayed()).alias("delayed_count"),
        )
    )


def airline_seat_miles(spark: SparkSession, location: str) -> DataFrame:
    """Return available seats and seat miles per airline and day, using seat capacity as of scheduled departure.

    ``unknown_count`` counts the flights excluded from seat miles because their seat capacity or distance is null.
    """
    datasets = Datasets(spark, location)
    dated_flights = datasets.operated_flights().dropna(subset="scheduled_departure_utc")
    flights = dated_flights.select(
        "aircraft_id", "scheduled_departure_utc", "airline_code", "route_id"
    )
    seat_miles = F.col("seat_capacity").cast("bigint") * F.col("distance_miles")
    return (
        with_deduplicated_route(
            _join_aircraft_as_of_departure(
                flights, datasets.aircraft_history(), "seat_capacity"
            ),
            datasets.bronze(feeds.ROUTES),
        )
        .groupBy(flight_date(), "airline_code")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(seat_miles.isNull()).alias("unknown_count"),
            total("seat_capacity").alias("seats"),
            total(seat_miles).alias("seat_miles"),
        )
    )


def fleet_capacity_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Count each airline's aircraft, active aircraft and active seats at the start of every ``effective_from`` date.

    Metrics are running sums of a positive delta at the start of each effective period and a negative delta at its end.
    This needs two rows per period instead of one per aircraft and day.
    """
    history = Datasets(spark, location).aircraft_history()
    versions = history.select(
        "aircraft_id",
        "airline_code",
        "operational_status",
        "seat_capacity",
        *VERSION_ORDER,
        "effective_to"
    )
    active_flag = F.col("operational_status").eqNullSafe("ACTIVE").cast("bigint")
    metrics = {
        "aircraft_count": F.lit(1),
        "active_count": active_flag,
        "active_seats": active_flag * F.coalesce("seat_capacity", F.lit(0)),
    }

    def build_delta(time_column: str, sign: int) -> Column:
        return F.struct(
            next_midnight_date(time_column).alias("since"), F.lit(sign).alias("sign")
        )

    window = Window.partitionBy("airline_code").orderBy("since")
    capacity_intervals = (
        build_effective_periods(versions, ["aircraft_id"], VERSION_ORDER)
        .select(
            "*",
            F.inline(
                F.array(build_delta("period_start", 1), build_delta("period_end", -1))
            ),
        )
        .dropna(subset="since")
        .groupBy("airline_code", "since")
        .agg(
            *(
                F.sum(F.col("sign") * value).alias(name)
                for name, value in metrics.items()
            )
        )
        .withColumns(
            {
                "until": F.lead("since").over(window),
                **{name: F.sum(name).over(window) for name in metrics},
            }
        )
        .filter("aircraft_count > 0")
    )
    dates = checkpoint(
        history.select(F.to_date("effective_from").alias("snapshot_date")).distinct()
    )
    return _expand_to_snapshot_dates(capacity_intervals, dates).select(
        "snapshot_date", "airline_code", *metrics
    )


def _join_aircraft_as_of_departure(
    departures: DataFrame, history: DataFrame, *attributes: str, is_stored: bool = False
) -> DataFrame:
    """Add the ``attributes`` and validity interval of the aircraft version effective at the scheduled departure."""
    versions = history.select(
        "aircraft_id", *attributes, *VERSION_ORDER, "effective_to"
    )
    return point_in_time_join(
        departures,
        versions,
        ["aircraft_id"],
        VERSION_ORDER,
        "scheduled_departure_utc",
        facts_are_stored=is_stored,
    )


def _expand_to_snapshot_dates(intervals: DataFrame, dates: DataFrame) -> DataFrame:
    """Expand each interval to one row per ``snapshot_date`` in ``[since, until)``, using month as the join key."""
    last_date = dates.agg(F.max("snapshot_date")).scalar()
    months = F.sequence(
        F.trunc("since", "month"), F.col("through"), F.expr("INTERVAL 1 MONTH")
    )
    return (
        intervals.withColumn("through", F.least(F.date_sub("until", 1), last_date))
        .filter("since <= through")
        .withColumn("month", F.explode(months))
        .join(dates.withColumn("month", F.trunc("snapshot_date", "month")), "month")
        .filter(F.col("snapshot_date").between(F.col("since"), F.col("through")))
    )
