"""Streaming jobs that process raw bag scans."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.operators.frames import union_all
from aerostrata.operators.joins import KeySet, as_of_join, band_join
from aerostrata.operators.materialize import checkpoint, checkpoint_and_measure
from aerostrata.operators.merge import insert_missing, replace_keys
from aerostrata.operators.sessions import sessionize
from aerostrata.plans.cleaning import BAGGAGE, FLIGHTS
from aerostrata.plans.layout import BY_EVENT_DAY
from aerostrata.plans.marts import is_cancelled
from aerostrata.sources.partitioning import by_day, expand_day_partitions
from aerostrata.sources.tables import Lakehouse, TableSpec
from aerostrata.streaming.runner import build_foreach_batch_writer

SESSIONS = TableSpec(
    "live",
    "bag_sessions",
    "Handling sessions per bag and airport",
    by_day("last_scan_at"),
)
OVERDUE_BAGS = TableSpec(
    "live",
    "overdue_bags",
    "Loaded bags that were not scanned again in time",
    by_day("loaded_at"),
)
CANCELLED_FLIGHT_BAGS = TableSpec(
    "live",
    "cancelled_flight_bags",
    "Bags of cancelled flights",
    by_day("checked_in_at"),
)

SESSION_SCANS = TableSpec(
    "state", "session_scans", "The distinct scans behind the sessions", BY_EVENT_DAY
)
DEADLINE_SCANS = TableSpec(
    "state", "watched_scans", "The scans that set and meet deadlines", BY_EVENT_DAY
)
CHECK_INS_AND_CANCELLATIONS = TableSpec(
    "state", "check_ins_and_cancellations", "Rows to match", BY_EVENT_DAY
)

SESSION_GAP = timedelta(minutes=60)
SCAN_DEADLINE = timedelta(hours=12)
CANCELLATION_JOIN_WINDOW = timedelta(hours=6)


def sessions(scans: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Sessionize scans by bag and airport. A late-arriving scan can merge two existing sessions."""
    state_table = lake.table(SESSION_SCANS)
    sessions_table = lake.table(SESSIONS)
    key_columns = ["bag_tag_id", "airport_code"]
    session_bounds = (
        F.col("first_scan_at") - SESSION_GAP,
        F.col("last_scan_at") + SESSION_GAP,
    )
    boundary_days_expr = F.array_union(
        *(F.collect_set(F.to_date(bound).cast("string")) for bound in session_bounds)
    )

    def build_sessions(df: DataFrame) -> DataFrame:
        sessions_df = sessionize(df, key_columns, "event_time_utc", SESSION_GAP)
        return sessions_df.toDF(
            *key_columns, "first_scan_at", "last_scan_at", "scan_count"
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        days = insert_missing(state_table, batch_df)
        batch_keys = KeySet(batch_df, key_columns)
        # Sessions can span any number of days, so add partitions until no session extends into an unread one.
        while True:
            sessions_df, boundary_days = checkpoint_and_measure(
                build_sessions(batch_keys.keep(state_table.read(days))),
                boundary_days_expr,
            )
            unread_days = (set(boundary_days) - days) & state_table.partitions()
            if not unread_days:
                break
            days |= unread_days
        replace_keys(sessions_table, batch_keys, sessions_df, days)

    return build_foreach_batch_writer(
        _get_valid_timestamped_scans(scans).select(
            "baggage_event_id", *key_columns, "event_time_utc"
        ),
        state_table.checkpoint,
        process_batch,
    )


def overdue_bags(scans: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Alert on loaded bags that are not scanned again by their deadline.

    A late-arriving scan whose event time meets the deadline retracts the alert. Deadlines are evaluated against the
    maximum event time seen. Pending deadlines are derived from stored scans shortly before it, so they survive a restart.
    """
    state_table = lake.table(DEADLINE_SCANS)
    alerts_table = lake.table(OVERDUE_BAGS)
    is_loading = (F.col("baggage_status") == "LOADED").alias("is_loading")
    valid_scans_df = _get_valid_timestamped_scans(scans).select(
        "bag_tag_id", "flight_id", "airport_code", "event_time_utc", is_loading
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        days = insert_missing(state_table, batch_df)
        batch_keys = KeySet(batch_df, batch_df.columns)
        max_event_time = _get_latest_scan_time(
            state_table.read(sorted(state_table.partitions())[-1:])
        )[1]
        # The previous maximum event time is in one of this batch's partitions or in the latest of the other partitions.
        prev_max_day, prev_max_event_time = _get_latest_scan_time(
            batch_keys.exclude(state_table.read(days))
        )
        if (
            latest_other_day := max(state_table.partitions() - days, default="")
        ) > prev_max_day:
            prev_max_event_time = _get_latest_scan_time(
                state_table.read([latest_other_day])
            )[1]
            days.add(latest_other_day)
        days = expand_day_partitions(days, before=1)
        is_newly_due = F.col("is_loading") & (
            F.col("event_time_utc") + SCAN_DEADLINE
        ).between(prev_max_event_time, max_event_time)
        bag_keys = KeySet(
            batch_df.unionByName(state_table.read(days).filter(is_newly_due)),
            ["bag_tag_id"],
        )
        missed_df = _find_missed_deadlines(
            bag_keys.keep(state_table.read(days)),
            bag_keys.keep(state_table.read(expand_day_partitions(days, after=1))),
        )
        replace_keys(
            alerts_table,
            bag_keys,
            missed_df.filter(F.col("due_at") <= max_event_time),
            days,
        )

    return build_foreach_batch_writer(
        valid_scans_df, state_table.checkpoint, process_batch
    )


def cancelled_flight_bags(
    scans: DataFrame, reports: DataFrame, lake: Lakehouse
) -> DataStreamWriter:
    """Join check-ins to cancellations of their flight within the join window, appending each match once.

    Either event may arrive first.
    """
    state_table = lake.table(CHECK_INS_AND_CANCELLATIONS)
    matches_table = lake.table(CANCELLED_FLIGHT_BAGS)
    bag_columns = ("flight_id", "bag_tag_id", "airport_code")
    events_df = union_all(
        [
            BAGGAGE.valid(scans)
            .filter("baggage_status = 'CHECKED_IN'")
            .select(*bag_columns, "event_time_utc"),
            FLIGHTS.valid(reports)
            .filter(is_cancelled())
            .select("flight_id", "event_time_utc"),
        ]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        days = expand_day_partitions(
            insert_missing(state_table, batch_df), before=1, after=1
        )
        candidates_df = KeySet(batch_df, ["flight_id"]).keep(state_table.read(days))
        check_ins_df = candidates_df.filter("bag_tag_id IS NOT NULL").selectExpr(
            *bag_columns, "event_time_utc AS checked_in_at"
        )
        cancellations_df = candidates_df.filter("bag_tag_id IS NULL").selectExpr(
            "flight_id", "event_time_utc AS cancelled_at"
        )
        matched_df = band_join(
            check_ins_df,
            cancellations_df,
            ["flight_id"],
            "checked_in_at",
            "cancelled_at",
            CANCELLATION_JOIN_WINDOW,
        )
        insert_missing(matches_table, matched_df)

    return build_foreach_batch_writer(
        events_df.dropna(subset="event_time_utc"), state_table.checkpoint, process_batch
    )


def _get_valid_timestamped_scans(scans: DataFrame) -> DataFrame:
    return BAGGAGE.valid(scans).dropna(subset="event_time_utc")


def _get_latest_scan_time(scans: DataFrame) -> tuple[str, Column]:
    """Return the date and timestamp of the latest scan, or an empty string and null if there are no scans."""
    max_event_time = F.max("event_time_utc")
    day, micros = scans.agg(
        F.to_date(max_event_time).cast("string"), F.unix_micros(max_event_time)
    ).first()
    return day or "", F.timestamp_micros(F.lit(micros).cast("bigint"))


def _find_missed_deadlines(candidates_df: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the loading scans in ``candidates_df`` that are still the bag's latest scan at their deadline."""
    loading_scans_df = (
        candidates_df.filter("is_loading")
        .selectExpr(
            "bag_tag_id", "flight_id", "airport_code", "event_time_utc AS loaded_at"
        )
        .withColumn("due_at", F.col("loaded_at") + SCAN_DEADLINE)
    )
    scan_times_df = scans.select("bag_tag_id", "event_time_utc")
    joined_df = as_of_join(
        loading_scans_df, scan_times_df, ["bag_tag_id"], "due_at", "event_time_utc"
    )
    return joined_df.filter("event_time_utc = loaded_at").select(
        *loading_scans_df.columns
    )
