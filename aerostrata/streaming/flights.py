"""Structured Streaming jobs that consume raw flight reports."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.functions.timing import time_bucket
from aerostrata.operators.frames import union_all
from aerostrata.operators.joins import KeySet
from aerostrata.operators.materialize import (
    checkpoint,
    checkpoint_and_measure,
    size_in_bytes,
)
from aerostrata.operators.merge import (
    Upsert,
    insert_missing,
    insert_new_keys,
    replace_keys,
)
from aerostrata.plans import feeds, incremental, layout, marts
from aerostrata.plans.cleaning import FLIGHTS, QUARANTINE_REASON
from aerostrata.plans.layout import BY_DEPARTURE_DAY, BY_EVENT_DAY
from aerostrata.session import run_concurrently
from aerostrata.sources.partitioning import (
    BY_LOAD,
    NULL_PARTITION,
    by_day,
    expand_day_partitions,
)
from aerostrata.sources.tables import Lakehouse, Table, TableSpec
from aerostrata.streaming.runner import build_foreach_batch_writer

CLEAN_EVENTS = TableSpec(
    "live",
    "flight_events_clean",
    "The first valid copy of each report",
    BY_DEPARTURE_DAY,
)
QUARANTINE = TableSpec(
    "live", "flight_events_quarantine", "Invalid flight reports", BY_LOAD
)
STATUS_BOARD = TableSpec(
    "live", "flight_status_board", "The latest report of each flight", BY_DEPARTURE_DAY
)
DELAY_WINDOWS = TableSpec(
    "live",
    "airport_delay_windows",
    "Departures per sliding hour",
    by_day("window_start"),
)

SUMMARIZED_EVENTS = TableSpec(
    "state", "summarized_events", "The reports behind the summary", BY_DEPARTURE_DAY
)
FEATURE_SOURCE_EVENTS = TableSpec(
    "state", "featured_events", "The reports behind the features", BY_DEPARTURE_DAY
)
DEPARTURE_REPORTS = TableSpec(
    "state", "departure_reports", "Distinct departure reports", BY_EVENT_DAY
)

# Status board columns, in the sort order used to select the latest report for each flight.
BOARD_COLUMNS = (
    "event_time_utc",
    "event_id",
    "batch_id",
    "status",
    "delay_minutes",
    "gate",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_utc",
)

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15


def refine(reports: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Append deduplicated valid events to the clean table and all invalid rows to quarantine.

    Duplicates are dropped however late they arrive. The clean table is append-only, so it can be a streaming source.
    """
    clean_table = lake.table(CLEAN_EVENTS)
    quarantine_table = lake.table(QUARANTINE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df, partitions, _ = _materialize_tracked_batch(
            clean_table, batch_df, FLIGHTS.key
        )
        is_valid = F.isnull(QUARANTINE_REASON)
        valid_df = FLIGHTS.deduplicate(
            batch_df.filter(is_valid).drop(QUARANTINE_REASON)
        )
        write_valid = partial(
            insert_new_keys, clean_table, valid_df, [FLIGHTS.key], partitions
        )
        run_concurrently(
            lake.spark,
            [
                write_valid,
                partial(
                    quarantine_table.append_load, batch_df.filter(~is_valid), batch_id
                ),
            ],
        )

    combined_df = union_all(
        [_track_valid_reports(reports), FLIGHTS.rejected(reports, QUARANTINE_REASON)]
    )
    return build_foreach_batch_writer(
        combined_df, clean_table.checkpoint, process_batch, output_mode="update"
    )


def operations_summary(reports: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Incrementally update the gold summary so that it matches a full rebuild.

    A correction retracts an earlier report, and a running maximum does not support retractions, so the day partitions
    affected by each micro-batch are recomputed from their reports.
    """
    events_table = lake.table(SUMMARIZED_EVENTS)
    summary_table = lake.table(layout.FLIGHT_OPERATIONS_SUMMARY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert = _plan_batch_upsert(
            events_table, batch_df, FLIGHTS.key, FLIGHTS.precedence()
        )
        incremental.refresh_summary_partitions(summary_table, upsert)
        upsert.commit()

    return build_foreach_batch_writer(
        _track_valid_reports(reports),
        events_table.checkpoint,
        process_batch,
        output_mode="update",
    )


def delay_features(reports: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Update the gold features by enriching new and corrected reports with stored routes and the latest weather."""
    events_table = lake.table(FEATURE_SOURCE_EVENTS)
    features_table = lake.table(layout.FLIGHT_DELAY_FEATURES)
    routes_table = lake.table(feeds.ROUTES.table)
    weather_table = lake.table(layout.LATEST_WEATHER)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert = _plan_batch_upsert(
            events_table, batch_df, FLIGHTS.key, FLIGHTS.precedence()
        )
        enriched_df = marts.delay_features(
            upsert.added, routes_table.read(), weather_table.read(), is_latest=True
        )
        upsert.update_derived(features_table, enriched_df)
        upsert.commit()

    return build_foreach_batch_writer(
        _track_valid_reports(reports),
        events_table.checkpoint,
        process_batch,
        output_mode="update",
    )


def status_board(reports: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Upsert the latest status, gate and delay for each flight. Stale out-of-order reports are ignored."""
    board_table = lake.table(STATUS_BOARD)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _plan_batch_upsert(board_table, batch_df, "flight_id", BOARD_COLUMNS).commit()

    tracked_df = _track_key_date_ranges(
        FLIGHTS.valid(reports).select("flight_id", *BOARD_COLUMNS), "flight_id"
    )
    return build_foreach_batch_writer(
        tracked_df, board_table.checkpoint, process_batch, output_mode="update"
    )


def airport_delay_windows(reports: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Maintain per-airport departure and delay metrics over one-hour windows that slide every 15 minutes."""
    departures_table = lake.table(DEPARTURE_REPORTS)
    windows_table = lake.table(DELAY_WINDOWS)
    departures_df = (
        FLIGHTS.valid(reports)
        .filter("status = 'DEPARTED' AND event_time_utc IS NOT NULL")
        .select("event_id", "origin_airport", "event_time_utc", "delay_minutes")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        num_slides = WINDOW_MINUTES // SLIDE_MINUTES
        partitions = expand_day_partitions(
            insert_missing(departures_table, batch_df), before=1
        )
        affected_keys = _get_neighboring_slide_keys(
            batch_df, "window_start", range(1 - num_slides, 1)
        )
        candidates_df = departures_table.read(
            expand_day_partitions(partitions, after=1)
        ).withColumn("slide", _slide_bucket())
        metrics_df = _aggregate_sliding_windows(
            _get_neighboring_slide_keys(
                batch_df, "slide", range(1 - num_slides, num_slides)
            ).keep(candidates_df)
        )
        replace_keys(
            windows_table, affected_keys, affected_keys.keep(metrics_df), partitions
        )

    return build_foreach_batch_writer(
        departures_df, departures_table.checkpoint, process_batch
    )


def _track_key_date_ranges(reports: DataFrame, key: str) -> DataFrame:
    """Union ``reports`` with a ``_span``-only row for each key that has appeared in multiple day partitions.

    The state store holds four aggregates per key hash, never the reports themselves. Keys whose hashes collide share
    a date range, which can only widen it.
    """
    day = BY_DEPARTURE_DAY.value()
    grouped = reports.select(
        F.xxhash64(key).alias("key_hash"), day.alias("day")
    ).groupBy("key_hash")
    spans_df = grouped.agg(
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        F.count("day").alias("dated_rows"),
        F.max(F.isnull("day")).alias("undated"),
    )
    multi_partition_df = spans_df.filter("first < last OR (undated AND dated_rows > 0)")
    span = F.struct(
        "first", "last", (F.col("dated_rows") > 2).alias("has_more"), "undated"
    )
    return union_all([reports, multi_partition_df.select(span.alias("_span"))])


def _track_valid_reports(reports: DataFrame) -> DataFrame:
    return _track_key_date_ranges(FLIGHTS.valid(reports), FLIGHTS.key)


def _materialize_tracked_batch(
    table: Table, batch_df: DataFrame, key: str
) -> tuple[DataFrame, set[str], int]:
    """Checkpoint a micro-batch produced by :func:`_track_key_date_ranges`.

    Returns:
        The batch's reports, all partitions of ``table`` that may contain their keys, and the keys' size in bytes.
    """
    span = F.col("_span")
    table.finish_rewrite()

    def is_in_span(partition_name: Column) -> Column:
        day = partition_name.try_cast("date")
        is_boundary = (day == span["first"]) | (day == span["last"])
        is_between = span["has_more"] & day.between(span["first"], span["last"])
        return F.when(partition_name == NULL_PARTITION, span["undated"]).otherwise(
            is_boundary | is_between
        )

    batch_partitions_agg = F.collect_set(F.when(span.isNull(), BY_DEPARTURE_DAY.name()))
    existing_partitions = F.lit(
        sorted(table.partitions()) if table.exists() else []
    ).cast("array<string>")
    prior_partitions_agg = F.array_distinct(F.flatten(F.collect_set("_span")))
    resolved_df = batch_df.withColumn(
        "_span", F.when(span.isNotNull(), F.filter(existing_partitions, is_in_span))
    )
    metrics = F.struct(
        batch_partitions_agg, prior_partitions_agg, size_in_bytes(batch_df.select(key))
    )
    checkpointed_df, (batch_partitions, prior_partitions, key_bytes) = (
        checkpoint_and_measure(resolved_df, metrics)
    )
    return (
        checkpointed_df.filter(span.isNull()).drop("_span"),
        {*batch_partitions, *prior_partitions},
        key_bytes,
    )


def _plan_batch_upsert(
    table: Table, batch_df: DataFrame, key: str, order_by: Sequence[str]
) -> Upsert:
    updates_df, partitions, key_bytes = _materialize_tracked_batch(table, batch_df, key)
    return Upsert(table, updates_df, [key], order_by, partitions, key_bytes)


def _slide_bucket() -> Column:
    return time_bucket("event_time_utc", timedelta(minutes=SLIDE_MINUTES))


def _get_neighboring_slide_keys(
    departures_df: DataFrame, bucket_col: str, offsets: range
) -> KeySet:
    """Return the (airport, ``bucket_col``) keys at the given slide ``offsets`` from each departure's time bucket."""
    shifted_buckets = F.array(
        *(
            F.col(bucket_col) + timedelta(minutes=offset * SLIDE_MINUTES)
            for offset in offsets
        )
    )
    keys_df = departures_df.select(
        "origin_airport", _slide_bucket().alias(bucket_col)
    ).distinct()
    return KeySet(
        keys_df.withColumn(bucket_col, F.explode(shifted_buckets)), keys_df.columns
    )


def _aggregate_sliding_windows(departures_df: DataFrame) -> DataFrame:
    """Compute window metrics, pre-aggregating by slide so only partial aggregates fan out to overlapping windows."""
    metrics_df = (
        departures_df.groupBy("origin_airport", "slide")
        .agg(*marts.mergeable_delay_aggregates())
        .groupBy(
            "origin_airport",
            F.window("slide", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"),
        )
        .agg(
            F.sum("flights").alias("report_count"),
            F.sum("delayed").alias("delayed_count"),
            (F.sum("minutes") / F.sum("flights")).alias("average_delay_minutes"),
            F.max("worst").alias("maximum_delay_minutes"),
        )
    )
    window_bounds = ("window.start AS window_start", "window.end AS window_end")
    return metrics_df.selectExpr(
        "origin_airport", *window_bounds, *metrics_df.columns[2:]
    )
