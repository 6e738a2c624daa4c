"""Incrementally merge new batches into existing tables instead of rebuilding them.

Merges are idempotent and order-independent: the result always matches a full rebuild over all batches.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from aerostrata.operators.frames import literal_rows
from aerostrata.operators.joins import KeySet
from aerostrata.operators.merge import Upsert, replace_keys
from aerostrata.operators.quality import FeedCleaner
from aerostrata.plans import cleaning, feeds, layout, marts
from aerostrata.session import run_concurrently
from aerostrata.sources.landing import Feed
from aerostrata.sources.tables import Lakehouse, Table, TableSpec


def plan_upsert(table: Table, cleaner: FeedCleaner, delivery: DataFrame) -> Upsert:
    """Plan an upsert of the valid rows in the raw batch ``delivery`` into a clean ``table``, without committing it."""
    return Upsert(table, cleaner.valid(delivery), [cleaner.key], cleaner.precedence())


def refresh_summary_partitions(summary_table: Table, flight_upsert: Upsert) -> None:
    """Overwrite only the daily summary partitions in which ``flight_upsert`` adds, updates or removes a report."""
    summary_table.overwrite_partitions(
        marts.operations_summary(flight_upsert.merged_partitions()),
        flight_upsert.partitions,
    )


def merge_flights(
    lake: Lakehouse, delivery: DataFrame, load_id: int, update_summary: bool = False
) -> Upsert:
    """Upsert valid flight reports into the clean table and quarantine the invalid ones.

    Args:
        lake: The lakehouse to update.
        delivery: One batch of raw flight reports.
        load_id: The batch's load ID. Its invalid rows are quarantined only the first time it is merged.
        update_summary: Whether to also refresh the affected partitions of the gold summary.

    Returns:
        The upsert committed to the clean table.
    """

    def merge_valid() -> Upsert:
        upsert = plan_upsert(
            lake.table(layout.FLIGHT_EVENTS_CLEAN), cleaning.FLIGHTS, delivery
        )
        if update_summary:
            refresh_summary_partitions(
                lake.table(layout.FLIGHT_OPERATIONS_SUMMARY), upsert
            )
        upsert.commit()
        return upsert

    def quarantine_invalid() -> None:
        rejected_df = cleaning.FLIGHTS.rejected(delivery, cleaning.QUARANTINE_REASON)
        lake.table(layout.FLIGHT_EVENTS_QUARANTINE).append_load(rejected_df, load_id)

    return run_concurrently(lake.spark, [merge_valid, quarantine_invalid])[0]


def merge_aircraft_changes(lake: Lakehouse, delivery: DataFrame) -> None:
    """Merge raw aircraft CDC events into the SCD Type 2 history, rebuilding only the affected aircraft.

    The history does not store deletes, but a delete must still close a late-arriving version. The merged events
    are therefore kept in a separate change log table, which a full rebuild also writes.

    Raises:
        LookupError: If the history exists without the change log, since a merge would then lose versions.
    """
    changes_table = lake.table(layout.AIRCRAFT_CHANGES)
    history_table = lake.table(layout.AIRCRAFT_HISTORY)
    if history_table.exists() and not changes_table.exists():
        raise LookupError(
            f"{history_table.name} was stored without its changes; rebuild it before merging"
        )
    history_table.finish_rewrite()
    upsert = plan_upsert(changes_table, cleaning.AIRCRAFT_CHANGES, delivery)
    # A correction can reassign an event to another aircraft, so both the old and the new aircraft are affected.
    changed_df = upsert.added.union(upsert.removed)
    affected_keys = KeySet(changed_df, ["aircraft_id"])
    versions_df = cleaning.build_aircraft_scd2_history(
        affected_keys.keep(upsert.merged_partitions())
    )
    replace_keys(
        history_table,
        affected_keys,
        versions_df,
        history_table.partitions_of(changed_df),
    )
    upsert.commit()
    for table in (history_table, changes_table):
        table.fit_buckets()


def get_last_merged_loads(lake: Lakehouse) -> dict[str, int]:
    """Return each feed's high-water mark: the last bronze load ID merged into silver."""
    progress_table = lake.table(layout.MERGED_LOADS)
    return (
        dict(progress_table.read().groupBy("feed").max("load_id").collect())
        if progress_table.exists()
        else {}
    )


def record_merged_loads(
    lake: Lakehouse, loads_by_feed: Mapping[str, Collection[str]]
) -> None:
    """Record each feed's highest load ID, marking that load and all earlier ones as merged into silver."""
    high_water_marks = [
        (feed, max(map(int, load_ids)))
        for feed, load_ids in loads_by_feed.items()
        if load_ids
    ]
    if high_water_marks:
        lake.table(layout.MERGED_LOADS).append(
            literal_rows(lake.spark, high_water_marks, "feed string, load_id bigint")
        )


def merge_new_loads(lake: Lakehouse) -> None:
    """Update the silver layer from the bronze loads not yet processed by a merge or rebuild.

    Progress is recorded last, so an interrupted run is completed by the next one.
    """
    high_water_marks = get_last_merged_loads(lake)

    def get_pending_loads(feed: Feed, table: Table) -> set[str]:
        return {
            load_id
            for load_id in table.partitions()
            if int(load_id) > high_water_marks.get(feed.name, -1)
        }

    pending_loads = {
        feed.name: get_pending_loads(feed, lake.table(feed.table))
        for feed in feeds.EVENT_FEEDS
    }

    def read_new_rows(feed: Feed) -> DataFrame:
        return lake.table(feed.table).read(pending_loads[feed.name])

    def merge_events(feed: Feed, cleaner: FeedCleaner, target_spec: TableSpec) -> None:
        plan_upsert(lake.table(target_spec), cleaner, read_new_rows(feed)).commit()

    def quarantine_invalid() -> None:
        feed = feeds.FLIGHT_EVENTS
        quarantine_table = lake.table(layout.FLIGHT_EVENTS_QUARANTINE)
        # An interrupted run may have written loads that compaction has since renumbered.
        stale_loads = (
            get_pending_loads(feed, quarantine_table)
            if quarantine_table.exists()
            else set()
        )
        quarantine_table.overwrite_partitions(
            cleaning.get_rejected_flights(read_new_rows(feed)),
            pending_loads[feed.name] | stale_loads,
        )

    merge_tasks = [
        partial(
            merge_events,
            feeds.FLIGHT_EVENTS,
            cleaning.FLIGHTS,
            layout.FLIGHT_EVENTS_CLEAN,
        ),
        partial(
            merge_events,
            feeds.WEATHER_EVENTS,
            cleaning.WEATHER,
            layout.WEATHER_EVENTS_CLEAN,
        ),
        partial(
            merge_events,
            feeds.BAGGAGE_EVENTS,
            cleaning.BAGGAGE,
            layout.BAGGAGE_EVENTS_CLEAN,
        ),
        partial(merge_aircraft_changes, lake, read_new_rows(feeds.AIRCRAFT_CDC_EVENTS)),
        quarantine_invalid,
    ]
    run_concurrently(lake.spark, merge_tasks)
    record_merged_loads(lake, pending_loads)
