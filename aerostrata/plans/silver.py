"""The silver layer: typed, validated and deduplicated records, with invalid flight reports quarantined."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.dedup import DuplicateKeyDetector
from aerostrata.operators.materialize import checkpoint, checkpoint_and_measure
from aerostrata.operators.profiling import count_rows_per_dataframe
from aerostrata.operators.quality import FeedCleaner
from aerostrata.plans import cleaning, feeds, incremental, layout
from aerostrata.plans.datasets import Datasets
from aerostrata.session import run_concurrently
from aerostrata.sources.landing import Feed
from aerostrata.sources.partitioning import LOAD_ID
from aerostrata.sources.tables import Lakehouse, TableSpec

# Maps each clean event table to its bronze feed and cleaner.
_CLEANING_CONFIGS: dict[TableSpec, tuple[Feed, FeedCleaner]] = {
    layout.FLIGHT_EVENTS_CLEAN: (feeds.FLIGHT_EVENTS, cleaning.FLIGHTS),
    layout.WEATHER_EVENTS_CLEAN: (feeds.WEATHER_EVENTS, cleaning.WEATHER),
    layout.BAGGAGE_EVENTS_CLEAN: (feeds.BAGGAGE_EVENTS, cleaning.BAGGAGE),
}


def rebuild(
    lake: Lakehouse, tables: tuple[TableSpec, ...] = layout.SILVER_TABLES
) -> int | None:
    """Rebuild ``tables`` from all bronze data, picking up late-arriving and corrected records.

    Rebuilding the whole layer also records the processed loads, so incremental merges can resume from there.

    Returns:
        The number of valid flight reports before deduplication, or None if their table is not in ``tables``.
    """

    def build_table(spec: TableSpec) -> int | None:
        if spec in _CLEANING_CONFIGS:
            return _write_clean_events(lake, spec)
        if spec == layout.AIRCRAFT_HISTORY:
            _write_aircraft_history(
                lake, _read_bronze_snapshot(lake, feeds.AIRCRAFT_CDC_EVENTS)
            )
        else:
            lake.table(spec).replace(
                cleaning.get_rejected_flights(
                    lake.table(feeds.FLIGHT_EVENTS.table).read()
                )
            )
        return None

    bronze_tables = [
        lake.table(feed.table)
        for feed in feeds.EVENT_FEEDS
        if set(tables) == set(layout.SILVER_TABLES)
    ]
    loads_by_feed = {
        table.spec.name: table.partitions()
        for table in bronze_tables
        if LOAD_ID in table.read().columns
    }
    valid_counts = dict(
        zip(
            tables,
            run_concurrently(
                lake.spark, (partial(build_table, spec) for spec in tables)
            ),
        )
    )
    incremental.record_merged_loads(lake, loads_by_feed)
    return valid_counts.get(layout.FLIGHT_EVENTS_CLEAN)


def counts(lake: Lakehouse) -> DataFrame:
    """Return the row count of each silver table and the number of current aircraft."""
    dfs_by_name = {spec.name: lake.table(spec).read() for spec in layout.SILVER_TABLES}
    dfs_by_name["current_aircraft"] = dfs_by_name[layout.AIRCRAFT_HISTORY.name].filter(
        "is_current"
    )
    return count_rows_per_dataframe(dfs_by_name, "dataset")


def silver_transformations(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the silver layer from bronze and return its row counts."""
    lake = Datasets(spark, location).lake_with_bronze(*feeds.EVENT_FEEDS)
    rebuild(lake)
    return counts(lake)


def flight_events_clean(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the table of valid flight reports, keeping the latest record for each event ID."""
    return _rebuild_clean_table(Datasets(spark, location), layout.FLIGHT_EVENTS_CLEAN)


def flight_events_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the quarantine table: every invalid flight report, including duplicates, with its first failed rule."""
    datasets = Datasets(spark, location)
    return datasets.store(
        layout.FLIGHT_EVENTS_QUARANTINE,
        cleaning.get_rejected_flights(datasets.bronze(feeds.FLIGHT_EVENTS)),
    )


def weather_events_clean(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the table of valid weather observations, deduplicated by observation ID."""
    return _rebuild_clean_table(Datasets(spark, location), layout.WEATHER_EVENTS_CLEAN)


def baggage_events_clean(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the table of valid bag scans, deduplicated by scan ID."""
    return _rebuild_clean_table(Datasets(spark, location), layout.BAGGAGE_EVENTS_CLEAN)


def aircraft_history(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the SCD Type 2 aircraft history: one row per version, with its validity interval."""
    datasets = Datasets(spark, location)
    if not datasets.is_lakehouse:
        return datasets.store(layout.AIRCRAFT_HISTORY, datasets.aircraft_history())
    rebuild(datasets.lake, (layout.AIRCRAFT_HISTORY,))
    return datasets.aircraft_history()


def aircraft_changes_clean(spark: SparkSession, location: str) -> DataFrame:
    """Return the valid aircraft CDC events, deduplicated by event ID, for consumers that also need deletes."""
    return Datasets(spark, location).aircraft_changes()


def current_aircraft(spark: SparkSession, location: str) -> DataFrame:
    """Return the current version of every aircraft in the fleet.

    Reads the history table if it exists. Otherwise uses the latest CDC event per aircraft, which avoids building
    the full history.
    """
    datasets = Datasets(spark, location)
    if datasets.is_stored(layout.AIRCRAFT_HISTORY):
        current_df = datasets.aircraft_history().filter("is_current")
    else:
        latest_df = cleaning.get_latest_changes(datasets.aircraft_changes())
        current_df = latest_df.filter(~cleaning.is_aircraft_delete()).withColumnRenamed(
            "effective_time_utc", "effective_from"
        )
    return current_df.select(
        *cleaning.AIRCRAFT_SNAPSHOT.columns, *cleaning.VERSION_ORDER
    )


def _read_bronze_snapshot(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Read a snapshot of a feed's bronze table, so repeated scans stay consistent if a new load arrives."""
    bronze_table = lake.table(feed.table)
    raw_df = bronze_table.read()
    return (
        bronze_table.read(bronze_table.partitions())
        if LOAD_ID in raw_df.columns
        else raw_df
    )


def _write_clean_events(lake: Lakehouse, spec: TableSpec) -> int:
    """Write a clean event table and return the valid row count. Only potential duplicates go through deduplication."""
    feed, cleaner = _CLEANING_CONFIGS[spec]
    raw_df = _read_bronze_snapshot(lake, feed)
    table = lake.table(spec)
    valid_df = cleaner.valid(raw_df)
    duplicate_keys = DuplicateKeyDetector(cleaner.standardize(raw_df), [cleaner.key])
    unique_records = table.place(duplicate_keys.exclude(valid_df))
    candidates_df, candidate_count = checkpoint_and_measure(
        duplicate_keys.keep(valid_df), F.count("*")
    )
    table.replace(
        unique_records.rows.unionByName(
            table.gather(cleaner.deduplicate(candidates_df))
        ),
        regroup=False,
    )
    return unique_records.row_count + candidate_count


def _write_aircraft_history(lake: Lakehouse, raw_df: DataFrame) -> None:
    """Write the history, then the change log. If the second write fails, the next merge reapplies the new changes."""
    cleaner = cleaning.AIRCRAFT_CHANGES
    valid_df = cleaner.valid(raw_df)
    duplicate_keys = DuplicateKeyDetector(cleaner.standardize(raw_df), [cleaner.key])
    changes_df = checkpoint(
        duplicate_keys.exclude(valid_df).unionByName(
            cleaner.deduplicate(duplicate_keys.keep(valid_df))
        )
    )
    history_table = lake.table(layout.AIRCRAFT_HISTORY)
    changes_table = lake.table(layout.AIRCRAFT_CHANGES)
    history_table.replace(
        cleaning.build_aircraft_scd2_history(changes_df, is_stored=True)
    )
    history_table.fit_buckets()
    changes_table.replace(changes_table.place(changes_df).rows, regroup=False)
    changes_table.fit_buckets()


def _rebuild_clean_table(datasets: Datasets, spec: TableSpec) -> DataFrame:
    feed, cleaner = _CLEANING_CONFIGS[spec]
    return datasets.store(spec, cleaner.clean(datasets.bronze(feed)))
