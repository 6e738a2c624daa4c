"""Table maintenance jobs: reprocess quarantined flight reports and update the aircraft master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.parsing import code, text
from aerostrata.operators.joins import KeySet, enrich
from aerostrata.operators.materialize import checkpoint
from aerostrata.operators.merge import insert_new_keys, replace_keys, with_merge_actions
from aerostrata.plans import cleaning, feeds, layout, silver
from aerostrata.plans.cleaning import AIRCRAFT_SNAPSHOT, FLIGHTS
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import ROUTE
from aerostrata.sources.tables import Lakehouse


def reprocess_quarantined_flights(lake: Lakehouse) -> DataFrame:
    """Fill missing airports in quarantined reports from the routes table and revalidate the reports.

    An airport is filled only if the route maps to exactly one value. Reports that now pass validation are removed
    from quarantine; those with a new event ID are inserted into the clean table and returned. The insert runs
    first, so an interrupted run loses no data. A full silver rebuild starts from bronze, so rerun this job after one.
    """
    quarantine_table = lake.table(layout.FLIGHT_EVENTS_QUARANTINE)
    clean_table = lake.table(layout.FLIGHT_EVENTS_CLEAN)
    quarantine_table.finish_rewrite()

    quarantined_df = quarantine_table.read()
    enriched_df = enrich(
        quarantined_df,
        _get_unambiguous_airports(lake.table(feeds.ROUTES.table).read()),
        ["route_id"],
    )
    repaired_df = enriched_df.withColumn(
        "_as_held", F.struct(*quarantined_df.columns)
    ).withColumns(
        {
            airport_column: F.coalesce(airport_column, f"listed_{airport_column}")
            for airport_column in ROUTE
        }
    )
    is_valid = FLIGHTS.violation().isNull()

    valid_df, load_ids = quarantine_table.pin_with_partitions(
        repaired_df.filter(is_valid).select(*quarantined_df.columns)
    )
    inserted_df = insert_new_keys(
        clean_table,
        FLIGHTS.deduplicate(valid_df.select(*clean_table.read().columns)),
        [FLIGHTS.key],
    )
    quarantine_table.rewrite_partitions(
        repaired_df.filter(quarantine_table.belongs_to(load_ids) & ~is_valid).select(
            "_as_held.*"
        ),
        load_ids,
    )
    return inserted_df


def apply_aircraft_changes(lake: Lakehouse, changes: DataFrame) -> DataFrame:
    """Apply the latest clean CDC event for each aircraft to the master table.

    Returns the ``aircraft_id`` and ``merge_action`` (INSERTED or UPDATED) of every upserted row.
    """
    master_table = lake.table(layout.AIRCRAFT_MASTER)
    latest_df, buckets = master_table.pin_with_partitions(
        cleaning.get_latest_changes(changes)
    )
    upserts_df = latest_df.filter(~cleaning.is_aircraft_delete()).select(
        *AIRCRAFT_SNAPSHOT.columns
    )
    master_table.open_for(upserts_df)
    existing_df = master_table.read().select(
        "aircraft_id", F.lit("UPDATED").alias("merge_action")
    )
    actions_df = checkpoint(
        upserts_df.select("aircraft_id")
        .join(existing_df, "aircraft_id", "left")
        .fillna("INSERTED", "merge_action")
    )
    replace_keys(master_table, KeySet(latest_df, ["aircraft_id"]), upserts_df, buckets)
    return actions_df


def quarantine_replay(spark: SparkSession, location: str) -> DataFrame:
    """Reprocess quarantined reports with airports filled from the routes table and return the inserted events."""
    datasets = Datasets(spark, location)
    lake = datasets.lake_with_bronze(feeds.FLIGHT_EVENTS, feeds.ROUTES)
    if not datasets.is_lakehouse:
        silver.rebuild(
            lake, (layout.FLIGHT_EVENTS_CLEAN, layout.FLIGHT_EVENTS_QUARANTINE)
        )
    return reprocess_quarantined_flights(lake).select(*FLIGHTS.columns)


def aircraft_snapshot_merge(spark: SparkSession, location: str) -> DataFrame:
    """Build the aircraft master from the fleet snapshot and change log, and return each row with its merge action."""
    datasets = Datasets(spark, location)
    master_table = datasets.lake.table(layout.AIRCRAFT_MASTER)
    master_table.replace(AIRCRAFT_SNAPSHOT.clean(datasets.bronze(feeds.AIRCRAFT)))
    return with_merge_actions(
        master_table, apply_aircraft_changes(datasets.lake, datasets.aircraft_changes())
    )


def _get_unambiguous_airports(routes: DataFrame) -> DataFrame:
    """Return the origin and destination per route ID. An airport is null if its non-null values conflict."""

    def get_unique_airport(airport_column: str) -> Column:
        airport_code = code(F.col(airport_column))
        return F.when(
            F.min(airport_code) == F.max(airport_code), F.min(airport_code)
        ).alias(f"listed_{airport_column}")

    return routes.groupBy(text(F.col("route_id")).alias("route_id")).agg(
        *map(get_unique_airport, ROUTE)
    )
