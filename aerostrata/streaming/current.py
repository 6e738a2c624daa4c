"""Streaming jobs that maintain the latest weather per airport and the current state of each aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.operators.dedup import deduplicate_by_aggregation
from aerostrata.operators.joins import KeySet
from aerostrata.operators.merge import replace_keys
from aerostrata.plans.cleaning import (
    AIRCRAFT_CHANGES,
    AIRCRAFT_SNAPSHOT,
    CHANGE_ORDER,
    WEATHER,
    is_aircraft_delete,
)
from aerostrata.plans.layout import BY_AIRCRAFT
from aerostrata.plans.marts import OBSERVATION_ORDER
from aerostrata.sources.partitioning import SINGLE_PARTITION
from aerostrata.sources.tables import Lakehouse, TableSpec
from aerostrata.streaming.runner import build_foreach_batch_writer

LATEST_WEATHER = TableSpec(
    "live", "latest_weather", "Each airport's newest observation", SINGLE_PARTITION
)
CURRENT_AIRCRAFT = TableSpec(
    "live", "current_aircraft", "The present state of each aircraft", BY_AIRCRAFT
)


def weather(observations: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Maintain the latest valid observation per airport. The table is small, so every micro-batch overwrites it."""
    table = lake.table(LATEST_WEATHER)
    valid_df = WEATHER.valid(observations).select(*WEATHER.columns)
    latest_df = deduplicate_by_aggregation(
        valid_df, ["airport_code"], WEATHER.precedence(*OBSERVATION_ORDER, "batch_id")
    )
    return build_foreach_batch_writer(
        latest_df,
        table.checkpoint,
        lambda batch_df, _: table.replace(batch_df),
        output_mode="complete",
    )


def aircraft(changes: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Apply CDC inserts, updates and deletes in any order. Tombstones in state stop older changes from undoing deletes."""
    table = lake.table(CURRENT_AIRCRAFT)
    precedence = AIRCRAFT_CHANGES.precedence(*CHANGE_ORDER, "batch_id")
    latest_changes_df = deduplicate_by_aggregation(
        AIRCRAFT_CHANGES.valid(changes), ["aircraft_id"], precedence
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.finish_rewrite()
        changed_df, buckets = table.pin_with_partitions(batch_df)
        upserts_df = changed_df.filter(~is_aircraft_delete()).select(
            *AIRCRAFT_SNAPSHOT.columns, *CHANGE_ORDER
        )
        replace_keys(table, KeySet(changed_df, ["aircraft_id"]), upserts_df, buckets)
        table.fit_buckets()

    return build_foreach_batch_writer(
        latest_changes_df, table.checkpoint, process_batch, output_mode="update"
    )
