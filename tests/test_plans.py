"""Tests that physical plans use the shuffles, join strategies and pruning needed at scale."""

import re

import pytest

from aerostrata.operators.joins import KeySet, enrich
from aerostrata.plans import feeds, layout, marts, reconciliation
from aerostrata.plans.datasets import Datasets
from aerostrata.reports import baggage, delays, fleet, flights, quality


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan_text))


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, sample, plan):
    plan_text = plan(Datasets(spark, sample).flight_events())
    assert count_shuffles(plan_text) == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan_text.partition("Exchange")[2])
    assert "Python" not in plan_text


def test_summary_partially_aggregates_before_single_shuffle(sample_lake, plan):
    plan_text = plan(
        marts.operations_summary(sample_lake.table(layout.FLIGHT_EVENTS_CLEAN).read())
    )
    assert count_shuffles(plan_text) == 1
    assert "partial_count" in plan_text.partition("Exchange")[2]


def test_delay_features_use_broadcast_joins_without_shuffle(sample_lake, plan):
    sources = (
        layout.FLIGHT_EVENTS_CLEAN,
        feeds.ROUTES.table,
        layout.WEATHER_EVENTS_CLEAN,
    )
    plan_text = plan(
        marts.delay_features(*(sample_lake.table(spec).read() for spec in sources))
    )
    assert count_shuffles(plan_text) == 0
    assert plan_text.count("BroadcastHashJoin") == 2


def test_lookup_above_size_threshold_is_not_broadcast(spark, as_if_large, plan):
    plan_text = plan(enrich(spark.range(100), spark.range(10), ["id"]))
    assert "SortMergeJoin" in plan_text
    assert "Broadcast" not in plan_text


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: enrich(df, keys_df, ["key"], "inner"),
        lambda df, keys_df: KeySet(keys_df, ["key"]).keep(df),
    ],
    ids=["lookup", "key_set"],
)
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, override, plan, join
):
    override(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(50_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", "IF(id % 2 = 0, 0, id) AS key"
    )
    aggregated_df = (
        join(facts_df, facts_df.select("key").distinct()).groupBy("key").max("payload")
    )
    assert len(aggregated_df.collect()) == 25_001
    assert "SortMergeJoin(skew=true)" in plan(aggregated_df)


def test_reports_prune_unused_columns(spark, sample_lake, plan):
    stats_df = delays.delay_statistics(spark, sample_lake.root)
    assert "ReadSchema: struct<delay_minutes:int>" in plan(stats_df, "formatted")
    reason_counts_df = quality.quarantine_reason_counts(spark, sample_lake.root)
    assert "ReadSchema: struct<quarantine_reason:string>" in plan(
        reason_counts_df, "formatted"
    )


def test_read_prunes_unselected_partitions(sample_lake, plan):
    plan_text = plan(
        sample_lake.table(layout.FLIGHT_EVENTS_CLEAN).read(["2024-03-01"]), "formatted"
    )
    assert re.search(r"Location: InMemoryFileIndex \[[^,]*_day=2024-03-01]", plan_text)


def test_reconciliation_reuses_deduplicated_flights(spark, sample, plan):
    plan_text = plan(reconciliation.layer_reconciliation(spark, sample), "formatted")
    assert "hashpartitioning(event_id" not in plan_text
    assert plan_text.count("/flight_events.parquet") == 2


@pytest.mark.parametrize(
    "report, table",
    [
        (fleet.flight_aircraft_as_of, layout.FLIGHT_EVENTS_CLEAN),
        (flights.flight_plan_changes, layout.FLIGHT_EVENTS_CLEAN),
        (baggage.bag_journeys, layout.BAGGAGE_EVENTS_CLEAN),
    ],
)
def test_ordered_scan_skips_checkpoint_for_stored_table_without_large_groups(
    spark, sample_lake, plan, report, table
):
    assert sample_lake.table(table).name in plan(report(spark, sample_lake.root))
