"""Test full refreshes, incremental merges of late-arriving data and failure recovery."""

from functools import partial
from itertools import product

import pytest

from aerostrata.plans import (
    bronze,
    cleaning,
    feeds,
    incremental,
    layout,
    maintenance,
    silver,
    workflow,
)
from aerostrata.session import run_concurrently
from aerostrata.sources.tables import (
    BUCKET_BYTES_SETTING,
    MIN_FILE_ROWS_SETTING,
    Lakehouse,
    Table,
)
from tests.comparison import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_tuples,
)
from tests.made_up import (
    aircraft_change,
    at,
    generate_edge_case_tables,
    write_landing_file,
    flight,
    make_raw_df,
    route,
    format_feed_timestamp,
    write_extracts,
)

REFINED_TABLES = (*layout.SILVER_TABLES, *layout.GOLD_TABLES)


def assert_tables_match_definitions(lake, extracts_dir):
    for spec in REFINED_TABLES:
        assert_matches_sql_definition(lake.table(spec).read(), spec.name, extracts_dir)


def test_failed_stage_skips_downstream_stages_and_rerun_recovers(
    lake, landing, monkeypatch
):
    write_landing_file(
        landing, feeds.FLIGHT_EVENTS, [flight(), flight(), flight(status=None)]
    )
    original_replace = Table.replace

    def fail_on_weather(table, *args, **kwargs):
        if table.spec == layout.WEATHER_EVENTS_CLEAN:
            raise OSError("made-up outage")
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        workflow.StageFailedError, match="silver"
    ):
        patch.setattr(Table, "replace", fail_on_weather)
        workflow.refresh(lake, str(landing))
    assert not any(lake.table(spec).exists() for spec in layout.GOLD_TABLES)

    assert tuple(workflow.refresh(lake, str(landing))) == (
        3,
        1,
        1,
        1,
        1,
        1,
        True,
        True,
        True,
    )
    assert collect_sorted_tuples(
        workflow.run_history(lake), "run_number", "stage", "outcome", "flight_rows"
    ) == [
        (1, "bronze", "SUCCEEDED", 3),
        (1, "gold", "SKIPPED", None),
        (1, "silver", "FAILED", None),
        (2, "bronze", "SUCCEEDED", 3),
        (2, "gold", "SUCCEEDED", 1),
        (2, "silver", "SUCCEEDED", 1),
    ]


def test_refresh_revalidates_bronze_only_on_row_count_mismatch(
    lake, landing, monkeypatch
):
    recorded_counts = []
    original_reconcile = workflow.reconcile_stored
    original_rebuild = silver.rebuild

    def spy_on_reconcile(lakehouse, valid_rows=None):
        recorded_counts.append(valid_rows)
        return original_reconcile(lakehouse, valid_rows)

    monkeypatch.setattr(workflow, "reconcile_stored", spy_on_reconcile)
    write_landing_file(landing, feeds.FLIGHT_EVENTS, [flight(status=None)])
    assert workflow.is_reconciled(
        workflow.refresh(lake, str(landing))
    ) and recorded_counts == [0]

    # Double the row count to simulate every task running twice.
    monkeypatch.setattr(
        silver, "rebuild", lambda lakehouse: 2 * original_rebuild(lakehouse)
    )
    write_landing_file(landing, feeds.FLIGHT_EVENTS, [flight(), flight()])
    assert tuple(workflow.refresh(lake, str(landing))) == (
        3,
        1,
        1,
        1,
        1,
        1,
        True,
        True,
        True,
    )
    assert recorded_counts == [0, 4, None]


def test_correction_refreshes_old_and_new_partitions(spark, lake):
    def merge_batch(load_id, *events):
        batch_df = make_raw_df(spark, feeds.FLIGHT_EVENTS, events)
        return incremental.merge_flights(
            lake, batch_df, load_id, update_summary=True
        ).partitions

    merge_batch(
        0,
        flight(event_id="moves"),
        flight(event_id="stays", scheduled_departure_utc=format_feed_timestamp(80)),
    )
    correction = flight(
        event_id="moves",
        scheduled_departure_utc=format_feed_timestamp(30),
        event_time_utc=format_feed_timestamp(11),
    )
    stale_duplicate = flight(
        event_id="stays",
        scheduled_departure_utc=format_feed_timestamp(80),
        event_time_utc=format_feed_timestamp(1),
    )
    second_batch = (correction, stale_duplicate, flight(status=None))
    assert merge_batch(1, *second_batch) == {"2024-03-02", "2024-03-03"}
    assert merge_batch(1, *second_batch) == set()
    summary_df = lake.table(layout.FLIGHT_OPERATIONS_SUMMARY).read()
    assert collect_sorted_tuples(summary_df, "flight_date", "flight_count") == [
        (at(30).date(), 1),
        (at(80).date(), 1),
    ]
    assert lake.table(layout.FLIGHT_EVENTS_QUARANTINE).read().count() == 1


def test_out_of_order_delete_closes_late_arriving_version(spark, lake):
    delete_event = aircraft_change(
        cdc_event_id="c2",
        sequence_number=2,
        operation="DELETE",
        effective_time_utc=format_feed_timestamp(5),
    )
    for change in (delete_event, aircraft_change(), aircraft_change()):
        incremental.merge_aircraft_changes(
            lake, make_raw_df(spark, feeds.AIRCRAFT_CDC_EVENTS, [change])
        )
    history_df = lake.table(layout.AIRCRAFT_HISTORY).read()
    assert collect_sorted_tuples(
        history_df, "cdc_event_id", "effective_to", "is_current"
    ) == [("c1", at(5), False)]


def test_repaired_events_move_from_quarantine_to_clean_table_once(lake, tmp_path):
    events = [
        flight(event_id="repaired", origin_airport=None),
        flight(event_id="ambiguous", origin_airport=None, route_id="r2"),
        flight(event_id="still_invalid", origin_airport=None, delay_minutes=-1),
        flight(event_id="known", origin_airport=None, gate="COPY"),
        flight(event_id="known"),
    ]
    routes = [
        route(origin_airport=" aaa"),
        route(route_id="r2"),
        route(route_id="r2", origin_airport="CCC"),
    ]
    extracts_dir = write_extracts(tmp_path, flight_events=events, routes=routes)
    for feed in (feeds.FLIGHT_EVENTS, feeds.ROUTES):
        lake.table(feed.table).mount(f"{extracts_dir}/{feed.name}.parquet")
    silver.rebuild(lake, (layout.FLIGHT_EVENTS_CLEAN, layout.FLIGHT_EVENTS_QUARANTINE))

    assert collect_sorted_tuples(
        maintenance.reprocess_quarantined_flights(lake), "event_id", "origin_airport"
    ) == [("repaired", "AAA")]
    assert maintenance.reprocess_quarantined_flights(lake).isEmpty()
    clean_df, quarantine_df = (
        lake.table(spec).read() for spec in layout.SILVER_TABLES[:2]
    )
    assert collect_sorted_tuples(clean_df, "event_id", "gate") == [
        ("known", "G1"),
        ("repaired", "G1"),
    ]
    assert collect_sorted_tuples(
        quarantine_df, "event_id", "origin_airport", cleaning.QUARANTINE_REASON
    ) == [
        ("ambiguous", None, "MISSING_AIRPORT"),
        ("still_invalid", None, "MISSING_AIRPORT"),
    ]


def test_aircraft_history_is_identical_for_any_sequence_of_rebuilds_and_merges(spark):
    def make_change(cdc_event_id, aircraft_id, sequence_number, **overrides):
        ordering_fields = {
            "sequence_number": sequence_number,
            "effective_time_utc": format_feed_timestamp(sequence_number),
        }
        return aircraft_change(
            cdc_event_id=cdc_event_id,
            aircraft_id=aircraft_id,
            **ordering_fields,
            **overrides,
        )

    batches = [
        [
            make_change("moves", "X", 1),
            make_change("delete", "Z", 5, operation="DELETE"),
            make_change(None, "W", 1),
        ],
        [
            make_change("moves", "Y", 2),
            make_change("late", "Z", 3),
            make_change("plain", "X", 4),
        ],
        [make_change(None, "X", 6)],
    ]

    def build_history(merge_flags):
        lake = Lakehouse.scratch(spark)
        feed = feeds.AIRCRAFT_CDC_EVENTS
        for load_id, (changes, use_merge) in enumerate(zip(batches, merge_flags)):
            lake.table(feed.table).append_load(
                batch_df := make_raw_df(spark, feed, changes), load_id
            )
            if use_merge:
                incremental.merge_aircraft_changes(lake, batch_df)
            else:
                silver.rebuild(lake, (layout.AIRCRAFT_HISTORY,))
        return collect_sorted_tuples(
            lake.table(layout.AIRCRAFT_HISTORY).read(),
            "aircraft_id",
            "cdc_event_id",
            "effective_to",
        )

    expected_rows = [
        ("X", None, None),
        ("X", "plain", at(6)),
        ("Y", "moves", None),
        ("Z", "late", at(5)),
    ]
    flag_combinations = product((False, True), repeat=3)
    assert (
        run_concurrently(
            spark,
            (partial(build_history, merge_flags) for merge_flags in flag_combinations),
        )
        == [expected_rows] * 8
    )


def test_current_aircraft_uses_stored_history_when_bronze_is_newer(spark, lake):
    feed = feeds.AIRCRAFT_CDC_EVENTS
    lake.table(feed.table).append_load(make_raw_df(spark, feed, [aircraft_change()]), 0)
    silver.rebuild(lake, (layout.AIRCRAFT_HISTORY,))
    lake.table(feed.table).append_load(
        make_raw_df(
            spark, feed, [aircraft_change(cdc_event_id="c2", sequence_number=2)]
        ),
        1,
    )
    assert collect_sorted_tuples(
        silver.current_aircraft(spark, lake.root), "cdc_event_id"
    ) == [("c1",)]


def test_small_merge_into_large_history_leaves_most_files_unchanged(
    spark, lake, override
):
    override({BUCKET_BYTES_SETTING: "3000"})
    changes = [
        aircraft_change(
            cdc_event_id=str(n), aircraft_id=str(n % 4000), sequence_number=n
        )
        for n in range(4036)
    ]
    batches = (changes[:-36], changes[-36:], changes)
    first_batch_df, second_batch_df, all_changes_df = (
        make_raw_df(spark, feeds.AIRCRAFT_CDC_EVENTS, batch) for batch in batches
    )
    history_table = lake.table(layout.AIRCRAFT_HISTORY)
    incremental.merge_aircraft_changes(lake, first_batch_df)
    files_before = set(history_table.read().inputFiles())
    # Files this small are mostly Parquet footer, so at the initial bucket size they would be split indefinitely.
    override({BUCKET_BYTES_SETTING: "100000"})
    incremental.merge_aircraft_changes(lake, second_batch_df)
    assert len(files_before & set(history_table.read().inputFiles())) > 0.6 * len(
        files_before
    )
    assert_same_rows(
        history_table.read(),
        cleaning.build_aircraft_scd2_history(
            cleaning.AIRCRAFT_CHANGES.clean(all_changes_df)
        ),
    )


def test_rebuild_compares_only_duplicate_flight_events(spark, lake, compared):
    initial_events = [flight(event_id=str(n)) for n in range(200)]
    late_events = [
        flight(
            event_id=" 7",
            scheduled_departure_utc=format_feed_timestamp(30),
            event_time_utc=format_feed_timestamp(11),
        ),
        flight(status=None),
    ]
    for load_id, events in enumerate((initial_events, late_events)):
        lake.table(feeds.FLIGHT_EVENTS.table).append_load(
            make_raw_df(spark, feeds.FLIGHT_EVENTS, events), load_id
        )
    assert silver.rebuild(lake, (layout.FLIGHT_EVENTS_CLEAN,)) == 201
    assert compared == [2]
    expected_df = cleaning.FLIGHTS.clean(
        make_raw_df(spark, feeds.FLIGHT_EVENTS, initial_events + late_events)
    )
    assert_same_rows(lake.table(layout.FLIGHT_EVENTS_CLEAN).read(), expected_df)


def test_rebuild_compares_only_duplicate_aircraft_changes(
    spark, lake, compared, override
):
    override({MIN_FILE_ROWS_SETTING: "1"})
    feed = feeds.AIRCRAFT_CDC_EVENTS
    changelog_table = lake.table(layout.AIRCRAFT_CHANGES)
    changes = [
        aircraft_change(cdc_event_id=str(n), sequence_number=n) for n in range(100)
    ]
    changes += [
        aircraft_change(cdc_event_id=key, sequence_number=n)
        for n, key in enumerate(("7", None, None), 100)
    ]
    for load_id in range(2):
        lake.table(feed.table).append_load(
            make_raw_df(spark, feed, changes[load_id::2]).coalesce(1), load_id
        )
    silver.rebuild(lake, (layout.AIRCRAFT_HISTORY,))
    assert compared == [4]
    # The single aircraft's changes are not repartitioned: one file per load, plus one for the deduplicated rows.
    assert len(changelog_table.read().inputFiles()) == 3
    expected_df = cleaning.AIRCRAFT_CHANGES.clean(make_raw_df(spark, feed, changes))
    assert_same_rows(changelog_table.read(), expected_df)
    assert_same_rows(
        lake.table(layout.AIRCRAFT_HISTORY).read(),
        cleaning.build_aircraft_scd2_history(expected_df),
    )


def test_load_arriving_during_rebuild_is_deferred_to_next_run(
    spark, lake, compared, monkeypatch
):
    source_table = lake.table(feeds.FLIGHT_EVENTS.table)
    clean_table = lake.table(layout.FLIGHT_EVENTS_CLEAN)
    source_table.append_load(
        make_raw_df(spark, feeds.FLIGHT_EVENTS, [flight(), flight(event_id="e2")]), 0
    )
    original_replace = Table.replace

    def append_load_then_replace(table, *args, **kwargs):
        source_table.append_load(
            make_raw_df(spark, feeds.FLIGHT_EVENTS, [flight(gate="G2")]), 1
        )
        original_replace(table, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", append_load_then_replace)
    for expected_gate in ("G1", "G2"):
        silver.rebuild(lake, (clean_table.spec,))
        assert collect_sorted_tuples(clean_table.read(), "event_id", "gate") == [
            ("e1", expected_gate),
            ("e2", "G1"),
        ]
    assert compared == [0, 2]


def test_event_level_tables_use_zstd_compression(spark, sample_lake, lake):
    incremental.merge_flights(
        lake, make_raw_df(spark, feeds.FLIGHT_EVENTS, [flight()]), load_id=0
    )
    specs = (
        feeds.FLIGHT_EVENTS.table,
        layout.BAGGAGE_EVENTS_CLEAN,
        layout.FLIGHT_DELAY_FEATURES,
    )
    for table in (
        *map(sample_lake.table, specs),
        lake.table(layout.FLIGHT_EVENTS_CLEAN),
    ):
        assert {path.split(".")[-2] for path in table.read().inputFiles()} == {"zstd"}


def test_bronze_compaction_preserves_zstd_compression(spark, lake):
    feed = feeds.FLIGHT_EVENTS
    for load_id in range(2):
        lake.table(feed.table).append_load(
            make_raw_df(spark, feed, [flight(event_id=str(load_id))]), load_id
        )
    bronze.compact(lake, feed)
    (path,) = lake.table(feed.table).read().inputFiles()
    assert path.endswith(".zstd.parquet") and collect_sorted_tuples(
        lake.table(feed.table).read(), "event_id"
    ) == [("0",), ("1",)]


def test_large_flight_batch_is_merged_and_summarized_idempotently(
    spark, lake, as_if_large, compared
):
    def merge_batch(load_id, events):
        batch_df = make_raw_df(spark, feeds.FLIGHT_EVENTS, events)
        upsert = incremental.merge_flights(lake, batch_df, load_id, update_summary=True)
        return collect_sorted_tuples(upsert.actions.groupBy("merge_action").count())

    merge_batch(0, [flight(event_id=str(n)) for n in range(100)])
    second_batch = [
        flight(event_id=str(n), scheduled_departure_utc=format_feed_timestamp(30))
        for n in range(99, 200)
    ]
    assert merge_batch(1, second_batch) == [
        ("INSERTED", 100),
        ("UPDATED", 1),
    ] and compared == [0, 1]
    assert merge_batch(1, second_batch) == []
    summary_df = lake.table(layout.FLIGHT_OPERATIONS_SUMMARY).read()
    assert collect_sorted_tuples(summary_df, "flight_date", "flight_count") == [
        (at(0).date(), 99),
        (at(30).date(), 101),
    ]


@pytest.mark.parametrize(
    "own_limit, tasks", [(None, 4), ("64m", 2)], ids=["default", "own_setting"]
)
def test_rebuild_limits_bronze_bytes_sorted_per_task(spark, override, own_limit, tasks):
    max_partition_bytes_key = "spark.sql.files.maxPartitionBytes"
    # Simulate a large table: each tiny file counts as 16 MiB, no core is idle and each task writes its own file.
    override(
        {
            "spark.sql.files.openCostInBytes": "16m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    override({MIN_FILE_ROWS_SETTING: "1", max_partition_bytes_key: "64m"})
    if not own_limit:
        spark.conf.unset(max_partition_bytes_key)
    lake = Lakehouse.scratch(spark)
    events = [flight(event_id=str(n)) for n in range(200)]
    lake.table(feeds.FLIGHT_EVENTS.table).append_load(
        make_raw_df(spark, feeds.FLIGHT_EVENTS, events).repartition(8), 0
    )
    assert silver.rebuild(lake, (layout.FLIGHT_EVENTS_CLEAN,)) == 200
    clean_df = lake.table(layout.FLIGHT_EVENTS_CLEAN).read()
    assert (clean_df.count(), len(clean_df.inputFiles())) == (200, tasks)
