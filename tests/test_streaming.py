"""Test that streaming outputs match their SQL definitions regardless of arrival order or restarts."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from aerostrata.jobs import STREAM_JOBS
from aerostrata.ml import classifier, registry
from aerostrata.operators.materialize import BROADCAST_BYTES_SETTING
from aerostrata.plans import bronze, feeds, gold, layout, marts
from aerostrata.plans.datasets import Datasets
from aerostrata.session import run_concurrently
from aerostrata.sources.landing import METADATA_COLUMNS
from aerostrata.sources.tables import Lakehouse
from aerostrata.sql import build_definition_query
from aerostrata.streaming import baggage, current, flights, scoring
from aerostrata.streaming.runner import run_available_now
from tests.comparison import assert_same_rows, records, run_sql, collect_sorted_tuples
from tests.made_up import (
    at,
    generate_edge_case_tables,
    bag_scan,
    write_landing_file,
    flight,
    format_feed_timestamp,
)

DEFINITIONS = {
    "flight_events_quarantine": flights.QUARANTINE,
    "flight_operations_summary": layout.FLIGHT_OPERATIONS_SUMMARY,
    "flight_delay_features": layout.FLIGHT_DELAY_FEATURES,
    "flight_status_board": flights.STATUS_BOARD,
    "airport_delay_windows": flights.DELAY_WINDOWS,
    "live_weather": current.LATEST_WEATHER,
    "live_aircraft": current.CURRENT_AIRCRAFT,
    "bag_sessions": baggage.SESSIONS,
    "overdue_bags": baggage.OVERDUE_BAGS,
    "cancelled_flight_bags": baggage.CANCELLED_FLIGHT_BAGS,
}


def run_streams_to_completion(lake, job_names):
    run_concurrently(
        lake.spark,
        (
            partial(lambda name: run_available_now(STREAM_JOBS[name](lake)), name)
            for name in job_names
        ),
    )


def delete_last_checkpoint_commits(lake):
    """Simulate a crash between write and commit, so that each stream replays its last micro-batch."""
    for commits_dir in Path(urlparse(lake.root).path).glob("checkpoints/*/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def streamed(spark, awkward, tmp_path_factory):
    """Return a lakehouse after streaming the edge-case rows in two out-of-order batches, replaying the first."""
    base_dir = tmp_path_factory.mktemp("streams")
    lake = Lakehouse(spark, str(base_dir / "streamed"))
    datasets = Datasets(spark, awkward)
    tables = generate_edge_case_tables()
    lake.table(feeds.ROUTES.table).mount(f"{awkward}/routes.parquet")
    gold.write_latest_weather(lake, datasets.weather())
    classifier.train_and_save(lake, datasets.delay_features())

    for batch_index in (0, 1):
        for feed in feeds.EVENT_FEEDS:
            write_landing_file(
                base_dir / "landing", feed, tables[feed.name][batch_index::2]
            )
        bronze.ingest(lake, str(base_dir / "landing"), feeds.EVENT_FEEDS)
        run_streams_to_completion(lake, set(STREAM_JOBS) - {"delay_scoring"})
        run_streams_to_completion(lake, ["delay_scoring"])
        if batch_index == 0:
            delete_last_checkpoint_commits(lake)
    return lake


def test_clean_events_keep_one_intact_valid_row_per_event(streamed, awkward):
    valid_rows = records(run_sql(awkward, build_definition_query("validate_flights")))
    stored_rows = records(
        streamed.table(flights.CLEAN_EVENTS).read().drop(*METADATA_COLUMNS)
    )
    assert sorted(row["event_id"] for row in stored_rows) == sorted(
        {row["event_id"] for row in valid_rows}
    )
    assert all(row in valid_rows for row in stored_rows)


def test_streaming_scores_match_saved_model(streamed):
    source_specs = (flights.CLEAN_EVENTS, feeds.ROUTES.table, layout.LATEST_WEATHER)
    features_df = marts.delay_features(
        *(streamed.table(spec).read() for spec in source_specs)
    )
    expected_df = classifier.score(
        registry.load(streamed, classifier.MODEL_NAME), features_df
    )
    scores_df = streamed.table(scoring.DELAY_SCORES).read()
    assert_same_rows(
        scores_df.select("event_id", "delay_probability"),
        expected_df.select("event_id", "delay_probability"),
    )
    assert scores_df.filter(
        "predicted_delayed != int(delay_probability >= 0.5)"
    ).isEmpty()


@pytest.fixture
def scan_bags(lake, landing):
    """Return a helper that ingests bag scans given as (tag, hour) pairs and runs one streaming job."""

    def ingest_and_run(job_name, *scans):
        rows = [
            bag_scan(
                baggage_event_id=f"{hour}",
                bag_tag_id=tag,
                event_time_utc=format_feed_timestamp(hour),
            )
            for tag, hour in scans
        ]
        write_landing_file(landing, feeds.BAGGAGE_EVENTS, rows)
        bronze.ingest(lake, str(landing), [feeds.BAGGAGE_EVENTS])
        run_available_now(STREAM_JOBS[job_name](lake))

    return ingest_and_run


def test_late_scan_merges_sessions_across_midnight(lake, scan_bags):
    scan_bags("bag_sessions", ("1", 23), ("1", 25))
    assert collect_sorted_tuples(lake.table(baggage.SESSIONS).read(), "scan_count") == [
        (1,),
        (1,),
    ]
    scan_bags("bag_sessions", ("1", 24))
    assert collect_sorted_tuples(lake.table(baggage.SESSIONS).read()) == [
        ("1", "AAA", at(23), at(25), 3)
    ]


def test_overdue_alert_is_raised_as_event_time_advances_and_retracted_by_late_scan(
    lake, scan_bags
):
    def collect_alerts():
        return collect_sorted_tuples(
            lake.table(baggage.OVERDUE_BAGS).read(), "bag_tag_id", "loaded_at"
        )

    scan_bags("overdue_bags", ("1", 20), ("2", 31))
    assert collect_alerts() == []
    scan_bags("overdue_bags", ("3", 200))
    assert collect_alerts() == [("1", at(20)), ("2", at(31))]
    scan_bags("overdue_bags", ("1", 32))
    assert collect_alerts() == [("1", at(32)), ("2", at(31))]


def test_micro_batch_prunes_unrelated_partitions(spark, lake, landing, awkward):
    lake.table(feeds.ROUTES.table).mount(f"{awkward}/routes.parquet")
    gold.write_latest_weather(lake, Datasets(spark, awkward).weather())

    def ingest_and_run(*hours):
        columns = ("event_id", "flight_id", "scheduled_departure_utc", "event_time_utc")
        write_landing_file(
            landing,
            feeds.FLIGHT_EVENTS,
            [
                flight(**dict.fromkeys(columns, format_feed_timestamp(hour)))
                for hour in hours
            ],
        )
        write_landing_file(
            landing,
            feeds.BAGGAGE_EVENTS,
            [bag_scan(event_time_utc=format_feed_timestamp(hour)) for hour in hours],
        )
        bronze.ingest(lake, str(landing), [feeds.FLIGHT_EVENTS, feeds.BAGGAGE_EVENTS])
        run_streams_to_completion(
            lake,
            set(STREAM_JOBS) - {"delay_scoring", "latest_weather", "current_aircraft"},
        )

    ingest_and_run(10, 250, 490)
    # Corrupt the middle day's partition files so that any attempt to read them fails.
    unrelated_files = list(
        Path(urlparse(lake.root).path).glob(f"*/*/*={at(250).date()}/*.parquet")
    )
    for path in unrelated_files:
        path.write_bytes(b"not Parquet")
    ingest_and_run(11, 491)
    assert len(unrelated_files) >= 10
    assert (
        lake.table(flights.STATUS_BOARD)
        .read([str(at(10).date()), str(at(490).date())])
        .count()
        == 4
    )


@pytest.fixture
def report_flights(lake, landing):
    """Return a helper that ingests flight events and runs one streaming job."""

    def ingest_and_run(job_name, *events):
        write_landing_file(landing, feeds.FLIGHT_EVENTS, events)
        bronze.ingest(lake, str(landing), [feeds.FLIGHT_EVENTS])
        run_available_now(STREAM_JOBS[job_name](lake))

    return ingest_and_run


def test_insert_only_feature_partition_keeps_existing_files(
    spark, lake, awkward, report_flights, either_size
):
    lake.table(feeds.ROUTES.table).mount(f"{awkward}/routes.parquet")
    gold.write_latest_weather(lake, Datasets(spark, awkward).weather())
    features_table = lake.table(layout.FLIGHT_DELAY_FEATURES)
    make_event = partial(flight, route_id="unlisted")
    report_flights(
        "delay_features",
        make_event(),
        make_event(event_id="moves", scheduled_departure_utc=format_feed_timestamp(50)),
    )
    files_before = set(
        collect_sorted_tuples(
            features_table.read()
            .filter("event_id = 'e1'")
            .selectExpr("input_file_name() AS path")
        )
    )

    report_flights(
        "delay_features",
        make_event(event_id="e2"),
        make_event(event_id="moves", event_time_utc=format_feed_timestamp(60)),
    )
    assert files_before < set(
        collect_sorted_tuples(
            features_table.read().selectExpr("input_file_name() AS path")
        )
    )
    departure_dates_df = features_table.read().selectExpr(
        "event_id", "to_date(scheduled_departure_utc) AS day"
    )
    assert collect_sorted_tuples(departure_dates_df) == [
        (event_id, at(0).date()) for event_id in ("e1", "e2", "moves")
    ]


def test_finds_event_in_middle_partition_without_storing_payload_in_state(
    spark, lake, report_flights
):
    def make_event_version(event_hour, departure_hour):
        return flight(
            event_time_utc=format_feed_timestamp(event_hour),
            scheduled_departure_utc=format_feed_timestamp(departure_hour),
        )

    report_flights(
        "operations_summary",
        make_event_version(1, 10),
        make_event_version(3, 34),
        make_event_version(2, 58),
    )
    report_flights("operations_summary", make_event_version(4, 82))
    summary_df = lake.table(layout.FLIGHT_OPERATIONS_SUMMARY).read()
    assert collect_sorted_tuples(summary_df, "flight_date", "flight_count") == [
        (at(82).date(), 1)
    ]
    state_df = spark.read.format("statestore").load(
        lake.table(flights.SUMMARIZED_EVENTS).checkpoint
    )
    assert "string" not in state_df.schema.simpleString()


def test_large_batch_moves_status_board_row_out_of_null_partition(
    lake, report_flights, as_if_large, compared
):
    report_flights("flight_status_board", flight(scheduled_departure_utc=None))
    report_flights(
        "flight_status_board",
        flight(event_id="e2"),
        flight(event_id="e3", flight_id="f2"),
    )
    assert collect_sorted_tuples(
        lake.table(flights.STATUS_BOARD).read(), "flight_id", "event_id"
    ) == [("f1", "e2"), ("f2", "e3")]
    assert compared == [0, 1]


def test_large_batch_with_few_corrections_scans_partitions_once(
    lake, report_flights, override, monkeypatch
):
    override({BROADCAST_BYTES_SETTING: "200"})
    file_scan_counts = []
    original_operations_summary = marts.operations_summary

    def count_scans_and_summarize(events_df):
        file_scan_counts.append(
            events_df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        )
        return original_operations_summary(events_df)

    report_flights(
        "operations_summary",
        *(flight(event_id=str(n), delay_minutes=n) for n in range(50)),
    )
    monkeypatch.setattr(marts, "operations_summary", count_scans_and_summarize)
    later_events = [
        flight(
            event_id=str(n), delay_minutes=1, event_time_utc=format_feed_timestamp(60)
        )
        for n in range(48, 100)
    ]
    report_flights("operations_summary", *later_events, *later_events)
    assert file_scan_counts == [1]
    summary_df = lake.table(layout.FLIGHT_OPERATIONS_SUMMARY).read()
    assert collect_sorted_tuples(
        summary_df, "flight_count", "maximum_delay_minutes"
    ) == [(100, 47)]
    assert lake.table(flights.SUMMARIZED_EVENTS).read().count() == 100
