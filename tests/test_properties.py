"""Property-based tests of layer invariants on synthetic rows, including data type boundary values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerostrata.jobs import BATCH_JOBS
from aerostrata.plans import cleaning, feeds, marts
from aerostrata.plans.cleaning import AIRCRAFT_CHANGES, FLIGHTS
from tests.comparison import assert_matches_sql_definition, collect_sorted_tuples
from tests.made_up import (
    aircraft_change,
    flight,
    make_raw_df,
    format_feed_timestamp,
    write_extracts,
)

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def rows_strategy(row_factory, **choices):
    field_strategies = {
        name: st.sampled_from(values) for name, values in choices.items()
    }
    return st.lists(
        st.builds(row_factory, **field_strategies), min_size=10, max_size=40
    )


SAMPLE_TIMESTAMPS = [
    format_feed_timestamp(1),
    format_feed_timestamp(2),
    format_feed_timestamp(30),
    "soon",
    None,
]
FLIGHT_EVENTS_STRATEGY = rows_strategy(
    flight,
    event_id=["a", " a", "b", "", None],
    status=["ARRIVED", "delayed", "LOST", None],
    delay_minutes=[0, 15, 16, 2**31 - 1, -1, None],
    scheduled_departure_utc=SAMPLE_TIMESTAMPS,
    event_time_utc=SAMPLE_TIMESTAMPS,
)
AIRCRAFT_CHANGES_STRATEGY = rows_strategy(
    aircraft_change,
    cdc_event_id=[*"abcdefgh", None],
    aircraft_id=["1", "2", None],
    operation=["INSERT", "UPDATE", "DELETE", None],
    sequence_number=[1, 2, 3, None],
    effective_time_utc=SAMPLE_TIMESTAMPS,
)


@property_test_settings
@given(events=FLIGHT_EVENTS_STRATEGY)
def test_every_row_is_valid_or_quarantined_and_each_event_is_counted_once(
    spark, events
):
    raw_df = make_raw_df(spark, feeds.FLIGHT_EVENTS, events)
    valid_ids = collect_sorted_tuples(FLIGHTS.valid(raw_df), "event_id")
    summary_df = marts.operations_summary(FLIGHTS.clean(raw_df))
    assert len(valid_ids) + cleaning.get_rejected_flights(raw_df).count() == len(events)
    assert sum(
        map(
            sum,
            collect_sorted_tuples(
                summary_df, "delayed_flight_count", "on_time_flight_count"
            ),
        )
    ) == len(set(valid_ids))


@property_test_settings
@given(events=FLIGHT_EVENTS_STRATEGY)
def test_cleaning_is_invariant_to_order_duplicates_and_partitioning(spark, events):
    reordered_df = make_raw_df(
        spark, feeds.FLIGHT_EVENTS, events[::-1] + events[::2]
    ).repartition(3)
    assert collect_sorted_tuples(FLIGHTS.clean(reordered_df)) == collect_sorted_tuples(
        FLIGHTS.clean(make_raw_df(spark, feeds.FLIGHT_EVENTS, events))
    )


@property_test_settings
@given(changes=AIRCRAFT_CHANGES_STRATEGY)
def test_current_scd2_versions_match_latest_changes_excluding_deletes(spark, changes):
    clean_df = AIRCRAFT_CHANGES.clean(
        make_raw_df(spark, feeds.AIRCRAFT_CDC_EVENTS, changes)
    )
    current_df = cleaning.build_aircraft_scd2_history(clean_df).filter("is_current")
    latest_df = cleaning.get_latest_changes(clean_df).filter(
        ~cleaning.is_aircraft_delete()
    )
    assert collect_sorted_tuples(
        current_df, "aircraft_id", "cdc_event_id"
    ) == collect_sorted_tuples(latest_df, "aircraft_id", "cdc_event_id")


@pytest.mark.parametrize(
    "name", ["delivery_volume_audit", "late_arrival_audit", "aircraft_utilization"]
)
def test_extreme_batch_ids_and_timestamps_do_not_cause_overflow_or_row_explosion(
    spark, tmp_path, name
):
    events = [
        flight(batch_id=-(2**63), scheduled_arrival_utc="9999-12-31T00:00:00Z"),
        flight(
            event_id="e2", flight_id="f2", batch_id=2**63 - 1, delay_minutes=2**31 - 1
        ),
    ]
    extracts = write_extracts(tmp_path, flight_events=events)
    assert_matches_sql_definition(BATCH_JOBS[name](spark, extracts), name, extracts)
