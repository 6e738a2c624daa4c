"""Tests that approximate aggregations stay within their error bounds."""

from collections import defaultdict

from aerostrata.reports import delays, passengers
from aerostrata.sql import build_definition_query
from tests.comparison import get_data_folder, records, run_sql


def test_approx_delay_percentiles_rank_error_within_one_percent(spark):
    data_dir = get_data_folder("sf0.01")
    groups = defaultdict(list)
    for row in records(
        run_sql(data_dir, build_definition_query("flight_events_clean"))
    ):
        groups[row["origin_airport"], row["airline_code"]].append(row["delay_minutes"])

    estimates = records(delays.approx_delay_percentiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row["origin_airport"], row["airline_code"]]
        assert row["event_count"] == len(values)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_minutes"]
            assert estimate in values
            assert 100 * sum(value < estimate for value in values) <= (
                percentile + 1
            ) * len(values)
            assert 100 * sum(value <= estimate for value in values) >= (
                percentile - 1
            ) * len(values)


def test_approx_distinct_passengers_within_tolerance_at_each_rollup_level(
    spark, awkward
):
    for data_dir in (get_data_folder("sf0.01"), awkward):
        groups = defaultdict(list)
        for row in records(
            run_sql(data_dir, build_definition_query("baggage_events_clean"))
        ):
            if row["passenger_id"] is not None and row["event_time_utc"]:
                airport = row["airport_code"]
                day = row["event_time_utc"].date()
                for group_key in ((airport, day), (airport, None), (None, None)):
                    groups[group_key].append(row["passenger_id"])

        estimates = records(passengers.approx_distinct_passengers(spark, data_dir))
        assert len(estimates) == len(groups)
        for row in estimates:
            passenger_ids = groups[row["airport_code"], row["scan_date"]]
            assert row["scan_count"] == len(passenger_ids)
            assert abs(
                row["passenger_estimate"] - len(set(passenger_ids))
            ) <= 0.03 * len(set(passenger_ids))


def test_approx_distinct_passengers_returns_no_rows_for_empty_input(spark, empty):
    assert passengers.approx_distinct_passengers(spark, empty).isEmpty()
