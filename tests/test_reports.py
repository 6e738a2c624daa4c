"""Test batch reports on small synthetic flight datasets against hand-calculated results."""

import pytest

from aerostrata.jobs import BATCH_JOBS
from tests.comparison import collect_sorted_tuples
from tests.made_up import (
    aircraft_change,
    at,
    bag_scan,
    flight,
    route,
    format_feed_timestamp,
    write_extracts,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job_name, **tables: BATCH_JOBS[job_name](
        spark, write_extracts(tmp_path, **tables)
    )


def make_flight_leg(flight_id, departure_hour=10, arrival_hour=12, **overrides):
    schedule = {
        "scheduled_departure_utc": format_feed_timestamp(departure_hour),
        "scheduled_arrival_utc": format_feed_timestamp(arrival_hour),
    }
    return flight(event_id=flight_id, flight_id=flight_id, **schedule, **overrides)


def test_flight_plan_changes_ignore_missing_values(report):
    events = [
        flight(
            event_id=f"{flight_id}{hour}",
            flight_id=flight_id,
            event_time_utc=format_feed_timestamp(hour),
            gate=gate,
        )
        for flight_id, gates in {
            "back": ("A", None, "A"),
            "moved": ("A", None, "B"),
        }.items()
        for hour, gate in enumerate(gates)
    ]
    events[1]["scheduled_departure_utc"] = events[5]["scheduled_departure_utc"] = (
        "unreadable"
    )
    changes_df = report("flight_plan_changes", flight_events=events)
    assert collect_sorted_tuples(changes_df) == [
        ("moved", "moved2", at(2), "gate", "A", "B", 480)
    ]


def test_aircraft_utilization_splits_legs_at_midnight_unless_duration_is_invalid(
    report,
):
    legs = [
        make_flight_leg("long", 23, 49),
        make_flight_leg("to midnight", 70, 72),
        make_flight_leg("backwards", 100, 99),
        make_flight_leg("endless", 101, 9000),
    ]
    assert collect_sorted_tuples(
        report("aircraft_utilization", flight_events=legs).drop("aircraft_id")
    ) == [
        (at(0).date(), 1, 60, 0),
        (at(24).date(), 0, 1440, 0),
        (at(48).date(), 1, 60 + 120, 0),
        (at(96).date(), 2, 0, 2),
    ]


def test_detects_gate_conflict_caused_by_delay(report):
    legs = [
        make_flight_leg("first", 10, delay_minutes=50),
        make_flight_leg("second", 11),
        make_flight_leg("elsewhere", 11, gate="G2"),
        make_flight_leg("later", 11.5),
    ]
    conflicts_df = report("gate_conflicts", flight_events=legs)
    columns = ("flight_id", "previous_flight_id", "minutes_apart", "caused_by_delay")
    assert collect_sorted_tuples(conflicts_df, *columns) == [
        ("second", "first", 10, True)
    ]


def test_flights_join_aircraft_version_as_of_departure(report):
    refit = {
        "seat_capacity": 150,
        "operational_status": "STORED",
        "effective_time_utc": format_feed_timestamp(12),
    }
    tables = {
        "flight_events": [
            make_flight_leg("before"),
            make_flight_leg("after", 15, 17, delay_minutes=16),
            make_flight_leg("unknown", aircraft_id="a9"),
        ],
        "aircraft_cdc_events": [
            aircraft_change(),
            aircraft_change(cdc_event_id="c2", sequence_number=2, **refit),
        ],
        "routes": [route()],
    }
    assert collect_sorted_tuples(report("airline_seat_miles", **tables)) == [
        (at(0).date(), "ZZ", 3, 1, 250, 250 * 500)
    ]
    assert collect_sorted_tuples(report("departures_by_aircraft_status", **tables)) == [
        ("ZZ", False, None, 1, 0),
        ("ZZ", True, "ACTIVE", 1, 0),
        ("ZZ", True, "STORED", 1, 1),
    ]


def test_route_audit_flags_duplicate_listing_and_airport_mismatch(report):
    legs = [
        make_flight_leg("as listed"),
        make_flight_leg("diverted", destination_airport="CCC"),
    ]
    audit_df = report(
        "route_list_audit",
        flight_events=legs,
        routes=[route(), route(distance_miles=510)],
    )
    assert collect_sorted_tuples(audit_df) == [("r1", 2, 2, 1, 510, None)]


def test_volume_audit_flags_truncated_batch_after_gap(report):
    audit_df = report(
        "delivery_volume_audit",
        flight_events=[flight(batch_id=1)] * 5 + [flight(batch_id=5)],
    )
    assert collect_sorted_tuples(audit_df.drop("table_name")) == [
        (1, 5, None, None, None),
        (5, 1, 3, 5, True),
    ]


def test_duplicate_routes_and_scans_do_not_fan_out_flight_facts(report):
    scans = [
        ("001", "LOADED"),
        ("001", "MISROUTED"),
        ("001", "MISROUTED"),
        ("002", "LOADED"),
    ]
    facts_df = report(
        "flight_star_schema",
        flight_events=[
            make_flight_leg("f1"),
            make_flight_leg("bare", route_id="r9", aircraft_id=None),
        ],
        baggage_events=[
            bag_scan(baggage_event_id=str(index), bag_tag_id=tag, baggage_status=status)
            for index, (tag, status) in enumerate(scans)
        ],
        aircraft_cdc_events=[aircraft_change()],
        routes=[
            route(),
            route(route_id=" r1", distance_miles=510),
            route(origin_airport=None, distance_miles=900),
        ],
    )
    columns = (
        "flight_id",
        "distance_miles",
        "seat_capacity",
        "bag_count",
        "misrouted_count",
    )
    assert collect_sorted_tuples(facts_df, *columns) == [
        ("bare", None, None, 0, 0),
        ("f1", 510, 100, 2, 1),
    ]
