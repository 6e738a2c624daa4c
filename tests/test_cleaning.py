"""Tests for the cleaning rules and gold tables against hand-computed expected results."""

from datetime import date

from aerostrata.plans import cleaning, feeds, marts
from aerostrata.plans.cleaning import AIRCRAFT_CHANGES, BAGGAGE, FLIGHTS, WEATHER
from tests.comparison import collect_sorted_tuples
from tests.made_up import (
    aircraft_change,
    at,
    bag_scan,
    flight,
    observation,
    make_raw_df,
    route,
    format_feed_timestamp,
)


def clean_flights(spark, *events):
    return FLIGHTS.clean(make_raw_df(spark, feeds.FLIGHT_EVENTS, events))


def clean_weather(spark, *observations):
    return WEATHER.clean(make_raw_df(spark, feeds.WEATHER_EVENTS, observations))


def test_invalid_flight_event_is_quarantined_with_first_failed_rule(spark):
    cases = [
        ({"event_id": None, "delay_minutes": -1}, "MISSING_EVENT_ID"),
        ({"flight_id": None, "origin_airport": None}, "MISSING_FLIGHT_ID"),
        ({"destination_airport": None}, "MISSING_AIRPORT"),
        ({"origin_airport": "bbb ", "status": None}, "INVALID_ROUTE"),
        ({"status": "diverted"}, "INVALID_STATUS"),
        ({"status": None}, "INVALID_STATUS"),
        ({"delay_minutes": -1}, "INVALID_DELAY"),
        ({"delay_minutes": None}, "INVALID_DELAY"),
        ({"delay_minutes": 2**31}, "INVALID_DELAY"),
    ]
    events = make_raw_df(
        spark,
        feeds.FLIGHT_EVENTS,
        [flight(**overrides, batch_id=n) for n, (overrides, _) in enumerate(cases)],
    )
    expected_reasons = [
        (batch_id, reason) for batch_id, (_, reason) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            cleaning.get_rejected_flights(events), "batch_id", "quarantine_reason"
        )
        == expected_reasons
    )
    assert FLIGHTS.clean(events).isEmpty()


def test_blank_ids_and_unparseable_timestamps_are_valid(spark):
    clean_df = clean_flights(
        spark, flight(event_id="  ", status=" arrived ", scheduled_departure_utc="soon")
    )
    assert collect_sorted_tuples(
        clean_df, "event_id", "status", "scheduled_departure_utc"
    ) == [("", "ARRIVED", None)]


def test_deduplication_keeps_latest_valid_record(spark):
    clean_df = clean_flights(
        spark,
        flight(
            event_id="time",
            event_time_utc=format_feed_timestamp(2),
            batch_id=1,
            gate="wins",
        ),
        flight(event_id="time ", event_time_utc=format_feed_timestamp(1), batch_id=9),
        flight(event_id="time", event_time_utc=None, batch_id=9),
        flight(
            event_id="time", event_time_utc=format_feed_timestamp(3), delay_minutes=-1
        ),
        flight(event_id="batch", batch_id=2, gate="wins"),
        flight(event_id="batch", batch_id=None, gate="Z"),
        flight(event_id="rest", flight_id="f2", gate="wins"),
        flight(event_id="rest", flight_id="f1", gate="Z"),
    )
    assert collect_sorted_tuples(clean_df, "event_id", "gate") == [
        ("batch", "WINS"),
        ("rest", "WINS"),
        ("time", "WINS"),
    ]


def test_weather_validation_boundaries(spark):
    valid_cases = [
        {"weather_severity": 2},
        {"wind_speed_mph": 0},
        {"visibility_miles": -0.5},
        {"temperature_f": None},
    ]
    invalid_cases = [
        {"weather_severity": 3},
        {"weather_severity": None},
        {"wind_speed_mph": -1},
        {"visibility_miles": None},
    ]
    rows = [
        observation(**overrides, weather_event_id=str(i))
        for i, overrides in enumerate(valid_cases + invalid_cases)
    ]
    assert collect_sorted_tuples(clean_weather(spark, *rows), "weather_event_id") == [
        ("0",),
        ("1",),
        ("2",),
        ("3",),
    ]


def test_bag_scans_require_known_status_but_allow_unknown_flight(spark):
    scans = [
        bag_scan(
            baggage_event_id="1",
            baggage_status=" misrouted ",
            flight_id="unknown",
            passenger_id=None,
        ),
        bag_scan(baggage_event_id="2", baggage_status="lost"),
        bag_scan(baggage_event_id="3", baggage_status=None),
    ]
    clean_df = BAGGAGE.clean(make_raw_df(spark, feeds.BAGGAGE_EVENTS, scans))
    assert collect_sorted_tuples(clean_df, "baggage_event_id", "baggage_status") == [
        ("1", "MISROUTED")
    ]


def test_scd2_history_orders_by_sequence_and_closes_versions_on_delete(
    spark, either_size
):
    columns = (
        "cdc_event_id",
        "aircraft_id",
        "sequence_number",
        "operation",
        "effective_time_utc",
    )
    cdc_rows = [
        ("c4", "A", 4, "INSERT", format_feed_timestamp(4)),
        ("c2", "A", 2, "UPDATE", format_feed_timestamp(2)),
        ("c2", "A", 2, "UPDATE", format_feed_timestamp(2)),
        ("c3", "A", 3, "delete", format_feed_timestamp(3)),
        ("c1", "A", 1, "INSERT", format_feed_timestamp(1)),
        ("c5", "B", 1, "INSERT", format_feed_timestamp(1)),
        ("c6", "B", 2, None, format_feed_timestamp(2)),
        ("c7", "C", 1, "INSERT", format_feed_timestamp(3)),
        ("c8", "C", 2, "UPDATE", format_feed_timestamp(1)),
        ("c9", "C", None, "UPDATE", format_feed_timestamp(4)),
        (None, "E", 1, "INSERT", format_feed_timestamp(1)),
        (None, "F", 1, "INSERT", format_feed_timestamp(2)),
    ]
    changes = make_raw_df(
        spark,
        feeds.AIRCRAFT_CDC_EVENTS,
        [aircraft_change(**dict(zip(columns, row))) for row in cdc_rows],
    )
    history = cleaning.build_aircraft_scd2_history(AIRCRAFT_CHANGES.clean(changes))
    assert collect_sorted_tuples(
        history,
        "aircraft_id",
        "cdc_event_id",
        "effective_from",
        "effective_to",
        "is_current",
    ) == [
        ("A", "c1", at(1), at(2), False),
        ("A", "c2", at(2), at(3), False),
        ("A", "c4", at(4), None, True),
        ("B", "c5", at(1), at(2), False),
        ("C", "c7", at(3), at(1), False),
        ("C", "c8", at(1), None, True),
        ("F", None, at(2), None, True),
    ]


def test_fifteen_minute_delay_counts_as_on_time(spark):
    events = [flight(event_id=str(delay), delay_minutes=delay) for delay in (0, 15, 16)]
    summary = marts.operations_summary(clean_flights(spark, *events))
    assert collect_sorted_tuples(summary) == [
        (date(2024, 3, 2), "ZZ", "AAA", "BBB", "DEPARTED", 3, 1, 2, 10.33, 16)
    ]


def test_features_keep_unmatched_events_and_fan_out_on_duplicate_routes(spark):
    events = clean_flights(
        spark,
        flight(
            event_id="doubled",
            route_id="r1",
            scheduled_departure_utc="2024-01-06T23:30:00-05:00",
        ),
        flight(
            event_id="alone",
            route_id="r2",
            origin_airport="CCC",
            scheduled_departure_utc=None,
        ),
    )
    routes = make_raw_df(
        spark,
        feeds.ROUTES,
        [route(distance_miles=1), route(distance_miles=2), route(route_id=" r2")],
    )
    features = marts.delay_features(events, routes, clean_weather(spark, observation()))
    assert collect_sorted_tuples(
        features,
        "event_id",
        *marts.CALENDAR_FEATURES,
        "distance_miles",
        "temperature_f"
    ) == [
        ("alone", None, None, None, None),
        ("doubled", 4, 1, 1, 50),
        ("doubled", 4, 1, 2, 50),
    ]


def test_only_departure_features_exclude_post_departure_weather(spark):
    events = clean_flights(spark, flight())
    routes = make_raw_df(spark, feeds.ROUTES, [])
    weather = clean_weather(
        spark,
        observation(
            weather_event_id="w1",
            observation_time_utc=format_feed_timestamp(10),
            temperature_f=1,
        ),
        observation(
            weather_event_id="w2",
            observation_time_utc=format_feed_timestamp(10),
            temperature_f=2,
        ),
        observation(
            weather_event_id="w3",
            observation_time_utc=format_feed_timestamp(11),
            temperature_f=3,
        ),
        observation(weather_event_id="w4", observation_time_utc=None, temperature_f=4),
    )
    assert collect_sorted_tuples(
        marts.delay_features(events, routes, weather), "temperature_f"
    ) == [(3,)]
    assert collect_sorted_tuples(
        marts.departure_features(events, routes, weather), "temperature_f"
    ) == [(2,)]
