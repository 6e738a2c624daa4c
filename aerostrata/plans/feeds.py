"""Definitions of the eight JSON feeds: landing folders, source systems and the schemas expected downstream."""

from aerostrata.sources.landing import Feed

_BATCH_METADATA_FIELDS = {"batch_id": "bigint", "source_system": "string"}

_AIRCRAFT_FIELDS = {
    "aircraft_id": "string",
    "tail_number": "string",
    "airline_code": "string",
    "manufacturer": "string",
    "model": "string",
    "seat_capacity": "bigint",
    "operational_status": "string",
    "in_service_date": "string",
}

FLIGHT_EVENTS = Feed(
    name="flight_events",
    folder="flights",
    source_system="flight_operations",
    comment="Flight status reports as delivered",
    expected={
        "event_id": "string",
        "flight_id": "string",
        "airline_code": "string",
        "flight_number": "string",
        "route_id": "string",
        "origin_airport": "string",
        "destination_airport": "string",
        "aircraft_id": "string",
        "scheduled_departure_utc": "string",
        "scheduled_arrival_utc": "string",
        "gate": "string",
        "status": "string",
        "delay_minutes": "bigint",
        "event_time_utc": "string",
        **_BATCH_METADATA_FIELDS,
    },
)

WEATHER_EVENTS = Feed(
    name="weather_events",
    folder="weather",
    source_system="airport_weather_service",
    comment="Airport weather observations as delivered",
    expected={
        "weather_event_id": "string",
        "airport_code": "string",
        "observation_time_utc": "string",
        "temperature_f": "bigint",
        "wind_speed_mph": "bigint",
        "visibility_miles": "double",
        "precipitation_inches": "double",
        "weather_condition": "string",
        "weather_severity": "bigint",
        **_BATCH_METADATA_FIELDS,
    },
    allow_nan=True,
)

AIRCRAFT_CDC_EVENTS = Feed(
    name="aircraft_cdc_events",
    folder="aircraft_cdc",
    source_system="aircraft_management",
    comment="Aircraft inserts, updates and deletes as delivered",
    expected={
        "cdc_event_id": "string",
        **_AIRCRAFT_FIELDS,
        "operation": "string",
        "sequence_number": "bigint",
        "effective_time_utc": "string",
        **_BATCH_METADATA_FIELDS,
    },
)

BAGGAGE_EVENTS = Feed(
    name="baggage_events",
    folder="baggage",
    source_system="baggage_tracking",
    comment="Bag scans as delivered",
    expected={
        "baggage_event_id": "string",
        "bag_tag_id": "string",
        "flight_id": "string",
        "passenger_id": "string",
        "airport_code": "string",
        "baggage_status": "string",
        "scan_location": "string",
        "event_time_utc": "string",
        **_BATCH_METADATA_FIELDS,
    },
    hints={"weight_kg": "double", "oversize": "boolean"},
)

AIRPORTS = Feed(
    name="airports",
    folder="reference/airports",
    source_system="reference_data",
    comment="The airport list as delivered",
    expected={
        "airport_code": "string",
        "airport_name": "string",
        "city": "string",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
    },
    allow_nan=True,
)

AIRLINES = Feed(
    name="airlines",
    folder="reference/airlines",
    source_system="reference_data",
    comment="The airline list as delivered",
    expected={"airline_code": "string", "airline_name": "string", "country": "string"},
)

AIRCRAFT = Feed(
    name="aircraft",
    folder="reference/aircraft",
    source_system="reference_data",
    comment="The fleet snapshot as delivered",
    expected=_AIRCRAFT_FIELDS,
)

ROUTES = Feed(
    name="routes",
    folder="reference/routes",
    source_system="reference_data",
    comment="The route list as delivered",
    expected={
        "route_id": "string",
        "origin_airport": "string",
        "destination_airport": "string",
        "distance_miles": "bigint",
        "scheduled_duration_minutes": "bigint",
    },
)

EVENT_FEEDS = (FLIGHT_EVENTS, WEATHER_EVENTS, AIRCRAFT_CDC_EVENTS, BAGGAGE_EVENTS)
LOOKUP_FEEDS = (AIRPORTS, AIRLINES, AIRCRAFT, ROUTES)
ALL_FEEDS = (*EVENT_FEEDS, *LOOKUP_FEEDS)
