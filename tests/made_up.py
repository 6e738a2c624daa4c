"""Factories for test records and files. All airlines, passengers and data quality issues are synthetic."""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerostrata.plans import cleaning, feeds
from aerostrata.sources.landing import Feed

START = datetime(2024, 3, 2)

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_LINES_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "feed": pa.string(),
        "file_name": pa.string(),
        "line_text": pa.string(),
    }
)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def format_feed_timestamp(hours: float) -> str:
    """Format ``at(hours)`` as the ISO 8601 UTC string used by the feeds."""
    return f"{at(hours):%Y-%m-%dT%H:%M:%SZ}"


def flight(**changes) -> dict:
    """Build a valid flight event record."""
    return {
        "event_id": "e1",
        "flight_id": "f1",
        "airline_code": "ZZ",
        "flight_number": "ZZ1",
        "route_id": "r1",
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "aircraft_id": "a1",
        "scheduled_departure_utc": format_feed_timestamp(10),
        "scheduled_arrival_utc": format_feed_timestamp(12),
        "gate": "G1",
        "status": "DEPARTED",
        "delay_minutes": 0,
        "event_time_utc": format_feed_timestamp(10),
        "batch_id": 1,
        "source_system": "ops",
        **changes,
    }


def observation(**changes) -> dict:
    """Build a valid weather observation record."""
    return {
        "weather_event_id": "w1",
        "airport_code": "AAA",
        "observation_time_utc": format_feed_timestamp(9),
        "temperature_f": 50,
        "wind_speed_mph": 5,
        "visibility_miles": 10.0,
        "precipitation_inches": 0.0,
        "weather_condition": "CLEAR",
        "weather_severity": 0,
        "batch_id": 1,
        "source_system": "met",
        **changes,
    }


def bag_scan(**changes) -> dict:
    """Build a valid bag scan record."""
    return {
        "baggage_event_id": "b1",
        "bag_tag_id": "001",
        "flight_id": "f1",
        "passenger_id": "p1",
        "airport_code": "AAA",
        "baggage_status": "LOADED",
        "scan_location": "RAMP",
        "event_time_utc": format_feed_timestamp(9),
        "batch_id": 1,
        "source_system": "bags",
        **changes,
    }


def aircraft(**changes) -> dict:
    """Build a fleet snapshot record."""
    return {
        "aircraft_id": "a1",
        "tail_number": "Z-ONE",
        "airline_code": "ZZ",
        "manufacturer": "Maker",
        "model": "M1",
        "seat_capacity": 100,
        "operational_status": "ACTIVE",
        "in_service_date": "2020-01-01",
        **changes,
    }


def aircraft_change(**changes) -> dict:
    """Build a valid aircraft CDC event record."""
    return {
        "cdc_event_id": "c1",
        **aircraft(),
        "operation": "UPDATE",
        "sequence_number": 1,
        "effective_time_utc": format_feed_timestamp(0),
        "batch_id": 1,
        "source_system": "fleet",
        **changes,
    }


def route(**changes) -> dict:
    """Build a route reference record."""
    return {
        "route_id": "r1",
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "distance_miles": 500,
        "scheduled_duration_minutes": 120,
        **changes,
    }


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, interpreting timestamps as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_raw_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the raw schema of ``feed``."""
    return spark.createDataFrame(_to_arrow_table(feed, rows))


def write_extracts(folder: Path, **tables: Iterable[dict]) -> str:
    """Write one Parquet extract per feed, empty unless ``tables`` has rows for it, and return the folder."""
    for feed in feeds.ALL_FEEDS:
        pq.write_table(
            _to_arrow_table(feed, tables.get(feed.name, [])),
            folder / f"{feed.name}.parquet",
        )
    pq.write_table(
        pa.Table.from_pylist(tables.get("landing_lines", []), _LINES_SCHEMA),
        folder / "landing_lines.parquet",
    )
    return str(folder)


def write_landing_file(
    landing_dir: Path, feed: Feed, rows: Iterable[dict | str], name: str | None = None
) -> None:
    """Write one JSON Lines file to the feed's landing folder. String rows are written verbatim."""
    path = landing_dir / feed.folder / (name or f"{uuid.uuid4().hex}.json")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{row if isinstance(row, str) else json.dumps(row)}\n" for row in rows
        ),
        encoding="utf-8",
    )


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate a few days of data for all feeds, with ties, nulls, whitespace padding, duplicates and corrections.

    Every key is skewed, with one hot value holding a third of the rows. Timestamps are aligned to half hours so that
    they often fall exactly on gap thresholds and window boundaries.
    """
    generator = _RandomRecordGenerator(7)
    flights = [generator.flight(number) for number in range(700)]
    tables = {
        "flight_events": flights,
        "weather_events": [generator.observation(number) for number in range(250)],
        "baggage_events": [generator.bag_scan(number) for number in range(600)],
        "aircraft_cdc_events": [
            generator.aircraft_change(number) for number in range(200)
        ],
        "aircraft": [generator.aircraft() for _ in range(14)],
        "routes": [generator.route() for _ in range(24)],
        "airports": [
            {
                "airport_code": generator.airport(),
                "latitude": 19.5 * n,
                "longitude": 7.0 - n,
            }
            for n in range(6)
        ],
        "airlines": [
            {"airline_code": generator.airline(), "airline_name": generator.maybe(name)}
            for name in "ABCD"
        ],
    }
    lines = [json.dumps(row) for row in flights[:20]] + [
        '{"delay_minutes": 1.5, "crew": {"size": 2}}',
        '{"cut',
        " ",
    ]
    return {
        **{
            name: generator.sample(rows + rows[::15], len(rows + rows[::15]))
            for name, rows in tables.items()
        },
        "landing_lines": [
            {
                "line_id": number,
                "feed": "flights",
                "file_name": f"part-{number % 3}.json",
                "line_text": line,
            }
            for number, line in enumerate(lines)
        ],
    }


def _to_arrow_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in feed.expected.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


class _RandomRecordGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def key(self, prefix: str, cardinality: int) -> str | None:
        value = f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"
        return self.maybe(self.choices([value, f" {value} ", ""], [90, 9, 1])[0])

    def record_id(self, prefix: str, number: int) -> str | None:
        return self.maybe(
            f"{prefix}{self.choices([number, self.randrange(number + 1), 0], [85, 10, 5])[0]}"
        )

    def code(self, *values: str) -> str | None:
        value = self.choice(values)
        return self.maybe(self.choices([value, f" {value.lower()}"], [9, 1])[0])

    def airport(self) -> str | None:
        return self.code("HUB", "HUB", "HUB", "AAA", "BBB", "CCC", "DDD", "EEE", "FFF")

    def airline(self) -> str | None:
        return self.code("ZA", "ZA", "ZB", "ZC", "ZD")

    def hour(self) -> float:
        return self.randrange(4 * 48) / 2

    def time(self, hours: float) -> str | None:
        variants = [
            format_feed_timestamp(hours),
            f"{at(hours)}",
            f"{at(hours + 5.5):%Y-%m-%dT%H:%M:%S}+05:30",
            f"{at(hours)}.25",
            "soon",
        ]
        return self.maybe(self.choices(variants, [80, 8, 6, 4, 2])[0])

    def delivery(self) -> dict:
        return {
            "batch_id": self.maybe(self.randrange(12)),
            "source_system": self.code("one", "two"),
        }

    def flight(self, number: int) -> dict:
        departure = self.hour()
        return flight(
            event_id=self.record_id("e", number),
            flight_id=self.key("f", 250),
            airline_code=self.airline(),
            route_id=self.key("r", 30),
            origin_airport=self.airport(),
            destination_airport=self.airport(),
            aircraft_id=self.key("a", 12),
            scheduled_departure_utc=self.time(departure),
            scheduled_arrival_utc=self.time(
                departure + self.choice([-1, 0, 0.5, 1, 2, 3, 26])
            ),
            gate=self.code("G1", "G2"),
            status=self.code(*cleaning.FLIGHT_STATUSES, "DEPARTED", "DIVERTED"),
            delay_minutes=self.maybe(
                self.choice([0, 0, 7, 15, 16, 30, 30, 60, 61, 90, 240, -1, 2**40])
            ),
            event_time_utc=self.time(self.hour()),
            **self.delivery(),
        )

    def observation(self, number: int) -> dict:
        return observation(
            weather_event_id=self.record_id("w", number),
            airport_code=self.airport(),
            observation_time_utc=self.time(self.hour()),
            temperature_f=self.maybe(self.randrange(-10, 90)),
            wind_speed_mph=self.maybe(self.randrange(-1, 30)),
            visibility_miles=self.choice(
                [0.75, -0.5, 2.25, 6.0, 10.0, 10.0, -1.0, float("nan")]
            ),
            weather_condition=self.code("CLEAR", "SNOW"),
            weather_severity=self.maybe(self.choice([0, 0, 1, 2, 2, 2, 3])),
            **self.delivery(),
        )

    def bag_scan(self, number: int) -> dict:
        return bag_scan(
            baggage_event_id=self.record_id("b", number),
            bag_tag_id=self.key("0", 60),
            flight_id=self.key("f", 280),
            passenger_id=self.key("p", 80),
            airport_code=self.airport(),
            baggage_status=self.code(
                *cleaning.BAGGAGE_STATUSES, "CHECKED_IN", "LOADED", "LOST"
            ),
            event_time_utc=self.time(self.hour()),
            **self.delivery(),
        )

    def aircraft(self) -> dict:
        return aircraft(
            aircraft_id=self.key("a", 16),
            airline_code=self.airline(),
            seat_capacity=self.maybe(self.choice([50, 100, 100, 2**40])),
            operational_status=self.code("ACTIVE", "ACTIVE", "STORED"),
            in_service_date=self.choice(["2020-01-01", " 2021-06-30 ", "2021-02-30"]),
        )

    def aircraft_change(self, number: int) -> dict:
        return aircraft_change(
            **self.aircraft(),
            cdc_event_id=self.record_id("c", number),
            operation=self.code("INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"),
            sequence_number=self.maybe(self.randrange(40)),
            effective_time_utc=self.time(self.hour()),
            **self.delivery(),
        )

    def route(self) -> dict:
        return route(
            route_id=self.maybe(f"r{self.randrange(30)}"),
            origin_airport=self.airport(),
            destination_airport=self.airport(),
            distance_miles=self.maybe(self.choice([300, 900, 2**40])),
            scheduled_duration_minutes=self.maybe(
                self.choice([0, 30, 60, 60, 90, 120])
            ),
        )
