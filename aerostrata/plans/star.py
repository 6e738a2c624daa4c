"""A star schema for reporting: a fact table with one row per flight, plus airport, airline and route dimensions."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.parsing import code, trimmed
from aerostrata.operators.dedup import greatest_per_key
from aerostrata.operators.history import point_in_time_join
from aerostrata.operators.joins import enrich
from aerostrata.plans import feeds, layout, marts
from aerostrata.plans.cleaning import VERSION_ORDER
from aerostrata.plans.datasets import Datasets
from aerostrata.session import run_concurrently
from aerostrata.sources.json_lines import recover_parsed_records
from aerostrata.sources.landing import Feed
from aerostrata.sources.tables import Lakehouse, TableSpec

# Maps each dimension to its source feed and the function that standardizes its key.
_DIMENSIONS: dict[TableSpec, tuple[Feed, Callable[[Column], Column]]] = {
    layout.AIRPORT_DIMENSION: (feeds.AIRPORTS, code),
    layout.AIRLINE_DIMENSION: (feeds.AIRLINES, code),
    layout.ROUTE_DIMENSION: (feeds.ROUTES, trimmed),
}

_MEASURES = ("seat_capacity", "bag_count", "misrouted_count")


def flight_star_schema(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the fact and dimension tables and return a denormalized view with one row per flight."""
    datasets = Datasets(spark, location)
    lake = datasets.lake

    def write_dimension(spec: TableSpec) -> None:
        feed, standardize_key = _DIMENSIONS[spec]
        lake.table(spec).replace(
            build_dimension(datasets.bronze(feed), feed, standardize_key)
        )

    def write_facts() -> None:
        lake.table(layout.FLIGHT_FACTS).replace(
            build_flight_facts(
                datasets.flights(), datasets.aircraft_history(), datasets.bag_scans()
            )
        )

    run_concurrently(
        spark, [write_facts, *(partial(write_dimension, spec) for spec in _DIMENSIONS)]
    )
    return join_facts_with_dimensions(lake)


def build_dimension(
    raw_df: DataFrame, feed: Feed, standardize_key: Callable[[Column], Column]
) -> DataFrame:
    """Deduplicate a lookup feed by key to avoid join fan-out, keeping the row whose attributes sort highest."""
    key, *attributes = feed.expected
    standardized_df = recover_parsed_records(raw_df, attributes).select(
        standardize_key(F.col(key)).alias(key), *attributes
    )
    return greatest_per_key(standardized_df.dropna(subset=key), [key], attributes)


def build_flight_facts(
    flights: DataFrame, aircraft_history: DataFrame, bag_scans: DataFrame
) -> DataFrame:
    """Build one fact row per flight with dimension keys, status, delay, seat capacity at departure and bag counts."""
    flight_columns = (
        "flight_id",
        "airline_code",
        *marts.ROUTE,
        "route_id",
        "aircraft_id",
        "status",
        "delay_minutes",
    )
    departure_column = "scheduled_departure_utc"
    versions_df = aircraft_history.select(
        "aircraft_id", "seat_capacity", *VERSION_ORDER, "effective_to"
    )
    with_capacity_df = point_in_time_join(
        flights.select(*flight_columns, departure_column),
        versions_df,
        ["aircraft_id"],
        VERSION_ORDER,
        departure_column,
    )
    bag_counts_df = (
        bag_scans.groupBy("flight_id", "bag_tag_id")
        .agg(F.bool_or(F.col("baggage_status") == "MISROUTED").alias("misrouted"))
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("bag_count"),
            F.count_if("misrouted").alias("misrouted_count"),
        )
    )
    facts_df = with_capacity_df.join(bag_counts_df, "flight_id", "left").fillna(
        0, bag_counts_df.columns[1:]
    )
    return facts_df.select(marts.flight_date(), *flight_columns, *_MEASURES)


def join_facts_with_dimensions(lake: Lakehouse) -> DataFrame:
    """Join the stored fact table to its dimension tables."""
    airports, airlines, routes = (lake.table(spec).read() for spec in _DIMENSIONS)
    locations_df = airports.select("airport_code", "city", "country")
    lookup_dfs = [
        airlines.select("airline_code", "airline_name"),
        *(
            locations_df.toDF(f"{role}_airport", f"{role}_city", f"{role}_country")
            for role in ("origin", "destination")
        ),
        routes.select("route_id", "distance_miles"),
    ]
    flights = lake.table(layout.FLIGHT_FACTS).read()
    for lookup_df in lookup_dfs:
        flights = enrich(flights, lookup_df, lookup_df.columns[:1])
    dimension_columns = (name for lookup_df in lookup_dfs for name in lookup_df.columns)
    return flights.select(
        "flight_id",
        "flight_date",
        "status",
        "delay_minutes",
        *dimension_columns,
        "aircraft_id",
        *_MEASURES,
    )
