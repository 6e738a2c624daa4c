"""Graph analyses of the route network: shortest paths, reachability, centrality and connected components."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.geo import great_circle_miles
from aerostrata.functions.measures import total
from aerostrata.functions.parsing import code, int32, text
from aerostrata.operators import graphs
from aerostrata.operators.frames import union_all
from aerostrata.operators.materialize import checkpoint
from aerostrata.plans import feeds
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import ROUTE, expected

MIN_CONNECTION_TIME = timedelta(minutes=30)


def route_shortest_paths(spark: SparkSession, location: str) -> DataFrame:
    """Compute all-pairs shortest paths over the route list by scheduled flying time, with each path's leg count."""
    routes = Datasets(spark, location).bronze(feeds.ROUTES)
    edges = routes.select(
        code(F.col("origin_airport")).alias("source"),
        code(F.col("destination_airport")).alias("target"),
        int32(F.col("scheduled_duration_minutes")).alias("cost"),
    )
    paths = graphs.shortest_paths(edges.filter("cost >= 1"))
    return paths.toDF(
        "origin_airport", "destination_airport", "total_minutes", "leg_count"
    )


def route_list_audit(spark: SparkSession, location: str) -> DataFrame:
    """Audit each listed route ID against the flights that reference it and the coordinates of its airports.

    Duplicate listings fan out feature rows. ``off_route_count`` counts flights whose airports match no listing for the
    ID. A distance below the great-circle distance is invalid. If a route has several distances, the maximum is shown.
    """
    datasets = Datasets(spark, location)
    flight_counts = (
        datasets.operated_flights()
        .groupBy("route_id", *ROUTE)
        .agg(F.count("*").alias("flights"))
    )
    max_distances = [
        F.max(name).alias(name) for name in ("distance_miles", "great_circle_miles")
    ]
    return (
        union_all(
            [
                _with_great_circle_distance(
                    datasets.bronze(feeds.ROUTES), datasets.bronze(feeds.AIRPORTS)
                ),
                flight_counts,
            ]
        )
        .groupBy("route_id", *ROUTE)
        .agg(
            F.count_if(F.isnull("flights")).alias("listings"),
            total("flights").alias("flights"),
            *max_distances,
        )
        .groupBy("route_id")
        .agg(
            F.sum("listings").alias("listing_count"),
            F.sum("flights").alias("flight_count"),
            total(F.when(F.col("listings") == 0, F.col("flights"))).alias(
                "off_route_count"
            ),
            *max_distances,
        )
        .filter("route_id IS NOT NULL AND listing_count > 0")
    )


def airport_pagerank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each airport's PageRank in the network of operated flights, with edges weighted by flight count."""
    edges = (
        _load_flight_edges(spark, location)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return graphs.page_rank(edges).toDF("airport_code", "departure_count", "score")


def airline_network_components(spark: SparkSession, location: str) -> DataFrame:
    """Find the connected components of each airline's network, each identified by its minimum airport code."""
    edges = _load_flight_edges(spark, location).dropna(subset="airline_code")
    components = graphs.connected_components(edges, ["airline_code"])
    sizes = components.groupBy("airline_code", "component").agg(
        F.count("*").alias("component_size")
    )
    return components.join(sizes, ["airline_code", "component"]).selectExpr(
        "airline_code",
        "node AS airport_code",
        "component AS component_id",
        "component_size",
    )


def earliest_arrival_from_hub(
    spark: SparkSession, location: str, transfer: timedelta = MIN_CONNECTION_TIME
) -> DataFrame:
    """Return the earliest delay-adjusted arrival at each airport reachable from the busiest one, per start date."""
    timetable = checkpoint(
        _load_flight_edges(spark, location)
        .filter("scheduled_arrival_utc > scheduled_departure_utc")
        .groupBy(
            "source", "target", expected("scheduled_departure_utc").alias("departure")
        )
        .agg(
            F.min(expected("scheduled_arrival_utc")).alias("arrival"),
            F.count("*").alias("flights"),
        )
    )
    departure_counts = timetable.groupBy("source").agg(
        F.sum("flights").alias("flights")
    )
    hub = departure_counts.agg(
        F.min_by("source", F.struct(-F.col("flights"), "source"))
    ).first()[0]

    first_legs = timetable.filter(F.col("source") == hub).withColumn(
        "journey", F.to_date("departure")
    )
    arrivals = graphs.earliest_arrivals(first_legs, timetable, transfer).filter(
        F.col("target") != hub
    )
    return arrivals.select(F.lit(hub).cast("string"), *arrivals.columns).toDF(
        "hub_airport", "start_date", "airport_code", "earliest_arrival_utc", "leg_count"
    )


def _load_flight_edges(spark: SparkSession, location: str) -> DataFrame:
    flights = Datasets(spark, location).operated_flights()
    return flights.withColumnsRenamed(
        {"origin_airport": "source", "destination_airport": "target"}
    )


def _with_great_circle_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Standardize the route list and add the ``great_circle_miles`` between each origin and destination."""
    coordinates = (
        airports.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .groupBy(code(F.col("airport_code")))
        .agg(F.max(F.struct("latitude", "longitude")))
    )
    clean_routes = routes.select(
        text(F.col("route_id")).alias("route_id"),
        *(
            code(F.col(airport_column)).alias(airport_column)
            for airport_column in ROUTE
        ),
        int32(F.col("distance_miles")).alias("distance_miles"),
    )
    return (
        clean_routes.join(
            coordinates.toDF("origin_airport", "start"), "origin_airport", "left"
        )
        .join(
            coordinates.toDF("destination_airport", "end"),
            "destination_airport",
            "left",
        )
        .select(
            *clean_routes.columns,
            great_circle_miles(F.col("start"), F.col("end")).alias(
                "great_circle_miles"
            ),
        )
    )
