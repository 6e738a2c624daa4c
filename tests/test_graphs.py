"""Tests for graph algorithms and network reports against brute-force reference implementations."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from aerostrata.operators import graphs
from aerostrata.reports import network
from aerostrata.sql import build_definition_query
from tests.comparison import records, run_sql, collect_sorted_tuples
from tests.made_up import at, flight, make_df, format_feed_timestamp, write_extracts


def exact_page_rank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((source, target), 0) for source in nodes] for target in nodes],
        dtype=float,
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def test_page_rank_handles_dangling_node_disconnected_component_and_cycle(spark):
    weights = {("a", "b"): 5, ("b", "a"): 1, ("b", "c"): 2, ("d", "a"): 1}
    weights |= {("x", "y"): 3, ("y", "x"): 1, ("x", "z"): 1, ("z", "x"): 1}
    weights |= {("d", "p"): 1, ("p", "q"): 1, ("q", "r"): 1, ("r", "p"): 1}
    edges_df = make_df(
        spark,
        "source string, target string, weight int",
        [(*edge, n) for edge, n in weights.items()],
    )
    assert dict(
        collect_sorted_tuples(graphs.page_rank(edges_df), "node", "score")
    ) == pytest.approx(exact_page_rank(weights), abs=1e-9)


def test_airport_pagerank(spark, awkward, as_if_large):
    flights = records(run_sql(awkward, build_definition_query("operated_flights")))
    weights = Counter(
        (row["origin_airport"], row["destination_airport"]) for row in flights
    )
    ranked_df = network.airport_pagerank(spark, awkward)
    assert dict(
        collect_sorted_tuples(ranked_df, "airport_code", "score")
    ) == pytest.approx(exact_page_rank(weights), abs=1e-9)
    assert dict(
        collect_sorted_tuples(ranked_df, "airport_code", "departure_count")
    ) == Counter(row["origin_airport"] for row in flights)


def test_shortest_paths_breaks_ties_by_fewest_hops(spark):
    edges = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("a", "c", 2),
        ("a", "c", 7),
        ("c", "d", 1),
        ("a", "d", 9),
        ("d", "d", 1),
    ]
    paths_df = graphs.shortest_paths(
        make_df(spark, "source string, target string, cost int", edges)
    )
    assert collect_sorted_tuples(
        paths_df.filter("source = 'a'"), "target", "cost", "hops"
    ) == [("b", 1, 1), ("c", 2, 1), ("d", 3, 2)]


def test_connected_components_labels_long_chains_per_graph(spark):
    chain = [("one", f"n{i + 1:02}", f"n{i:02}") for i in range(40)]
    edges_df = make_df(
        spark,
        "graph string, source string, target string",
        [*chain, ("two", "n05", "n09")],
    )
    components_df = graphs.connected_components(edges_df, ["graph"])
    assert Counter(collect_sorted_tuples(components_df, "graph", "component")) == {
        ("one", "n00"): 41,
        ("two", "n05"): 2,
    }


def test_earliest_arrival_matches_exhaustive_search(spark, awkward):
    legs = sorted(
        (
            row["expected_departure"],
            row["expected_arrival"],
            row["origin_airport"],
            row["destination_airport"],
        )
        for row in records(run_sql(awkward, build_definition_query("operated_flights")))
        if row["expected_departure"]
        and row["expected_arrival"]
        and row["expected_arrival"] > row["expected_departure"]
    )
    best = {}
    for day in {
        departure.date() for departure, _, origin, _ in legs if origin == "HUB"
    }:
        arrivals = []
        for departure, arrival, origin, destination in legs:
            connection_cutoff = departure - timedelta(minutes=30)
            leg_counts = [
                count
                for airport, time, count in arrivals
                if airport == origin and time <= connection_cutoff
            ]
            if origin == "HUB" and departure.date() == day:
                leg_counts.append(0)
            if leg_counts:
                arrivals.append((destination, arrival, min(leg_counts) + 1))
        for airport, *candidate in arrivals:
            best[day, airport] = min(candidate, best.get((day, airport), candidate))

    expected = sorted(
        ("HUB", day, airport, *result)
        for (day, airport), result in best.items()
        if airport != "HUB"
    )
    assert (
        collect_sorted_tuples(network.earliest_arrival_from_hub(spark, awkward))
        == expected
    )


def test_earliest_arrival_connects_via_later_direct_flight_to_minimize_legs(
    spark, tmp_path
):
    inbound_legs = [("H", "A", 1, 2), ("A", "B", 2.5, 3), ("H", "B", 4, 5)]
    onward_legs = [("B", "C", 5.25, 6), ("B", "D", 50, 51)]
    legs = [*inbound_legs, *onward_legs, ("H", "A", 7, 8)]
    events = [
        flight(
            event_id=str(i),
            flight_id=str(i),
            origin_airport=origin,
            destination_airport=destination,
            scheduled_departure_utc=format_feed_timestamp(departure),
            scheduled_arrival_utc=format_feed_timestamp(arrival),
        )
        for i, (origin, destination, departure, arrival) in enumerate(legs)
    ]
    arrivals_df = network.earliest_arrival_from_hub(
        spark, write_extracts(tmp_path, flight_events=events)
    )
    assert collect_sorted_tuples(
        arrivals_df, "airport_code", "earliest_arrival_utc", "leg_count"
    ) == [
        ("A", at(2), 1),
        ("B", at(3), 2),
        ("C", at(6), 3),
        ("D", at(51), 2),
    ]
