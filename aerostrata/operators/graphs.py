"""Graph algorithms implemented as iterative joins. Each runs to convergence, with no limit on path length.

Edges are DataFrames with ``source`` and ``target`` columns. Each pass is checkpointed, which truncates the query
plan and allows the pass to be retried after executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.operators.frames import union_all
from aerostrata.operators.joins import enrich
from aerostrata.operators.materialize import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_measure,
)

_RANK_STEPS_PER_CHECKPOINT = 12


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum total ``cost``, and the fewest ``hops`` at that cost.

    Edges must have a positive ``cost``.
    """
    min_cost = F.min("cost").cast("bigint").alias("cost")
    direct_df = checkpoint(
        edges_df.filter("source != target").groupBy("source", "target").agg(min_cost)
    )
    next_hops_df = broadcast_if_small(direct_df.toDF("target", "beyond", "step"))

    def extend_paths(paths_df: DataFrame, _: DataFrame) -> DataFrame:
        extended_df = paths_df.join(next_hops_df, "target").filter("source != beyond")
        return extended_df.selectExpr(
            "source", "beyond AS target", "cost + step AS cost", "hops + 1 AS hops"
        )

    return _relax(
        direct_df.withColumn("hops", F.lit(1)),
        ["source", "target"],
        ["cost", "hops"],
        extend_paths,
    )


def connected_components(edges_df: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its weakly connected ``component``, identified by the smallest node in it.

    Each value of ``graph_keys`` defines a separate graph; all are processed together. Labels propagate along edges
    and by pointer jumping (a node takes its label's label), so a long chain needs far fewer iterations than edges.
    """
    reversed_df = edges_df.select(
        *graph_keys, F.col("target").alias("source"), F.col("source").alias("target")
    )
    undirected_df = checkpoint(
        edges_df.select(*reversed_df.columns)
        .union(reversed_df)
        .distinct()
        .withColumnRenamed("source", "node")
    )
    neighbours_df = broadcast_if_small(undirected_df)

    def propagate_labels(frontier_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        neighbour_updates_df = frontier_df.join(neighbours_df, [*graph_keys, "node"])
        children_df = labels_df.select(
            *graph_keys, F.col("component").alias("node"), F.col("node").alias("target")
        )
        child_updates_df = children_df.join(labels_df, [*graph_keys, "node"])
        return neighbour_updates_df.unionByName(child_updates_df).select(
            *graph_keys, F.col("target").alias("node"), "component"
        )

    initial_labels_df = undirected_df.select(
        *graph_keys, "node", F.least("node", "target").alias("component")
    )
    return _relax(
        initial_labels_df, [*graph_keys, "node"], ["component"], propagate_labels
    )


def earliest_arrivals(
    first_legs_df: DataFrame, timetable_df: DataFrame, min_transfer_time: timedelta
) -> DataFrame:
    """Find each ``journey``'s earliest ``arrival`` at every ``target``, breaking ties by fewest ``hops``.

    Args:
        first_legs_df: The possible first legs, with ``journey``, ``target`` and ``arrival``.
        timetable_df: Scheduled edges: ``source``, ``target``, ``departure`` and ``arrival``. Read once per iteration.
        min_transfer_time: The minimum time between an arrival and the next departure.

    Waiting is allowed, so only the earliest arrival at each node needs extending. It is joined to individual
    departures for the same day only; later days use a pre-aggregated row per edge and day.
    """
    timetable_df = timetable_df.withColumn("day", F.to_date("departure"))
    daily_arrivals_df = checkpoint(
        timetable_df.groupBy("source", "target", "day").agg(
            F.min("arrival").alias("arrival")
        )
    )
    edges_df = broadcast_if_small(
        daily_arrivals_df.select("source", "target").distinct()
    )
    later_days_window = (
        Window.partitionBy("source", "target")
        .orderBy(F.unix_date("day").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def extend_journeys(frontier_df: DataFrame, _: DataFrame) -> DataFrame:
        earliest_departure = F.col("arrival") + min_transfer_time
        transfers_df = frontier_df.select(
            "journey",
            F.col("target").alias("source"),
            earliest_departure.alias("ready"),
            F.to_date(earliest_departure).alias("day"),
            (F.col("hops") + 1).alias("hops"),
        )
        same_day_df = timetable_df.join(
            broadcast_if_small(transfers_df), ["source", "day"]
        ).filter("departure >= ready")
        later_days_df = (
            union_all([transfers_df.join(edges_df, "source"), daily_arrivals_df])
            .withColumn("arrival", F.min("arrival").over(later_days_window))
            .dropna(subset=["hops", "arrival"])
        )
        return union_all([same_day_df, later_days_df])

    return _relax(
        first_legs_df.withColumn("hops", F.lit(1)),
        ["journey", "target"],
        ["arrival", "hops"],
        extend_journeys,
    )


def page_rank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` and total outgoing edge weight, ``out_weight``.

    Edges must have a positive ``weight``. Scores sum to 1, with a total error of at most ``tolerance``. Dangling
    nodes distribute their score uniformly across all nodes; since that only rescales the solution, it is handled by
    the final normalization.
    """
    edges_df = checkpoint(edges_df)
    endpoints_df = union_all(
        [
            edges_df.selectExpr("source AS node", "weight"),
            edges_df.selectExpr("target AS node", "0 AS weight"),
        ]
    )
    nodes_df = checkpoint(
        endpoints_df.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    weighted_edges_df = enrich(
        edges_df.withColumnRenamed("source", "node"), nodes_df, ["node"], "inner"
    )
    # Add zero-weight self-loops so that nodes without incoming edges are not dropped.
    transitions_df = broadcast_if_small(
        weighted_edges_df.selectExpr(
            "node", "target", "weight / out_weight AS share"
        ).union(nodes_df.selectExpr("node", "node AS target", "0D AS share"))
    )
    target = F.col("target").alias("node")
    score = (1 - damping + damping * F.expr("sum(score * share)")).alias("score")

    # Each batch of iterations shrinks the error by this factor, so the change in scores gives an error bound.
    contraction = damping**_RANK_STEPS_PER_CHECKPOINT
    ranks_df = nodes_df.withColumn("score", F.lit(1.0))
    for batch_index in count():
        scores_df = ranks_df
        for _ in range(_RANK_STEPS_PER_CHECKPOINT):
            scores_df = (
                scores_df.join(transitions_df, "node").groupBy(target).agg(score)
            )
        ranks_df, (l1_delta, total_score) = checkpoint_and_measure(
            union_all(
                [
                    scores_df,
                    ranks_df.selectExpr("node", "out_weight", "score AS before"),
                ]
            )
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("out_weight", "score", "before"))
            ),
            F.array(F.sum(F.abs(F.col("score") - F.col("before"))), F.sum("score")),
        )
        if (
            total_score is None
            or 2 * l1_delta * contraction / (1 - contraction) <= tolerance * total_score
        ):
            return ranks_df.select(
                "node",
                "out_weight",
                (F.col("score") / F.lit(total_score).cast("double")).alias("score"),
            )
        if batch_index % 2:
            # Power extrapolation (Haveliwala et al., 2003) cancels the slowest-decaying error, due to isolated cycles.
            ranks_df = ranks_df.withColumn(
                "score",
                (F.col("score") - contraction * F.col("before")) / (1 - contraction),
            )


def _relax(
    initial_df: DataFrame,
    keys: Sequence[str],
    cost_columns: Sequence[str],
    expand_frontier: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run relaxation to convergence, keeping the lexicographic minimum of ``cost_columns`` per key.

    ``expand_frontier`` builds new candidates from the rows improved in the last iteration and all current best rows.
    """
    columns = [*keys, *cost_columns]
    candidates_df = initial_df.select(*columns, F.lit(True).alias("_improved"))
    while True:
        # False sorts first, so a candidate that ties the current best does not count as an improvement.
        min_cost_df = candidates_df.groupBy(*keys).agg(
            F.min(F.struct(*cost_columns, "_improved")).alias("_least")
        )
        best_df, improved_count = checkpoint_and_measure(
            min_cost_df.select(*keys, "_least.*"), F.count_if("_improved")
        )
        if not improved_count:
            return best_df.drop("_improved")
        expanded_df = expand_frontier(
            best_df.filter("_improved").select(*columns), best_df.select(*columns)
        )
        candidates_df = best_df.withColumn("_improved", F.lit(False)).union(
            expanded_df.select(*columns, F.lit(True))
        )
