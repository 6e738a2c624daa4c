"""Exact percentiles, frequent values and least squares, without collecting a group's values in one place."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import total
from aerostrata.operators import ordered
from aerostrata.operators.materialize import checkpoint_and_measure


def compute_distribution(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    **share_conditions: Column,
) -> DataFrame:
    """Compute ``row_count``, ``average``, ``maximum`` and exact ``p<percent>`` of non-null ``column`` values per group.

    Percentiles use the nearest-rank method: the smallest value whose cumulative share reaches the percentage. They
    come from a running count over the group's histogram, which is sorted in parallel. Each entry of
    ``share_conditions`` adds the share of the group whose value satisfies that condition.
    """
    histogram_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_rows"))
    )
    weight = F.col("_rows")
    cumulative_df = ordered.scan(
        histogram_df,
        keys,
        [column],
        _up_to=ordered.running_sum(weight),
        _all=ordered.group_sum(weight),
    )
    percentiles = [
        F.min(
            F.when(100 * F.col("_up_to") >= percent * F.col("_all"), F.col(column))
        ).alias(f"p{percent}")
        for percent in percents
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.sum(weight).alias("row_count"),
        (F.sum(F.col(column) * weight) / F.sum(weight)).alias("average"),
        F.max(column).alias("maximum"),
        *percentiles,
        *(
            (total(F.when(condition, weight)) / F.sum(weight)).alias(name)
            for name, condition in share_conditions.items()
        ),
    )


def find_frequent_values(df: DataFrame, column: str, min_share: Fraction) -> DataFrame:
    """Return non-null values making up at least ``min_share`` of ``column``, with ``value_count`` and ``total_count``.

    A fixed-size sketch finds a superset of them, and only those are counted, so the long tail is never shuffled.
    """
    values_df, total_count = checkpoint_and_measure(
        df.select(column).dropna(), F.count("*")
    )
    sketch_df = values_df.freqItems([column], float(min_share / 2)).toDF("_candidates")
    # Safe to broadcast: the sketch holds at most 2 / min_share values.
    candidates_df = F.broadcast(
        sketch_df.select(F.explode("_candidates").alias(column))
    )
    return (
        values_df.join(candidates_df, column, "left_semi")
        .groupBy(column)
        .agg(
            F.count("*").alias("value_count"),
            F.lit(total_count).cast("bigint").alias("total_count"),
        )
        .filter(
            F.col("value_count") * min_share.denominator
            >= F.col("total_count") * min_share.numerator
        )
    )


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. ``coefficients`` begin with the intercept and are None if no unique fit exists."""

    row_count: int
    coefficients: list[float] | None
    r_squared: float | None


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress an integer ``target`` on integer ``features`` with an intercept, skipping rows where any is null.

    A single aggregation computes the sums of all pairwise products. The sums are exact, so collinear features are
    always detected instead of yielding huge coefficients.
    """
    terms = [F.lit(1), *(F.col(name) for name in (*features, target))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    products = (
        F.sum((terms[i].cast("bigint") * terms[j]).cast("decimal(28,0)"))
        for i, j in pairs
    )
    sums = dict(
        zip(pairs, df.dropna(subset=[*features, target]).agg(*products).first())
    )
    *equations, target_sums = [
        [Fraction(sums[min(i, j), max(i, j)] or 0) for j in range(len(terms))]
        for i in range(len(terms))
    ]

    row_count = int(equations[0][0])
    solution = _solve_normal_equations(equations)
    if solution is None:
        return LinearFit(row_count, None, None)
    ss_total = target_sums[-1] - target_sums[0] ** 2 / row_count
    ss_residual = target_sums[-1] - sum(
        coefficient * product for coefficient, product in zip(solution, target_sums)
    )
    return LinearFit(
        row_count,
        list(map(float, solution)),
        float(1 - ss_residual / ss_total) if ss_total else None,
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve by Gauss-Jordan elimination. The matrix is positive semi-definite, so a zero pivot means it is singular."""
    for index in range(len(equations)):
        if equations[index][index] == 0:
            return None
        pivot_row = [entry / equations[index][index] for entry in equations[index]]
        equations = [
            [
                entry - row[index] * pivot_entry
                for entry, pivot_entry in zip(row, pivot_row)
            ]
            for row in equations
        ]
        equations[index] = pivot_row
    return [row[-1] for row in equations]
