"""Evaluate predictions against a baseline that always predicts the training mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_mse_metrics(
    scored: DataFrame,
    label_col: str,
    prediction_col: str,
    weight_col: str | None = None,
) -> dict[str, float | None]:
    """Compute the row count, label mean, model MSE and baseline MSE of the ``training`` and ``held_out`` splits.

    ``weight_col``, if given, holds frequency weights: the number of original rows that each row represents.
    """
    actual = F.col(label_col).cast("double")
    held_out = F.col("held_out")
    weight = F.col(weight_col) if weight_col else F.lit(1)

    def mean(value: Column, in_split: Column) -> Column:
        return F.sum(F.when(in_split, value * weight)) / F.sum(
            F.when(in_split & value.isNotNull(), weight)
        )

    training_mean = mean(actual, ~held_out)

    def build_metrics(split: str, in_split: Column) -> list[Column]:
        split_mean = mean(actual, in_split)
        variance = (
            mean(actual**2, in_split) - split_mean**2
            if weight_col
            else F.var_pop(F.when(in_split, actual))
        )
        return [
            F.coalesce(F.sum(F.when(in_split, weight)), F.lit(0)).alias(
                f"{split}_rows"
            ),
            split_mean.alias(f"{split}_mean"),
            mean((actual - F.col(prediction_col)) ** 2, in_split).alias(f"{split}_mse"),
            (variance + (split_mean - training_mean) ** 2).alias(
                f"{split}_baseline_mse"
            ),
        ]

    return (
        scored.agg(
            *build_metrics("training", ~held_out), *build_metrics("held_out", held_out)
        )
        .first()
        .asDict()
    )
