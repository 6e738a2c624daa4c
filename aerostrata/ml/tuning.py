"""Tune the delay classifier's hyperparameters with walk-forward validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.ml import classifier, registry, training
from aerostrata.ml.classifier import Hyperparameters
from aerostrata.operators.frames import literal_rows, union_all
from aerostrata.operators.materialize import checkpoint
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import flight_date
from aerostrata.session import run_concurrently

CANDIDATES = (
    Hyperparameters(),
    Hyperparameters(regularization=1e-2),
    Hyperparameters(interactions=("status*departure_hour", "status*airline_code")),
    Hyperparameters(family="naive_bayes", regularization=1.0),
)

_REPORTED_METRICS = (
    "training_rows",
    "held_out_rows",
    "held_out_auc",
    "held_out_mse",
    "held_out_baseline_mse",
)

_REPORT_SCHEMA = (
    "family string, regularization double, interactions string, weeks_back int, training_rows bigint, "
    "held_out_rows bigint, held_out_auc double, held_out_mse double, baseline_mse double, is_best boolean"
)


@dataclass(frozen=True)
class Trial:
    """A ``model`` trained with ``settings`` on data before a holdout week, and its ``quality`` metrics on that week."""

    settings: Hyperparameters
    weeks_back: int
    model: PipelineModel
    quality: dict[str, float | None]

    @property
    def squared_error(self) -> float:
        """The sum of squared errors over the holdout week."""
        return self.quality["held_out_rows"] * (self.quality["held_out_mse"] or 0)


def try_on_week(
    rows: DataFrame, candidates: Sequence[Hyperparameters], weeks_back: int
) -> list[Trial]:
    """Train each candidate on the ``rows`` before a holdout week and evaluate it on that week.

    Candidates with the same features share a training set. The input is pre-aggregated so no trial rescans ``rows``.
    """
    features = (
        *classifier.FEATURES,
        *(interaction for params in candidates for interaction in params.interactions),
    )

    def build_split(condition: Column, held_out: bool) -> DataFrame:
        weighted_df = training.collapse_to_weighted_rows(
            rows.filter(condition), features, "is_delayed"
        )
        return checkpoint(weighted_df).withColumn("held_out", F.lit(held_out))

    train_df = build_split(F.col("weeks_back") > weeks_back, False)
    holdout_df = build_split(F.col("weeks_back") == weeks_back, True)
    training_sets = {
        interactions: classifier.build_training_set(train_df, interactions)
        for interactions in {params.interactions for params in candidates}
    }
    # Evaluation uses the training rows only for the baseline, so per-label counts are enough.
    label_counts_df = checkpoint(
        training.collapse_to_weighted_rows(train_df, (), "is_delayed", "held_out")
    )

    def run_trial(params: Hyperparameters) -> Trial:
        model = params.fit(training_sets[params.interactions])
        scored_df = checkpoint(
            classifier.score(model, holdout_df).select(
                *label_counts_df.columns, "delay_probability"
            )
        )
        return Trial(
            params,
            weeks_back,
            model,
            classifier.quality(union_all([scored_df, label_counts_df])),
        )

    return run_concurrently(
        rows.sparkSession, (partial(run_trial, params) for params in candidates)
    )


def delay_model_tuning(
    spark: SparkSession,
    location: str,
    candidates: Sequence[Hyperparameters] = CANDIDATES,
    weeks: int = 3,
) -> DataFrame:
    """Evaluate each candidate on each of the last ``weeks``, training only on earlier data, and save the best.

    The best candidate has the lowest total holdout squared error. Its most recent model is registered as the latest
    version of the delay classifier. Returns one row per candidate and week; ``weeks_back`` is 0 for the latest week,
    and ``regularization`` is null when it is derived from the training row count.
    """
    datasets = Datasets(spark, location)
    features_df = training.with_weeks_back(
        datasets.delay_features(), flight_date(), weeks
    )
    trials_by_week = run_concurrently(
        spark,
        (partial(try_on_week, features_df, candidates, week) for week in range(weeks)),
    )
    best_trial, *_ = min(
        zip(*trials_by_week),
        key=lambda trials: sum(trial.squared_error for trial in trials),
    )
    registry.save(
        datasets.lake, classifier.MODEL_NAME, best_trial.model, best_trial.quality
    )

    def to_report_row(trial: Trial) -> tuple:
        params = trial.settings
        metrics = (trial.quality[name] for name in _REPORTED_METRICS)
        param_values = (
            params.family,
            params.regularization,
            ",".join(params.interactions),
        )
        return (
            *param_values,
            trial.weeks_back,
            *metrics,
            params == best_trial.settings,
        )

    return literal_rows(
        spark,
        [to_report_row(trial) for trials in trials_by_week for trial in trials],
        _REPORT_SCHEMA,
    )
