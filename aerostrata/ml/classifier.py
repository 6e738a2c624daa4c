"""Predict whether a flight report will show a delay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.ml import registry, training
from aerostrata.ml.evaluation import compute_mse_metrics
from aerostrata.operators.materialize import checkpoint
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import flight_date
from aerostrata.sources.tables import Lakehouse

MODEL_NAME = "delay_classifier"

FEATURES = ("status", *training.SCHEDULE_AND_WEATHER)

# Regularization halves the coefficient of a token that appears in about this many training rows.
PRIOR_ROWS = 200


@dataclass(frozen=True)
class Hyperparameters:
    """Training configuration for the classifier.

    Attributes:
        family: ``logistic_regression`` or ``naive_bayes``.
        regularization: The L2 penalty for logistic regression, or the additive smoothing for naive Bayes. Derived
            from the number of training rows by default.
        interactions: Feature crosses, such as ``status*departure_hour``, that get their own coefficients.
    """

    family: str = "logistic_regression"
    regularization: float | None = None
    interactions: tuple[str, ...] = ()

    def fit(self, training_set: training.TrainingSet) -> PipelineModel:
        """Train a model. Both model families support any number of tokens."""
        reg_strength = (
            training_set.penalty(PRIOR_ROWS)
            if self.regularization is None
            else self.regularization
        )
        if self.family == "logistic_regression":
            return training_set.fit(
                LogisticRegression(regParam=reg_strength, **training.SOLVER_OPTIONS)
            )
        if self.family == "naive_bayes":
            return training_set.fit(NaiveBayes(smoothing=reg_strength))
        raise ValueError(f"unknown model family {self.family}")


def build_training_set(
    rows: DataFrame, interactions: tuple[str, ...] = ()
) -> training.TrainingSet:
    """Build the classifier's training set from feature ``rows``."""
    return training.TrainingSet(
        rows, (*FEATURES, *interactions), "is_delayed", anchors=(0.0, 1.0)
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``delay_probability`` to a batch or streaming DataFrame of features."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features).select(
        *features.columns, probability.alias("delay_probability")
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Compute model and baseline MSE and the held-out ROC AUC from scored rows, which may be weighted."""
    weight_col = training.WEIGHT if training.WEIGHT in scored.columns else None
    metrics = compute_mse_metrics(scored, "is_delayed", "delay_probability", weight_col)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="delay_probability", labelCol="is_delayed"
    )
    if weight_col:
        evaluator.setWeightCol(weight_col)
    has_both_labels = 0 < (metrics["held_out_mean"] or 0) < 1
    return {
        **metrics,
        "held_out_auc": (
            evaluator.evaluate(scored.filter("held_out")) if has_both_labels else None
        ),
    }


def train_and_save(
    lake: Lakehouse, features: DataFrame, params: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Train on all but the last week of ``features``, save the model and return scores for all rows with a date.

    Duplicates are collapsed into weighted rows for fitting and evaluation, since identical features score the same.
    """
    split_df = training.hold_out_last_week(features, flight_date())
    train_df, held_out_df = (
        training.collapse_to_weighted_rows(
            split_df.filter(predicate), (*FEATURES, *params.interactions), "is_delayed"
        )
        for predicate in ("NOT held_out", "held_out")
    )
    train_df = checkpoint(train_df)
    model = params.fit(build_training_set(train_df, params.interactions))
    weighted_df = train_df.withColumn("held_out", F.lit(False)).union(
        held_out_df.withColumn("held_out", F.lit(True))
    )
    output_cols = ("held_out", "is_delayed", "delay_probability")
    registry.save(
        lake,
        MODEL_NAME,
        model,
        quality(
            checkpoint(score(model, weighted_df).select(*output_cols, training.WEIGHT))
        ),
    )
    return score(model, split_df).select("event_id", *output_cols)


def delay_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Train and save the classifier on the gold features, then score every feature row that has a date."""
    datasets = Datasets(spark, location)
    return train_and_save(datasets.lake, datasets.delay_features())
