"""Feature preparation and the time-based train/holdout split shared by all delay models.

Each feature is encoded as one token, such as ``origin_airport=XYZ`` or ``wind_speed_mph=2``, with continuous values
bucketed, and a model learns one weight per token. Nulls and outliers therefore become ordinary tokens, and
categories not seen during training are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.base import Predictor
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.measures import total
from aerostrata.operators.frames import literal_rows
from aerostrata.operators.materialize import checkpoint, checkpoint_and_measure
from aerostrata.plans.marts import (
    CALENDAR_FEATURES,
    ROUTE,
    ROUTE_FEATURES,
    WEATHER_FEATURES,
)
from aerostrata.session import new_scratch_path

SCHEDULE_AND_WEATHER = (
    "airline_code",
    *ROUTE,
    *CALENDAR_FEATURES,
    *ROUTE_FEATURES,
    *WEATHER_FEATURES,
)

# Bucket width for each continuous feature, in that feature's unit.
BAND_WIDTHS = {
    "distance_miles": 500,
    "scheduled_duration_minutes": 60,
    "temperature_f": 16,
    "wind_speed_mph": 8,
    "visibility_miles": 2,
    "precipitation_inches": 0.2,
}

HELD_OUT_DAYS = 7

# Column holding the number of input rows that an aggregated row represents.
WEIGHT = "_row_count"

# Options for L-BFGS, whose memory use is linear in vocabulary size. It usually converges in a few dozen iterations.
SOLVER_OPTIONS = {"standardization": False, "tol": 1e-5, "maxIter": 10_000}

# Each feature's tokens are collinear with the intercept, so the weights are not unique without regularization.
_MIN_PENALTY = 1e-5

# Never appears in the data; ensures the vocabulary is not empty.
_PLACEHOLDER_TOKEN = "spare"
_ANCHOR_WEIGHT = 1e-6


def with_weeks_back(rows: DataFrame, date: Column, weeks: int = 1) -> DataFrame:
    """Checkpoint ``rows`` and add ``weeks_back``: 0 for the latest seven distinct dates, 1 for the prior seven, etc.

    The value is capped at ``weeks`` and is null for null dates.
    """
    epoch_day = F.unix_date(date)
    checkpointed_df, distinct_days = checkpoint_and_measure(
        rows, F.sort_array(F.collect_set(epoch_day), asc=False)
    )
    weeks_back = F.when(epoch_day.isNotNull(), 0)
    for week_end_day in distinct_days[HELD_OUT_DAYS::HELD_OUT_DAYS][:weeks]:
        weeks_back += (epoch_day <= week_end_day).cast("int")
    return checkpointed_df.withColumn("weeks_back", weeks_back)


def hold_out_last_week(rows: DataFrame, date: Column) -> DataFrame:
    """Drop rows with null dates, checkpoint the rest, and flag the latest seven distinct dates as ``held_out``."""
    with_weeks_df = with_weeks_back(rows.filter(date.isNotNull()), date)
    return with_weeks_df.withColumn("held_out", F.col("weeks_back") == 0).drop(
        "weeks_back"
    )


def build_tokenizer(features: Sequence[str]) -> SQLTransformer:
    """Build the stage that adds ``tokens``. A feature is a column name, or an interaction of names joined by ``*``."""
    return SQLTransformer(
        statement=f"SELECT *, array({', '.join(map(_token_sql, features))}) AS tokens FROM __THIS__"
    )


def token_feature_name(token_column: str) -> Column:
    """Extract the feature name from the token in ``token_column``."""
    return F.substring_index(token_column, "=", 1)


def collapse_to_weighted_rows(
    rows: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Group by ``features`` and ``extra_columns``, setting ``WEIGHT`` to the row count or sum of existing weights."""
    columns = dict.fromkeys(
        name for feature in (*features, *extra_columns) for name in feature.split("*")
    )
    return rows.groupBy(*columns).agg(
        (F.sum(WEIGHT) if WEIGHT in rows.columns else F.count("*")).alias(WEIGHT)
    )


class TrainingSet:
    """Weighted feature vectors that can be reused to fit multiple estimators.

    Rows with the same features and target are aggregated, so an optimizer iteration is much cheaper than a full scan.

    Args:
        rows: The training rows, or their checkpointed output from :func:`collapse_to_weighted_rows`.
        features: See :func:`build_tokenizer`.
        target: The column to predict.
        anchors: Labels to add as synthetic rows with no features and negligible weight, so that a model can still
            be fitted when the input is empty or has only one label.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        anchors: Sequence[float],
    ):
        if WEIGHT in rows.columns:
            self._row_count = rows.agg(total(WEIGHT)).first()[0]
        else:
            rows, self._row_count = checkpoint_and_measure(
                collapse_to_weighted_rows(rows, features, target), total(WEIGHT)
            )
        weighted_df = rows.withColumns(
            {"label": F.col(target), "weight": F.col(WEIGHT)}
        )
        anchor_df = literal_rows(
            rows.sparkSession,
            [([], label, _ANCHOR_WEIGHT) for label in anchors],
            "tokens array<string>, label double, weight double",
        )
        self._tokenizer = build_tokenizer(features)
        tokenized_df = (
            self._tokenizer.transform(weighted_df)
            .select(*anchor_df.columns)
            .union(anchor_df)
        )
        self._encoder = CountVectorizerModel.from_vocabulary(
            _vocabulary(tokenized_df), "tokens", "features"
        )
        self._vectors = checkpoint(self._encoder.transform(tokenized_df).drop("tokens"))

    def penalty(self, prior_strength: float) -> float:
        """Return the L2 penalty equivalent to a fixed prior, so smaller training sets are regularized more strongly."""
        return max(prior_strength / (self._row_count + 1), _MIN_PENALTY)

    def fit(self, estimator: Predictor) -> PipelineModel:
        """Fit ``estimator`` and return a pipeline of the feature stages followed by the fitted model."""
        model = estimator.fit(self._vectors, {estimator.weightCol: "weight"})
        return PipelineModel(
            [
                self._tokenizer,
                self._encoder,
                _strip_training_summary(model, self._vectors.sparkSession),
            ]
        )


def _vocabulary(tokenized_df: DataFrame) -> list[str]:
    """Collect all distinct tokens, with no minimum frequency. The result has one entry per model weight."""
    tokens = tokenized_df.select(F.explode("tokens")).distinct().collect()
    return [_PLACEHOLDER_TOKEN, *sorted(token for (token,) in tokens)]


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload ``model`` to drop its training summary, which holds the session and breaks task serialization."""
    path = new_scratch_path(spark, "model")
    model.save(path)
    return type(model).load(path)


def _token_sql(feature: str) -> str:
    """Build the SQL expression for a feature's token."""
    values = (
        f"floor({name} / {BAND_WIDTHS[name]}D)" if name in BAND_WIDTHS else name
        for name in feature.split("*")
    )
    values_sql = ", ".join(f"coalesce(string({value}), '?')" for value in values)
    return f"concat_ws('=', '{feature}', {values_sql})"
