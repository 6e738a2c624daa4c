"""Predict and explain delay minutes using features available at departure."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.ml import registry, training
from aerostrata.ml.evaluation import compute_mse_metrics
from aerostrata.operators.frames import literal_rows
from aerostrata.operators.materialize import checkpoint
from aerostrata.operators.statistics import fit_least_squares
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import flight_date

MODEL_NAME = "delay_minutes_regressor"

FEATURES = (*training.SCHEDULE_AND_WEATHER, "weather_condition")
WEATHER_TERMS = (
    "temperature_f",
    "wind_speed_mph",
    "visibility_miles",
    "weather_severity",
)

# A prior of about 100 flights, since Spark divides the penalty by the label's standard deviation (about 25 minutes).
PRIOR_STRENGTH = 2500


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` to departure features, clipping negative predictions to zero."""
    return model.transform(features).select(
        *features.columns,
        F.greatest("prediction", F.lit(0.0)).alias("predicted_minutes")
    )


def delay_minutes_regressor(spark: SparkSession, location: str) -> DataFrame:
    """Train and save a ridge regression on all but the last week, and predict the delay of every operated flight."""
    datasets = Datasets(spark, location)
    flights = training.hold_out_last_week(datasets.departure_features(), flight_date())
    training_set = training.TrainingSet(
        flights.filter("NOT held_out"), FEATURES, "delay_minutes", anchors=(0.0,)
    )
    penalty = training_set.penalty(PRIOR_STRENGTH)
    model = training_set.fit(
        LinearRegression(regParam=penalty, solver="l-bfgs", **training.SOLVER_OPTIONS)
    )
    scored = checkpoint(
        predict(model, flights).select(
            "flight_id", "held_out", "delay_minutes", "predicted_minutes"
        )
    )
    registry.save(
        datasets.lake,
        MODEL_NAME,
        model,
        compute_mse_metrics(scored, "delay_minutes", "predicted_minutes"),
    )
    return scored


def delay_weather_regression(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the change in delay minutes per unit of each weather feature using ordinary least squares.

    The coefficients are null if the fit has no unique solution, for example when a feature is constant.
    """
    fit = fit_least_squares(
        Datasets(spark, location).departure_features(), WEATHER_TERMS, "delay_minutes"
    )
    terms = ("intercept", *WEATHER_TERMS)
    coefficients = fit.coefficients or [None] * len(terms)
    return literal_rows(
        spark,
        [
            (term, coefficient, fit.row_count, fit.r_squared)
            for term, coefficient in zip(terms, coefficients)
        ],
        "term string, coefficient double, flight_count bigint, r_squared double",
    )
