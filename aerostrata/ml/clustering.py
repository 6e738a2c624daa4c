"""Cluster routes by their delay distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.materialize import checkpoint
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import ROUTE, is_delayed
from aerostrata.session import run_concurrently

SEVERE_DELAY_MINUTES = 60

# K-means can converge to a poor local optimum, so run it with several seeds.
_SEEDS = (1, 2, 3, 4)
_MAX_PASSES = 1000


def route_delay_clusters(
    spark: SparkSession, location: str, clusters: int = 4
) -> DataFrame:
    """Return each route's shares of on-time, moderately delayed and severely delayed flights, and its cluster."""
    is_severe = F.col("delay_minutes") > SEVERE_DELAY_MINUTES
    buckets = {
        "on_time_share": ~is_delayed(),
        "moderate_share": is_delayed() & ~is_severe,
        "severe_share": is_severe,
    }
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in buckets.items()
    )
    flights = Datasets(spark, location).operated_flights()
    routes = checkpoint(
        flights.groupBy(*ROUTE).agg(F.count("*").alias("flight_count"), *shares)
    )
    return _assign_clusters(
        routes.withColumn("profile", F.array(*buckets)), clusters
    ).select(*routes.columns, "cluster_id")


def _assign_clusters(rows: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id`` using k-means on ``profile``. With too few distinct profiles, each gets its own cluster."""
    profiles = rows.select("profile").distinct()
    if profiles.count() <= clusters:
        sorted_profiles = profiles.agg(
            F.sort_array(F.collect_list("profile")).alias("profiles")
        )
        return rows.join(
            sorted_profiles.select(
                F.posexplode("profiles").alias("cluster_id", "profile")
            ),
            "profile",
        )

    features = rows.withColumn("features", array_to_vector(F.col("profile")))
    options = {
        "k": clusters,
        "tol": 0.0,
        "maxIter": _MAX_PASSES,
        "predictionCol": "cluster_id",
    }
    estimators = (KMeans(seed=seed, **options) for seed in _SEEDS)
    models = run_concurrently(
        rows.sparkSession,
        (partial(estimator.fit, features) for estimator in estimators),
    )
    converged = [model for model in models if model.summary.numIter < _MAX_PASSES]
    if not converged:
        raise RuntimeError(
            f"k-means did not converge in {_MAX_PASSES} passes from any seed"
        )
    best_model = min(
        converged,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(features)
