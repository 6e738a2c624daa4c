"""Streaming inference for the flight delay classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.ml import classifier, registry
from aerostrata.sources.partitioning import BY_LOAD
from aerostrata.sources.tables import Lakehouse, TableSpec
from aerostrata.streaming.runner import build_foreach_batch_writer

DELAY_SCORES = TableSpec(
    "live", "delay_scores", "The delay probability of each feature row", BY_LOAD
)

DECISION_THRESHOLD = 0.5


def delay_scores(features_df: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Score each row with the latest saved classifier and append its delay probability and prediction."""
    scores_table = lake.table(DELAY_SCORES)
    scored_df = classifier.score(
        registry.load(lake, classifier.MODEL_NAME), features_df
    ).select(
        "event_id",
        "flight_id",
        "is_delayed",
        "delay_probability",
        (F.col("delay_probability") >= DECISION_THRESHOLD)
        .cast("int")
        .alias("predicted_delayed"),
    )
    return build_foreach_batch_writer(
        scored_df, scores_table.checkpoint, scores_table.append_load
    )
