"""Compute feature attributions for the delay classifier's predictions."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.ml import classifier, registry, training
from aerostrata.operators.frames import union_all
from aerostrata.operators.joins import KeySet
from aerostrata.operators.materialize import broadcast_if_small, checkpoint
from aerostrata.plans.datasets import Datasets

# Flights with more feature rows than this are skewed keys, so they are aggregated map-side instead of in one task.
CROWDED_FLIGHT_ROWS = 10_000


def explain(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Compute each feature's contribution to the delay log-odds, per flight and overall (null ``flight_id``).

    The log-odds are additive with one term per feature, so a term minus its average is the feature's exact Shapley
    value. ``contribution`` is the mean of that value across rows and ``importance`` is its mean absolute value.
    Each distinct token is scored once, and flights are exploded to one row per feature only after the last shuffle.
    """
    tokenizer, *scoring_stages = model.stages
    tokens = tokenizer.transform(features).select(
        F.posexplode("tokens").alias("place", "token")
    )

    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("count"), F.min("place").alias("place")
    )
    single_tokens = token_counts.withColumn("tokens", F.array("token"))
    log_odds = F.log(F.col("delay_probability") / (1 - F.col("delay_probability")))
    terms = checkpoint(
        classifier.score(PipelineModel(scoring_stages), single_tokens).select(
            "place",
            "token",
            "count",
            training.token_feature_name("token").alias("feature"),
            log_odds.alias("term"),
        )
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    averages = terms.groupBy("feature").agg(
        weighted_mean(F.col("term")).alias("average")
    )
    effects = terms.join(averages, "feature").withColumn(
        "effect", F.col("term") - F.col("average")
    )
    overall = effects.groupBy("feature").agg(
        weighted_mean(F.col("effect")).alias("contribution"),
        weighted_mean(F.abs("effect")).alias("importance"),
    )
    rank_window = Window.orderBy(F.desc("importance"), "feature")
    overall = overall.select(
        F.lit(None).cast(features.schema["flight_id"].dataType).alias("flight_id"),
        "*",
        F.row_number().over(rank_window).alias("importance_rank"),
    )
    positions = dict(terms.select("feature", "place").distinct().collect())
    if not positions:
        return overall

    lookup = broadcast_if_small(effects.select("token", "effect"))
    skewed_keys = KeySet(
        features.groupBy("flight_id")
        .count()
        .filter(F.col("count") > CROWDED_FLIGHT_ROWS),
        ["flight_id"],
    )
    # Feature values take far fewer bytes than their effects, so shuffle before joining the effects.
    subsets = (
        skewed_keys.exclude(features).repartition("flight_id"),
        skewed_keys.keep(features),
    )
    return union_all(
        [
            *(
                _rank_effects_per_flight(tokenizer.transform(df), positions, lookup)
                for df in subsets
            ),
            overall,
        ]
    )


def _rank_effects_per_flight(
    tokenized: DataFrame, positions: dict[str, int], effects: DataFrame
) -> DataFrame:
    """Average and rank token ``effects`` per flight. ``positions`` maps each feature to its index in ``tokens``."""
    df = tokenized.select(
        "flight_id",
        *(F.col("tokens")[pos].alias(f"token_{pos}") for pos in positions.values()),
    )
    feature_stats = []
    for tie_break, (feature, pos) in enumerate(sorted(positions.items(), reverse=True)):
        effect_col = f"effect_{pos}"
        df = df.join(effects.toDF(f"token_{pos}", effect_col), f"token_{pos}")
        feature_stats.append(
            F.struct(
                F.avg(F.abs(effect_col)).alias("importance"),
                F.lit(tie_break).alias("tie_break"),
                F.lit(feature).alias("feature"),
                F.avg(effect_col).alias("contribution"),
            )
        )
    flights = df.groupBy("flight_id").agg(
        F.sort_array(F.array(*feature_stats), asc=False).alias("strongest_first")
    )
    ranked = flights.select("flight_id", F.posexplode_outer("strongest_first"))
    return ranked.selectExpr(
        "flight_id",
        "col.feature",
        "col.contribution",
        "col.importance",
        "pos + 1 AS importance_rank",
    )


def delay_feature_importance(spark: SparkSession, location: str) -> DataFrame:
    """Explain the latest saved classifier on the gold features, training one first if none exists."""
    datasets = Datasets(spark, location)
    features = checkpoint(datasets.delay_features())
    if not registry.latest_version(datasets.lake, classifier.MODEL_NAME):
        classifier.train_and_save(datasets.lake, features)
    return explain(registry.load(datasets.lake, classifier.MODEL_NAME), features)
