"""The gold layer: the operations summary for reporting and the feature tables for machine learning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.measures import total
from aerostrata.operators.frames import combine_single_rows
from aerostrata.plans import feeds, layout, marts, silver
from aerostrata.plans.datasets import Datasets
from aerostrata.session import run_concurrently
from aerostrata.sources.tables import Lakehouse


def rebuild(lake: Lakehouse) -> None:
    """Rebuild the operations summary and delay features from the current flight, weather and route tables.

    The features use the same daily partitioning as the flight events, so they are written without a shuffle.
    """
    flight_events = lake.table(layout.FLIGHT_EVENTS_CLEAN).read()
    routes = lake.table(feeds.ROUTES.table).read()
    summary_table, features_table = map(lake.table, layout.GOLD_TABLES)

    def build_features() -> None:
        weather = write_latest_weather(
            lake, lake.table(layout.WEATHER_EVENTS_CLEAN).read()
        )
        features_table.replace(
            marts.delay_features(flight_events, routes, weather, is_latest=True),
            regroup=False,
        )

    run_concurrently(
        lake.spark,
        [
            build_features,
            lambda: summary_table.replace(marts.operations_summary(flight_events)),
        ],
    )


def write_latest_weather(lake: Lakehouse, observations: DataFrame) -> DataFrame:
    """Write and return the latest clean observation per airport, so streaming jobs avoid a full weather scan."""
    latest_table = lake.table(layout.LATEST_WEATHER)
    latest_table.replace(marts.get_latest_observations(observations))
    return latest_table.read()


def compute_summary_totals(summary: DataFrame) -> DataFrame:
    """Return a single row with the summary's row count and the number of flight reports it aggregates."""
    return summary.agg(
        F.count("*").alias("summary_rows"),
        total("flight_count").alias("summarized_flights"),
    )


def compute_label_counts(features: DataFrame) -> DataFrame:
    """Return a single row with the total, delayed and on-time feature row counts."""
    delayed_count = F.count_if(F.col("is_delayed") == 1)
    return features.agg(
        F.count("*").alias("feature_rows"),
        delayed_count.alias("delayed_flights"),
        (F.count("*") - delayed_count).alias("on_time_flights"),
    )


def totals(lake: Lakehouse) -> DataFrame:
    """Return a single row with the summary totals and label counts of the stored gold tables."""
    summary_table, features_table = map(lake.table, layout.GOLD_TABLES)
    return combine_single_rows(
        compute_summary_totals(summary_table.read()),
        compute_label_counts(features_table.read()),
    )


def gold_transformations(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the gold layer from silver and return its totals. For raw extracts, silver is built first."""
    datasets = Datasets(spark, location)
    lake = datasets.lake_with_bronze(
        feeds.FLIGHT_EVENTS, feeds.WEATHER_EVENTS, feeds.ROUTES
    )
    if not datasets.is_lakehouse:
        silver.rebuild(lake, (layout.FLIGHT_EVENTS_CLEAN, layout.WEATHER_EVENTS_CLEAN))
    rebuild(lake)
    return totals(lake)


def flight_operations_summary(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the summary of report counts and delays per day, airline, route and status."""
    datasets = Datasets(spark, location)
    return datasets.store(
        layout.FLIGHT_OPERATIONS_SUMMARY,
        marts.operations_summary(datasets.flight_events()),
    )


def flight_delay_features(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the feature table of flight reports, using the latest weather at the origin airport."""
    datasets = Datasets(spark, location)
    features_df = marts.delay_features(
        datasets.flight_events(), datasets.bronze(feeds.ROUTES), datasets.weather()
    )
    return datasets.store(layout.FLIGHT_DELAY_FEATURES, features_df)


def flight_features_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the point-in-time feature table of operated flights, using the weather as of scheduled departure."""
    datasets = Datasets(spark, location)
    return datasets.store(layout.FLIGHT_FEATURES_AS_OF, datasets.departure_features())
