"""Reconcile row counts across layers to check that no flight report is lost or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.frames import combine_single_rows
from aerostrata.operators.materialize import checkpoint
from aerostrata.plans import feeds, layout, marts
from aerostrata.plans.cleaning import FLIGHTS
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.gold import compute_summary_totals
from aerostrata.sources.tables import Lakehouse

# The columns of a clean report that determine which gold rows it produces.
_GOLD_INPUTS = (
    "scheduled_departure_utc",
    "airline_code",
    "route_id",
    *marts.ROUTE,
    "status",
    "delay_minutes",
)


def reconcile(
    bronze: DataFrame,
    clean: DataFrame,
    quarantine: DataFrame,
    summary: DataFrame,
    features: DataFrame,
    valid_rows: int | None = None,
) -> DataFrame:
    """Return a single row with each layer's flight report count and flags showing whether the counts reconcile.

    If ``valid_rows``, the number of valid bronze rows, is provided, bronze is counted without being revalidated.
    """
    valid_count = (
        F.count_if(FLIGHTS.is_valid())
        if valid_rows is None
        else F.lit(valid_rows).cast("bigint")
    )
    counts_df = combine_single_rows(
        FLIGHTS.standardize(bronze).agg(
            F.count("*").alias("bronze_rows"), valid_count.alias("valid_rows")
        ),
        clean.agg(F.count("*").alias("clean_rows")),
        quarantine.agg(F.count("*").alias("quarantined_rows")),
        compute_summary_totals(summary),
        features.agg(F.count("*").alias("feature_rows")),
    )
    return counts_df.withColumn(
        "duplicates_removed", F.col("valid_rows") - F.col("clean_rows")
    ).selectExpr(
        "bronze_rows",
        "clean_rows",
        "quarantined_rows",
        "duplicates_removed",
        "summarized_flights",
        "feature_rows",
        "bronze_rows = clean_rows + quarantined_rows + duplicates_removed AS silver_balanced",
        "summarized_flights = clean_rows AS summary_balanced",
        "feature_rows = clean_rows AS features_balanced",
    )


def reconcile_stored(lake: Lakehouse, valid_rows: int | None = None) -> DataFrame:
    """Reconcile the tables stored in ``lake``."""
    upstream_specs = (
        feeds.FLIGHT_EVENTS.table,
        layout.FLIGHT_EVENTS_CLEAN,
        layout.FLIGHT_EVENTS_QUARANTINE,
    )
    return reconcile(
        *(lake.table(spec).read() for spec in (*upstream_specs, *layout.GOLD_TABLES)),
        valid_rows
    )


def layer_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare flight counts across bronze, silver, quarantine and gold. Mismatches are reported, not raised."""
    datasets = Datasets(spark, location)
    clean_df = datasets.flight_events().select(*_GOLD_INPUTS)
    if not datasets.is_stored(layout.FLIGHT_EVENTS_CLEAN):
        clean_df = checkpoint(clean_df)

    def build_features() -> DataFrame:
        return marts.with_origin_weather(
            marts.with_route(clean_df, datasets.bronze(feeds.ROUTES)),
            datasets.weather(),
        )

    return reconcile(
        datasets.bronze(feeds.FLIGHT_EVENTS),
        clean_df,
        datasets.quarantine(),
        datasets.stored_or(
            layout.FLIGHT_OPERATIONS_SUMMARY, lambda: marts.operations_summary(clean_df)
        ),
        datasets.stored_or(layout.FLIGHT_DELAY_FEATURES, build_features),
    )
