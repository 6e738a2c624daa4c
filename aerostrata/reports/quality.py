"""Data quality audits of the feeds and the feature table: rejected, duplicate, late and orphaned records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import has_multiple_values
from aerostrata.functions.parsing import code, int64, trimmed
from aerostrata.functions.timing import seconds_between
from aerostrata.operators import ordered
from aerostrata.operators.frames import union_with_labels, union_all
from aerostrata.operators.joins import enrich
from aerostrata.operators.profiling import (
    compute_label_distribution,
    profile_text_columns,
)
from aerostrata.plans import feeds
from aerostrata.plans.cleaning import (
    AIRCRAFT_CHANGES,
    BAGGAGE,
    FLIGHTS,
    QUARANTINE_REASON,
    WEATHER,
)
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.marts import delay_label
from aerostrata.sources.landing import METADATA_COLUMNS

# Feed batches arrive every six hours, with consecutive batch ids.
BATCHES_PER_DAY = 4


def quarantine_reason_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return the count and share of quarantined flight events for each quarantine reason."""
    reasons = [rule.label for rule in FLIGHTS.rules]
    shares = compute_label_distribution(
        Datasets(spark, location).quarantine(), F.col(QUARANTINE_REASON), reasons
    )
    return shares.toDF(QUARANTINE_REASON, "record_count", "share")


def feed_reject_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count rejected rows by first failing column for the feeds that have no quarantine table."""
    datasets = Datasets(spark, location)
    feed_cleaners = (
        (feeds.WEATHER_EVENTS, WEATHER),
        (feeds.BAGGAGE_EVENTS, BAGGAGE),
        (feeds.AIRCRAFT_CDC_EVENTS, AIRCRAFT_CHANGES),
    )
    reject_counts = {
        feed.name: compute_label_distribution(
            cleaner.standardize(datasets.bronze(feed)),
            cleaner.violation(),
            [rule.label for rule in cleaner.rules],
        )
        for feed, cleaner in feed_cleaners
    }
    return union_with_labels(reject_counts, "table_name").toDF(
        "table_name", "failed_column", "rejected_rows", "rejected_share"
    )


def batch_quality_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Count received, clean, quarantined and duplicate flight events per batch and source system."""
    datasets = Datasets(spark, location)
    group_keys = ["batch_id", "source_system"]
    dfs_by_metric = {
        "received_rows": FLIGHTS.standardize(datasets.bronze(feeds.FLIGHT_EVENTS)),
        "clean_rows": datasets.flight_events(),
        "quarantined_rows": datasets.quarantine(),
    }
    return (
        union_with_labels(
            {metric: df.select(*group_keys) for metric, df in dfs_by_metric.items()},
            "fate",
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.count_if(F.col("fate") == metric).alias(metric)
                for metric in dfs_by_metric
            )
        )
        .selectExpr(
            "*",
            "received_rows - clean_rows - quarantined_rows AS duplicate_rows",
            "quarantined_rows / received_rows AS quarantine_rate",
        )
    )


def duplicate_conflict_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicated flight events and the columns in which their valid records conflict.

    Duplicate ids are found first, using only a few columns, so that full rows are compared only for those ids.
    """
    valid_events = FLIGHTS.valid(Datasets(spark, location).bronze(feeds.FLIGHT_EVENTS))
    duplicate_ids = (
        valid_events.groupBy("event_id").count().filter("count > 1").select("event_id")
    )
    compared_columns = [
        name for name in FLIGHTS.columns if name not in ("event_id", "batch_id")
    ]
    versions = (
        enrich(valid_events, duplicate_ids, ["event_id"], "left_semi")
        .groupBy("event_id", *compared_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("batch_id").alias("first"),
            F.max("batch_id").alias("last"),
        )
    )
    return versions.groupBy("event_id").agg(
        F.sum("copies").alias("delivery_count"),
        F.count("*").alias("version_count"),
        F.min("first").alias("first_batch_id"),
        F.max("last").alias("last_batch_id"),
        F.concat_ws(
            ",", *(F.when(has_multiple_values(name), name) for name in compared_columns)
        ).alias("conflicting_columns"),
    )


def referential_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find route, airport, airline, aircraft and flight keys in clean events that have no reference record.

    Foreign keys and reference keys are unioned and aggregated together, so each table is read once and there is no
    risk of join skew.
    """
    datasets = Datasets(spark, location)
    airport = code(F.col("airport_code"))
    reference_keys = [
        _unpivot_check_keys(
            datasets.bronze(feeds.ROUTES), flight_route=trimmed(F.col("route_id"))
        ),
        _unpivot_check_keys(
            datasets.bronze(feeds.AIRPORTS),
            flight_origin=airport,
            flight_destination=airport,
            weather_airport=airport,
        ),
        _unpivot_check_keys(
            datasets.bronze(feeds.AIRLINES), flight_airline=code(F.col("airline_code"))
        ),
        _unpivot_check_keys(
            datasets.bronze(feeds.AIRCRAFT),
            flight_aircraft=trimmed(F.col("aircraft_id")),
        ),
    ]
    flight_event_keys = _unpivot_check_keys(
        datasets.flight_events(),
        flight_route=F.col("route_id"),
        flight_origin=F.col("origin_airport"),
        flight_destination=F.col("destination_airport"),
        flight_airline=F.col("airline_code"),
        flight_aircraft=F.col("aircraft_id"),
        baggage_flight=F.col("flight_id"),
    )
    all_keys = union_all(
        [
            union_all(reference_keys).withColumn("listed", F.lit(True)),
            # Flight events also serve as the reference data for flight ids.
            flight_event_keys.withColumn(
                "listed", F.col("check_name") == "baggage_flight"
            ),
            _unpivot_check_keys(
                datasets.weather(), weather_airport=F.col("airport_code")
            ),
            _unpivot_check_keys(
                datasets.bag_scans(), baggage_flight=F.col("flight_id")
            ),
        ]
    )
    return (
        all_keys.groupBy("check_name", F.col("key").alias("missing_key"))
        .agg(F.count("*").alias("orphan_rows"), F.count_if("listed").alias("listings"))
        .filter("listings = 0")
        .drop("listings")
    )


def late_arrival_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of late-arriving raw rows and their maximum lateness per feed and batch.

    A row is late if its event time precedes the high-water mark of earlier batches. This is the lateness that a
    watermark would have to allow for.
    """
    datasets = Datasets(spark, location)
    feed_specs = (
        (feeds.FLIGHT_EVENTS, FLIGHTS, "event_time_utc"),
        (feeds.WEATHER_EVENTS, WEATHER, "observation_time_utc"),
        (feeds.BAGGAGE_EVENTS, BAGGAGE, "event_time_utc"),
    )
    event_times = {
        feed.name: cleaner.standardize(datasets.bronze(feed)).select(
            "batch_id", F.col(time_column).alias("time")
        )
        for feed, cleaner, time_column in feed_specs
    }
    events = union_with_labels(event_times, "table_name").filter(
        F.col("batch_id").isNotNull()
    )
    batch_keys = ["table_name", "batch_id"]
    batches = ordered.scan(
        events.groupBy(*batch_keys).agg(
            F.count("time").alias("row_count"), F.max("time").alias("newest")
        ),
        ["table_name"],
        ["batch_id"],
        high_water_utc=ordered.preceding_max(F.col("newest")),
    )
    lateness = F.when(
        F.col("time") < F.col("high_water_utc"),
        seconds_between("time", "high_water_utc"),
    )
    return (
        enrich(events, batches.filter("row_count > 0"), batch_keys, "inner")
        .groupBy(*batch_keys, "row_count", "high_water_utc")
        .agg(
            F.count(lateness).alias("late_rows"),
            F.max(lateness).alias("maximum_lateness_seconds"),
        )
    )


def delivery_volume_audit(
    spark: SparkSession, location: str, factor: float = 2.0
) -> DataFrame:
    """Compare each event feed batch's raw row count with its baseline, and count the batch ids skipped before it.

    The baseline is the median row count at the same time of day over the previous week. A batch is flagged if it is
    more than ``factor`` times larger or smaller, which catches truncated and duplicated batches of valid rows.
    """
    datasets = Datasets(spark, location)
    batch_id = F.col("batch_id")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    batch_ids_by_feed = {
        feed.name: datasets.bronze(feed).select(int64(batch_id).alias("batch_id"))
        for feed in feeds.EVENT_FEEDS
    }
    batches = (
        union_with_labels(batch_ids_by_feed, "table_name")
        .dropna()
        .groupBy("table_name", "batch_id")
        .count()
    )
    time_of_day = F.pmod(batch_id, BATCHES_PER_DAY)
    day = F.floor(batch_id.cast("decimal(19,0)") / BATCHES_PER_DAY).cast("bigint")
    baseline_window = (
        Window.partitionBy("table_name", time_of_day).orderBy(day).rangeBetween(-7, -1)
    )
    return (
        ordered.scan(
            batches, ["table_name"], ["batch_id"], before=ordered.lag("batch_id")
        )
        .select(
            "table_name",
            batch_id,
            F.col("count").alias("row_count"),
            (F.try_subtract(batch_id, "before.batch_id") - 1).alias("skipped_batches"),
            F.percentile("count", 0.5).over(baseline_window).alias("usual_rows"),
        )
        .withColumn(
            "is_unusual", ~row_count.between(baseline / factor, baseline * factor)
        )
    )


def bronze_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each string column of the event feeds: nulls, blanks, padding, distinct values and maximum length."""
    datasets = Datasets(spark, location)
    profiles = {
        feed.name: profile_text_columns(datasets.bronze(feed).drop(*METADATA_COLUMNS))
        for feed in feeds.EVENT_FEEDS
    }
    return union_with_labels(profiles, "table_name")


def delay_flag_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count, delay range and number of mislabeled rows for each delay label in the feature table."""
    features = Datasets(spark, location).delay_features()
    return features.groupBy("is_delayed").agg(
        F.count("*").alias("row_count"),
        F.min("delay_minutes").alias("minimum_delay_minutes"),
        F.max("delay_minutes").alias("maximum_delay_minutes"),
        F.count_if(~F.col("is_delayed").eqNullSafe(delay_label())).alias(
            "incorrect_flags"
        ),
    )


def feature_quality_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return a one-row summary of the feature table's size, constraint violations and missing enrichments."""
    checks = {
        "null_flight_ids": "flight_id IS NULL",
        "null_origins": "origin_airport IS NULL",
        "null_destinations": "destination_airport IS NULL",
        "negative_delays": "delay_minutes < 0",
        "invalid_flags": "is_delayed IS NULL OR is_delayed NOT IN (0, 1)",
        "null_distances": "distance_miles IS NULL",
        "null_weather": "weather_severity IS NULL",
    }
    features = Datasets(spark, location).delay_features()
    return features.agg(
        F.count("*").alias("feature_rows"),
        F.count_distinct("flight_id").alias("distinct_flight_ids"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in checks.items()
        ),
    )


def _unpivot_check_keys(rows: DataFrame, **keys: Column) -> DataFrame:
    """Unpivot ``keys`` into rows of ``check_name`` and ``key``, dropping null keys."""
    keys_df = rows.select(*(key.alias(check_name) for check_name, key in keys.items()))
    return keys_df.unpivot([], list(keys), "check_name", "key").dropna()
