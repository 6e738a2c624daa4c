"""Sessionize events and find inactivity gaps per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.timing import to_micros, micros_between, time_bucket


def sessionize(
    df: DataFrame, keys: Sequence[str], time_column: str, gap: timedelta
) -> DataFrame:
    """Return ``keys``, ``first_at``, ``last_at`` and ``row_count`` per session of events at most ``gap`` apart."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("first_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _aggregate_time_buckets(df, keys, time_column, gap)
        .withColumn("_session", F.count_if("after_silence").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_session")
    )


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], time_column: str, gap: timedelta
) -> DataFrame:
    """Return ``keys``, ``gap_start`` and ``gap_end`` per pair of consecutive events more than ``gap`` apart."""
    return (
        _aggregate_time_buckets(df, keys, time_column, gap)
        .filter("after_silence")
        .select(
            *keys,
            F.col("previous_at").alias("gap_start"),
            F.col("first_at").alias("gap_end")
        )
    )


def _aggregate_time_buckets(
    df: DataFrame, keys: Sequence[str], time_column: str, gap: timedelta
) -> DataFrame:
    """Aggregate to one row per key and ``gap``-wide time bucket, and flag the buckets that follow an inactivity gap.

    An inactivity gap cannot fit inside a bucket, so none is missed. Downstream windows process only a few rows per
    key and day, regardless of the key's event count.
    """
    return (
        df.filter(F.col(time_column).isNotNull())
        .groupBy(*keys, time_bucket(time_column, gap).alias("_cell"))
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            F.count("*").alias("row_count"),
        )
        .withColumn(
            "previous_at",
            F.lag("last_at").over(Window.partitionBy(*keys).orderBy("first_at")),
        )
        .withColumn(
            "after_silence", micros_between("previous_at", "first_at") > to_micros(gap)
        )
    )
