"""Checkpoint DataFrames to shared storage and measure their size in the same pass."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from aerostrata.functions.measures import total
from aerostrata.session import ensure_checkpoint_dir

BROADCAST_BYTES_SETTING = "spark.aerostrata.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_FIELD = 16


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``, so later reads avoid recomputation and survive executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and evaluate ``agg_expr`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, agg_expr.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, hinting a broadcast join if it fits and a sort-merge join otherwise.

    Spark cannot size a derived DataFrame, or a partitioned table without statistics, until it has also shuffled the
    large side. Its skew join optimization also applies only when both sides come directly from a shuffle.
    Checkpointing first solves both problems.
    """
    checkpointed_df, size_bytes = checkpoint_and_measure(df, size_in_bytes(df))
    return (
        F.broadcast(checkpointed_df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else checkpointed_df.hint("merge")
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= broadcast_limit(spark)


def size_in_bytes(df: DataFrame, only: Column | None = None) -> Column:
    """Build an aggregate that estimates the in-memory size of ``df``, limited to rows matching ``only`` if given."""
    row_size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (StructType, ArrayType, MapType)):
            row_size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return total(row_size if only is None else F.when(only, row_size))
