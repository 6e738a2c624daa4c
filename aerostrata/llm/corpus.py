"""Column and join helpers for text corpora, which are expensive to shuffle."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.materialize import (
    broadcast_if_small,
    fits_broadcast,
    checkpoint_and_measure,
    size_in_bytes,
)
from aerostrata.session import configure_session

# With Spark's default 64 MiB Arrow batches, each Python worker uses several times that outside the JVM heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1900k"
_DIGEST_BYTES = 16
_BLOOM_FILTER_WORDS = 1 << 21


def configure_text_session(spark: SparkSession) -> None:
    """Apply the required session settings and reduce the Arrow batch size unless it is already configured."""
    configure_session(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the corpus directory ``location``."""
    configure_text_session(spark)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Hash text into a compact join key. Identical texts share a key, so null or duplicate ids don't affect joins."""
    return F.substring(F.unhex(F.sha2(null_to_empty(text), 256)), 1, _DIGEST_BYTES)


def unused_column_prefix(df: DataFrame, prefix: str = "_work") -> str:
    """Return a prefix for temporary columns that no column name in ``df`` starts with."""
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    tmp = unused_column_prefix(df)
    struct_df = df.withColumn(tmp, struct_col)
    return struct_df.withColumns(
        {name: F.col(tmp)[name] for name in struct_df.schema[tmp].dataType.names}
    ).drop(tmp)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup_df`` and add the columns returned by ``derive_columns``.

    ``derive_columns`` receives the remaining columns of ``lookup_df`` as a struct, which is null for unmatched rows.
    """
    match_col = unused_column_prefix(df)
    key_col = f"{match_col}key"
    right_df = broadcast_if_small(lookup_df).select(
        F.col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(match_col),
    )
    joined_df = df.join(right_df, key == F.col(key_col), "left")
    return joined_df.withColumns(dict(derive_columns(F.col(match_col)))).drop(
        match_col, key_col
    )


def selective_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, optimized for the case where few rows of ``df`` have a match in ``lookup_df``.

    Broadcasts ``lookup_df`` if its measured size is small enough. Otherwise, broadcasts a fixed-size Bloom filter of
    its keys to drop most unmatched rows before the shuffle.
    """
    lookup_df, size_bytes = checkpoint_and_measure(lookup_df, size_in_bytes(lookup_df))
    if fits_broadcast(df.sparkSession, size_bytes):
        return df.join(F.broadcast(lookup_df), key)

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    word_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_WORDS))
    mask = bit_mask(40).bitwiseOR(bit_mask(50))
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi").join(
        lookup_df.hint("merge"), key
    )
