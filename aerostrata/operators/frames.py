"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned_df = union_all(dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, which avoids starting a Python worker."""
    structs = (F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
    )
