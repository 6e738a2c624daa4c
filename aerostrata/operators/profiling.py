"""Profile tables: row counts, label distributions and string column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import total
from aerostrata.operators.frames import literal_rows, union_with_labels, union_all


def count_rows_per_dataframe(
    dfs: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Return one row per DataFrame, including empty ones, with its name and ``row_count``."""
    return union_with_labels(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()},
        name_column,
    )


def compute_label_distribution(
    df: DataFrame, label: Column, labels: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` and ``share`` of all rows for each of ``labels`` that occurs in ``label``."""
    label_counts = (
        F.struct(
            F.lit(name).alias("label"),
            F.count_if(F.col("label") == name).alias("row_count"),
        )
        for name in labels
    )
    return (
        df.select(label.alias("label"))
        .agg(F.array(*label_counts).alias("counts"), F.count("*").alias("all_rows"))
        .select(F.inline("counts"), "all_rows")
        .filter("row_count > 0")
        .select(
            "label",
            "row_count",
            (F.col("row_count") / F.col("all_rows")).alias("share"),
        )
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Count the null, blank, padded and distinct values of every string column in one scan.

    Values are partially aggregated before the shuffle, so low-cardinality columns are cheap and each distinct value
    is inspected once.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    histogram_df = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names_df = literal_rows(
        df.sparkSession, [(name,) for name in string_columns], "column_name string"
    )

    value, trimmed = F.col("value"), F.trim("value")
    return (
        union_all([histogram_df, column_names_df])
        .groupBy("column_name")
        .agg(
            total("count").alias("row_count"),
            total(F.when(value.isNull(), F.col("count"))).alias("null_count"),
            total(F.when(trimmed == "", F.col("count"))).alias("blank_count"),
            total(F.when((trimmed != "") & (trimmed != value), F.col("count"))).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("maximum_length"),
        )
    )
