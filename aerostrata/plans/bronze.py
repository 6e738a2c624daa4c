"""The bronze layer: every raw record, unchanged, with its source file and ingestion time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from aerostrata.functions.parsing import path_part, text
from aerostrata.operators.frames import union_with_labels
from aerostrata.plans.datasets import Datasets
from aerostrata.plans.feeds import ALL_FEEDS, LOOKUP_FEEDS
from aerostrata.plans.incremental import get_last_merged_loads
from aerostrata.session import run_concurrently
from aerostrata.sources.compaction import compact_loads
from aerostrata.sources.json_lines import (
    LINE,
    infer_field_types,
    parse_lines,
    is_parsed_record,
)
from aerostrata.sources.landing import (
    INGESTED_AT,
    SOURCE_FILE,
    Feed,
    load_feed,
    load_lines,
)
from aerostrata.sources.partitioning import BY_LOAD
from aerostrata.sources.tables import Lakehouse, TableSpec

LANDED_LINES = TableSpec(
    "bronze",
    "landed_lines",
    "Every non-blank line of every landed file, unparsed",
    BY_LOAD,
)


class IngestionMetrics(NamedTuple):
    """The number of rows one ingestion run added to a bronze table, and the table's totals afterwards."""

    rows_added: int
    rows_total: int
    distinct_keys: int


def ingest(
    lake: Lakehouse, landing_root: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> None:
    """Stream new files under ``landing_root`` into the bronze tables, running all feeds concurrently."""
    run_concurrently(
        lake.spark, (partial(load_feed, lake, landing_root, feed) for feed in feeds)
    )


def ingest_with_metrics(
    lake: Lakehouse, landing_root: str, feed: Feed
) -> IngestionMetrics:
    """Ingest one feed and return full-table metrics, to verify after a restart that nothing was ingested twice."""
    table = lake.table(feed.table)
    rows_before = table.read().count() if table.exists() else 0
    load_feed(lake, landing_root, feed)
    rows_total, distinct_keys = (
        table.read().agg(F.count("*"), F.count_distinct(feed.key)).first()
    )
    return IngestionMetrics(rows_total - rows_before, rows_total, distinct_keys)


def compact(lake: Lakehouse, feed: Feed) -> set[str]:
    """Compact a feed's small loads into a few large files and return them. Ingestion and merges are unaffected."""
    return compact_loads(
        lake.table(feed.table), get_last_merged_loads(lake).get(feed.name, -1)
    )


def archive_lines(lake: Lakehouse, landing_root: str) -> None:
    """Archive the raw lines of all new files, so that they can be audited after the files are deleted."""
    load_lines(lake.table(LANDED_LINES), landing_root, lambda df: df)


def inventory(lake: Lakehouse, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """List each bronze table with its properties, row count and number of rows with lineage."""

    def describe_table(feed: Feed) -> DataFrame:
        table = lake.table(feed.table)
        df, properties = table.read(), table.properties()
        return df.agg(
            *(
                F.lit(properties[name]).alias(name)
                for name in ("quality", "source_system")
            ),
            *_lineage_count_columns(feed),
        )

    return union_with_labels(
        {feed.name: describe_table(feed) for feed in feeds}, "table_name"
    )


def key_deliveries(lake: Lakehouse, feeds: Sequence[Feed] = LOOKUP_FEEDS) -> DataFrame:
    """Count the ingested rows per raw key of the lookup feeds. Duplicate keys cause join fan-out."""

    def count_keys(feed: Feed) -> DataFrame:
        key = text(F.col(feed.key)).alias("record_key")
        return (
            lake.table(feed.table)
            .read()
            .groupBy(key)
            .agg(*_lineage_count_columns(feed))
        )

    return union_with_labels(
        {feed.name: count_keys(feed) for feed in feeds}, "table_name"
    )


def file_audit(lake: Lakehouse) -> DataFrame:
    """Return the record count, malformed line count and batch ID range of each archived file."""
    parsed_df = parse_lines(
        lake.table(LANDED_LINES).read(), StructType().add("batch_id", LongType())
    )
    per_file_df = (
        parsed_df.withColumn("is_record", is_parsed_record())
        .groupBy(SOURCE_FILE)
        .agg(
            F.count_if("is_record").alias("record_count"),
            F.count_if(~F.col("is_record")).alias("malformed_count"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
    path = F.col(SOURCE_FILE)
    return per_file_df.select(
        path_part(path, 2).alias("feed"),
        path_part(path).alias("file_name"),
        *per_file_df.columns[1:],
    )


def json_schema_inference(spark: SparkSession, location: str) -> DataFrame:
    """List every field seen in each feed, with the type inferred from all its values and how often it is populated.

    Reads the archived lines of a lakehouse, or the extract ``landing_lines`` (``feed``, ``line_text``).
    """
    datasets = Datasets(spark, location)
    if datasets.is_lakehouse:
        lines_df = (
            datasets.lake.table(LANDED_LINES)
            .read()
            .withColumn("feed", path_part(F.col(SOURCE_FILE), 2))
        )
    else:
        lines_df = datasets.extract("landing_lines").withColumnRenamed(
            "line_text", LINE
        )
    return infer_field_types(lines_df, ["feed"]).fillna({"inferred_type": "string"})


def _lineage_count_columns(feed: Feed) -> list[Column]:
    has_lineage = (
        F.col(SOURCE_FILE).contains(f"/{feed.folder}/") & F.col(INGESTED_AT).isNotNull()
    )
    return [
        F.count("*").alias("row_count"),
        F.count_if(has_lineage).alias("lineage_count"),
    ]
