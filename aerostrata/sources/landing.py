"""Ingest JSON files into bronze tables exactly once, preserving every line and adding new fields as columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from aerostrata.operators.frames import literal_rows
from aerostrata.sources import files
from aerostrata.sources.json_lines import (
    CORRUPT_RECORD,
    LINE,
    infer_field_types,
    parse_lines,
    filter_lines_with_unknown_fields,
    deduplicate_by_schema,
)
from aerostrata.sources.partitioning import BY_LOAD, LOAD_ID
from aerostrata.sources.tables import Lakehouse, Table, TableSpec
from aerostrata.streaming.runner import run_available_now, build_foreach_batch_writer

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
LINEAGE = (SOURCE_FILE, INGESTED_AT)

# Bronze columns added during ingestion rather than provided by the source system.
METADATA_COLUMNS = (*LINEAGE, CORRUPT_RECORD, LOAD_ID)

# Exceeding this limit indicates that the source uses data values as field names.
MAX_FIELDS = 2000

# Spark type for each JSON type. Nested values are stored as variants so their schema can change freely.
_COLUMN_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "struct": VariantType(),
    "array": VariantType(),
}


@dataclass(frozen=True)
class Feed:
    """Configuration for ingesting a landing directory into a bronze table.

    Attributes:
        name: Name of the bronze table.
        folder: Input directory, relative to the landing root.
        source_system: System that produces the files; stored as a table property.
        comment: Stored as the table's comment.
        expected: Names and types of the fields that are always in the schema.
        hints: Canonical casing and types of optional fields, added once they appear in a file.
        infer: Whether to infer fields and types from the files. If false, ``expected`` is the full schema.
        allow_nan: Whether to accept the non-standard JSON tokens NaN and Infinity as numbers.
    """

    name: str
    folder: str
    source_system: str
    comment: str
    expected: Mapping[str, str]
    hints: Mapping[str, str] = field(default_factory=dict)
    infer: bool = True
    allow_nan: bool = False

    @property
    def key(self) -> str:
        """The record key, which is the first expected field."""
        return next(iter(self.expected))

    @property
    def table(self) -> TableSpec:
        """The bronze table spec, partitioned by load ID."""
        properties = {"source_system": self.source_system}
        return TableSpec(
            "bronze", self.name, self.comment, BY_LOAD, properties, compression="zstd"
        )


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream non-blank lines from all files under ``source_dir``, with their source file and ingestion time."""
    return (
        spark.readStream.options(**files.STREAM_OPTIONS)
        .text(source_dir, recursiveFileLookup=True)
        .filter(F.trim("value") != "")
        .select(
            F.col("value").alias(LINE),
            F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.current_timestamp().alias(INGESTED_AT),
        )
    )


def load_lines(
    table: Table, source_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``transform`` to the lines of unprocessed files in ``source_dir`` and append the result to ``table``.

    If no files have arrived yet, create an empty table so downstream stages need no special case.
    """
    spark = table.spark

    def process_batch(lines_df: DataFrame, load_id: int) -> None:
        table.append_load(transform(lines_df), load_id)

    table.finish_rewrite()
    if files.exists(spark, source_dir):
        run_available_now(
            build_foreach_batch_writer(
                read_lines(spark, source_dir), table.checkpoint, process_batch
            )
        )
    if not table.exists():
        empty_df = literal_rows(
            spark, [], f"{LINE} string, {SOURCE_FILE} string, {INGESTED_AT} timestamp"
        )
        table.open_for(transform(empty_df))


def load_feed(lake: Lakehouse, landing_root: str, feed: Feed) -> None:
    """Parse the new files of ``feed`` into its bronze table.

    The schema is inferred from the batch being loaded, so there is no race between inference and loading,
    and old files are never read again.
    """
    table = lake.table(feed.table)

    def parse_batch(lines_df: DataFrame) -> DataFrame:
        schema, unmapped_fields = _evolve_schema(lines_df, feed, table)
        return parse_lines(lines_df, schema, feed.allow_nan, unmapped_fields)

    load_lines(table, f"{landing_root}/{feed.folder}", parse_batch)


def _evolve_schema(
    lines_df: DataFrame, feed: Feed, table: Table
) -> tuple[StructType, set[str]]:
    """Return the table schema extended with new fields from ``lines_df``, and the fields not mapped to a column.

    Column names are case-insensitive, so on a conflict the declared casing is used, or else the most frequent one.
    """
    schema = (
        table.read().drop(*METADATA_COLUMNS).schema if table.exists() else StructType()
    )
    inferred_fields = (
        _infer_new_fields(lines_df, feed, {*schema.names, *feed.expected})
        if feed.infer
        else {}
    )
    inferred_names = {name.lower() for name in inferred_fields}
    hinted_fields = {
        name: type_name
        for name, type_name in feed.hints.items()
        if name.lower() in inferred_names
    }
    used_names = {name.lower() for name in (*schema.names, *METADATA_COLUMNS, "")}
    for name, type_name in (
        *feed.expected.items(),
        *hinted_fields.items(),
        *inferred_fields.items(),
    ):
        if name.lower() not in used_names:
            used_names.add(name.lower())
            schema.add(name, _COLUMN_TYPES[type_name])
    return schema, set(inferred_fields) - set(schema.names)


def _infer_new_fields(
    lines_df: DataFrame, feed: Feed, known_fields: set[str]
) -> dict[str, str]:
    """Infer the type of each field not in ``known_fields``, listing the most frequent casing of a name first."""

    def collect_field_types(df: DataFrame) -> dict[str, str]:
        fields_df = infer_field_types(
            filter_lines_with_unknown_fields(df, sorted(known_fields))
        ).filter(~F.col("field_name").isin(known_fields))
        rows = fields_df.orderBy(F.desc("value_count"), "field_name").take(
            MAX_FIELDS + 1
        )
        if len(known_fields) + len(rows) > MAX_FIELDS:
            raise ValueError(
                f"the files of {feed.name} have more than {MAX_FIELDS} different fields"
            )
        return {name: type_name or "string" for name, type_name, _ in rows}

    fields = collect_field_types(deduplicate_by_schema(lines_df))
    # Exact counts are only needed to choose between names that differ only by case.
    return (
        fields
        if len({name.lower() for name in fields}) == len(fields)
        else collect_field_types(lines_df)
    )
