"""Named Parquet tables, organized into layers under one root directory.

The session catalog table ``<name>_<layer>.<table>`` is stored at ``<root>/<layer>/<table>``. Concurrent writes
to the same table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostrata.operators.frames import literal_rows, union_all
from aerostrata.operators.materialize import checkpoint_and_measure
from aerostrata.session import run_concurrently, configure_session, new_scratch_path
from aerostrata.sources import files
from aerostrata.sources.partitioning import (
    BY_LOAD,
    LOAD_ID,
    NULL_PARTITION,
    Partitioning,
)

BUCKET_BYTES_SETTING = "spark.aerostrata.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 * 1024 * 1024
INITIAL_BUCKET_COUNT = 16

MIN_FILE_ROWS_SETTING = "spark.aerostrata.minFileRows"
DEFAULT_MIN_FILE_ROWS = 5_000

# Tasks sort their rows when writing to a partitioned table. Events take over ten times their stored size in memory,
# so with Spark's default of 128 MiB of input per task, every large write would spill to disk.
TASK_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
DEFAULT_TASK_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class TableSpec:
    """A table's location, description and storage layout. The schema comes from the data written to it.

    Files are sorted by the ``sorted_by`` column to enable data skipping for filters on it.
    ``compression`` is the Parquet codec; a table can contain files with different codecs.
    """

    layer: str
    name: str
    comment: str
    partitioning: Partitioning | None = None
    properties: Mapping[str, str] = field(default_factory=dict, compare=False)
    sorted_by: str | None = None
    compression: str | None = None


@dataclass(frozen=True)
class PartitionedRows:
    """A DataFrame that can be written without further rebalancing, with its row count and target partitions."""

    rows: DataFrame
    row_count: int
    partitions: set[str]


class Lakehouse:
    """The tables under ``root``. Catalog schema names are prefixed with the root directory's name."""

    def __init__(self, spark: SparkSession, root: str):
        configure_session(spark)
        spark.conf.set(
            TASK_BYTES_SETTING,
            spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)),
        )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = re.sub(r"[^a-z0-9]+", "_", self.root.rsplit("/", 1)[-1].lower())

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lakehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``, whether or not it exists yet."""
        return Table(self, spec)

    def schema(self, layer: str) -> str:
        """Return the catalog schema name for ``layer``."""
        return f"{self.name}_{layer}"

    def has_schema(self, layer: str) -> bool:
        """Return whether the layer's schema exists. Raise ``ValueError`` if it points to a different location."""
        if not self.spark.catalog.databaseExists(self.schema(layer)):
            return False
        location = self.spark.catalog.getDatabase(self.schema(layer)).locationUri
        if unquote(files.qualify_path(self.spark, location)) != unquote(
            f"{self.root}/{layer}"
        ):
            raise ValueError(
                f"schema {self.schema(layer)} belongs to {location}; use a root folder of another name"
            )
        return True

    def ensure_schema(self, layer: str) -> None:
        """Create the layer's schema if it is missing."""
        if not self.has_schema(layer):
            location = _quote(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} LOCATION {location}"
            )


class Table:
    """A Parquet table in a lakehouse.

    Attributes:
        name: Qualified table name in the catalog.
        path: Directory containing the data files.
        checkpoint: Checkpoint directory of the stream that writes the table. It must stay in sync with the data.
    """

    def __init__(self, lake: Lakehouse, spec: TableSpec):
        self.lake = lake
        self.spec = spec
        self.spark = lake.spark
        self.name = f"{lake.schema(spec.layer)}.{spec.name}"
        self.path = f"{lake.root}/{spec.layer}/{spec.name}"
        self.checkpoint = f"{lake.root}/checkpoints/{spec.layer}/{spec.name}"
        self._schema_file = f"{self.path}/_schema.json"
        self._buckets_file = f"{self.path}/_buckets"
        self._streamed_file = f"{self.path}/_streamed"
        self._staged_rows = f"{lake.root}/staging/{spec.layer}/{spec.name}/rows"
        self._swap_file = f"{lake.root}/staging/{spec.layer}/{spec.name}/swap.json"
        self._codec = {"compression": spec.compression} if spec.compression else {}
        self._is_registered = False

    @property
    def partitioning(self) -> Partitioning | None:
        """The current partitioning, with the bucket count resolved for hash-partitioned tables."""
        split = self.spec.partitioning
        return split.into(self._buckets()) if split and split.is_hashed else split

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it from storage if it is missing from the catalog."""
        if not self._is_registered and self.lake.has_schema(self.spec.layer):
            self._is_registered = self.spark.catalog.tableExists(self.name)
        if not self._is_registered and (
            schema_json := files.read_text(self.spark, self._schema_file)
        ):
            self._register(StructType.fromJson(json.loads(schema_json)))
            if self.partitioning:
                self.spark.catalog.recoverPartitions(self.name)
        return self._is_registered

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""
        self._require()
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(self.partitioning.stored_name().isin(sorted(partitions)))
        return self._as_presented(df)

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        self._require()
        if self.spec.partitioning == BY_LOAD and not self.is_streamed():
            files.write_text(self.spark, self._streamed_file, "")
        return self._as_presented(
            self.spark.readStream.options(**files.STREAM_OPTIONS).table(self.name)
        )

    def is_streamed(self) -> bool:
        """Return whether a stream has read this load-partitioned table. Streams treat rewritten files as new rows."""
        return files.exists(self.spark, self._streamed_file)

    def file_sizes(self, partition: str) -> list[int]:
        """Return the size in bytes of each data file in ``partition``."""
        return list(
            files.get_data_file_sizes(
                self.spark, self._folder(self.path, partition)
            ).values()
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        self._require()
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def partitions(self) -> set[str]:
        """Return the names of the existing partitions."""
        self._require()
        return {
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def partitions_of(self, *dfs: DataFrame) -> set[str]:
        """Return the target partitions of the rows in ``dfs``."""
        names_df = union_all(
            df.select(self.partitioning.name().alias("name")) for df in dfs
        )
        return {row.name for row in names_df.distinct().collect()}

    def pin_with_partitions(self, rows: DataFrame) -> tuple[DataFrame, set[str]]:
        """Checkpoint ``rows`` and collect their target partitions in the same pass."""
        checkpointed_df, partition_names = checkpoint_and_measure(
            rows, F.collect_set(self.partitioning.name())
        )
        return checkpointed_df, set(partition_names)

    def belongs_to(self, partitions: Collection[str]) -> Column:
        """Return a predicate on the table's columns that matches rows in ``partitions``."""
        return self.partitioning.name().isin(sorted(partitions))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition value so they can be written without another shuffle."""
        return (
            rows.withColumn("_target", self.partitioning.value())
            .hint("rebalance", "_target")
            .drop("_target")
        )

    def place(self, rows: DataFrame) -> PartitionedRows:
        """Estimate the output file count and rebalance ``rows`` only if writing them as is would create small files.

        Rows in arrival order are often already clustered by day. The estimate reads few columns and shuffles only counts.
        """
        split = self.partitioning
        task_partitions_df = rows.select(
            F.spark_partition_id().alias("_task"), split.value().alias(split.column)
        )
        by_partition = (
            task_partitions_df.groupBy(*task_partitions_df.columns)
            .count()
            .groupBy(split.stored_name().alias("name"))
        )
        stats = by_partition.agg(
            F.count("*").alias("files"), F.sum("count").alias("rows")
        ).collect()
        row_count = sum(stat.rows for stat in stats)
        extra_files = sum(stat.files - 1 for stat in stats)
        min_file_rows = int(
            self.spark.conf.get(MIN_FILE_ROWS_SETTING, str(DEFAULT_MIN_FILE_ROWS))
        )
        output_df = (
            rows if extra_files * min_file_rows <= row_count else self.gather(rows)
        )
        return PartitionedRows(output_df, row_count, {stat.name for stat in stats})

    def mount(self, parquet_path: str) -> None:
        """Register external Parquet data as a read-only view under the table's name."""
        self.lake.ensure_schema(self.spec.layer)
        escaped_path = parquet_path.replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM parquet.`{escaped_path}`"
        )

    def open_for(self, rows: DataFrame) -> None:
        """Prepare for an in-place write: create an empty table if missing, or finish any interrupted rewrite."""
        if self.exists():
            self.finish_rewrite()
            return
        if self.partitioning == BY_LOAD:
            rows = rows.withColumn(LOAD_ID, F.lit(0).cast("bigint"))
        self._create(self._as_stored(rows).schema)

    def replace(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the table's data and schema.

        The old data and schema stay readable until all new rows are written, so a failed job leaves them unchanged.

        Rows are rebalanced to limit the number of files per partition. Pass ``regroup=False`` to skip that shuffle
        if they come directly from a table with the same partitioning, or from :meth:`place`.
        """
        output_df = self._arranged(rows, regroup)
        self.finish_rewrite()
        if not self.exists():
            self._redefine(output_df.schema, self._write(output_df, "static"))
        elif self.partitioning and self._stored_split() == [self.partitioning.column]:
            schema_unchanged = (
                self.read().dtypes == self._as_presented(output_df).dtypes
            )
            written_partitions = self._overwrite(output_df, self.partitions())
            if not schema_unchanged:
                self._redefine(output_df.schema, written_partitions)
        else:
            # A static overwrite deletes the target directory before writing, so stage the rows first.
            output_df.write.mode("overwrite").parquet(self._staged_rows)
            self._swap(whole=True)

    def append(self, rows: DataFrame, regroup: bool = True) -> None:
        """Append rows to the table."""
        self.open_for(rows)
        self._arranged(rows, regroup).select(
            *self.spark.table(self.name).columns
        ).write.insertInto(self.name)

    def append_load(self, rows: DataFrame, load_id: int) -> None:
        """Idempotently append a load to a load-partitioned table, adding any new columns to the schema."""
        self.open_for(rows)
        self._add_columns(rows.schema)
        partition_path = f"{self.path}/{LOAD_ID}={load_id}"
        if not files.exists(self.spark, f"{partition_path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(partition_path, **self._codec)
        self._add_partitions({str(load_id)})

    def overwrite_partitions(
        self, rows: DataFrame, partitions: Collection[str], regroup: bool = True
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` derived from other tables, leaving other partitions unchanged."""
        self.open_for(rows)
        if partitions:
            self._overwrite(self._arranged(rows, regroup), partitions)

    def rewrite_partitions(
        self, rows: DataFrame, partitions: Collection[str], regroup: bool = True
    ) -> None:
        """Like :meth:`overwrite_partitions`, but for ``rows`` derived from this table.

        Swapping Parquet directories is not atomic, and the rows cannot be recomputed from a partially swapped table.
        They are therefore written once to a staging directory, and the files are then moved into place. If the move
        is interrupted, the next writer completes it.
        """
        self.open_for(rows)
        if self.partitions().isdisjoint(partitions):
            self.overwrite_partitions(rows, partitions, regroup)
            return
        staged_partitions = self._write(
            self._arranged(rows, regroup), "static", self._staged_rows
        )
        self._swap(
            leaving=sorted(self.partitions() & {*partitions, *staged_partitions}),
            arriving=sorted(staged_partitions),
        )

    def fit_buckets(self) -> None:
        """Increase the hash bucket count once buckets reach their target size, limiting how much a merge rewrites.

        The count at least doubles each time, so the amortized rewrite cost per byte written is constant.
        """
        max_bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        min_buckets = (
            files.get_folder_size(self.spark, self.path) // max_bucket_bytes + 1
        )
        if min_buckets > self._buckets():
            rebucketed_df = self._arranged(
                self.read(), split=self.spec.partitioning.into(2 * min_buckets)
            )
            staged_partitions = self._write(rebucketed_df, "static", self._staged_rows)
            self._swap(
                leaving=sorted(self.partitions()),
                arriving=sorted(staged_partitions),
                buckets=2 * min_buckets,
            )

    def finish_rewrite(self) -> None:
        """Commit the staged data of a pending rewrite, if any. Every step is idempotent."""
        manifest = json.loads(files.read_text(self.spark, self._swap_file) or "{}")
        if manifest.get("whole"):
            staged_df = self.spark.read.parquet(self._staged_rows)
            self._redefine(staged_df.schema, self._write(staged_df, "static"))
        elif manifest and self.exists():
            # The next staging write deletes this marker along with the directory.
            truncated_marker = f"{self._staged_rows}/_emptied"
            if not files.exists(self.spark, truncated_marker):
                self._empty(manifest["leaving"])
                files.write_text(self.spark, truncated_marker, "")
            if "buckets" in manifest:
                files.write_text(
                    self.spark, self._buckets_file, str(manifest["buckets"])
                )
            run_concurrently(
                self.spark,
                (
                    partial(self._move_in, partition)
                    for partition in manifest["arriving"]
                ),
            )
            self._add_partitions(set(manifest["arriving"]))
            self._forget_partitions(
                set(manifest["leaving"]) - set(manifest["arriving"])
            )
        if manifest:
            files.write_text(self.spark, self._swap_file, "")

    def _swap(self, **manifest) -> None:
        files.write_text(self.spark, self._swap_file, json.dumps(manifest))
        self.finish_rewrite()

    def _move_in(self, partition: str) -> None:
        staging_dir, target_dir = (
            self._folder(root, partition) for root in (self._staged_rows, self.path)
        )
        for name in files.get_data_file_sizes(self.spark, staging_dir):
            files.move(self.spark, f"{staging_dir}/{name}", f"{target_dir}/{name}")

    def _overwrite(self, df: DataFrame, partitions: Collection[str]) -> set[str]:
        """Run a dynamic partition overwrite, drop any ``partitions`` that received no rows, and return those written."""
        written_partitions = self._write(df, "dynamic")
        self._add_partitions(written_partitions)
        stale_partitions = (self.partitions() & set(partitions)) - written_partitions
        self._empty(stale_partitions)
        self._forget_partitions(stale_partitions)
        return written_partitions

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate each partition with an empty partitioned write, which leaves no data files."""

        def truncate_partition(partition: str) -> None:
            writer = empty_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("part").parquet(self._folder(self.path, partition))

        if partitions:
            empty_df = literal_rows(self.spark, [], "part int, value int")
            run_concurrently(
                self.spark,
                (partial(truncate_partition, partition) for partition in partitions),
            )

    def _folder(self, root: str, partition: str) -> str:
        return f"{root}/{self.spec.partitioning.column}={partition}"

    def _buckets(self) -> int:
        return int(
            files.read_text(self.spark, self._buckets_file) or INITIAL_BUCKET_COUNT
        )

    def _stored_split(self) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]

    def _arranged(
        self, rows: DataFrame, regroup: bool = True, split: Partitioning | None = None
    ) -> DataFrame:
        """Partition and sort rows for writing. Rebalancing avoids small files and splits skewed partitions across tasks."""
        split = split or self.partitioning
        if not split:
            return rows
        df = rows.withColumn(split.column, split.value())
        output_df = df.hint("rebalance", split.column) if regroup else df
        return (
            output_df.sortWithinPartitions(split.column, self.spec.sorted_by)
            if self.spec.sorted_by
            else output_df
        )

    def _write(
        self, df: DataFrame, overwrite_mode: str, path: str | None = None
    ) -> set[str]:
        """Write the data files and return the partitions written, avoiding a directory listing."""
        options = {
            "path": path or self.path,
            "mode": "overwrite",
            "partitionOverwriteMode": overwrite_mode,
        }
        split = self.spec.partitioning
        if not split:
            df.write.format("parquet").save(**options, **self._codec)
            return set()
        observation = Observation()
        observed_df = df.observe(
            observation, F.collect_set(split.stored_name()).alias("written")
        )
        observed_df.write.format("parquet").partitionBy(split.column).save(
            **options, **self._codec
        )
        return set(observation.get["written"])

    def _redefine(self, schema: StructType, partitions: set[str]) -> None:
        self.lake.ensure_schema(self.spec.layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._create(schema)
        self._add_partitions(partitions)

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.partitioning.column, self.partitioning.value())
            if self.partitioning
            else rows
        )

    def _as_presented(self, df: DataFrame) -> DataFrame:
        """Drop a derived partition column, or move a regular one, which Spark stores last, back to the front."""
        if self.partitioning in (None, BY_LOAD):
            return df
        data_df = df.drop(self.partitioning.column)
        return (
            data_df
            if self.partitioning.expression
            else df.select(self.partitioning.column, *data_df.columns)
        )

    def _require(self) -> None:
        if not self.exists():
            raise LookupError(
                f"table {self.name} has not been built in {self.lake.root}"
            )

    def _create(self, schema: StructType) -> None:
        files.write_text(self.spark, self._schema_file, schema.json())
        self._register(schema)

    def _register(self, schema: StructType) -> None:
        self.lake.ensure_schema(self.spec.layer)
        partition_sql = (
            f"PARTITIONED BY ({self.partitioning.column})" if self.partitioning else ""
        )
        options_sql = (
            f"OPTIONS (compression {_quote(self.spec.compression)})"
            if self._codec
            else ""
        )
        properties = {"quality": self.spec.layer, **self.spec.properties}
        properties_sql = ", ".join(
            f"{_quote(key)} = {_quote(value)}" for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING parquet {options_sql} {partition_sql} "
            f"LOCATION {_quote(self.path)} COMMENT {_quote(self.spec.comment)} TBLPROPERTIES ({properties_sql})"
        )
        self._is_registered = True

    def _add_columns(self, schema: StructType) -> None:
        existing_columns = self.spark.table(self.name).columns
        new_columns = StructType(
            [column for column in schema if column.name not in existing_columns]
        )
        if new_columns.fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
            )
            files.write_text(
                self.spark, self._schema_file, self.spark.table(self.name).schema.json()
            )

    def _add_partitions(self, partitions: set[str]) -> None:
        if partitions:
            clauses = " ".join(map(self._clause, sorted(partitions)))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _forget_partitions(self, partitions: set[str]) -> None:
        if partitions:
            clauses = ", ".join(map(self._clause, sorted(partitions)))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}")

    def _clause(self, partition: str) -> str:
        value = "NULL" if partition == NULL_PARTITION else _quote(partition)
        return f"PARTITION ({self.spec.partitioning.column} = {value})"


def _quote(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
