"""Range-partition a table into shards of nearly equal size using sampled splitters.

Planning starts with a single range. Each pass computes exact statistics for all ranges, takes a size-weighted sample
of keys from the oversized ones and splits them at the sample quantiles. A range is oversized if it is too large for
one task, or if it spans a shard boundary and is too large to assign to either side. Consecutive ranges are then
combined into shards. Balance is checked against exact sizes, so sampling only affects how many passes it takes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import count, groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from aerostrata.functions.measures import has_multiple_values
from aerostrata.llm.corpus import unused_column_prefix
from aerostrata.session import new_scratch_path

_SAMPLES_PER_SUBRANGE = 16
_SUBRANGES_PER_BOUNDARY = 32
_TASKS_PER_SHARD = 4
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 4 << 30
# Fixed processing cost added to each record's size, so that ranges with many empty records are also split.
_RECORD_OVERHEAD = 256

# Records are sorted by these fields. "side" lets a splitter sort before or after all records with a given key.
_SORT_KEY_FIELDS = ("key", "side", "tie_break", "row")
_BEFORE, _WITHIN, _AFTER = range(3)


@dataclass(frozen=True)
class _Range:
    """Statistics for the records between two splitters. ``start`` is the total size of all preceding records."""

    number: int
    records: int
    size: int
    largest: int
    several_keys: bool
    start: int

    @property
    def weight(self) -> int:
        return self.size + self.records * _RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    shard_count: int,
    key: Column,
    tie_break: Column,
    size: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` in that shard, both zero-based and ordered by ``key``.

    Each shard's size differs from the mean by at most ``tolerance`` times the mean or the size of the largest record,
    whichever is greater. Rows with equal keys stay together unless that would violate this bound. They are then split
    by ``tie_break``, with remaining ties split in input order. Small inputs may leave some shards empty.

    Args:
        key: String or integer sort key; nulls sort first. A content hash distributes sources across all shards.
        tie_break: String or integer column that orders rows with equal keys.
        size: Row size. Nulls and values below 1 are treated as 1.
    """
    if shard_count < 1:
        raise ValueError("shards must be positive")
    spark = df.sparkSession
    meta_col = unused_column_prefix(df)
    fields = (key, F.lit(_WITHIN), tie_break, F.monotonically_increasing_id())
    position = F.struct(
        *(field.alias(name) for field, name in zip(fields, _SORT_KEY_FIELDS))
    ).alias("position")
    # Materialize to keep the row ids stable. Parquet also lets the planning passes prune the payload columns.
    staging_path = new_scratch_path(spark, "shards") + "/records"
    df.withColumn(
        meta_col, F.struct(position, F.greatest(size, F.lit(1)).alias("size"))
    ).write.parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    records = staged.select(f"{meta_col}.*")
    position_type = records.schema["position"].dataType

    splitters: set[tuple] = set()
    for seed in count():
        bucketed = records.withColumn(
            "range", _range_index(F.col("position"), splitters, position_type)
        )
        ranges = _measure_ranges(bucketed)
        split_plan = _plan_range_splits(ranges, shard_count, tolerance)
        if not split_plan:
            break
        splitters |= _sample_splitters(bucketed, split_plan, seed)

    placement = _lookup_by_range(
        _assign_ranges_to_shards(ranges, shard_count),
        "array<bigint>",
        F.col(f"{meta_col}range"),
    )
    window = Window.partitionBy(f"{meta_col}range").orderBy(f"{meta_col}.position")
    return (
        staged.withColumn(
            f"{meta_col}range",
            _range_index(F.col(f"{meta_col}.position"), splitters, position_type),
        )
        .withColumns(
            {
                "shard": placement[0].cast("int"),
                "slot": placement[1] + F.row_number().over(window) - 1,
            }
        )
        .drop(meta_col, f"{meta_col}range")
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write the result of :func:`assign_shards` to the new directory ``path``, partitioned by shard, sorted by slot."""
    sorted_df = df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _measure_ranges(bucketed: DataFrame) -> list[_Range]:
    aggregates = (
        F.count("*"),
        F.sum("size"),
        F.max("size"),
        has_multiple_values("position.key"),
    )
    ranges, start = [], 0
    for stats in sorted(bucketed.groupBy("range").agg(*aggregates).collect()):
        ranges.append(_Range(*stats, start))
        start += ranges[-1].size
    return ranges


def _plan_range_splits(
    ranges: list[_Range], shard_count: int, tolerance: float
) -> dict[_Range, int]:
    """Map each oversized range to the number of subranges to split it into."""
    total_size = sum(r.size for r in ranges)
    max_record_size = max((r.largest for r in ranges), default=0)
    mean_task_weight = sum(r.weight for r in ranges) / (shard_count * _TASKS_PER_SHARD)
    task_limit = min(max(mean_task_weight, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    split_plan = {}
    for r in ranges:
        allowed_skew = max(
            tolerance * total_size / shard_count,
            0 if r.several_keys else max_record_size,
        )
        next_boundary = r.start * shard_count // total_size + 1
        too_coarse = (
            r.start + r.size
        ) * shard_count > next_boundary * total_size and r.size > allowed_skew
        if r.records > 1 and (too_coarse or r.weight > task_limit):
            split_plan[r] = max(
                ceil(2 * r.weight / task_limit),
                _SUBRANGES_PER_BOUNDARY if too_coarse else 2,
            )
    return split_plan


def _sample_splitters(
    bucketed: DataFrame, split_plan: dict[_Range, int], seed: int
) -> set[tuple]:
    """Return splitters on both sides of each sampled quantile key, or of each quantile record in single-key ranges."""
    strides = {
        r.number: r.weight / (subranges * _SAMPLES_PER_SUBRANGE)
        for r, subranges in split_plan.items()
    }
    stride = _lookup_by_range(strides, "double", F.col("range"))
    weight = F.col("size") + _RECORD_OVERHEAD
    rand = F.xxhash64(F.lit(seed), "position") / 2.0**64 + 0.5
    sample = bucketed.filter(rand * stride < weight).select(
        "range", "position", F.greatest(weight / stride, F.lit(1.0))
    )
    multi_key_ranges = {r.number for r in split_plan if r.several_keys}
    splitters = set()
    for range_index, sampled_rows in groupby(
        sorted(sample.collect(), key=lambda row: _nulls_first_sort_key(row.position)),
        lambda row: row.range,
    ):
        running_weight = _SAMPLES_PER_SUBRANGE / 2
        for _, (key, _, tie_break, row_id), sample_weight in sampled_rows:
            quantiles_crossed, running_weight = divmod(
                running_weight + sample_weight, _SAMPLES_PER_SUBRANGE
            )
            if quantiles_crossed and range_index in multi_key_ranges:
                splitters |= {(key, _BEFORE, None, None), (key, _AFTER, None, None)}
            elif quantiles_crossed:
                splitters |= {
                    (key, _WITHIN, tie_break, row_id),
                    (key, _WITHIN, tie_break, row_id + 1),
                }
    return splitters


def _assign_ranges_to_shards(
    ranges: list[_Range], shard_count: int
) -> dict[int, tuple[int, int]]:
    """Map each range to the shard that contains its midpoint and to its first slot in that shard."""
    total_size = sum(r.size for r in ranges)
    row_counts = [0] * shard_count
    placements = {}
    for r in ranges:
        shard = (2 * r.start + r.size) * shard_count // (2 * total_size)
        placements[r.number] = (shard, row_counts[shard])
        row_counts[shard] += r.records
    return placements


def _range_index(
    position: Column, splitters: set[tuple], position_type: DataType
) -> Column:
    """Count the splitters at or before ``position`` using binary search."""
    bounds = [
        dict(zip(_SORT_KEY_FIELDS, splitter))
        for splitter in sorted(splitters, key=_nulls_first_sort_key)
    ]
    table = F.from_json(F.lit(json.dumps(bounds)), ArrayType(position_type))
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(len(bounds).bit_length(), 1)))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(table, acc + step - 1) <= position, acc + step
        ).otherwise(acc),
    )


def _lookup_by_range(values: dict, value_type: str, range_index: Column) -> Column:
    table = [values.get(index) for index in range(max(values, default=0) + 1)]
    return F.get(
        F.from_json(F.lit(json.dumps(table)), f"array<{value_type}>"), range_index
    )


def _nulls_first_sort_key(position: tuple | Row) -> list[tuple]:
    return [(value is not None, value) for value in position]
