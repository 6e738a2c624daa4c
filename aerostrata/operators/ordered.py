"""Skew-tolerant window functions over ordered groups of any size.

A plain window sorts each group in one task, which stalls when a hub airport or a placeholder id accounts for a large
share of the rows. :func:`scan` splits such groups into slices of consecutive rows and works in three steps:

1. evaluate the window within each slice;
2. aggregate each slice to one summary row, and run a window over each group's summaries;
3. combine each row's local result with the carry from the other slices.

Slice boundaries come from a sample, but they affect only load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aerostrata.operators.materialize import checkpoint_and_measure

MIN_SLICE_ROWS_SETTING = "spark.aerostrata.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Scan:
    """A window function, decomposed into the steps that :func:`scan` needs.

    Attributes:
        within: The local result within one slice, given the slice's ordered window.
        summary: The aggregate that summarizes a slice, given each row's sort key.
        across: The carry from the other slices, given the summary column and the window over a group's slices.
        combine: The final value, given the results of ``within`` and ``across``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag(*columns: str) -> Scan:
    """Build a scan for a struct of the previous row's ``columns``; null on a group's first row."""
    value = F.struct(*columns)
    return Scan(
        within=F.lag(value).over,
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead(*columns: str) -> Scan:
    """Build a scan for a struct of the next row's ``columns``; null on a group's last row."""
    value = F.struct(*columns)
    return Scan(
        within=F.lead(value).over,
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


def last_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_window(window)
        ),
        combine=F.coalesce,
    )


def previous_non_null(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` before the current row."""
    return replace(
        last_non_null(value),
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_window(window)
        ),
    )


def preceding_max(value: Column) -> Scan:
    """Build a scan for the maximum ``value`` before the current row."""
    return Scan(
        within=lambda window: F.max(value).over(_preceding_window(window)),
        summary=lambda _: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_window(window)),
        combine=F.greatest,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: F.sum(value).over(_cumulative_window(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_window(window)),
        combine=lambda local_sum, preceding_sum: F.coalesce(
            local_sum + preceding_sum, local_sum, preceding_sum
        ),
    )


def row_number() -> Scan:
    """Build a scan for the 64-bit row number within each group, starting at 1."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over the whole group."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_window(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_unbounded_window(window)),
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_stored: bool = False,
    **scans: Scan,
) -> DataFrame:
    """Add one column per entry of ``scans``, computed over each group of ``keys`` in ascending order.

    ``order_by`` must be unique within a group. Nulls sort first, and null keys form a group. The input is
    checkpointed, because it is read more than once. If no group is large, the plan is a single plain window.

    If the input ``is_stored``, reading it twice is cheaper than checkpointing it. Only its keys are then read first,
    and it is checkpointed only if a group may be large.
    """
    if is_stored and not _may_have_large_group(rows, keys):
        return _scan_single_window(rows, keys, order_by, scans)
    rows, row_count = checkpoint_and_measure(rows, F.count("*"))
    group_key = F.struct(*keys)
    sort_key = F.struct(*order_by)
    boundaries_df, max_boundaries = _compute_slice_boundaries(
        rows, row_count, group_key, sort_key
    )
    if not max_boundaries:
        return _scan_single_window(rows, keys, order_by, scans)

    sliced_df = _assign_slices(
        rows.withColumn("_group", group_key), boundaries_df, max_boundaries, sort_key
    )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    carries_df = (
        sliced_df.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(*(spec.summary(sort_key).alias(name) for name, spec in scans.items()))
        .select(
            "_group",
            "_slice",
            F.struct(
                *(
                    spec.across(F.col(name), summary_window).alias(name)
                    for name, spec in scans.items()
                )
            ).alias("_carry"),
        )
    )
    balanced_df = _distribute_slices_round_robin(sliced_df)
    window = Window.partitionBy("_task", *keys, "_slice").orderBy(*order_by)
    local_df = balanced_df.select(
        *rows.columns,
        "_slice",
        *(spec.within(window).alias(name) for name, spec in scans.items()),
    )
    # Safe to broadcast: there is one carry per slice, and _MAX_SLICES bounds the slice count for any input size.
    joined_df = local_df.withColumn("_group", group_key).join(
        F.broadcast(carries_df), ["_group", "_slice"], "left"
    )
    result_columns = (
        spec.combine(F.col(name), F.col("_carry")[name]).alias(name)
        for name, spec in scans.items()
    )
    return joined_df.select(*rows.columns, *result_columns)


def _scan_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns({name: spec.within(window) for name, spec in scans.items()})


def _may_have_large_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check for skew using hash bucket counts, which bound group sizes and shuffle little at any key cardinality."""
    buckets_df = rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(_MAX_SLICES))).count()
    max_bucket_size, row_count = buckets_df.agg(F.max("count"), F.sum("count")).first()
    return row_count is not None and max_bucket_size >= 2 * _get_rows_per_slice(
        rows.sparkSession, row_count
    )


def _compute_slice_boundaries(
    rows: DataFrame, row_count: int, group_key: Column, sort_key: Column
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries of each large group, and the maximum number of boundaries in any group."""
    rows_per_slice = _get_rows_per_slice(rows.sparkSession, row_count)
    if row_count < 2 * rows_per_slice:
        return None, 0
    step = min(_SAMPLES_PER_SLICE, rows_per_slice)
    boundaries_df = (
        rows.sample(fraction=step / rows_per_slice, seed=0)
        .groupBy(group_key.alias("_group"))
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_sample"))
        .filter(F.size("_sample") >= 2 * step)
        .select(
            "_group",
            F.filter("_sample", lambda _, index: index % step == step - 1).alias(
                "_cuts"
            ),
        )
    )
    return checkpoint_and_measure(
        boundaries_df, F.coalesce(F.max(F.size("_cuts")), F.lit(0))
    )


def _task_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _get_rows_per_slice(spark: SparkSession, row_count: int) -> int:
    slice_count = min(_SLICES_PER_PARTITION * _task_count(spark), _MAX_SLICES)
    return max(
        row_count // slice_count,
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
    )


def _assign_slices(
    rows: DataFrame, boundaries_df: DataFrame, max_boundaries: int, sort_key: Column
) -> DataFrame:
    """Assign each row a slice index: the number of boundaries at or before it, found by binary search."""
    # There is one boundary per slice, so _MAX_SLICES bounds this broadcast too.
    sliced_df = rows.join(F.broadcast(boundaries_df), "_group", "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        boundary_reached = F.try_element_at("_cuts", candidate_slice) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.when(boundary_reached, candidate_slice).otherwise(F.col("_slice")),
        )
    return sliced_df.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")


def _distribute_slices_round_robin(sliced_df: DataFrame) -> DataFrame:
    """Repartition each group's slices round-robin by ``_task``. Hash partitioning would load the tasks unevenly."""
    num_tasks = _task_count(sliced_df.sparkSession)
    task_id = F.pmod(
        F.hash("_group").cast("bigint") + F.col("_slice"), F.lit(num_tasks)
    ).cast("int")
    return sliced_df.withColumn("_task", task_id).repartitionById(num_tasks, "_task")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
