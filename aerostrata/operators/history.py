"""Build SCD Type 2 history from a change log, validate it, and run point-in-time lookups.

A version is effective from ``effective_from`` (inclusive) to ``effective_to`` (exclusive, or null if open-ended).
Versions follow the source's change order, not its timestamps, so intervals can be empty, reversed or overlapping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.operators import ordered
from aerostrata.operators.joins import as_of_join, enrich
from aerostrata.operators.materialize import checkpoint, checkpoint_and_measure

_OPEN_END = 2**63 - 1


def with_effective_intervals(
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    change_time: str,
    is_delete: Column,
    is_stored: bool = False,
) -> DataFrame:
    """Add ``effective_from``, ``effective_to`` and ``is_current`` to every change, including deletes.

    Set ``is_stored`` for a stored or checkpointed log to skip copying it, unless a key may be too large for one task.
    """
    with_next_df = ordered.scan(
        changes_df, keys, order_by, is_stored, _next=ordered.lead(change_time)
    )
    return with_next_df.select(
        *changes_df.columns,
        F.col(change_time).alias("effective_from"),
        F.col("_next")[change_time].alias("effective_to"),
        (F.col("_next").isNull() & ~is_delete).alias("is_current"),
    )


def build_versions(
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    change_time: str,
    is_delete: Column,
    is_stored: bool = False,
) -> DataFrame:
    """Build one version per non-delete change. Every change, including a delete, closes the previous version."""
    return with_effective_intervals(
        changes_df, keys, order_by, change_time, is_delete, is_stored
    ).filter(~is_delete)


def attribute_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Emit one row per ``attribute`` that changed since the key's previous row, skipping each key's first row.

    ``old_value`` and ``new_value`` hold the values cast to strings. The comparison is null-safe.
    """
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("_before")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    return (
        ordered.scan(df, keys, order_by, _before=ordered.lag(*attributes))
        .filter(F.col("_before").isNotNull())
        .select(*df.columns, F.inline(F.array(*comparisons)))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def has_duration() -> Column:
    """Return whether a version's effective interval has positive length, i.e. is neither empty nor reversed."""
    return _start_micros() < _end_micros()


def flag_overlaps(
    versions_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add an ``overlaps`` flag marking versions that overlap another version of the same key.

    Sorted by start, a version overlaps iff an earlier one ends after its start or the next one starts before its end.
    """
    scanned_df = ordered.scan(
        versions_df.withColumns({"_lasts": has_duration(), "_start": _start_micros()}),
        [*keys, "_lasts"],
        ["_start", *order_by],
        _reach=ordered.preceding_max(_end_micros()),
        _next=ordered.lead("_start"),
    )
    overlaps = F.col("_lasts") & (
        (F.col("_reach") > _start_micros()) | (F.col("_next._start") < _end_micros())
    )
    return scanned_df.select(
        *versions_df.columns, F.coalesce(overlaps, F.lit(False)).alias("overlaps")
    )


def build_effective_periods(
    versions_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split versions into non-overlapping periods from ``period_start`` to ``period_end`` (null if open-ended).

    Where versions overlap, the last by ``order_by`` takes precedence, so a version can yield zero or more periods.
    """
    flagged_df = checkpoint(
        flag_overlaps(versions_df.filter(has_duration()), keys, order_by)
    )
    non_overlapping_df = flagged_df.filter(~F.col("overlaps")).select(
        *versions_df.columns,
        F.col("effective_from").alias("period_start"),
        F.col("effective_to").alias("period_end"),
    )
    overlapping_df = flagged_df.filter(F.col("overlaps")).drop("overlaps")
    return non_overlapping_df.unionByName(
        _resolve_overlaps(overlapping_df, keys, order_by)
    )


def point_in_time_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fact_time: str,
    facts_are_stored: bool = False,
) -> DataFrame:
    """Join each fact to the version effective at ``fact_time``. Version columns are null if there is no match."""
    periods_df = build_effective_periods(versions_df, keys, order_by)
    joined_df = as_of_join(
        facts_df,
        periods_df,
        keys,
        fact_time,
        "period_start",
        facts_are_stored=facts_are_stored,
    )
    is_effective = F.col("period_end").isNull() | (
        F.col("period_end") > F.col(fact_time)
    )
    attributes = (
        F.when(is_effective, F.col(name)).alias(name)
        for name in versions_df.columns
        if name not in keys
    )
    return joined_df.select(*facts_df.columns, *attributes)


def _resolve_overlaps(
    versions_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Find the effective version between each pair of consecutive interval endpoints, using O(n log n) rows.

    This works like a segment tree. The segments between endpoints are numbered, so each version covers an index
    range, which is decomposed into aligned power-of-two blocks. Each block keeps its last version by ``order_by``,
    and each segment takes the last version among the blocks that contain it, one per level.
    """
    version_struct = F.struct(
        *order_by,
        *(name for name in versions_df.columns if name not in (*keys, *order_by)),
    )
    endpoints_df = versions_df.select(
        *keys,
        version_struct.alias("_version"),
        F.explode(F.array(_start_micros(), _end_micros())).alias("_at"),
    )
    segments_df, max_row_number = checkpoint_and_measure(
        ordered.scan(
            endpoints_df,
            keys,
            ["_at", "_version"],
            _number=ordered.row_number(),
            _next=ordered.lead("_at"),
        ),
        F.max("_number"),
    )
    levels = F.explode(
        F.sequence(F.lit(0), F.lit((max_row_number or 1).bit_length() - 1))
    )

    start = F.expr("shiftright(_low - 1, _level) + 1")
    stop = F.expr("shiftright(_high, _level)")
    boundary_blocks = F.array_compact(
        F.array(F.when(start % 2 == 1, start), F.when(stop % 2 == 1, stop - 1))
    )
    blocks_df = (
        segments_df.groupBy(*keys, "_version")
        .agg(F.min("_number").alias("_low"), F.max("_number").alias("_high"))
        .withColumn("_level", levels)
        .filter(start < stop)
        .withColumn("_block", F.explode(boundary_blocks))
        .groupBy(*keys, "_level", "_block")
        .agg(F.max("_version").alias("_version"))
    )
    probes_df = (
        segments_df.select(*keys, "_number", "_at", F.col("_next._at").alias("_until"))
        .filter(F.col("_at") < F.col("_until"))
        .withColumn("_level", levels)
        .withColumn("_block", F.expr("shiftright(_number, _level)"))
    )
    return (
        enrich(probes_df, blocks_df, [*keys, "_level", "_block"], "inner")
        .groupBy(*keys, "_at", "_until")
        .agg(F.max("_version").alias("_version"))
        .select(
            *keys,
            "_version.*",
            F.timestamp_micros("_at").alias("period_start"),
            F.timestamp_micros(F.nullif(F.col("_until"), F.lit(_OPEN_END))).alias(
                "period_end"
            ),
        )
    )


def _start_micros() -> Column:
    return F.unix_micros("effective_from")


def _end_micros() -> Column:
    return F.coalesce(F.unix_micros("effective_to"), F.lit(_OPEN_END))
