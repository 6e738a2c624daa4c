"""Lookup, semi/anti and temporal joins that avoid a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.timing import to_micros, micros_between, time_bucket
from aerostrata.operators import ordered
from aerostrata.operators.materialize import (
    broadcast_if_small,
    fits_broadcast,
    checkpoint,
)


def enrich(
    facts_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``facts_df``, broadcasting the lookup if it fits to avoid shuffling the facts."""
    return facts_df.join(broadcast_if_small(lookup_df), list(on), how)


class KeySet:
    """The distinct ``keys`` of a DataFrame, used to filter other DataFrames with null-safe joins.

    The set is materialized and sized once, on first use. For checkpointed rows, pass ``max_bytes`` as an upper bound
    on the size of the keys; that step is skipped if the bound is within the broadcast threshold.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_bytes: int | None = None
    ):
        self._rows = rows
        self._keys = keys
        self._is_small = max_bytes is not None and fits_broadcast(
            rows.sparkSession, max_bytes
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in the set."""
        return self._filter(rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the set."""
        return self._filter(rows, "left_anti")

    @cached_property
    def _members(self) -> DataFrame:
        keys_df = self._rows.select(
            *(F.col(key).alias(f"_member_{key}") for key in self._keys)
        )
        return (
            F.broadcast(keys_df)
            if self._is_small
            else broadcast_if_small(keys_df.distinct())
        )

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            self._members,
            [F.col(key).eqNullSafe(F.col(f"_member_{key}")) for key in self._keys],
            how,
        )


def as_of_join(
    facts_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    state_time: str,
    tie_break: Sequence[str] = (),
    facts_are_stored: bool = False,
) -> DataFrame:
    """Join each fact to its key's latest state at or before ``fact_time``, with no lookback limit.

    Timestamp ties go to the state with the highest ``tie_break``. Null keys and timestamps never match, and every fact
    appears exactly once. Both sides are unioned into one ordered timeline, so the cost is that of a sort. If
    ``facts_are_stored`` is true, only the states are checkpointed, unless a key is too large for one task.
    """
    state_columns = [name for name in states_df.columns if name not in keys]
    state_events_df = states_df.dropna(subset=[*keys, state_time]).select(
        *keys,
        F.col(state_time).alias("_time"),
        F.struct(state_time, *tie_break).alias("_tie_break"),
        F.struct(*state_columns).alias("_state"),
    )
    if facts_are_stored:
        state_events_df = checkpoint(state_events_df)
    # The ID sorts facts after states with the same timestamp, and lets many tied facts be split across partitions.
    fact_events_df = facts_df.withColumns(
        {"_time": F.col(fact_time), "_fact_id": F.monotonically_increasing_id()}
    )
    timeline_df = ordered.scan(
        fact_events_df.unionByName(state_events_df, allowMissingColumns=True),
        keys,
        ["_time", "_fact_id", "_tie_break"],
        is_stored=facts_are_stored,
        _match=ordered.last_non_null(F.col("_state")),
    )
    return timeline_df.filter(F.col("_fact_id").isNotNull()).select(
        *facts_df.columns, "_match.*"
    )


def band_join(
    facts_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    event_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join facts to the smaller ``events_df`` on ``keys`` where the timestamps differ by at most ``tolerance``.

    Only rows in the same or adjacent time buckets are compared, so the cost scales with the output size.
    """
    event_bucket = time_bucket(event_time, tolerance)
    exploded_events_df = events_df.withColumn(
        "_bucket",
        F.explode(
            F.array(event_bucket - tolerance, event_bucket, event_bucket + tolerance)
        ),
    )
    bucketed_facts_df = facts_df.withColumn(
        "_bucket", time_bucket(fact_time, tolerance)
    )
    candidates_df = enrich(
        bucketed_facts_df, exploded_events_df, [*keys, "_bucket"], "inner"
    )
    return candidates_df.filter(
        F.abs(micros_between(fact_time, event_time)) <= to_micros(tolerance)
    ).drop("_bucket")
