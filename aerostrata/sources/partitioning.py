"""Table partitioning schemes. A partition's name is its value cast to a string."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LOAD_ID = "_load_id"

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by a date or integer ``column``. If ``expression`` is set, the column is derived on write."""

    column: str
    expression: str | None = None
    is_hashed: bool = False

    def into(self, num_buckets: int) -> Partitioning:
        """Resolve a hash partitioning to a fixed number of buckets."""
        return Partitioning(self.column, f"pmod({self.expression}, {num_buckets})")

    def value(self) -> Column:
        """Return an expression for a row's partition value."""
        return F.expr(self.expression or self.column)

    def name(self) -> Column:
        """Return an expression for a row's partition name."""
        return _to_partition_name(self.value())

    def stored_name(self) -> Column:
        """Return the partition name from the stored partition column. Filtering on it enables partition pruning."""
        return _to_partition_name(F.col(self.column))


BY_LOAD = Partitioning(LOAD_ID)

# For small tables that are read while being overwritten: a partition is swapped in only once it is fully written.
SINGLE_PARTITION = Partitioning("_piece", "0")


def by_day(time_column: str) -> Partitioning:
    """Partition by the UTC date of ``time_column``."""
    return Partitioning("_day", f"to_date({time_column})")


def by_hash(key_column: str) -> Partitioning:
    """Partition into hash buckets by ``key_column``. Each table stores its bucket count and raises it as it grows."""
    return Partitioning("_bucket", f"hash({key_column})", is_hashed=True)


def expand_day_partitions(
    days: Iterable[str], before: int = 0, after: int = 0
) -> set[str]:
    """Return each partition in ``days`` plus its ``before`` preceding and ``after`` following days."""
    return {
        str(np.datetime64(day) + offset)
        for day in days
        for offset in range(-before, after + 1)
    }


def _to_partition_name(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))
