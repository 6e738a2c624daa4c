"""Row-level changes to partitioned Parquet tables. Each is idempotent and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.operators.dedup import DuplicateKeyDetector, greatest_per_key
from aerostrata.operators.frames import union_all
from aerostrata.operators.joins import KeySet
from aerostrata.operators.materialize import (
    fits_broadcast,
    checkpoint,
    checkpoint_and_measure,
    size_in_bytes,
)
from aerostrata.sources.tables import Table

_MAX_KEY_RANGES = 32

# A compact ID for a stored row's file. Hash collisions are harmless: colliding files are treated as one file.
_FILE_ID = "xxhash64(_metadata.file_name)"


def replace_keys(
    table: Table, keys: KeySet, rows: DataFrame, partitions: Collection[str]
) -> None:
    """Replace all stored rows matching ``keys`` with ``rows``; a key without new rows is deleted.

    ``partitions`` must include every partition that contains any of the old or new rows.
    """
    table.open_for(rows)
    table.rewrite_partitions(_merged(table, partitions, keys, rows), partitions)


def insert_missing(table: Table, rows: DataFrame) -> set[str]:
    """Append the distinct ``rows`` that are not already in the table, and return the partitions of all ``rows``.

    Identical rows always share a partition, so only those partitions are read.
    """
    table.open_for(rows)
    missing_df, partitions = table.pin_with_partitions(rows.distinct())
    if partitions & table.partitions():
        missing_df = _exclude_stored_keys(
            missing_df, table.read(partitions), rows.columns
        )
    table.append(missing_df)
    return partitions


def insert_new_keys(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    within: Collection[str] | None = None,
) -> DataFrame:
    """Append and return the ``rows`` whose key is not already in the table. Stored rows are never updated.

    ``rows`` must be unique by ``keys``. ``within`` lists the only partitions that can contain these keys, if known.
    """
    table.open_for(rows)
    new_df = checkpoint(rows)
    if table.partitions():
        new_df = _exclude_stored_keys(new_df, table.read(within), keys)
    table.append(new_df)
    return new_df


def with_merge_actions(table: Table, actions_df: DataFrame) -> DataFrame:
    """Return the stored rows with their key's single ``merge_action`` from ``actions_df``, defaulting to KEPT.

    A large merge writes new and unchanged rows to different files, so a key-only join first finds the files whose
    rows all have the same action. Full rows are joined only for the remaining files.
    """
    stored_df = table.read()
    keys = actions_df.drop("merge_action").columns

    def join_actions(rows: DataFrame) -> DataFrame:
        return rows.join(actions_df, keys, "left").fillna("KEPT", "merge_action")

    key_actions_df = join_actions(
        stored_df.select(*keys, F.expr(_FILE_ID).alias("_file"))
    )
    per_file_df = key_actions_df.groupBy("_file").agg(
        F.collect_set("merge_action").alias("_actions")
    )
    uniform_df = (
        per_file_df.filter(F.size("_actions") == 1)
        .groupBy(F.col("_actions")[0])
        .agg(F.collect_list("_file"))
    )
    mixed_df, labelled_dfs = stored_df, []
    for action, file_ids in uniform_df.collect():
        file_predicate = F.expr(
            f"{_FILE_ID} IN ({', '.join(f'{file_id}L' for file_id in file_ids)})"
        )
        labelled_dfs.append(
            stored_df.filter(file_predicate).withColumn("merge_action", F.lit(action))
        )
        mixed_df = mixed_df.filter(~file_predicate)
    return union_all([join_actions(mixed_df), *labelled_dfs])


class Upsert:
    """A pending upsert of ``source_df`` into a table that keeps each key's greatest row by ``order_by``.

    Nothing is written before :meth:`commit`. Update derived tables first: if the job is then interrupted, a rerun
    computes the same changes and finishes applying them.

    If the source keys are too large to broadcast, only rows with a possible key conflict are compared. All other
    rows, source or stored, bypass that shuffle and are written directly.

    Attributes:
        added: The source rows to insert or apply as updates.
        added_keys: Their keys, for updating derived tables.
        removed: The stored rows that they replace. Ties keep the stored row.
        actions: The keys of ``added``, each with its ``merge_action``, INSERTED or UPDATED.
        partitions: The partitions in which rows are added or removed.
    """

    def __init__(
        self,
        table: Table,
        source_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        within: Collection[str] | None = None,
        key_bytes: int | None = None,
    ):
        """``within`` lists the only partitions that can contain the source keys; if omitted, they are looked up.

        If ``source_df`` is already checkpointed, pass the ``key_bytes`` measured while checkpointing it.
        """
        self._table, self._keys = table, keys
        table.open_for(source_df)
        if key_bytes is None:
            source_df, key_bytes = checkpoint_and_measure(
                source_df, size_in_bytes(source_df.select(*keys))
            )
        stored_df = table.read(within) if table.partitions() else None
        if stored_df is not None and within is None:
            stored_df = stored_df.filter(
                _key_range_predicate(table, source_df, keys[0])
            )

        self._unrivalled = None
        if fits_broadcast(table.spark, key_bytes):
            self._disputed = KeySet(source_df, keys, key_bytes)
            candidates_df = source_df
            if stored_df is not None and within is None:
                stored_df = table.read(
                    table.partitions_of(self._disputed.keep(stored_df))
                )
        else:
            key_dfs = (
                df.select(*keys) for df in (source_df, stored_df) if df is not None
            )
            self._disputed = DuplicateKeyDetector(union_all(key_dfs), keys)
            candidates_df = self._disputed.keep(source_df)
            self._unrivalled = table.place(self._disputed.exclude(source_df))

        candidates_df = greatest_per_key(
            candidates_df, keys, list(dict.fromkeys([*order_by, *source_df.columns]))
        )
        if stored_df is None:
            changes_df = candidates_df.withColumns(
                {"_stored": F.lit(False), "_contested": F.lit(False)}
            )
        else:
            changes_df = _resolve_upsert_conflicts(
                candidates_df, self._disputed.keep(stored_df), keys, order_by
            )
        partition_flags = F.collect_set(F.struct(table.partitioning.name(), "_stored"))
        metrics = F.struct(
            partition_flags,
            size_in_bytes(changes_df.select(*keys), only=F.col("_stored")),
        )
        changes_df, (affected_partitions, replaced_key_bytes) = checkpoint_and_measure(
            changes_df, metrics
        )
        self.partitions = {name for name, _ in affected_partitions}
        self._losing_partitions = {
            name for name, has_removals in affected_partitions if has_removals
        }

        upserts_df = changes_df.filter("NOT _stored").select(
            *source_df.columns, "_contested"
        )
        self.added = upserts_df.select(*source_df.columns)
        if self._unrivalled:
            self.partitions |= self._unrivalled.partitions
            self.added = table.gather(self.added).unionByName(self._unrivalled.rows)
            upserts_df = upserts_df.unionByName(
                self._disputed.exclude(source_df).withColumn("_contested", F.lit(False))
            )
        self.removed = changes_df.filter("_stored").select(*source_df.columns)
        self.actions = upserts_df.select(
            *keys, F.expr("IF(_contested, 'UPDATED', 'INSERTED') AS merge_action")
        )
        self.added_keys = KeySet(upserts_df, keys, key_bytes)
        self._winners = upserts_df.drop("_contested")
        self._displaced = KeySet(self.removed, keys, replaced_key_bytes)
        self._displaces_few = fits_broadcast(table.spark, replaced_key_bytes)

    def merged_partitions(self) -> DataFrame:
        """Return all rows that :attr:`partitions` will contain once the upsert is committed."""
        if not self._losing_partitions:
            return self._table.read(self.partitions).unionByName(self._winners)
        if self._unrivalled:
            return union_all([*self._staying(self.partitions), self._winners])
        return _merged(self._table, self.partitions, self._displaced, self._winners)

    def update_derived(self, derived: Table, rows: DataFrame) -> None:
        """Replace the added keys in an identically partitioned table with ``rows``, computed from :attr:`added`.

        Only partitions that already contain one of those keys are rewritten; the others are appended to.
        """
        derived.open_for(rows)
        to_rewrite = set()
        if self.partitions & derived.partitions():
            keys_df = derived.read(self.partitions).select(
                *self._keys, derived.partitioning.name().alias("_partition")
            )
            metrics = F.struct(
                F.collect_set("_partition"), size_in_bytes(keys_df.select(*self._keys))
            )
            stale_df, (to_rewrite, key_bytes) = checkpoint_and_measure(
                self.added_keys.keep(keys_df), metrics
            )
        if self._unrivalled:
            rows = derived.place(rows).rows
        if to_rewrite:
            retained_df = KeySet(stale_df, self._keys, key_bytes).exclude(
                derived.read(to_rewrite)
            )
            repartition = not (
                self._unrivalled and fits_broadcast(derived.spark, key_bytes)
            )
            derived.rewrite_partitions(
                retained_df.unionByName(rows.filter(derived.belongs_to(to_rewrite))),
                to_rewrite,
                repartition,
            )
        if self.partitions.difference(to_rewrite):
            derived.append(
                rows.filter(~derived.belongs_to(to_rewrite)), not self._unrivalled
            )

    def commit(self) -> None:
        """Write the changes to the table. Partitions with removed rows are rewritten; the others are appended to."""
        table = self._table
        to_rewrite = self._losing_partitions
        added_df = self.added.filter(table.belongs_to(to_rewrite))
        if to_rewrite and self._unrivalled:
            unshuffled_df, *shuffled_dfs = self._staying(to_rewrite)
            merged_df = union_all(
                [unshuffled_df, added_df, *map(table.gather, shuffled_dfs)]
            )
            table.rewrite_partitions(merged_df, to_rewrite, regroup=False)
        elif to_rewrite:
            replace_keys(table, self._displaced, added_df, to_rewrite)
        if self.partitions - to_rewrite:
            table.append(
                self.added.filter(~table.belongs_to(to_rewrite)), not self._unrivalled
            )

    def _staying(self, partitions: Collection[str]) -> list[DataFrame]:
        """Return the stored rows that are not replaced: first those that need no shuffle, then any others.

        Even a large batch usually replaces few rows, in which case one scan finds all retained rows. Otherwise a
        second scan passes the rows with a possible key conflict through an exact join.
        """
        stored_df = self._table.read(partitions)
        if self._displaces_few:
            return [self._displaced.exclude(stored_df)]
        return [
            self._disputed.exclude(stored_df),
            self._displaced.exclude(self._disputed.keep(stored_df)),
        ]


def _merged(
    table: Table, partitions: Collection[str], leaving: KeySet, arriving: DataFrame
) -> DataFrame:
    if table.partitions().isdisjoint(partitions):
        return arriving
    return leaving.exclude(table.read(partitions)).unionByName(arriving)


def _exclude_stored_keys(
    rows: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` with ``stored_df``, which is first filtered by the incoming keys to avoid shuffling it."""
    return KeySet(KeySet(rows, keys).keep(stored_df), keys).exclude(rows)


def _key_range_predicate(table: Table, rows: DataFrame, key: str) -> Column:
    """Build a predicate of a few ranges covering every ``key`` in ``rows``, for pushdown to Parquet page statistics.

    Ranges are computed per partition, because the keys of one day tend to be clustered.
    """
    bounds_df = (
        rows.dropna(subset=key)
        .groupBy(table.partitioning.name())
        .agg(F.array(F.min(key), F.max(key)))
    )
    ranges = sorted(min_max for _, min_max in bounds_df.collect())
    step = len(ranges) // _MAX_KEY_RANGES + 1
    predicate = F.isnull(key)
    for start in range(0, len(ranges), step):
        lower_bounds, upper_bounds = zip(*ranges[start : start + step])
        predicate |= F.col(key).between(min(lower_bounds), max(upper_bounds))
    return predicate


def _resolve_upsert_conflicts(
    source_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the source rows to write and the stored rows they replace, distinguished by ``_stored``."""
    combined_df = union_all(
        [
            source_df.withColumn("_stored", F.lit(False)),
            stored_df.withColumn("_stored", F.lit(True)),
        ]
    )
    # Both sides are unique by key, so no window partition has more than two rows.
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, [*order_by, "_stored"]))
    ranked_df = combined_df.withColumns(
        {
            "_wins": F.row_number().over(window) == 1,
            "_contested": F.lead("_stored", 1, False).over(window),
        }
    )
    return ranked_df.filter("_wins != _stored")
