"""Compact the small files created by frequent appends."""

from collections.abc import Iterator

from pyspark.sql import functions as F

from aerostrata.sources.partitioning import LOAD_ID
from aerostrata.sources.tables import Table

SMALL_FILE_BYTES = 4 * 1024 * 1024
MAX_SMALL_FILES = 16

SMALL_LOAD_FILE_BYTES = 16 * 1024 * 1024
MAX_COMPACTED_LOAD_BYTES = 64 * 1024**3


def compact(table: Table, tolerated: int = MAX_SMALL_FILES) -> set[str]:
    """Rewrite the partitions with more than ``tolerated`` small files and return their names. Rows are unchanged.

    Do not use on a streaming source: the stream would reprocess the rewritten files as new data.
    """
    table.finish_rewrite()
    small_file_rows = table.read().filter(
        F.col("_metadata.file_size") < SMALL_FILE_BYTES
    )
    small_files = small_file_rows.select(
        table.partitioning.name().alias("name"), "_metadata.file_path"
    ).distinct()
    fragmented_partitions = (
        small_files.groupBy("name").count().filter(F.col("count") > tolerated)
    )
    partitions = {row.name for row in fragmented_partitions.collect()}
    table.rewrite_partitions(table.read(partitions), partitions)
    return partitions


def compact_loads(table: Table, boundary: int = -1) -> set[str]:
    """Compact the loads with a small average file size in a load-partitioned table and return their ids.

    Merged loads take the latest load id in their group; all other columns are unchanged. Each original load still
    counts as written, so retries stay idempotent. Loads up to ``boundary`` are never merged with later ones, so a
    reader at that offset can resume from it. Files are coalesced, which avoids a shuffle.

    Raises:
        ValueError: If the table is a streaming source.
    """
    if table.is_streamed():
        raise ValueError(
            f"{table.name} is read as a stream, which would take compacted files for new rows"
        )
    table.finish_rewrite()
    file_sizes = {
        load_id: table.file_sizes(load_id)
        for load_id in sorted(table.partitions(), key=int)
    }
    candidate_bytes = {
        load_id: sum(sizes)
        for load_id, sizes in file_sizes.items()
        if sum(sizes) < SMALL_LOAD_FILE_BYTES * len(sizes)
    }
    compacted_ids = set()
    for load_ids in _group_loads_for_compaction(candidate_bytes, boundary):
        if sum(len(file_sizes[load_id]) for load_id in load_ids) > 1:
            file_count = (
                sum(candidate_bytes[load_id] for load_id in load_ids)
                // (2 * SMALL_LOAD_FILE_BYTES)
                + 1
            )
            merged_df = table.read(load_ids).withColumn(
                LOAD_ID, F.lit(load_ids[-1]).cast("bigint")
            )
            table.rewrite_partitions(
                merged_df.coalesce(file_count), load_ids, regroup=False
            )
            compacted_ids.update(load_ids)
    return compacted_ids


def _group_loads_for_compaction(
    load_bytes: dict[str, int], boundary: int
) -> Iterator[list[str]]:
    group, group_bytes = [], 0
    for load_id, size in load_bytes.items():
        if group and (
            group_bytes >= MAX_COMPACTED_LOAD_BYTES
            or int(group[-1]) <= boundary < int(load_id)
        ):
            yield group
            group, group_bytes = [], 0
        group.append(load_id)
        group_bytes += size
    yield group
