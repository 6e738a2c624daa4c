"""Test table storage and merge operations."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from aerostrata.operators.dedup import DuplicateKeyDetector
from aerostrata.operators.merge import (
    Upsert,
    insert_missing,
    insert_new_keys,
    with_merge_actions,
)
from aerostrata.sources import files
from aerostrata.sources.compaction import compact, compact_loads
from aerostrata.sources.partitioning import BY_LOAD, NULL_PARTITION, by_day
from aerostrata.sources.tables import Lakehouse, Table, TableSpec
from tests.comparison import collect_sorted_tuples
from tests.made_up import at, make_df

DAY_PARTITIONED_SPEC = TableSpec("silver", "daily", "It's split by day", by_day("time"))
LOAD_PARTITIONED_SPEC = TableSpec("bronze", "loads", "Split by load", BY_LOAD)
UNPARTITIONED_SPEC = TableSpec("gold", "whole", "Not split")

DAY_1, DAY_2, DAY_3 = at(0), at(24), at(48)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, "key string, time timestamp, version int", values
    )


def list_partition_files(table, partition):
    return sorted(
        path.name
        for path in Path(urlparse(table.path).path, f"_day={partition}").iterdir()
    )


def upsert(table, source_df):
    merge = Upsert(table, source_df, ["key"], ["version"])
    merge.commit()
    return collect_sorted_tuples(merge.actions)


def test_replace_overwrites_data_and_schema(spark, lake, rows):
    table = lake.table(DAY_PARTITIONED_SPEC)
    table.replace(rows(("a", DAY_1, 1)))
    table.replace(make_df(spark, "time timestamp, other double", [(DAY_2, 0.5)]))
    assert table.read().columns == ["time", "other"]
    assert collect_sorted_tuples(table.read()) == [(DAY_2, 0.5)]
    assert table.properties()["quality"] == "silver"


def test_failed_replace_preserves_existing_rows(lake, rows):
    table = lake.table(DAY_PARTITIONED_SPEC)
    table.replace(rows(("old", DAY_1, 1), ("undated", None, 1)))
    failing_df = rows(("new", DAY_2, 1)).withColumn(
        "version", F.raise_error("made-up failure").cast("int")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df, regroup=False)
    assert collect_sorted_tuples(table.read(), "key") == [("old",), ("undated",)]
    table.replace(rows(("new", DAY_2, 1)))
    assert collect_sorted_tuples(table.read(), "key") == [("new",)]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, lake, rows):
    lake.table(DAY_PARTITIONED_SPEC).replace(rows(("a", DAY_1, 1), ("b", None, 1)))
    spark.sql(f"DROP TABLE {lake.table(DAY_PARTITIONED_SPEC).name}")
    assert collect_sorted_tuples(lake.table(DAY_PARTITIONED_SPEC).read(), "key") == [
        ("a",),
        ("b",),
    ]


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(LookupError, match="silver.daily"):
        lake.table(DAY_PARTITIONED_SPEC).read()


def test_rejects_duplicate_lakehouse_name(spark, lake, tmp_path):
    lake.ensure_schema("silver")
    with pytest.raises(ValueError, match="another name"):
        Lakehouse(spark, str(tmp_path / "elsewhere" / lake.name)).table(
            DAY_PARTITIONED_SPEC
        ).exists()


def test_append_load_is_idempotent(lake, rows):
    table = lake.table(LOAD_PARTITIONED_SPEC)
    for load_id in (0, 1, 1):
        table.append_load(rows(("a", DAY_1, load_id)), load_id)
    assert collect_sorted_tuples(table.read(), "version") == [(0,), (1,)]


def test_overwrite_clears_target_partitions_with_no_source_rows(lake, rows):
    table = lake.table(DAY_PARTITIONED_SPEC)
    table.replace(rows(("a", DAY_1, 1), ("b", DAY_2, 1), ("c", None, 1)))
    table.overwrite_partitions(rows(), ["2024-03-02", NULL_PARTITION])
    assert collect_sorted_tuples(table.read(), "key") == [("b",)]


def test_upsert_moves_updated_rows_without_rewriting_other_partitions(
    lake, rows, either_size
):
    table = lake.table(DAY_PARTITIONED_SPEC)
    upsert(
        table,
        rows(
            ("moves", DAY_1, 1),
            ("newer", DAY_2, 5),
            ("tied", DAY_2, 1),
            ("dated", None, 1),
        ),
    )
    files_before = list_partition_files(table, "2024-03-03")

    second_batch_df = rows(
        ("moves", DAY_3, 2),
        ("newer", DAY_3, 4),
        ("tied", DAY_3, 1),
        ("dated", DAY_3, 2),
        ("new", None, 1),
    )
    assert upsert(table, second_batch_df) == [
        ("dated", "UPDATED"),
        ("moves", "UPDATED"),
        ("new", "INSERTED"),
    ]
    assert upsert(table, second_batch_df) == []
    assert list_partition_files(table, "2024-03-03") == files_before
    assert collect_sorted_tuples(table.read()) == [
        ("dated", DAY_3, 2),
        ("moves", DAY_3, 2),
        ("new", None, 1),
        ("newer", DAY_2, 5),
        ("tied", DAY_2, 1),
    ]


def test_insert_only_partition_keeps_existing_files(lake, rows):
    table = lake.table(DAY_PARTITIONED_SPEC)
    upsert(table, rows(("a", DAY_1, 1)))
    files_before = list_partition_files(table, "2024-03-02")
    upsert(table, rows(("b", DAY_1, 1)))
    assert set(files_before) < set(list_partition_files(table, "2024-03-02"))


def test_retry_restores_row_after_interrupted_move_between_partitions(
    lake, rows, monkeypatch
):
    upsert(lake.table(DAY_PARTITIONED_SPEC), rows(("moves", DAY_1, 1)))

    def fail_append(*_):
        raise OSError("made-up outage after the old row was removed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", fail_append)
        upsert(lake.table(DAY_PARTITIONED_SPEC), rows(("moves", DAY_2, 2)))
    upsert(lake.table(DAY_PARTITIONED_SPEC), rows(("moves", DAY_2, 2)))
    assert collect_sorted_tuples(lake.table(DAY_PARTITIONED_SPEC).read()) == [
        ("moves", DAY_2, 2)
    ]


def test_next_writer_completes_interrupted_rewrite(lake, rows, monkeypatch):
    upsert(
        lake.table(DAY_PARTITIONED_SPEC),
        rows(("kept", DAY_1, 1), ("changed", DAY_1, 1)),
    )

    def delete_old_files_and_fail(table, *_):
        for path in Path(urlparse(table.path).path).glob("_day=*/*.parquet"):
            path.unlink()
        raise OSError("made-up outage before the new files were moved in")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_empty", delete_old_files_and_fail)
        upsert(lake.table(DAY_PARTITIONED_SPEC), rows(("changed", DAY_1, 2)))
    assert lake.table(DAY_PARTITIONED_SPEC).read().isEmpty()

    upsert(lake.table(DAY_PARTITIONED_SPEC), rows(("changed", DAY_1, 2)))
    assert collect_sorted_tuples(
        lake.table(DAY_PARTITIONED_SPEC).read(), "key", "version"
    ) == [("changed", 2), ("kept", 1)]


def test_insert_missing_deduplicates_rows(lake, rows):
    table = lake.table(DAY_PARTITIONED_SPEC)
    insert_missing(table, rows((None, DAY_1, 1), (None, DAY_1, 1)))
    assert insert_missing(table, rows((None, DAY_1, 1), ("b", DAY_2, 1))) == {
        "2024-03-02",
        "2024-03-03",
    }
    assert collect_sorted_tuples(table.read(), "key") == [(None,), ("b",)]


def test_compaction_preserves_rows_and_rewrites_only_partitions_over_file_limit(
    lake, rows
):
    table = lake.table(DAY_PARTITIONED_SPEC)
    for timestamp in (DAY_1, DAY_1, DAY_1, DAY_2, DAY_2):
        table.append(rows(("a", timestamp, 1)))
    rows_before = collect_sorted_tuples(table.read())
    files_before = list_partition_files(table, "2024-03-03")
    assert compact(table, tolerated=2) == {"2024-03-02"}
    assert collect_sorted_tuples(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 3
    assert list_partition_files(table, "2024-03-03") == files_before


def test_insert_new_keys_does_not_update_existing_rows(lake, rows):
    table = lake.table(DAY_PARTITIONED_SPEC)
    insert_new_keys(table, rows(("a", DAY_1, 1)), ["key"])
    assert collect_sorted_tuples(
        insert_new_keys(table, rows(("a", DAY_2, 2), ("b", DAY_2, 2)), ["key"]), "key"
    ) == [("b",)]
    assert collect_sorted_tuples(table.read(), "key", "version") == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    "spec", [DAY_PARTITIONED_SPEC, UNPARTITIONED_SPEC], ids=["split", "whole"]
)
def test_failed_replace_with_schema_change_preserves_existing_table(
    spark, lake, rows, spec
):
    table = lake.table(spec)
    table.replace(rows(("old", DAY_1, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            rows(("new", DAY_2, 1)).withColumn(
                "more", F.raise_error("made-up failure").cast("int")
            ),
            False,
        )
    assert (
        collect_sorted_tuples(table.read()) == [("old", DAY_1, 1)]
        and spark.table(table.name).count() == 1
    )
    table.replace(rows(("new", DAY_2, 1)).withColumn("more", F.lit(7)))
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_tuples(lake.table(spec).read()) == [("new", DAY_2, 1, 7)]


def test_rewrite_interrupted_between_file_moves_loses_no_data(lake, rows, monkeypatch):
    table = lake.table(DAY_PARTITIONED_SPEC)
    original_move = files.move
    upsert(
        table, rows(("a", DAY_1, 1), ("b", DAY_1, 1), ("c", DAY_2, 1), ("d", DAY_2, 1))
    )

    def fail_on_second_partition(spark, source, target):
        if "2024-03-03" in target:
            raise OSError("made-up outage")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move", fail_on_second_partition)
        upsert(table, rows(("a", DAY_1, 2), ("c", DAY_2, 2)))
    table.finish_rewrite()
    assert collect_sorted_tuples(table.read(), "key", "version") == [
        ("a", 2),
        ("b", 1),
        ("c", 2),
        ("d", 1),
    ]


def test_load_compaction_respects_boundary_and_keeps_retries_idempotent(lake, rows):
    table = lake.table(LOAD_PARTITIONED_SPEC)
    for load_id in range(4):
        table.append_load(rows(("a", DAY_1, load_id)), load_id)
    assert compact_loads(table, boundary=1) == {"0", "1", "2", "3"}
    for retried_load_id in (2, 3):
        table.append_load(rows(("a", DAY_1, retried_load_id)), retried_load_id)
    assert collect_sorted_tuples(table.read(), "version", "_load_id") == [
        (0, 1),
        (1, 1),
        (2, 3),
        (3, 3),
    ]
    assert (
        len(table.read().inputFiles()) == 2
        and compact_loads(table, boundary=1) == set()
    )
    table.read_stream()
    with pytest.raises(ValueError, match="stream"):
        compact_loads(table)


def test_large_upsert_compares_only_rows_with_duplicate_keys(
    lake, rows, as_if_large, compared
):
    table = lake.table(DAY_PARTITIONED_SPEC)
    existing_rows, new_rows = (
        [(f"{prefix}{n}", DAY_1, 1) for n in range(200)] for prefix in ("old", "new")
    )
    upsert(table, rows(*existing_rows, (None, DAY_1, 1), ("stays", DAY_1, 5)))
    actions = upsert(
        table,
        rows(
            *new_rows,
            (None, DAY_2, 2),
            ("stays", DAY_2, 4),
            ("twice", None, 1),
            ("twice", None, 2),
        ),
    )
    assert compared == [0, 4]
    assert set(actions) == {
        (None, "UPDATED"),
        ("twice", "INSERTED"),
        *((key, "INSERTED") for key, *_ in new_rows),
    }
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        rows(
            *existing_rows,
            *new_rows,
            (None, DAY_2, 2),
            ("stays", DAY_1, 5),
            ("twice", None, 2),
        )
    )


def test_saturated_filter_finds_all_duplicates_and_splits_keys_disjointly(
    spark, as_if_large
):
    keys_df = spark.range(60_000).union(spark.range(30_000))
    detector = DuplicateKeyDetector(keys_df, ["id"])
    candidate_keys, unique_keys = (
        [key for (key,) in filter_fn(keys_df).collect()]
        for filter_fn in (detector.keep, detector.exclude)
    )
    assert min(unique_keys) >= 30_000 and len(candidate_keys) > 60_000
    assert len(candidate_keys) + len(unique_keys) == 90_000 and set(
        candidate_keys
    ).isdisjoint(unique_keys)


def test_duplicate_detection_shuffles_few_bytes_per_key(spark, shuffled_bytes):
    keys_df = spark.range(200_000, numPartitions=4).selectExpr("id % 199990 AS id")
    detectors = []
    assert (
        shuffled_bytes(lambda: detectors.append(DuplicateKeyDetector(keys_df, ["id"])))
        < 5 * 200_000
    )
    assert sorted(key for (key,) in detectors[0].keep(keys_df).collect()) == sorted(
        [*range(10)] * 2
    )


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_detects_hot_key_without_shuffling_its_duplicates(spark, shuffled_bytes, hot):
    keys_df = spark.range(4_000_000, numPartitions=2).selectExpr(
        f"IF(id < 30, id % 20, {hot}) AS id"
    )
    detectors = []
    assert (
        shuffled_bytes(lambda: detectors.append(DuplicateKeyDetector(keys_df, ["id"])))
        < 10_000
    )
    assert sorted(key for (key,) in detectors[0].exclude(keys_df).collect()) == [
        *range(10, 20)
    ]


@pytest.mark.parametrize(
    "day, is_shuffled",
    [("id DIV 100", False), ("id % 4", True)],
    ids=["in_order", "scattered"],
)
def test_replace_shuffles_only_unclustered_input_and_sorts_within_files(
    spark, lake, day, is_shuffled
):
    table = lake.table(
        TableSpec("silver", "sorted", "Sorted by key", by_day("time"), sorted_by="key")
    )
    events_df = spark.range(400, numPartitions=4).selectExpr(
        "-id AS key", f"timestamp_seconds(86400 * ({day})) AS time"
    )
    placement = table.place(events_df)
    assert (placement.rows is not events_df, placement.row_count) == (is_shuffled, 400)
    table.replace(placement.rows, regroup=False)
    keys_per_file = [
        [key for key, _ in spark.read.parquet(path).collect()]
        for path in table.read().inputFiles()
    ]
    assert [len(keys) for keys in keys_per_file] == [100] * 4 and all(
        keys == sorted(keys) for keys in keys_per_file
    )


def test_with_merge_actions_avoids_shuffling_table_for_large_merge(
    spark, lake, as_if_large, shuffled_bytes
):
    def make_batch(start, end, version_expr):
        note_expr = "concat_ws('', transform(sequence(1, 16), n -> sha2(concat(id, '-', n), 256))) AS note"
        df = spark.range(start, end, numPartitions=2).selectExpr(
            "id AS key", f"{version_expr} AS version", note_expr
        )
        return df.withColumn("time", F.lit(DAY_1))

    table = lake.table(DAY_PARTITIONED_SPEC)
    result_rows = []
    for source_df in (
        make_batch(0, 1000, "1"),
        make_batch(990, 2000, "IF(id < 995, 0, 2)"),
    ):
        merge = Upsert(table, source_df, ["key"], ["version"])
        merge.commit()
    shuffle_size = shuffled_bytes(
        lambda: result_rows.extend(with_merge_actions(table, merge.actions).collect())
    )
    assert shuffle_size < sum(len(row.note) for row in result_rows) / 10
    assert [row.merge_action for row in sorted(result_rows)] == ["KEPT"] * 995 + [
        "UPDATED"
    ] * 5 + ["INSERTED"] * 1000
    assert sorted(row[:-1] for row in result_rows) == sorted(table.read().collect())


def test_rows_in_same_file_can_have_different_merge_actions(spark, lake, rows):
    table = lake.table(DAY_PARTITIONED_SPEC)
    table.replace(
        rows(
            ("a", DAY_1, 1),
            ("b", DAY_1, 2),
            (None, DAY_1, 3),
            ("c", DAY_2, 4),
            ("d", None, 5),
        )
    )
    actions = [("a", "UPDATED"), ("c", "INSERTED"), ("absent", "INSERTED")]
    result_df = with_merge_actions(
        table, make_df(spark, "key string, merge_action string", actions)
    )
    expected_actions = ["UPDATED", "KEPT", "KEPT", "INSERTED", "KEPT"]
    assert collect_sorted_tuples(result_df, "version", "merge_action") == list(
        enumerate(expected_actions, start=1)
    )
