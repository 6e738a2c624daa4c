"""Shards are balanced, ordered by key and have contiguous slots, regardless of key or record size skew."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerostrata.llm import queries
from aerostrata.llm.sharding import assign_shards, write_shards
from tests.comparison import get_data_folder
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    read_corpus_table,
    table,
    with_conflicting_columns,
)

RNG = random.Random(0)
BASE_RECORDS = [
    (f"k{RNG.getrandbits(30)}é", number, int(RNG.expovariate(1 / 2000)) + 1)
    for number in range(4000)
]
CASES = {
    "plain": BASE_RECORDS,
    "sizes that grow with the key": [
        (f"{number:05}", number, number**2 // 1000 + 1) for number in range(4000)
    ],
    "a hot key": BASE_RECORDS + [("k5", number, 2000) for number in range(2000)],
    "repeated rows of nulls": BASE_RECORDS + [(None, None, 2000)] * 2000,
    "one huge record": [
        *BASE_RECORDS[:300],
        ("k5", 0, 10**10),
        ("k6", 0, None),
        ("k7", 0, -3),
    ],
    "fewer rows than shards": BASE_RECORDS[:3],
}


def run_assign_shards(spark, records, shards=7):
    df = with_conflicting_columns(
        table(spark, records, "name string, id bigint, bytes bigint")
    )
    return assign_shards(df, shards, F.col("name"), F.col("id"), F.col("bytes"))


def assert_balanced_and_contiguous(assignments, shards):
    sizes, slots = Counter(), defaultdict(list)
    for shard, slot, size in assignments:
        sizes[shard] += size
        slots[shard].append(slot)
    mean = sizes.total() / shards
    tolerance = max(0.01 * mean, *(size for _, _, size in assignments))
    assert set(sizes) <= set(range(shards)) and all(
        abs(sizes[shard] - mean) <= tolerance for shard in range(shards)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@pytest.mark.parametrize("case", CASES)
def test_shards_are_balanced_key_ranges(spark, case):
    result = run_assign_shards(spark, CASES[case])
    rows = sorted(result.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter(row[:3] for row in rows) == Counter(CASES[case])
    assert_balanced_and_contiguous(
        [(row.shard, row.slot, max(row.bytes or 1, 1)) for row in rows], 7
    )
    keys = [(row.name or "", row.id or 0) for row in rows]
    assert keys == sorted(keys)
    assert_conflicting_columns_preserved(rows)
    assert_no_python_udfs(result)


def test_small_key_groups_are_not_split_across_shards(spark):
    rows = run_assign_shards(
        spark,
        [
            (name, record_id, 10)
            for name, _, _ in BASE_RECORDS
            for record_id in range(3)
        ],
    ).collect()
    assert len({(row.name, row.shard) for row in rows}) == len(
        {row.name for row in rows}
    )


def test_handles_empty_input(spark):
    assert run_assign_shards(spark, []).collect() == []


def test_output_is_partitioned_by_shard(spark, tmp_path):
    result = run_assign_shards(spark, BASE_RECORDS[:200], shards=3)
    write_shards(result, str(tmp_path / "shards"), rows_per_file=50)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(written_df.select("id", "shard", "slot").collect()) == set(
        result.select("id", "shard", "slot").collect()
    )


def test_sample_corpus_shards_are_complete_and_balanced(spark):
    folder = get_data_folder("sf0.01")
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_corpus_table(folder, "documents")
    }
    rows = queries.balanced_shards(spark, folder).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous(
        [(row.shard, row.slot, row.size) for row in rows], queries.SHARDS
    )
