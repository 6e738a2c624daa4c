"""Deduplicate DataFrames, keeping one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.operators.materialize import broadcast_limit, checkpoint

_BYTES_PER_WORD = 32
_MIN_BLOOM_WORDS = 1024
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)

_LISTS_PER_PARTITION = 64

# Hot key detection: at this sampling rate, keys with roughly 8,000 rows or more reach the count threshold.
_SAMPLE_FRACTION = 0.001
_SAMPLED_COPIES = 8


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key. Nulls rank lowest and null keys form one group.

    Spark reduces each key to one row per input partition before the shuffle, so hot keys do not cause skew.
    It also prunes columns that are neither compared nor used downstream.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_aggregation(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Like :func:`greatest_per_key`, but uses an aggregation, so it supports streaming and per-key ``agg_exprs``."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    aggregated_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner"), *agg_exprs
    )
    row_columns = [
        name if name in keys else F.col("_winner")[name].alias(name)
        for name in rows.columns
    ]
    return aggregated_df.select(*row_columns, *aggregated_df.columns[len(keys) + 1 :])


class DuplicateKeyDetector:
    """Identifies rows whose key may be duplicated in ``rows``, without shuffling the rows themselves.

    Only four bytes of each key's hash are shuffled. Duplicate hashes populate a Bloom filter sized to fit a broadcast.
    It has no false negatives, but false positives increase as it fills, so exact deduplication must follow.
    Null keys are treated as equal. ``rows`` is scanned twice, so it should be stored or checkpointed.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        typed_keys = ", ".join(
            f"CAST(`{key}` AS {dtype})" for key, dtype in rows.select(*keys).dtypes
        )
        num_buckets = _LISTS_PER_PARTITION * max(
            rows.select(*keys).rdd.getNumPartitions(), 1
        )
        digest_sql = f"pmod(xxhash64({typed_keys}), {num_buckets << 32})"
        self._hash = f"xxhash64({digest_sql})"
        self._word = f"pmod(_hash, {max(broadcast_limit(rows.sparkSession) // _BYTES_PER_WORD, _MIN_BLOOM_WORDS)})"
        duplicate_hashes_df = _find_duplicate_digests(
            rows.selectExpr(f"{digest_sql} AS digest")
        ).selectExpr("xxhash64(digest) AS _hash")
        bloom_words_df = duplicate_hashes_df.groupBy(
            F.expr(self._word).alias("_word")
        ).agg(F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
        self._words = F.broadcast(checkpoint(bloom_words_df))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return all ``rows`` whose key is duplicated or is a Bloom filter false positive."""
        return self._filter(rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that :meth:`keep` filters out."""
        return self._filter(rows, "left_anti")

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        might_contain_sql = (
            f"_word = {self._word} AND (({_BLOOM_MASK_SQL}) & ~_bits) = 0"
        )
        return rows.join(
            self._words, F.expr(might_contain_sql.replace("_hash", self._hash)), how
        )


def _find_duplicate_digests(digests_df: DataFrame) -> DataFrame:
    """Return the exact set of duplicate values in the bigint ``digest`` column.

    Digests are bucketed by their upper 32 bits and shuffled as arrays of their lower 32 bits, which takes less than
    half the bytes of one row per digest. Very frequent values would create oversized arrays, so they are detected by
    sampling and handled separately. Duplicates that the sample misses are still found in the buckets.
    """
    sample_counts_df = (
        digests_df.sample(_SAMPLE_FRACTION, seed=0).groupBy("digest").count()
    )
    hot_digests_df = checkpoint(
        sample_counts_df.filter(F.col("count") >= _SAMPLED_COPIES).drop("count")
    )
    split_digests_df = digests_df.join(
        F.broadcast(hot_digests_df), "digest", "left_anti"
    ).selectExpr(
        "shiftright(digest, 32) AS upper",
        "int(shiftright(shiftleft(digest, 32), 32)) AS lower",
    )
    buckets_df = split_digests_df.groupBy("upper").agg(
        F.sort_array(F.collect_list("lower")).alias("lowers")
    )
    duplicate_values = F.filter(
        "lowers", lambda value, index: value == F.get("lowers", index - 1)
    )
    duplicates_df = buckets_df.select(
        "upper", F.explode(F.array_distinct(duplicate_values)).alias("lower")
    )
    return duplicates_df.selectExpr(
        f"shiftleft(upper, 32) | (lower & {2**32 - 1}) AS digest"
    ).unionByName(hot_digests_df)
