"""Tests for ordered scans, joins, history, sessions and statistics against brute-force results on skewed data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostrata.operators import ordered
from aerostrata.operators.history import flag_overlaps, point_in_time_join
from aerostrata.operators.joins import KeySet, as_of_join, band_join
from aerostrata.operators.sessions import sessionize, find_time_gaps
from aerostrata.operators.statistics import (
    compute_distribution,
    find_frequent_values,
    fit_least_squares,
)
from tests.comparison import records, collect_sorted_tuples
from tests.made_up import at, make_df


@pytest.fixture
def dice():
    return random.Random(11)


def random_skewed_key(dice):
    return dice.choice(["hot", "hot", "hot", "a", "b", None])


def random_timestamp(dice):
    return dice.choice([None, *map(at, range(30))])


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def test_ordered_scan_matches_sequential_reference(spark, dice, either_size):
    rows = [
        (random_skewed_key(dice), position, dice.choice([None, None, *range(-3, 9)]))
        for position in range(400)
    ]
    value = F.col("value")
    scanned_df = ordered.scan(
        make_df(
            spark, "key string, position int, value int", dice.sample(rows, len(rows))
        ),
        ["key"],
        ["position"],
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        known=ordered.last_non_null(value),
        highest=ordered.preceding_max(value),
        running=ordered.running_sum(value),
        number=ordered.row_number(),
        total=ordered.group_sum(value),
    )

    expected = []
    for key, group in group_by_key(rows).items():
        values = [value for _, value in group]
        for index, (position, value) in enumerate(group):
            non_null_prefix = [x for x in values[: index + 1] if x is not None]
            expected.append(
                {
                    "key": key,
                    "position": position,
                    "value": value,
                    "before": {"value": values[index - 1]} if index else None,
                    "after": (
                        {"value": values[index + 1]}
                        if index + 1 < len(values)
                        else None
                    ),
                    "known": non_null_prefix[-1] if non_null_prefix else None,
                    "highest": max(
                        (x for x in values[:index] if x is not None), default=None
                    ),
                    "running": sum(non_null_prefix) if non_null_prefix else None,
                    "number": index + 1,
                    "total": sum(filter(None, values)),
                }
            )
    assert records(scanned_df.orderBy("position")) == sorted(
        expected, key=lambda row: row["position"]
    )


@pytest.mark.parametrize("is_stored", [False, True])
def test_ordered_scan_splits_skewed_key_across_partitions(
    spark, as_if_large, override, is_stored
):
    override({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    scanned_df = ordered.scan(
        df, ["key"], ["id"], is_stored, number=ordered.row_number()
    )
    partition_counts_df = (
        scanned_df.filter("number = id + 1").groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = [
        count for count, in collect_sorted_tuples(partition_counts_df, "count")
    ]
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 20_000 / 6


def test_as_of_join_matches_latest_state_at_or_before_fact_time(
    spark, dice, either_size
):
    facts = [(i, random_skewed_key(dice), random_timestamp(dice)) for i in range(200)]
    states = [(random_skewed_key(dice), random_timestamp(dice), i) for i in range(60)]
    joined_df = as_of_join(
        make_df(spark, "fact int, key string, time timestamp", facts),
        make_df(spark, "key string, since timestamp, state int", states),
        ["key"],
        "time",
        "since",
        tie_break=["state"],
    )

    def get_latest_state(key, time):
        key_states = [
            (since, state)
            for state_key, since, state in states
            if key and state_key == key and since
        ]
        candidates = [
            (since, state) for since, state in key_states if time and since <= time
        ]
        return max(candidates)[1] if candidates else None

    assert collect_sorted_tuples(joined_df, "fact", "state") == [
        (fact, get_latest_state(key, time)) for fact, key, time in facts
    ]


def test_band_join_bounds_are_inclusive(spark, dice, either_size):
    facts = [(i, random_skewed_key(dice), random_timestamp(dice)) for i in range(80)]
    signals = [(i, random_skewed_key(dice), random_timestamp(dice)) for i in range(30)]
    tolerance = timedelta(hours=3)
    joined_df = band_join(
        make_df(spark, "fact int, key string, fact_time timestamp", facts),
        make_df(spark, "signal int, key string, signal_time timestamp", signals),
        ["key"],
        "fact_time",
        "signal_time",
        tolerance,
    )
    assert collect_sorted_tuples(joined_df, "fact", "signal") == [
        (fact, signal)
        for fact, key, time in facts
        for signal, signal_key, signal_time in signals
        if key
        and key == signal_key
        and time
        and signal_time
        and abs(time - signal_time) <= tolerance
    ]


def test_key_set_matching_is_null_safe(spark, either_size):
    df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    key_set = KeySet(make_df(spark, "key string", [("a",), ("a",), (None,)]), ["key"])
    assert collect_sorted_tuples(key_set.keep(df)) == [(None,), ("a",), ("a",)]
    assert collect_sorted_tuples(key_set.exclude(df)) == [("b",)]


@pytest.fixture
def versions(dice):
    """Return versions whose validity intervals are often empty, reversed, open-ended or overlapping."""
    starts = [dice.randrange(30) for _ in range(70)]
    ends = [
        dice.choice([None, *(at(start + hours) for hours in (-2, 0, 1, 1, 1, 2, 3, 9))])
        for start in starts
    ]
    return [
        (dice.choice("hhhabcdefg"), i, at(start), ends[i])
        for i, start in enumerate(starts)
    ]


VERSIONS_SCHEMA = (
    "key string, version int, effective_from timestamp, effective_to timestamp"
)


def get_effective_versions(versions, key, time):
    return [
        version
        for row_key, version, start, end in versions
        if row_key == key and start <= time < (end or datetime.max)
    ]


def test_overlaps_are_flagged(spark, versions, either_size):
    snapshots = [
        get_effective_versions(versions, key, at(hour))
        for key in "habcdefg"
        for hour in range(40)
    ]
    overlapping = {
        version for snapshot in snapshots if len(snapshot) > 1 for version in snapshot
    }
    flagged_df = flag_overlaps(
        make_df(spark, VERSIONS_SCHEMA, versions), ["key"], ["version"]
    )
    assert collect_sorted_tuples(flagged_df, "version", "overlaps") == [
        (row[1], row[1] in overlapping) for row in versions
    ]


def test_point_in_time_join_selects_latest_effective_version(
    spark, versions, either_size
):
    facts = [
        (key, at(half_hour / 2)) for key in "abcdefgh" for half_hour in range(-2, 84)
    ]
    history_df = make_df(spark, VERSIONS_SCHEMA, versions)
    joined_df = point_in_time_join(
        make_df(spark, "key string, time timestamp", facts),
        history_df,
        ["key"],
        ["version"],
        "time",
    )
    expected = [
        (key, time, max(get_effective_versions(versions, key, time), default=None))
        for key, time in facts
    ]
    assert collect_sorted_tuples(joined_df, "key", "time", "version") == expected


def test_gap_equal_to_timeout_does_not_split_session(spark):
    hours = [0, 0, 0.5, 1.5, 2.5, 3.75, 9]
    df = make_df(
        spark,
        "key string, time timestamp",
        [("a", None), ("b", at(3)), *(("a", at(hour)) for hour in hours)],
    )
    assert collect_sorted_tuples(
        sessionize(df, ["key"], "time", timedelta(hours=1))
    ) == [
        ("a", at(0), at(2.5), 5),
        ("a", at(3.75), at(3.75), 1),
        ("a", at(9), at(9), 1),
        ("b", at(3), at(3), 1),
    ]
    gaps_df = find_time_gaps(df, ["key"], "time", timedelta(hours=1))
    assert collect_sorted_tuples(gaps_df) == [
        ("a", at(2.5), at(3.75)),
        ("a", at(3.75), at(9)),
    ]


def test_percentiles_are_exact(spark, dice, either_size):
    rows = [(dice.choice("hhhab"), dice.randrange(150)) for _ in range(500)]
    stats_df = compute_distribution(
        make_df(spark, "key string, value int", [*rows, ("a", None)]),
        ["key"],
        "value",
        [50, 90],
    )
    groups = {
        key: sorted(value for value, in group)
        for key, group in group_by_key(rows).items()
    }
    assert collect_sorted_tuples(stats_df, "key", "row_count", "p50", "p90") == [
        (
            key,
            len(values),
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in (50, 90)
            ),
        )
        for key, values in sorted(groups.items())
    ]


def test_frequent_values_are_counted_exactly(spark, dice):
    values = [str(int(dice.paretovariate(0.3))) for _ in range(3000)]
    df = make_df(
        spark, "value string", [(value,) for value in [*values, None]]
    ).repartition(5)
    assert collect_sorted_tuples(
        find_frequent_values(df, "value", Fraction(1, 50))
    ) == sorted(
        (value, count, 3000) for value, count in Counter(values).items() if count >= 60
    )


def test_least_squares_matches_numpy(spark, dice):
    rows = [
        (x, z, 3 * x - z + dice.randrange(20))
        for x in range(12)
        for z in dice.sample(range(50), 4)
    ]
    fit = fit_least_squares(
        make_df(spark, "x int, z int, y int", [*rows, (None, 1, 1)]), ["x", "z"], "y"
    )
    targets = np.array([y for *_, y in rows])
    coefficients, (residual,), *_ = np.linalg.lstsq(
        [(1, x, z) for x, z, _ in rows], targets
    )
    assert fit.row_count == len(rows)
    assert fit.coefficients == pytest.approx(coefficients)
    assert fit.r_squared == pytest.approx(1 - residual / (targets.var() * len(rows)))


def test_least_squares_returns_no_coefficients_for_collinear_features(spark):
    fit = fit_least_squares(
        make_df(
            spark, "x int, z int, y int", [(x, 2 * x + 1, x * x) for x in range(9)]
        ),
        ["x", "z"],
        "y",
    )
    assert (fit.row_count, fit.coefficients, fit.r_squared) == (9, None, None)
