from datetime import date, datetime

from pyspark.sql import functions as F

from aerostrata.functions import parsing
from aerostrata.functions.measures import rounded_ratio
from tests.comparison import records, collect_sorted_tuples
from tests.made_up import make_df


def assert_parses(spark, parser, input_type, cases):
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    parsed = [
        row["parsed"]
        for row in records(input_df.select(parser(F.col("value")).alias("parsed")))
    ]
    assert dict(zip(cases, parsed)) == cases


def test_iso_timestamp_normalizes_supported_formats_to_utc(spark):
    cases = {
        "2024-03-01T17:24:10Z": datetime(2024, 3, 1, 17, 24, 10),
        "2024-03-01 17:24:10": datetime(2024, 3, 1, 17, 24, 10),
        "  2024-03-01T17:24:10.250Z ": datetime(2024, 3, 1, 17, 24, 10, 250000),
        "2024-01-06T23:30:00-05:00": datetime(2024, 1, 7, 4, 30),
        "2024-03-01T17:24+05:30": datetime(2024, 3, 1, 11, 54),
        "2024-03-01": datetime(2024, 3, 1),
    }
    assert_parses(spark, parsing.iso_timestamp, "string", cases)


def test_iso_timestamp_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "pending",
        "2024",
        "17:24:10",
        "2024-02-30T00:00:00Z",
        "2024-03-01T25:00:00Z",
        "01/03/2024",
    ]
    assert_parses(spark, parsing.iso_timestamp, "string", dict.fromkeys(invalid_values))


def test_iso_date_parses_only_valid_dates(spark):
    cases = {
        " 2020-02-29 ": date(2020, 2, 29),
        "2021-02-29": None,
        "2021": None,
        "n/a": None,
    }
    assert_parses(spark, parsing.iso_date, "string", cases)


def test_code_uppercases_and_trims_only_ascii_spaces(spark):
    cases = {
        " ab ": "AB",
        "ab\t": "AB\t",
        "ab ": "AB ",
        "  ": "",
        "straße": "STRASSE",
        None: None,
    }
    assert_parses(spark, parsing.code, "string", cases)


def test_int32_truncates_toward_zero_and_returns_null_on_overflow(spark):
    assert_parses(
        spark,
        parsing.int32,
        "double",
        {15.9: 15, -0.7: 0, float("nan"): None, 3e9: None},
    )
    assert_parses(
        spark,
        parsing.int32,
        "bigint",
        {2**31 - 1: 2**31 - 1, 2**31: None, -(2**31): -(2**31)},
    )
    assert_parses(spark, parsing.int32, "string", {"12": 12, "12.9": 12, "abc": None})


def test_file_names_are_percent_decoded(spark):
    assert_parses(
        spark, parsing.path_part, "string", {"file:/landing/a%20b+c.json": "a b+c.json"}
    )


def test_ratios_round_half_up_exactly(spark):
    pairs_df = make_df(
        spark, "a bigint, b bigint", [(201, 200), (1, 8), (2, 3), (1, 0)]
    )
    assert collect_sorted_tuples(
        pairs_df.select(rounded_ratio(F.col("a"), F.col("b")))
    ) == [(None,), (0.13,), (0.67,), (1.01,)]
