"""Tests for ingesting landing files into the bronze layer. All malformed records here are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from aerostrata.plans import bronze, cleaning, feeds
from aerostrata.sources import compaction
from aerostrata.sources.json_lines import (
    CORRUPT_RECORD,
    LINE,
    infer_field_types,
    parse_lines,
    deduplicate_by_schema,
)
from aerostrata.sources.landing import METADATA_COLUMNS, LINEAGE, MAX_FIELDS
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.made_up import bag_scan, write_landing_file, flight, make_df, make_raw_df

FLIGHTS = feeds.FLIGHT_EVENTS
BAGS = feeds.BAGGAGE_EVENTS

INVALID_JSON_RECORDS = [
    '{"id": "cut off',
    "plain text}",
    '[{"id": "in an array"}]',
    '{"id": "first"}{"id": "second"}',
    '{"id": "first"}, {"id": "second"}',
    '{"id": "trailed"} junk',
    '{"id": "closes an array"},{}]}',
    "{'id': 'single quotes'}",
    "5",
    "null",
]


def make_lines_df(spark, lines):
    return make_df(spark, f"{LINE} string", [(line,) for line in lines])


def ingest(lake, landing, feed):
    bronze.ingest(lake, str(landing), [feed])
    return lake.table(feed.table).read()


def test_line_that_is_not_a_single_json_object_is_preserved_as_corrupt_record(spark):
    parsed_df = parse_lines(
        make_lines_df(spark, INVALID_JSON_RECORDS), StructType.fromDDL("id string")
    )
    assert collect_sorted_tuples(parsed_df) == [
        (None, line) for line in sorted(INVALID_JSON_RECORDS)
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    lines = [
        '{"id": "a", "n": "12"}',
        '{"n": 12.9, "id": "b"}',
        ' {"id": "c}\\u00e9", "n": 3, "more": {"x": 1}} ',
        '{"id": 7}',
        "{}",
    ]
    assert collect_sorted_tuples(
        parse_lines(
            make_lines_df(spark, lines), StructType.fromDDL("id string, n bigint")
        )
    ) == [
        (None, None, None),
        ("7", None, None),
        ("a", None, lines[0]),
        ("b", None, lines[1]),
        ("c}é", 3, None),
    ]


def test_infinity_is_parsed_only_with_allow_nan(spark):
    line = '{"x": "Infinity"}'
    schema = StructType.fromDDL("x double")
    assert collect_sorted_tuples(parse_lines(make_lines_df(spark, [line]), schema)) == [
        (None, line)
    ]
    assert collect_sorted_tuples(
        parse_lines(make_lines_df(spark, [line]), schema, allow_nan=True)
    ) == [(float("inf"), None)]


def test_infers_field_types_from_all_values(spark):
    lines = [
        '{"whole": 1, "number": 1, "mixed": 1, "flag": true, "never": null, "huge": 1, "nested": {"a": 1}}',
        '{"whole": -9, "number": 2.0, "mixed": "1", "list": [], "huge": 99999999999999999999, "Flag": "x"}',
        '{"whole": "overruled", "whole": 3}',
    ]
    assert collect_sorted_tuples(
        infer_field_types(
            make_lines_df(spark, lines + lines[:1] + INVALID_JSON_RECORDS)
        )
    ) == [
        ("Flag", "string", 1),
        ("flag", "boolean", 2),
        ("huge", "double", 3),
        ("list", "array", 1),
        ("mixed", "string", 3),
        ("nested", "struct", 2),
        ("never", None, 0),
        ("number", "double", 3),
        ("whole", "bigint", 4),
    ]


def test_deduplicate_by_schema_drops_only_lines_that_cannot_affect_inference(spark):
    reference_line = (
        '{"i.d": "a", "whole": 1, "number": 0.5, "unset": null, "nested": {"a": 1}}'
    )
    compatible_lines = [
        '{"i.d":"b","whole":-7,"number":2}',
        '{"whole": null, "unset": null}',
        "{}",
    ]
    schema_changing_lines = [
        '{"whole": 1.5}',
        '{"whole": 1e3}',
        '{"whole": 99999999999999999999}',
        '{"number": "0.5"}',
        '{"unset": 1}',
        '{"nested": "text"}',
        '{"ixd": "a"}',
        '{"i.d": "a", "new": true}',
    ]
    deduplicated_df = deduplicate_by_schema(
        make_lines_df(
            spark,
            ["cut off", reference_line, *compatible_lines, *schema_changing_lines],
        )
    )
    assert {line for line, in collect_sorted_tuples(deduplicated_df)} == {
        "cut off",
        reference_line,
        *schema_changing_lines,
    }
    assert collect_sorted_tuples(
        deduplicate_by_schema(make_lines_df(spark, compatible_lines[:1] * 3))
    ) == [(compatible_lines[0],)]


def test_ingest_preserves_rows_and_adds_lineage_and_table_metadata(
    spark, lake, landing
):
    rows = [
        flight(),
        flight(),
        flight(gate=" é\n\t", status="", airline_code=None, delay_minutes=2**40),
    ]
    write_landing_file(landing, FLIGHTS, [*rows, "", "  "])
    assert_same_rows(
        ingest(lake, landing, FLIGHTS).drop(*METADATA_COLUMNS),
        make_raw_df(spark, FLIGHTS, rows),
    )
    assert collect_sorted_tuples(bronze.inventory(lake, [FLIGHTS])) == [
        ("flight_events", "bronze", "flight_operations", 3, 3)
    ]
    assert (
        spark.catalog.getTable(lake.table(FLIGHTS.table).name).description
        == FLIGHTS.comment
    )


def test_ingest_loads_each_file_once_and_preserves_existing_rows(lake, landing):
    assert ingest(lake, landing, FLIGHTS).isEmpty()
    write_landing_file(landing, FLIGHTS, [flight(event_id="1")])
    initial_rows = collect_sorted_tuples(
        ingest(lake, landing, FLIGHTS), "event_id", *LINEAGE
    )
    assert (
        collect_sorted_tuples(ingest(lake, landing, FLIGHTS), "event_id", *LINEAGE)
        == initial_rows
    )
    write_landing_file(landing, FLIGHTS, [flight(event_id="2")], name="new.json")
    old_row, new_row = collect_sorted_tuples(
        ingest(lake, landing, FLIGHTS), "event_id", *LINEAGE
    )
    assert [old_row] == initial_rows
    assert new_row[1].endswith("/flights/new.json")


def test_ingest_metrics_distinguish_new_rows_from_duplicate_keys(lake, landing):
    write_landing_file(landing, FLIGHTS, [flight(), flight(), flight(event_id=None)])
    assert bronze.ingest_with_metrics(lake, str(landing), FLIGHTS) == (3, 3, 1)
    assert bronze.ingest_with_metrics(lake, str(landing), FLIGHTS) == (0, 3, 1)


def test_schema_evolution_adds_columns_from_later_files(lake, landing):
    write_landing_file(landing, BAGS, [bag_scan(baggage_event_id="1")])
    assert "weight_kg" not in ingest(lake, landing, BAGS).columns
    scan_with_new_fields = bag_scan(baggage_event_id="2", weight_kg=20, seal={"id": 5})
    write_landing_file(
        landing,
        BAGS,
        [scan_with_new_fields, bag_scan(baggage_event_id="3", weight_kg="x")],
    )
    bronze_df = ingest(lake, landing, BAGS).selectExpr(
        "baggage_event_id",
        "weight_kg",
        "to_json(seal)",
        f"{CORRUPT_RECORD} IS NOT NULL",
    )
    assert collect_sorted_tuples(bronze_df) == [
        ("1", None, None, False),
        ("2", 20.0, '{"id":5}', False),
        ("3", None, None, True),
    ]


def test_explicit_schema_ignores_extra_fields(lake, landing):
    write_landing_file(
        landing, FLIGHTS, [flight(remarks="ignored", delay_minutes=1.5), "broken"]
    )
    bronze_df = ingest(lake, landing, replace(FLIGHTS, infer=False))
    assert bronze_df.drop(*METADATA_COLUMNS).columns == list(FLIGHTS.expected)
    assert collect_sorted_tuples(bronze_df, "event_id", "delay_minutes") == [
        (None, None),
        ("e1", None),
    ]


def test_file_audit_counts_records_and_malformed_lines(lake, landing):
    write_landing_file(
        landing,
        FLIGHTS,
        [flight(batch_id=4), flight(batch_id="9"), flight(batch_id=6), "{", " "],
        name="a b.json",
    )
    write_landing_file(landing, BAGS, ["broken"], name="a b.json")
    bronze.archive_lines(lake, str(landing))
    assert collect_sorted_tuples(bronze.file_audit(lake)) == [
        ("baggage", "a b.json", 0, 1, None, None),
        ("flights", "a b.json", 3, 1, 4, 6),
    ]
    assert ("flights", "batch_id", "string", 3) in collect_sorted_tuples(
        bronze.json_schema_inference(lake.spark, lake.root)
    )


def test_string_column_preserves_raw_json_text(spark):
    values = ["1.50", "1e3", "12345678901234567890.123", "-0", "true"]
    values += ['[1.0, "]"]', '{"id": 2.50 , "a,": {"b": "\\""}}']
    lines = [
        f' {{"n": 1, "id": "first", "id" :\t{value} , "note": "a.b: {{"}}'
        for value in values
    ]
    parsed_df = parse_lines(
        make_lines_df(spark, lines),
        StructType.fromDDL("id string, n bigint, note string"),
    )
    assert collect_sorted_tuples(parsed_df) == [
        (value, 1, "a.b: {", None) for value in sorted(values)
    ]


def test_schema_inference_handles_duplicate_keys_in_nested_objects(spark):
    field_types_df = infer_field_types(
        make_lines_df(spark, ['{"crew": {"x": 1, "x": 2}, "b": 1}'])
    )
    assert collect_sorted_tuples(field_types_df) == [
        ("b", "bigint", 1),
        ("crew", "struct", 1),
    ]


@pytest.mark.parametrize("loads", [[[0, 1, 2, 3]], [[0], [1, 2, 3]], [[2], [0, 1, 3]]])
def test_clean_rows_are_independent_of_load_batching(lake, landing, loads):
    values = [(5, 7), (20.5, "1e1"), ("30", 7.9), ("soon", 7)]
    events = [
        flight(event_id=i, delay_minutes=delay, batch_id=batch_id)
        for i, (delay, batch_id) in enumerate(values)
    ]
    for load in loads:
        write_landing_file(landing, FLIGHTS, [events[i] for i in load])
        bronze_df = ingest(lake, landing, FLIGHTS)
    clean_df = cleaning.FLIGHTS.clean(bronze_df)
    assert collect_sorted_tuples(clean_df, "event_id", "delay_minutes", "batch_id") == [
        ("0", 5, 7),
        ("1", 20, 10),
        ("2", 30, 7),
    ]


def test_column_uses_declared_or_most_frequent_casing_and_variants_are_flagged_corrupt(
    lake, landing
):
    extra_fields = [
        {"Weight_KG": 9},
        {"weight_kg": 20.5},
        {"Seal": 1},
        {"seal": 2},
        {"seal": 3},
    ]
    for load in ([0], [1, 2, 3, 4]):
        write_landing_file(
            landing,
            BAGS,
            [bag_scan(baggage_event_id=str(i), **extra_fields[i]) for i in load],
        )
        bronze_df = ingest(lake, landing, BAGS)
    assert collect_sorted_tuples(
        bronze_df.selectExpr(
            "baggage_event_id", "weight_kg", "seal", f"{CORRUPT_RECORD} IS NOT NULL"
        )
    ) == [
        ("0", None, None, True),
        ("1", 20.5, None, False),
        ("2", None, None, True),
        ("3", None, 2, False),
        ("4", None, 3, False),
    ]


def test_ingest_rejects_too_many_distinct_fields(lake, landing):
    write_landing_file(landing, BAGS, [{f"bag{i}": 1} for i in range(MAX_FIELDS)])
    with pytest.raises(Exception, match="different fields"):
        ingest(lake, landing, BAGS)


def test_compaction_limits_file_size_without_shuffle(
    lake, landing, shuffled_bytes, monkeypatch
):
    for load in range(2):
        for part in range(3):
            write_landing_file(
                landing,
                BAGS,
                [bag_scan(baggage_event_id=f"{load}-{part}-{i}") for i in range(20)],
            )
        bronze_df = ingest(lake, landing, BAGS)
    table = lake.table(BAGS.table)
    rows_before = collect_sorted_tuples(bronze_df.drop("_load_id"))
    file_sizes = [
        size for partition in table.partitions() for size in table.file_sizes(partition)
    ]
    monkeypatch.setattr(compaction, "SMALL_LOAD_FILE_BYTES", sum(file_sizes) // 3)

    assert shuffled_bytes(lambda: bronze.compact(lake, BAGS)) == 0
    assert (len(file_sizes), len(table.read().inputFiles())) == (6, 2)
    assert collect_sorted_tuples(table.read().drop("_load_id")) == rows_before
