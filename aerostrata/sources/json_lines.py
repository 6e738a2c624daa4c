"""Strict JSON Lines parsing: a line is a record only if it is exactly one JSON object."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from aerostrata.operators.frames import literal_rows

LINE = "_line"
CORRUPT_RECORD = "_corrupt_record"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps Spark's variant type names to inferred type names. Null has no inferred type.
_INFERRED_TYPE_NAMES = {
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "OBJECT": "struct",
    "ARRAY": "array",
}

# Regex patterns for the common representations of each JSON scalar type.
_VALUE_PATTERNS = {
    str: r'"[^"\\]*+"',
    int: r"-?\d{1,18}+",
    float: r"-?[\d.]++",
    bool: "true|false",
}

_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^"{}\[\],:]++'

# Randomized so that it cannot collide with a field name in the source data.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def is_json_object(line: Column) -> Column:
    """Return whether ``line`` is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. Wrapping the line in an array forces a full parse,
    and a final sentinel element verifies that the line did not close the array itself.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    sentinels = F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
    )[_END_SENTINEL]
    return sentinels.eqNullSafe(F.lit([None, True])) & F.rtrim(
        line, F.lit(" \t")
    ).endswith("}")


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    allow_nan: bool = False,
    rescued_fields: Collection[str] = (),
) -> DataFrame:
    """Replace the line column with the parsed fields of ``schema``, keeping every row.

    String columns preserve non-string values as raw JSON. In other columns a type mismatch becomes null, and a
    malformed line yields all nulls. In both cases the raw line is kept in the corrupt-record column, as it is when
    the line contains any of the ``rescued_fields``. With ``allow_nan``, NaN and Infinity are accepted as numbers.
    """
    line = F.col(LINE)
    options = {
        **_STRICT_JSON_OPTIONS,
        "allowNonNumericNumbers": str(allow_nan),
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD,
    }
    parse_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
    matches_schema = F.col("_fields")[CORRUPT_RECORD].isNull()
    parsed_df = lines.withColumn("_fields", F.from_json(line, parse_schema, options))
    parsed_df = parsed_df.withColumn(
        "_whole", (matches_schema & _ends_at_first_brace(line)) | is_json_object(line)
    )
    if rescued_fields:
        matches_schema &= ~F.arrays_overlap(
            F.json_object_keys(line), F.lit(list(rescued_fields))
        ).eqNullSafe(True)
    string_fields = [field.name for field in schema if field.dataType == StringType()]
    fields_df = parsed_df.withColumns(
        {
            "_fields": F.when(F.col("_whole"), F.col("_fields")),
            "_written": F.when(
                F.col("_whole") & _may_be_reserialized(string_fields),
                _extract_raw_fields(line, string_fields),
            ),
            LINE: F.when(~(F.col("_whole") & matches_schema), line),
        }
    )

    def get_field_value(name: str) -> Column:
        parsed_value = F.col("_fields")[name]
        return (
            F.coalesce(F.col("_written")[name], parsed_value)
            if name in string_fields
            else parsed_value
        )

    values = (get_field_value(name).alias(name) for name in schema.names)
    return fields_df.select(
        *values, *lines.drop(LINE).columns, line.alias(CORRUPT_RECORD)
    )


def recover_parsed_records(df: DataFrame, field_names: Collection[str]) -> DataFrame:
    """Drop malformed lines from the output of :func:`parse_lines` and recover the numeric values in ``field_names``.

    Quoted or fractional numbers are reparsed from the corrupt-record column and truncated toward zero for integer
    columns, so what downstream stages read does not depend on a column's type. A DataFrame without a corrupt-record
    column is returned unchanged.
    """
    if CORRUPT_RECORD not in df.columns:
        return df
    numeric_fields = [
        field
        for field in df.schema
        if field.name in field_names and field.dataType in (LongType(), DoubleType())
    ]
    line = F.col(CORRUPT_RECORD)
    raw_values = F.from_json(
        line, _build_string_schema([field.name for field in numeric_fields])
    )

    def recover_number(field: StructField) -> Column:
        text = F.nullif(
            F.regexp_extract(raw_values[field.name], _NUMBER_PATTERN, 0), F.lit("")
        )
        if field.dataType == DoubleType():
            number = F.coalesce(
                text.try_cast("double"),
                F.when(F.abs(field.name) >= float("inf"), F.col(field.name)),
            )
        else:
            number = text.try_cast("decimal(38,18)").try_cast("bigint")
        return F.when(line.isNull(), F.col(field.name)).otherwise(number)

    return df.filter(is_parsed_record()).withColumns(
        {field.name: recover_number(field) for field in numeric_fields}
    )


def is_parsed_record() -> Column:
    """Return whether a :func:`parse_lines` row came from a valid JSON object, regardless of type mismatches."""
    return F.col(CORRUPT_RECORD).isNull() | is_json_object(F.col(CORRUPT_RECORD))


def filter_lines_with_unknown_fields(
    lines: DataFrame, known_fields: Sequence[str]
) -> DataFrame:
    """Return the lines with a top-level field not in ``known_fields``. This is much cheaper than type inference."""
    return lines.filter(
        F.size(F.array_except(F.json_object_keys(LINE), F.lit(list(known_fields)))) > 0
    )


def deduplicate_by_schema(lines: DataFrame) -> DataFrame:
    """Keep the first record and drop lines whose fields are a subset of its fields, with the same order and types.

    Such lines cannot add a field or change a type. They make up most of a feed, and a regex detects them at a
    fraction of the cost of parsing.
    """
    lines, line = lines.select(LINE), F.col(LINE)
    first_record = lines.filter(is_json_object(line)).first()
    if first_record is None:
        return lines
    fields_pattern = "".join(
        rf"(?: ?{re.escape(json.dumps(name))}: ?(?:{_VALUE_PATTERNS.get(type(value), 'null')}|null),?)?+"
        for name, value in json.loads(first_record[LINE]).items()
    )
    unmatched_lines = lines.filter(~line.rlike(rf"^\{{{fields_pattern}\}}\z"))
    return unmatched_lines.union(
        literal_rows(lines.sparkSession, [first_record], f"{LINE} string")
    )


def infer_field_types(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each top-level ``field_name`` with its ``inferred_type`` and ``value_count``, grouped by ``keys``.

    The inferred type is the type shared by all non-null values: ``double`` for mixed numeric types, ``string`` for
    any other mix, and null if there are no values. Lines are first aggregated by schema, so only one line per schema
    is exploded and little data is shuffled.
    """
    line = F.col(LINE)
    # Group by the raw line if it cannot be parsed as a variant.
    line_schema = F.coalesce(F.schema_of_variant(F.try_parse_json(line)), line)
    schema_samples = (
        lines.filter(_ends_at_first_brace(line) | is_json_object(line))
        .groupBy(*keys, line_schema.alias("shape"))
        .agg(F.count("*").alias("line_count"), F.any_value(line).alias(LINE))
        .filter(is_json_object(line))
        .withColumn(
            "entries",
            F.map_entries(
                F.from_json(line, "map<string,variant>", _STRICT_JSON_OPTIONS)
            ),
        )
    )
    reversed_entries = F.reverse("entries")
    last_entry_per_key = F.filter(
        reversed_entries,
        lambda entry, index: F.array_position(reversed_entries["key"], entry["key"])
        == index + 1,
    )
    type_mapping = F.create_map(
        *(
            F.lit(type_name)
            for pair in _INFERRED_TYPE_NAMES.items()
            for type_name in pair
        )
    )
    value_type = F.try_element_at(
        type_mapping, F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    )
    distinct_types = F.sort_array(F.collect_set("kind"))
    return (
        schema_samples.select(*keys, "line_count", F.inline(last_entry_per_key))
        .withColumn("kind", value_type)
        .groupBy(*keys, F.col("key").alias("field_name"))
        .agg(
            F.when(F.size(distinct_types) <= 1, F.get(distinct_types, 0))
            .when(distinct_types == F.lit(["bigint", "double"]), "double")
            .otherwise("string")
            .alias("inferred_type"),
            F.sum(
                F.when(F.col("kind").isNotNull(), F.col("line_count")).otherwise(0)
            ).alias("value_count"),
        )
    )


def _may_be_reserialized(field_names: Sequence[str]) -> Column:
    """Return whether a string field may have held a number, object or array, which Spark's parser reserializes."""
    is_candidate = F.lit(False)
    for value in (F.col("_fields")[name] for name in field_names):
        is_candidate |= (
            value.contains(".")
            | value.startswith("{")
            | value.startswith("[")
            | (value == "0")
        )
    return is_candidate & F.col(LINE).rlike(
        rf'(?:"(?:{"|".join(map(re.escape, field_names))})|\\u[^"]*+)"\s*:\s*[-\d\[{{]'
    )


def _extract_raw_fields(record: Column, field_names: Sequence[str]) -> Column:
    """Extract ``field_names`` from a record as strings, quoting top-level values first to preserve them verbatim."""

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        item = F.trim(state["item"], F.lit(" \t"))
        skip_quoting = item.startswith('"') | item.isin("", "null")
        quoted = F.when(skip_quoting, item).otherwise(
            F.trim(F.to_json(F.array(item)), F.lit("[]"))
        )
        ends_item = (F.least(state["depth"], depth) == 0) | (
            (depth == 1) & token.isin(":", ",")
        )
        return F.struct(
            depth.alias("depth"),
            F.when(ends_item, F.concat(state["done"], quoted, token))
            .otherwise(state["done"])
            .alias("done"),
            F.when(ends_item, "")
            .otherwise(F.concat(state["item"], token))
            .alias("item"),
        )

    initial_state = F.struct(
        F.lit(0).alias("depth"), F.lit("").alias("done"), F.lit("").alias("item")
    )
    quoted_json = F.aggregate(
        F.regexp_extract_all(record, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
    )["done"]
    return F.from_json(quoted_json, _build_string_schema(field_names))


def _build_string_schema(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def _ends_at_first_brace(line: Column) -> Column:
    """Return whether ``line`` ends at its first closing brace.

    This rules out trailing content after the object, so most lines can skip a second parse.
    """
    return F.octet_length(F.substring_index(line, "}", 1)) + 1 == F.octet_length(line)
