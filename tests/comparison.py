"""Helpers for comparing Spark results with their reference SQL definitions."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from aerostrata.sources.landing import METADATA_COLUMNS
from aerostrata.sql import build_definition_query


def get_data_folder(scale_factor: str) -> str:
    """Return the raw extract directory for a scale factor such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run ``query`` in DuckDB, with each extract in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    left = _normalize_arrow_types(actual.toArrow())
    right = _normalize_arrow_types(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert list(zip(left.schema.names, left.schema.types)) == list(
        zip(right.schema.names, right.schema.types)
    )
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the SQL definition ``name`` run on ``data_dir``, ignoring lineage columns."""
    assert_same_rows(
        actual.drop(*METADATA_COLUMNS), run_sql(data_dir, build_definition_query(name))
    )


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with naive UTC timestamps regardless of the system time zone."""
    return _normalize_arrow_types(
        data.toArrow() if isinstance(data, DataFrame) else data
    ).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first."""
    return _sorted_rows(
        _normalize_arrow_types(df.select(*(columns or ["*"])).toArrow())
    )


def _normalize_arrow_types(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, dtypes)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None else (2,) if value != value else (1, value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
