"""Helpers for comparing query results with their reference SQL and inspecting query plans."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from runcast.plans.sql import standalone_sql
from runcast.sources.schemas import SCHEMAS


def explained(df: DataFrame) -> str:
    """Return the physical plan as text. After an action has run, it includes shuffle sizes."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name, schema in SCHEMAS.items():
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT {', '.join(schema.names)} FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(query_name: str, data_dir: str) -> list[dict]:
    """Return the rows produced by a query's reference SQL."""
    return run_sql(standalone_sql(query_name), data_dir).to_pylist()


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the output of the query's reference SQL."""
    assert_same_table(
        result_df.toArrow(), run_sql(standalone_sql(query_name), data_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _approx_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    non_float_columns = [
        name for name in table.column_names if name not in float_columns
    ]

    def sort_key(row: dict) -> tuple:
        rounded_floats = [
            "" if row[name] is None else f"{row[name]:.7g}" for name in float_columns
        ]
        return repr([row[name] for name in non_float_columns]), rounded_floats

    return sorted(table.to_pylist(), key=sort_key)


def _approx_equal(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
