"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

from __future__ import annotations

import json
import math
from collections.abc import Collection
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB over ``data_dir`` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, statement: str, json_columns: Collection[str] = ()
) -> list[tuple]:
    """Assert that schema and rows (in any order) match the SQL result; ``json_columns`` are normalized first."""
    columns, expected = run_sql(data_dir, statement)
    assert df.dtypes == columns

    def normalize_row(row):
        return [
            _normalize_json(value) if name in json_columns else value
            for (name, _), value in zip(columns, row)
        ]

    assert_same_rows(map(normalize_row, df.collect()), map(normalize_row, expected))
    return expected


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring row order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def job_name(value) -> str:
    """Return the pytest parameter ID: the function name for a job, or "sql" for a statement."""
    return getattr(value, "__name__", "sql")


def _normalize_json(text: str | None) -> str:
    """Normalize a JSON string so that comparisons ignore formatting, key order and null fields."""

    def drop_null_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if value is not None}

    return json.dumps(
        json.loads(text or "null", parse_int=float, object_hook=drop_null_fields),
        sort_keys=True,
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
