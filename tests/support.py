"""Test helpers for comparing Spark results with DuckDB and simulating crashes."""

import re
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame

from studbook.definitions import inline_dependencies


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a query in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def query_expected_rows(data_dir: str, query: str) -> list[dict]:
    """Return a query's rows after inlining the SQL definitions it references by name."""
    return run_sql(data_dir, inline_dependencies(query))


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _normalize_and_sort(records: list[dict]) -> list[dict]:
    def sort_key(record):
        non_floats = [
            repr(value) for value in record.values() if not isinstance(value, float)
        ]
        return non_floats, [
            value for value in record.values() if isinstance(value, float)
        ]

    return sorted(
        (
            {name: _normalize_value(v) for name, v in record.items()}
            for record in records
        ),
        key=sort_key,
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match within float tolerance. Column order matters; row order does not."""
    for actual_row, expected_row in zip(
        _normalize_and_sort(actual), _normalize_and_sort(expected)
    ):
        assert list(actual_row) == list(expected_row)
        assert actual_row == {
            name: pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for name, value in expected_row.items()
        }
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(rows(df), query_expected_rows(data_dir, query))


def get_scanned_id_partitions(df: DataFrame) -> set[str]:
    """Return the ``id`` hash partition numbers that the DataFrame's analyzed plan filters on."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return set(re.findall(r"pmod\(hash\(id#\d+, 42\), \d+\) = (\d+)", plan))


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_at_call(
    target_class: type, method_name: str, call_number: int, after: bool = False
):
    """Return a patch that raises ``SimulatedCrash`` before or after the method's nth call."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target_class, method_name, wrapper)
