"""Helpers for comparing Spark results against DuckDB reference queries."""

import importlib.util
import math
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb

from hiringlake import schemas
from hiringlake.queries.catalog import QUERIES


@cache
def database(tables: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.RAW_TABLES:
        path = tables / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def fetch_sql_rows(tables: Path, statement: str) -> list[tuple]:
    return database(tables).execute(statement).fetchall()


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def assert_matches_sql(
    columns: list[str], rows: list, tables: Path, statement: str
) -> None:
    cursor = database(tables).execute(statement)
    assert columns == [column[0] for column in cursor.description]
    assert_same_rows(rows, cursor.fetchall())


def assert_same_rows(actual, expected) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows) -> list[tuple]:
    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(
        (tuple(map(normalize, row)) for row in rows),
        key=lambda row: repr(sort_key(row)),
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
