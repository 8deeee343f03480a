"""Compare Spark results with DuckDB reference queries and with each other."""

import math
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb

from settlebook.registry import discover_queries
from tests import books

QUERIES = discover_queries()

_READ_PARQUET_OPTIONS = "hive_partitioning = false, union_by_name = true"
_DUCKDB_TYPES = {"string": "varchar", "int": "integer"}


def _get_reference_sql(name):
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


REFERENCE_SQL = {
    name: statement for name in QUERIES if (statement := _get_reference_sql(name))
}


def connect(data_dir):
    connection = duckdb.connect()
    for table in books.TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}', {_READ_PARQUET_OPTIONS})"
            )
    return connection


def run_sql(data_dir, statement):
    return connect(data_dir).sql(statement).fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, other values exactly."""

    def sort_rows(rows):
        return sorted(
            map(tuple, rows),
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result, data_dir, statement):
    connection = connect(data_dir)
    expected = connection.sql(statement)
    expected_types = [
        (name, str(dtype).lower())
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes
    ] == expected_types
    assert_same_rows(result.collect(), expected.fetchall())


def collect_by_key(result, *keys):
    """Collect rows into a dict keyed by one column's value, or by a tuple for a composite key."""
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in result.collect()
    }
