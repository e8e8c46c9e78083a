"""Helpers for comparing results against reference SQL run on DuckDB."""

import math
from datetime import datetime

import duckdb

from tagloom.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_same_rows(actual, connection, query, ordered=False):
    """Assert that an Arrow table has the query's column names and rows, within float tolerance."""
    expected = connection.sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    actual, expected = (_normalize_rows(table, ordered) for table in (actual, expected))
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _close(left, right)
    ]
    assert not mismatches, f"first of {len(mismatches)} differing rows: {mismatches[0]}"
    assert len(actual) == len(expected)


def _normalize_rows(table, ordered):
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]
    if ordered:
        return rows
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _normalize_value(value):
    return f"{value.timestamp():.6f}" if isinstance(value, datetime) else value


def _close(left, right):
    return all(
        (
            math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(x, float) and isinstance(y, float)
            else x == y
        )
        for x, y in zip(left, right)
    )
