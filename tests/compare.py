"""Helpers for comparing query results regardless of row order."""

import math

import duckdb

from stockcast.sources.schemas import TABLES


def collect_records(df):
    return df.toArrow().to_pylist()


def index_by_key(rows, *key_columns):
    """Index rows by key and assert that the key is unique."""
    rows_by_key = {
        (
            tuple(row[k] for k in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query(sql, data_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return type(got) is type(wanted) and got == wanted


def _row_sort_key(row):
    exact_values = [
        None if isinstance(value, float | list) else value for value in row.values()
    ]
    return repr(exact_values), [
        value if isinstance(value, float) else -math.inf for value in row.values()
    ]
