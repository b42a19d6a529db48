"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

import os
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pytest

from playmart.expected import with_shared_ctes
from playmart.sources.dataset import SCHEMAS

# DuckDB types whose Spark names differ. Integer sums are 128-bit in DuckDB but 64-bit in Spark.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(os.path.join(data_dir, f"{name}.parquet")).create_view(
            name
        )
    return connection


def query_duckdb(data_dir, query):
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def assert_rows_equal(df, expected):
    """Assert that `df` has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    assert collect_sorted_rows(df) == approx_rows


def assert_matches_sql(df, data_dir, query):
    assert_matches_relation(df, connect_duckdb(data_dir).sql(query))


def assert_matches_relation(df, relation):
    """Assert that `df` has the same columns, types and rows as a DuckDB relation."""
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    assert_rows_equal(df, relation.fetchall())


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_table_files(table):
    return set(table.read_files().inputFiles())


@contextmanager
def unreadable(uris):
    """Temporarily corrupt the files so that reads fail. On exit, assert that they still exist and restore them."""
    contents = {path: path.read_bytes() for path in map(local_path, uris)}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.exists()
        path.write_bytes(content)


def local_path(uri):
    return Path(unquote(urlparse(uri).path))


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [
            repr(round(value, 6) if isinstance(value, float) else value)
            for value in row
        ],
    )


def edit_distance(a, b):
    """Compute the Levenshtein distance over code points, evaluating the full dynamic programming matrix."""
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]
