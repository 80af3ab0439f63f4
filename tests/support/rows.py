"""Helpers for reading and comparing rows."""

import contextlib
import io
import json
import math
import re
from pathlib import Path

import duckdb
import pyarrow.parquet

from lumenfold.sources.tables import TABLE_SCHEMAS, table_path


def read_table_rows(data_dir, name):
    return pyarrow.parquet.read_table(table_path(data_dir, name)).to_pylist()


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def read_json_rows(path):
    """Read the records in the latest version of a JSON output without using Spark."""
    latest_dir = max(Path(path).glob("v*"))
    return [
        json.loads(line)
        for file in sorted(latest_dir.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def collect_by_key(df, key):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df):
    """Return the number of rows shuffled when ``df`` was collected, accurate to three significant digits."""
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)",
        get_query_plan(df),
    )
    return sum(map(float, counts))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _values_match(left, right, tolerance), f"{left} != {right}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return str([_sort_key(item) for item in value])
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right
