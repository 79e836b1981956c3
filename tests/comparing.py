"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

# Prices may be tiny, so these columns get no absolute tolerance.
_PRICE_COLUMN = re.compile(r"(?!zscore_).*_price|(avg|std)_\d.*")


def run_sql(statement, table_dir):
    with duckdb.connect() as conn:
        for table in Path(table_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert equal schemas and rows, ignoring row order. Floats use a 1e-7 tolerance; zero prices must be exact."""
    actual = _normalise_table(actual.toArrow())
    expected = _normalise_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if not pa.types.is_floating(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        atol = 0 if _PRICE_COLUMN.fullmatch(name) else 1e-7
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-7,
            atol=atol,
            err_msg=name,
        )


def _normalise_table(table):
    columns = {name: _normalise_column(table[name]) for name in table.column_names}
    keys = [
        column for column in columns.values() if not pa.types.is_floating(column.type)
    ]
    keys += [
        column.cast(pa.float32(), safe=False)
        for column in columns.values()
        if pa.types.is_floating(column.type)
    ]
    sortable = pa.table({f"key_{i}": key for i, key in enumerate(keys)} | columns)
    return sortable.sort_by(
        [(f"key_{i}", "ascending") for i in range(len(keys))]
    ).select(list(columns))


def _normalise_column(column):
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_nested(column.type):
        return pa.chunked_array([list(map(repr, column.to_pylist()))], pa.string())
    return column
