"""Helpers for comparing Spark results against DuckDB."""

import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from equilake.specs import PACKAGE, read_sql

SURROGATE_IDS = ("id", "first_id")


def run_sql(sql: str, feed_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``feed_dir``."""
    with duckdb.connect() as connection:
        for path in Path(feed_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(sql).to_arrow_table()


def view(name: str, feed_dir: str) -> pd.DataFrame:
    """Query a shared SQL view, such as ``prices``, and return a pandas DataFrame."""
    return run_sql(read_sql(PACKAGE / "sql" / f"{name}.sql"), feed_dir).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def check_and_drop_ids(table: pa.Table) -> pa.Table:
    """Assert that surrogate IDs are unique and stable, then drop their columns."""
    if "id" in table.schema.names:
        ids = table["id"].to_pylist()
        assert None not in ids and len(set(ids)) == len(ids)
    if "first_id" in table.schema.names:
        assert all(row["first_id"] in (None, row["id"]) for row in table.to_pylist())
    return table.drop_columns(
        [name for name in SURROGATE_IDS if name in table.schema.names]
    )
