"""Shared test helpers."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from linepack.sources.tables import SCHEMAS, table_path


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(sql).to_arrow_table()


def read_report(report_dir: Path) -> pd.DataFrame:
    """Concatenate a directory's CSV files in filename order, reading all columns as strings."""
    part_files = sorted(report_dir.glob("*.csv"))
    return pd.concat(
        [pd.read_csv(path, dtype=str) for path in part_files], ignore_index=True
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Floats may differ by ``tolerance``. NaN and null are treated as distinct.
    """
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _as_arrow(table: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table
