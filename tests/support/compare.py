"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return conn


def run_sql(
    data_dir: str, statement: str, **extra_tables: pd.DataFrame | pa.Table
) -> pa.Table:
    with open_tables(data_dir) as conn:
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(statement).to_arrow_table()


def run_sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def index_by_user(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Return a pandas DataFrame indexed and sorted by ``user_id``."""
    pandas_df = df.toArrow().to_pandas() if isinstance(df, DataFrame) else df
    return pandas_df.set_index("user_id").sort_index()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, atol: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema.types == expected.schema.types
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            actual_col, expected_col = (
                column.fill_null(0.0).to_numpy()
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, 1e-9, atol, equal_nan=False, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: found {mismatch[0]}, wanted {mismatch[1]}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    with duckdb.connect() as conn:
        order_by = ", ".join(f'"{field.name}"' for field in fields)
        return conn.from_arrow(table).order(order_by).to_arrow_table()
