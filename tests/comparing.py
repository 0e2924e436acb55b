"""Helpers for comparing Spark results with Python rows and DuckDB query results."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def connect(data_dir: str, **dataframes: DataFrame):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir` and each named DataFrame."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    for name, df in dataframes.items():
        conn.register(name, df.toArrow())
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order. Floats use rtol=1e-9."""
    actual, expected = result_df.toArrow(), pa.table(connect(data_dir).sql(sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} in place of {expected_row}"
            )
