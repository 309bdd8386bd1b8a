"""Helpers for comparing Spark results with each other and with DuckDB results."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return conn


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return pa.table(_connect_duckdb(data_dir).sql(sql))


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    """Drop time zones and sort rows, with float columns last so rounding does not affect order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats may differ by ``tolerance``."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is NULL on other rows"
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"
