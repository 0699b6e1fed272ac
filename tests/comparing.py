"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlake.sources.tables import SOURCE_SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(table_path(data_dir, table))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Floats are compared with a tolerance."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-10, atol=1e-7, err_msg=name
            )
        elif not left.equals(right):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(f"{a} is not {b}" for a, b in row_pairs if a[name] != b[name])
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error can only affect tie-breaking."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    exact_columns = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_columns = {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
