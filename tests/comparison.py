"""Helpers for running reference SQL in DuckDB and comparing query results against it."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(statement))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by the exact-valued columns first, so that floating-point error cannot change the order."""
    fields = sorted(
        table.schema,
        key=lambda field: (
            pa.types.is_floating(field.type),
            pa.types.is_decimal(field.type),
        ),
    )
    return table.sort_by([(field.name, "ascending") for field in fields])


def _type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a relative and absolute tolerance of 1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows, such as\n"
            f"{actual.take(mismatch_indices[:2]).to_pylist()}, expected\n{expected.take(mismatch_indices[:2]).to_pylist()}"
        )
