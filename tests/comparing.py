"""Holding a result against what DuckDB, or another plan, gives."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a statement with each table of the folder as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as ``explain("formatted")`` prints it."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
):
    """Require equal columns, types and rows, in any row order. Null and NaN count as different."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    order = [
        (field.name, "ascending") for field in actual.schema if _is_exact(field.type)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _is_exact(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
):
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, name
    found, wanted = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        last_bits = np.finfo(np.float32).eps if actual.type == pa.float32() else 1e-12
        np.testing.assert_allclose(
            found, wanted, rtol=last_bits, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(found, wanted, err_msg=name)
