"""Helpers for deriving and aggregating columns from SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolake.functions.text import literal, quoted


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def derive_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    Spark inlines a regular column's expression into downstream filters and lambdas, where it is
    re-evaluated, possibly once per array element. It never inlines through a generator, so the
    expressions are wrapped in a single-row generator.
    """
    return rows.selectExpr("*", explode_rows_sql([columns]))


def aggregate(rows: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by the keys and compute the named aggregates."""
    agg_exprs = (F.expr(f"{expr} AS {quoted(name)}") for name, expr in columns.items())
    return rows.groupBy(*keys).agg(*agg_exprs)


def record(fields: Mapping[str, str]) -> str:
    """Return the SQL for a struct with the given field names and values."""
    fields_sql = ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
    return f"named_struct({fields_sql})"


def explode_rows_sql(row_mappings: Iterable[Mapping[str, str]]) -> str:
    """Return the SQL for a generator that explodes each input row into one row per column mapping."""
    return f"inline(array({', '.join(map(record, row_mappings))}))"
