"""Validation of logged messages against their topics' registered schemas."""

from pyspark.sql import DataFrame

from heliolake.functions import json_values
from heliolake.functions.text import lookup
from heliolake.operators.columns import aggregate, derive_once
from heliolake.operators.messages import ACCEPTED_KINDS, MESSAGE_ID
from heliolake.sources import registry


def with_latest_schemas(log_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add the ID and version of each topic's latest key and value schemas; null if unregistered."""
    latest_df = registry.get_latest_schemas(versions_df).drop(
        "key_schema", "value_schema"
    )
    return log_df.join(latest_df, "topic", "left").select(
        *log_df.columns, *latest_df.drop("topic").columns
    )


def drift(log_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Report schema drift: count missing, undeclared, null or mistyped values per topic and field."""
    kinds_by_type_sql = lookup({**ACCEPTED_KINDS, "null": ("null",)})
    accepted_kinds_sql = f"flatten(array_compact(transform(types, branch -> {kinds_by_type_sql}[branch])))"
    expected_df = registry.get_value_layouts(versions_df).selectExpr(
        "topic",
        f"map_from_arrays(field_names, transform(field_types, types -> {accepted_kinds_sql})) AS accepted",
    )
    fields_sql = json_values.members("value_json")
    actual_kinds_sql = (
        f"transform_values({fields_sql}, (name, value) -> {json_values.kind('value')})"
    )
    comparison_df = derive_once(
        log_df.join(expected_df, "topic"), found=actual_kinds_sql
    )
    violations_sql = """map_zip_with(accepted, found, (name, kinds, kind) -> CASE
        WHEN kinds IS NULL THEN 'undeclared'
        WHEN kind IS NULL THEN 'missing'
        WHEN NOT array_contains(kinds, kind) THEN if(kind = 'null', 'null', 'wrong_type') END)"""
    violations_df = comparison_df.selectExpr(
        *MESSAGE_ID,
        f"explode(map_filter({violations_sql}, (name, problem) -> problem IS NOT NULL))"
        " AS (field_name, problem)",
    )
    return aggregate(
        violations_df.distinct(),
        ["topic", "field_name", "problem"],
        messages="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )
