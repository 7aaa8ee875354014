"""The schema registry, read as a table of subjects, versions and Avro record schemas.

The registry grows with the fleet, so it is joined like any other table and never collected to the driver.
"""

from pyspark.sql import DataFrame

from heliolake.functions import avro, json_values
from heliolake.functions.text import literal, literal_list
from heliolake.operators.columns import aggregate, derive_once

ROLES = ("key", "value")


def with_schema_fields(schemas_df: DataFrame) -> DataFrame:
    """Add ``field_names``, ``field_types`` and ``field_unions``; drop invalid schemas.

    Each field has a list of type names: one per branch for a union, otherwise a single entry.
    """
    fields_expr = (
        f"try_cast({json_values.members('schema_json')}['fields'] AS array<variant>)"
    )
    raw_name_expr = "try_variant_get(field, '$.name')"
    name_expr = f"if({json_values.kind(raw_name_expr)} = 'string', string({raw_name_expr}), null)"
    union_types_expr = "try_variant_get(field, '$.type', 'array<string>')"
    annotated_type_expr = "try_variant_get(field, '$.type.type', 'string')"
    single_type_expr = (
        f"coalesce({annotated_type_expr}, try_variant_get(field, '$.type', 'string'))"
    )
    parsed_df = derive_once(
        derive_once(schemas_df, _fields=fields_expr),
        field_names=f"transform(_fields, field -> {name_expr})",
        field_types=f"transform(_fields, field -> coalesce({union_types_expr}, array({single_type_expr})))",
        field_unions=f"transform(_fields, field -> {union_types_expr} IS NOT NULL)",
    )
    distinct_count_expr = "array_size(array_distinct(array_compact(field_names)))"
    return parsed_df.where(f"{distinct_count_expr} = array_size(field_names)").drop(
        "_fields"
    )


def flat(versions_df: DataFrame) -> DataFrame:
    """Apply :func:`with_schema_fields` and keep schemas whose fields are all primitives or unions of them."""
    is_primitive = f"coalesce(branch IN ({literal_list(avro.PRIMITIVES)}), false)"
    return with_schema_fields(versions_df).where(
        f"forall(flatten(field_types), branch -> {is_primitive})"
    )


def get_writable_schemas(versions_df: DataFrame, role: str) -> DataFrame:
    """Return each topic's flat record schemas as ``<role>_schemas``, by descending version, then ascending ID."""
    record_schemas_df = flat(
        filter_by_role(versions_df, role).where(
            "get_json_object(schema_json, '$.type') = 'record'"
        )
    )
    schema_expr = "struct(-bigint(version_no) AS age, schema_id, field_names, field_types, field_unions)"
    return aggregate(
        record_schemas_df,
        ["topic"],
        **{f"{role}_schemas": f"sort_array(collect_list({schema_expr}))"},
    )


def filter_by_role(versions_df: DataFrame, role: str) -> DataFrame:
    """Filter to subjects named ``<topic>-<role>`` and add a ``topic`` column."""
    return versions_df.where(f"endswith(subject, '-{role}')").selectExpr(
        f"left(subject, length(subject) - {len(role) + 1}) AS topic", "*"
    )


def get_value_layouts(versions_df: DataFrame) -> DataFrame:
    """Return the fields of each topic's latest value schema, omitting topics where it is invalid."""
    latest_df = aggregate(
        filter_by_role(versions_df, "value"),
        ["topic"],
        schema_json=_latest_version_expr("schema_json"),
    )
    return with_schema_fields(latest_df).drop("schema_json")


def get_schemas_by_version(versions_df: DataFrame, version_no: int) -> DataFrame:
    """Return each topic's ``<role>_schema_id`` and ``<role>_fields`` (as ``name:type``) for one version."""
    signature_expr = "concat(lower(name), ':', if(field_unions[i], '|', ''), array_join(field_types[i], '|'))"
    fields_expr = (
        f"min_by(transform(field_names, (name, i) -> {signature_expr}), schema_id)"
    )
    schemas_df = with_schema_fields(versions_df.where(f"version_no = {version_no}"))

    def get_lowest_id_schemas(role: str) -> DataFrame:
        aggregations = {
            f"{role}_schema_id": "min(schema_id)",
            f"{role}_fields": fields_expr,
        }
        return aggregate(filter_by_role(schemas_df, role), ["topic"], **aggregations)

    return get_lowest_id_schemas("key").join(get_lowest_id_schemas("value"), "topic")


def get_latest_schemas(versions_df: DataFrame) -> DataFrame:
    """Return the ID, version and JSON of each topic's latest key and value schemas.

    Also matches ``<topic>_key-key`` and ``<topic>_value-value``, which some producers register.
    """
    suffix_pattern = literal(r"(?:(?:_key)?-key|(?:_value)?-value)\z")
    subjects_df = versions_df.where(f"subject RLIKE {suffix_pattern}").selectExpr(
        f"regexp_replace(subject, {suffix_pattern}, '') AS topic",
        "substring_index(subject, '-', -1) AS role",
        "*",
    )
    output_columns = {
        "schema_id": "schema_id",
        "version": "version_no",
        "schema": "schema_json",
    }
    return aggregate(
        subjects_df,
        ["topic"],
        **{
            f"{role}_{name}": _latest_version_expr(column, f"role = '{role}'")
            for role in ROLES
            for name, column in output_columns.items()
        },
    )


def _latest_version_expr(column: str, condition: str = "true") -> str:
    return f"min_by({column}, struct(-bigint(version_no), schema_id)) FILTER (WHERE {condition})"
