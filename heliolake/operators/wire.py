"""Avro wire format: a zero magic byte, a four-byte schema ID, and one Avro record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr

from heliolake.functions import avro, avro_json, json_values, topics
from heliolake.functions.numbers import float_to_decimal_double, is_finite
from heliolake.functions.text import literal_list
from heliolake.operators.columns import derive, derive_once
from heliolake.sensors import FLOW_SENSORS
from heliolake.sources import registry

UNDECODABLE_SCHEMA = "seq bigint, topic string, key_bytes binary, value_bytes binary, reason string, arrived_at timestamp"

PUBLISHED = "published"

_HEADER_BYTES = 5


def schema_id_sql(message: str) -> str:
    """Return a SQL expression that extracts the schema ID, as hex, from a key or value header."""
    return f"lower(hex(substring({message}, 2, 4)))"


def strip_header(message: str) -> Column:
    """Return the Avro payload without the wire-format header."""
    return expr(f"substring({message}, {_HEADER_BYTES + 1})")


def prepend_header(schema_id: str, record: Column) -> Column:
    """Prepend the wire-format header to a record. ``schema_id`` is a SQL expression."""
    return concat(expr(f"concat(X'00', unhex({schema_id}))"), record)


def decode_error_clauses(role: str, is_known_schema: str, decoded_col: str) -> str:
    """Return the ``WHEN`` clauses that classify decoding errors for a key or value."""
    return f"""
        WHEN {role}_bytes IS NULL THEN 'no_{role}'
        WHEN length({role}_bytes) < {_HEADER_BYTES} OR NOT startswith({role}_bytes, X'00')
            THEN 'bad_{role}_header'
        WHEN NOT ({is_known_schema}) THEN 'unknown_{role}_schema'
        WHEN {decoded_col} IS NULL THEN 'bad_{role}_record'"""


def decode_messages(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Decode each key and value using the schema ID in its header.

    Adds ``event_ms``, the value schema's ``version_no`` and ``field_names``, the decoded ``values``,
    and a ``reason`` where the message cannot be decoded.
    """
    schemas = _get_flat_schemas(versions)
    for role in registry.ROLES:
        schema_lookup = schemas.selectExpr(
            f"schema_id AS {role}_id", f"struct(*) AS {role}_schema"
        )
        with_schema_id = derive(log, **{f"{role}_id": schema_id_sql(f"{role}_bytes")})
        log = with_schema_id.join(schema_lookup, f"{role}_id", "left")
    decoded = log.withColumns(
        {
            f"{role}_values": avro.decode(
                strip_header(f"{role}_bytes"), expr(f"{role}_schema.layout")
            )
            for role in registry.ROLES
        }
    )
    error_clauses = "".join(
        decode_error_clauses(
            role, f"{role}_schema.layout IS NOT NULL", f"{role}_values"
        )
        for role in registry.ROLES
    )
    return derive(
        decoded, event_ms="get(key_values, key_schema.time_field).whole"
    ).selectExpr(
        "seq",
        "topic",
        "key_bytes",
        "value_bytes",
        "arrived_at",
        "event_ms",
        "value_schema.version_no",
        "value_schema.field_names",
        "value_schema.is_float",
        "value_values AS values",
        f"CASE {error_clauses} WHEN event_ms IS NULL THEN 'no_timestamp' END AS reason",
    )


def drop_decoded_bytes(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and value of successfully decoded messages to save storage."""
    binary_cols = (f"{role}_bytes" for role in registry.ROLES)
    return derive(
        decoded, **{name: f"if(reason IS NULL, null, {name})" for name in binary_cols}
    )


def explode_field_values(decoded: DataFrame) -> DataFrame:
    """Return one row per field of every message that :func:`decode_messages` could decode."""
    fields = "if(reason IS NULL, arrays_zip(field_names, values), null)"
    return decoded.selectExpr(
        "seq", "topic", "event_ms", "version_no", f"inline({fields})"
    ).selectExpr(
        "seq", "topic", "event_ms", "version_no", "field_names AS sensor", "values.*"
    )


def as_messages(decoded: DataFrame) -> DataFrame:
    """Convert successfully decoded rows from :func:`decode_messages` to JSON log messages.

    Floats use their shortest decimal representation. JSON has no NaN or infinity, so these become null.
    """
    number = f"if(is_float[i], {float_to_decimal_double('float(v.fractional)')}, v.fractional)"
    fractional = f"if({is_finite('v.fractional')}, {number}, null)"
    value = f"coalesce(v.whole::variant, {fractional}::variant, v.flag::variant, v.text_value::variant)"
    return decoded.where("reason IS NULL").selectExpr(
        "seq",
        "topic",
        f"{json_values.build_timestamp_key('event_ms')} AS key_json",
        f"to_json(map_from_arrays(field_names, transform(values, (v, i) -> {value}))) AS value_json",
        "arrived_at",
    )


def undecodable(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed to decode, with the failure reason."""
    return decoded.where("reason IS NOT NULL").select(
        "seq", "topic", "key_bytes", "value_bytes", "reason", "arrived_at"
    )


def encode_messages(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Encode JSON messages of any topic, adding ``key_bytes``, ``value_bytes`` and ``status``.

    The key and value each use the latest schema version of their subject that they conform to. Unpublishable
    messages get null bytes and the first applicable status of ``no_schema``, ``bad_key`` or ``bad_value``.
    """
    key_schemas, value_schemas = (
        registry.get_writable_schemas(versions, role) for role in registry.ROLES
    )
    encoded = derive_once(
        log.join(key_schemas.join(value_schemas, "topic"), "topic", "left"),
        **{
            f"{r}_bytes": avro_json.encode_framed_record(f"{r}_json", f"{r}_schemas")
            for r in registry.ROLES
        },
    )
    status = f"""CASE WHEN key_schemas IS NULL THEN 'no_schema' WHEN key_bytes IS NULL THEN 'bad_key'
        WHEN value_bytes IS NULL THEN 'bad_value' ELSE '{PUBLISHED}' END"""
    binary_cols = (
        f"if(status = '{PUBLISHED}', {role}_bytes, null) AS {role}_bytes"
        for role in registry.ROLES
    )
    return derive(encoded, status=status).selectExpr(
        *log.columns, "status", *binary_cols
    )


def route_flow_records(
    flows: DataFrame, plants: DataFrame, versions: DataFrame, version_no: int = 1
) -> DataFrame:
    """Add each flow record's topic and schema IDs, or the ``reason`` why it cannot be published."""
    plant_topics = plants.selectExpr(
        "plant_id", f"{topics.topic_for('system_name', topics.FLOWS)} AS topic"
    )
    destinations = plant_topics.join(
        registry.get_schemas_by_version(versions, version_no), "topic", "left"
    )
    expected_fields = literal_list(f"{name}:float" for name in FLOW_SENSORS)
    return derive(
        flows.join(destinations, "plant_id", "left"),
        reason=f"""CASE
            WHEN topic IS NULL THEN 'unknown_plant'
            WHEN key_schema_id IS NULL THEN 'no_schema'
            WHEN key_fields <> array('timestamp:long') OR value_fields <> array({expected_fields}) THEN 'other_schema'
            WHEN {' OR '.join(f'{name} IS NULL' for name in ('event_ms', *FLOW_SENSORS))}
                THEN 'null_field' END""",
    )


def encode_flow_records(routed: DataFrame) -> DataFrame:
    """Encode the publishable rows from :func:`route_flow_records` as binary messages."""
    bodies = {
        "key": avro.encode_long("event_ms"),
        "value": avro.encode_floats(*FLOW_SENSORS),
    }
    binary_cols = (
        prepend_header(f"{role}_schema_id", body).alias(f"{role}_bytes")
        for role, body in bodies.items()
    )
    return routed.where("reason IS NULL").select(
        "seq", "topic", *binary_cols, "arrived_at"
    )


def _get_flat_schemas(versions: DataFrame) -> DataFrame:
    field_layout = "concat(if(field_unions[i], '|', ''), array_join(types, '|'))"
    timestamp_index = "int(array_position(field_names, 'timestamp') - 1)"
    return registry.flat(versions).selectExpr(
        "schema_id",
        "version_no",
        "field_names",
        "transform(field_types, types -> NOT array_contains(types, 'double')) AS is_float",
        f"array_join(transform(field_types, (types, i) -> {field_layout}), ',') AS layout",
        f"if(array_contains(get(field_types, {timestamp_index}), 'long'), {timestamp_index}, null) AS time_field",
    )
