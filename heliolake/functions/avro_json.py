"""Serialise JSON objects as Avro binary records, where the candidate schemas may vary by row.

Bytes are built as hex strings, which Spark can concatenate and compare, and converted to binary once at the end.
"""

from heliolake.functions import json_values
from heliolake.functions.text import let, literal

_BASE64_PATTERN = literal(r"\A[A-Za-z0-9+/]*+={0,2}\z")


def encode_framed_record(json_text: str, schemas: str) -> str:
    """Encode JSON as a zero magic byte, a schema id and an Avro record, using the first matching schema.

    A schema has ``schema_id``, ``field_names``, ``field_types`` and ``field_unions``. Only objects with no
    undeclared fields match; missing fields are treated as null. The result is null if no schema matches.
    """
    field = _encode_field(
        json_text, "schema.field_names[f]", "types", "schema.field_unions[f]"
    )
    concatenated = (
        "if(exists(fields, part -> part IS NULL), null, array_join(fields, ''))"
    )
    record = let(
        "fields", f"transform(schema.field_types, (types, f) -> {field})", concatenated
    )
    all_fields_declared = "size(array_except(map_keys(given), schema.field_names)) = 0"
    framed = (
        f"if({all_fields_declared}, concat('00', schema.schema_id, {record}), null)"
    )
    first_match = f"aggregate({schemas}, string(null), (found, schema) -> coalesce(found, {framed}))"
    return f"unhex({let('given', json_values.members(json_text), first_match)})"


def varint(number: str) -> str:
    """Encode a bigint as a zigzag varint (seven bits per byte), returned as a hex string."""
    shifted = "transform(sequence(0, (length(bin(zigzag)) - 1) div 7), g -> shiftrightunsigned(zigzag, 7 * g))"
    byte = "(rest & 127) + if(rest BETWEEN 0 AND 127, 0, 128)"
    hex_bytes = f"transform({shifted}, rest -> lpad(hex({byte}), 2, '0'))"
    zigzag = f"shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63)"
    return let("zigzag", zigzag, f"array_join({hex_bytes}, '')")


def _encode_field(json_text: str, name: str, types: str, is_union: str) -> str:
    """Encode the named JSON field using the first matching type, or return null if none matches."""
    branch = f"concat(if({is_union}, {varint('b')}, ''), {_encode_primitive(json_text, name)})"
    first_match = f"get(array_compact(transform({types}, (type, b) -> {branch})), 0)"
    kind = f"coalesce({json_values.kind('value')}, 'null')"
    return let("value", f"given[{name}]", let("kind", kind, first_match))


def _encode_primitive(json_text: str, name: str) -> str:
    # Parsed decimals have no negative zero, so re-read zeros from the raw JSON to preserve the sign.
    may_be_negative_zero = (
        f"kind = 'number' AND double(value) = 0 AND contains({json_text}, '-0.0')"
    )
    raw_number = f"if({may_be_negative_zero}, {json_values.extract_raw_member(json_text, name)}, NULL)"
    number = f"coalesce({raw_number}, {json_values.scalar_text('value')})"
    float_bits = f"reflect('java.lang.Float', 'floatToIntBits', float({number}))"
    double_bits = f"reflect('java.lang.Double', 'doubleToLongBits', double({number}))"
    is_base64 = (
        f"string(value) RLIKE {_BASE64_PATTERN} AND length(string(value)) % 4 = 0"
    )
    return f"""CASE
        WHEN type = 'float' AND {json_values.is_numeric('kind')} THEN {_little_endian(float_bits, 4)}
        WHEN type = 'double' AND {json_values.is_numeric('kind')} THEN {_little_endian(double_bits, 8)}
        WHEN type = 'null' AND kind = 'null' THEN ''
        WHEN type = 'boolean' AND kind = 'boolean' THEN if(boolean(value), '01', '00')
        WHEN kind = 'integer' AND (type = 'long' OR type = 'int' AND try_cast(value AS int) IS NOT NULL)
            THEN {varint('value')}
        WHEN type = 'string' AND kind = 'string' THEN {_encode_length_prefixed('binary(string(value))')}
        WHEN type = 'bytes' AND kind = 'string' AND {is_base64} THEN {_encode_length_prefixed('unbase64(string(value))')}
        END"""


def _little_endian(bits: str, width: int) -> str:
    swapped = f"bigint(reflect('java.lang.Long', 'reverseBytes', bigint({bits})))"
    return f"left(lpad(hex({swapped}), 16, '0'), {2 * width})"


def _encode_length_prefixed(content: str) -> str:
    return let("content", content, f"concat({varint('length(content)')}, hex(content))")
