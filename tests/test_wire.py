"""Test binary message encoding and decoding against a scalar reference implementation of the Avro spec."""

import io
import json
import math
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliolake.functions import avro
from heliolake.operators import wire
from heliolake.plans import ingest
from tests.building import STRUCT_FORMATS, encode_avro, table, collect_tuples, values
from tests.comparing import assert_same_rows
from tests.odd_fleet import schema_text

COLUMN_BY_AVRO_TYPE = {
    "int": "whole",
    "long": "whole",
    "float": "fractional",
    "double": "fractional",
    "boolean": "flag",
    "string": "text_value",
}
PRIMITIVES = st.one_of(
    st.tuples(st.just("long"), st.integers(-(2**63), 2**63 - 1)),
    st.tuples(st.just("int"), st.integers(-(2**31), 2**31 - 1)),
    st.tuples(st.just("float"), st.floats(width=32, allow_nan=False)),
    st.tuples(st.just("double"), st.floats(allow_nan=False)),
    st.tuples(st.just("boolean"), st.booleans()),
    st.tuples(st.just("string"), st.text()),
)
FIELDS = st.tuples(PRIMITIVES, st.sampled_from(["plain", "union", "null"]))


def read_value(stream: io.BytesIO, avro_type: str | list[str]) -> dict:
    if isinstance(avro_type, list):
        return read_value(
            stream, dict(enumerate(avro_type))[read_value(stream, "long")["whole"]]
        )
    if avro_type == "null":
        return {}
    if avro_type in STRUCT_FORMATS:
        (value,) = struct.unpack(
            STRUCT_FORMATS[avro_type],
            stream.read(struct.calcsize(STRUCT_FORMATS[avro_type])),
        )
    elif avro_type == "string":
        length = read_value(stream, "long")["whole"]
        value = struct.unpack(f"{length}s", stream.read(length))[0].decode()
    else:
        varint_bytes = [stream.read(1)[0]]
        while varint_bytes[-1] >= 128:
            varint_bytes.append(stream.read(1)[0])
        quotient, sign_bit = divmod(
            sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
        )
        value = -quotient - 1 if sign_bit else quotient
    return {COLUMN_BY_AVRO_TYPE[avro_type]: value}


def read_message(
    message: bytes | None, registry: dict[str, dict]
) -> dict[str, dict] | None:
    if not message or message[0] or message[1:5].hex() not in registry:
        return None
    stream = io.BytesIO(message[5:])
    fields = json.loads(registry[message[1:5].hex()]["schema_json"])["fields"]
    try:
        record = {field["name"]: read_value(stream, field["type"]) for field in fields}
    except (LookupError, struct.error, UnicodeDecodeError):
        return None
    return None if stream.read() else record


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def registry(data_dir):
    return {row["schema_id"]: row for row in read_rows(data_dir, "schema_versions")}


@pytest.fixture(scope="module")
def readable(data_dir, registry):
    decoded = (
        (
            row,
            read_message(row["key_bytes"], registry),
            read_message(row["value_bytes"], registry),
        )
        for row in read_rows(data_dir, "wire_log")
    )
    return [
        (row, key["timestamp"]["whole"], value)
        for row, key, value in decoded
        if key and value
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(FIELDS, min_size=1), min_size=1))
def test_decode_batch_round_trips_and_rejects_missing_or_trailing_bytes(records):
    payloads, layouts, expected = [], [], []
    for fields in records:
        encoded_fields = [
            {
                "plain": encode_avro(*primitive),
                "union": b"\x02" + encode_avro(*primitive),
                "null": b"\x00",
            }[variant]
            for primitive, variant in fields
        ]
        payload = b"".join(encoded_fields)
        layout = ",".join(
            dtype if variant == "plain" else f"|null|{dtype}"
            for (dtype, _), variant in fields
        )
        expected_fields = [
            dict.fromkeys(COLUMN_BY_AVRO_TYPE.values())
            | {COLUMN_BY_AVRO_TYPE[dtype]: None if variant == "null" else value}
            for (dtype, value), variant in fields
        ]
        payloads += [payload[:-1], payload, payload + b"\x00"]
        layouts += [layout] * 3
        expected += [None, expected_fields, None]
    assert (
        avro.decode_batch(pa.array(payloads), pa.array(layouts)).to_pylist() == expected
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(b"a\n\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf4\xf5"),
        max_size=4,
    )
)
def test_decode_batch_accepts_only_valid_utf8_strings(byte_values):
    text = bytes(byte_values).decode(errors="ignore")
    payloads = pa.array([encode_avro("bytes", bytes(byte_values))])
    (record,) = avro.decode_batch(payloads, pa.array(["string"])).to_pylist()
    assert (record and record[0]["text_value"]) == (
        text if text.encode() == bytes(byte_values) else None
    )


def test_encode_long_handles_boundary_values(spark):
    longs = [0, -1, 1, 63, 64, -65, 1711584057228, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame(list(enumerate(longs)), "seq bigint, x bigint")
    df = df.withColumn("body", avro.encode_long("x"))
    assert values(df, "body") == [encode_avro("long", value) for value in longs]


def test_decode_wire_records_matches_reference_decoder(
    spark, data_dir, registry, readable
):
    actual = ingest.decode_wire_records(spark, data_dir).toArrow()
    expected = [
        {
            **row,
            **registry[row["value_bytes"][1:5].hex()],
            "event_ms": event_ms,
            "sensor": name,
            **decoded_field,
        }
        for row, event_ms, value in readable
        for name, decoded_field in value.items()
    ]
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_wire_to_json_log_preserves_keys_and_values(spark, data_dir, readable):
    json_rows_by_seq = {
        row.seq: row for row in ingest.wire_to_json_log(spark, data_dir).collect()
    }
    assert len(json_rows_by_seq) == len(readable)
    for row, event_ms, value in readable:
        assert json.loads(json_rows_by_seq[row["seq"]].key_json) == {
            "timestamp": event_ms
        }
        json_fields = json.loads(json_rows_by_seq[row["seq"]].value_json)
        assert list(json_fields) == list(value)
        for name, decoded_field in value.items():
            original = next(iter(decoded_field.values()), None)
            if isinstance(original, float):
                shortest_float32 = (
                    float(str(np.float32(original)))
                    if math.isfinite(original)
                    else None
                )
                assert json_fields[name] in (original, shortest_float32)
            else:
                assert (json_fields[name], type(json_fields[name])) == (
                    original,
                    type(original),
                )


def test_publish_wire_records_matches_reference_encoder(spark, data_dir, registry):
    system_by_plant_id = {
        plant["plant_id"]: plant["system_name"]
        for plant in read_rows(data_dir, "plants")
    }
    schema_ids = {
        row["subject"]: schema_id
        for schema_id, row in registry.items()
        if row["version_no"] == 1
    }
    expected = []
    for row in read_rows(data_dir, "flow_records"):
        topic = f"prod.{system_by_plant_id.get(row['plant_id'])}.cellar.flows"
        if {f"{topic}-key", f"{topic}-value"} <= schema_ids.keys():
            fields = json.loads(registry[schema_ids[f"{topic}-value"]]["schema_json"])[
                "fields"
            ]
            payload = b"".join(
                encode_avro(field["type"], row[field["name"].lower()])
                for field in fields
            )
            key_hex = (
                "00"
                + schema_ids[f"{topic}-key"]
                + encode_avro("long", row["event_ms"]).hex()
            )
            expected.append(
                (
                    row["seq"],
                    topic,
                    key_hex,
                    "00" + schema_ids[f"{topic}-value"] + payload.hex(),
                )
            )
    assert collect_tuples(ingest.publish_wire_records(spark, data_dir), "*") == sorted(
        expected
    )


def test_decode_messages_reports_reason_for_each_malformed_message(spark):
    schemas = [
        schema_text(timestamp="long"),
        schema_text(note="string"),
        schema_text(timestamp="int"),
        "{",
    ]
    schemas.append(
        json.dumps(
            {"fields": [{"name": "list", "type": {"type": "array", "items": "int"}}]}
        )
    )
    versions = [
        dict(schema_id=f"{i:08x}", subject="s", version_no=1, schema_json=schema)
        for i, schema in enumerate(schemas)
    ]

    def frame_message(schema_id: int, payload: bytes) -> bytes:
        return struct.pack(">xi", schema_id) + payload

    # The malformed messages are synthetic test data.
    key = frame_message(0, b"\x02")
    value = frame_message(1, b"\x02a")
    cases = [
        (key, value, None),
        (None, value, "no_key"),
        (b"\x01" + key[1:], value, "bad_key_header"),
        (key, b"\x00\x00", "bad_value_header"),
        (key, frame_message(9, b""), "unknown_value_schema"),
        (key, frame_message(3, b""), "unknown_value_schema"),
        (key, frame_message(4, b"\x00"), "unknown_value_schema"),
        (frame_message(0, b"\xff" * 11), value, "bad_key_record"),
        (key, frame_message(1, b"\x02\xff"), "bad_value_record"),
        (key, frame_message(1, b"\x01"), "bad_value_record"),
        (frame_message(2, b"\x02"), value, "no_timestamp"),
    ]
    log_df = table(
        spark,
        "wire_log",
        [dict(topic="t", key_bytes=k, value_bytes=v) for k, v, _ in cases],
    )
    decoded_df = wire.decode_messages(log_df, table(spark, "schema_versions", versions))
    assert values(decoded_df, "reason") == [reason for _, _, reason in cases]
