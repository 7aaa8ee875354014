"""Binary publishing is checked against a per-value reference encoder. Corrupt messages are synthetic."""

import hashlib
import json
import struct
from collections import defaultdict

import pytest

from heliolake.operators import wire
from heliolake.operators.window_topic import WindowTopic
from heliolake.plans import ingest, ingest_sql, models, models_sql
from heliolake.sensors import FLOW_SENSORS, MODEL_SERIES
from tests.building import encode_avro, table, collect_tuples, values
from tests.comparing import assert_same_rows, run_in_duckdb
from tests.odd_fleet import schema_text
from tests.test_wire import read_rows

PYTHON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "int": (int,),
    "long": (int,),
    "float": (int, float),
    "double": (int, float),
    "string": (str,),
}


def encode_field(avro_type: str | list[str], value) -> bytes | None:
    for index, branch in enumerate(
        avro_type if isinstance(avro_type, list) else [avro_type]
    ):
        if type(value) in PYTHON_TYPES[branch] and (
            branch != "int" or -(2**31) <= value < 2**31
        ):
            body = b"" if value is None else encode_avro(branch, value)
            return (
                encode_avro("long", index) + body
                if isinstance(avro_type, list)
                else body
            )
    return None


def message_hex(text: str | None, schemas: list[dict]) -> str | None:
    try:
        payload = json.loads(text)
    except (TypeError, ValueError):
        return None
    for schema in sorted(
        schemas, key=lambda row: (-row["version_no"], row["schema_id"])
    ):
        fields = {
            field["name"]: field["type"]
            for field in json.loads(schema["schema_json"])["fields"]
        }
        if isinstance(payload, dict) and payload.keys() <= fields.keys():
            encoded_fields = [
                encode_field(avro_type, payload.get(name))
                for name, avro_type in fields.items()
            ]
            if None not in encoded_fields:
                return f"00{schema['schema_id']}{b''.join(encoded_fields).hex()}"
    return None


def make_registry(spark, *versions: tuple[str, int, str]):
    rows = [
        dict(
            schema_id=f"{index:08x}",
            subject=subject,
            version_no=version_no,
            schema_json=schema_json,
        )
        for index, (subject, version_no, schema_json) in enumerate(versions)
    ]
    return table(spark, "schema_versions", rows)


def test_every_log_message_is_published_or_quarantined(spark, data_dir):
    schemas_by_subject = defaultdict(list)
    expected = set()
    for row in read_rows(data_dir, "schema_versions"):
        schemas_by_subject[row["subject"]].append(row)
    for row in read_rows(data_dir, "topic_log"):
        schemas = [
            schemas_by_subject[f"{row['topic']}-{role}"] for role in ("key", "value")
        ]
        key, value = map(message_hex, (row["key_json"], row["value_json"]), schemas)
        error = (
            "no_schema"
            if not all(schemas)
            else "bad_key" if not key else not value and "bad_value"
        )
        outcome = (error, None, None) if error else ("published", key, value)
        expected.add((row["seq"], row["topic"], *outcome))
    assert len({row[2] for row in expected}) == 4
    assert collect_tuples(ingest.json_to_wire_log(spark, data_dir), "*") == sorted(
        expected
    )


def test_encoding_handles_unions_bytes_versions_and_schema_mismatches(spark):
    v1_fields = dict(n=["null", "int"], x=["float", "null"], raw=["null", "bytes"])
    registry_df = make_registry(
        spark,
        ("t-key", 1, schema_text(timestamp="long")),
        ("t-value", 1, schema_text(**v1_fields)),
        ("t-value", 2, schema_text(**v1_fields, d="double", s="string")),
        ("t-value", 2, schema_text(**v1_fields, d="float", s="string")),
        ("t-value", 3, "{"),
    )
    cases = {
        "{}": "0000000001 00 02 00",
        '{"n":1,"n":-2147483648,"x":-0.0,"raw":"/wA="}': "0000000001 02ffffffff0f 0000000080 0204ff00",
        '{"x":1e39,"raw":""}': "0000000001 00 000000807f 0200",
        '{"x":16777217,"d":2,"s":"é"}': "0000000002 00 000000804b 00 0000000000000040 04c3a9",
        **dict.fromkeys(
            [
                '{"n":2147483648}',
                '{"n":1.0}',
                '{"x":"1"}',
                '{"raw":"/wA"}',
                '{"N":1}',
                '{"d":1}',
                "[]",
                None,
            ]
        ),
    }
    key = f'{{"timestamp":{-(2**63)}}}'
    rows = [dict(topic="t", key_json=key, value_json=text) for text in cases]
    rows += [
        dict(topic="t", key_json="{}", value_json="1"),
        dict(topic="T", key_json=key, value_json="{}"),
    ]
    encoded_df = wire.encode_messages(table(spark, "topic_log", rows), registry_df)
    assert collect_tuples(encoded_df, "status", "value_bytes") == [
        *(
            ("published", bytes.fromhex(body)) if body else ("bad_value", None)
            for body in cases.values()
        ),
        ("bad_key", None),
        ("no_schema", None),
    ]
    decoded = wire.as_messages(
        wire.decode_messages(encoded_df.where("seq = 2"), registry_df)
    ).first()
    assert (decoded.key_json, json.loads(decoded.value_json)) == (
        key,
        {"n": -(2**31), "x": 0, "raw": "/wA="},
    )


def test_bridged_frames_decode_to_bridged_readings(spark, data_dir):
    has_key_schema = "topic || '-key' IN (SELECT subject FROM schema_versions)"
    expected = run_in_duckdb(
        f"FROM ({ingest_sql.FRAME_BRIDGE}) WHERE {has_key_schema}", data_dir
    )
    assert expected.num_rows > 0
    assert_same_rows(ingest.bridged_wire_readings(spark, data_dir), expected)


def test_flow_records_are_quarantined_on_schema_layout_mismatch(spark):
    def make_subjects(system_name: str, sensors: tuple[str, ...]) -> list[tuple]:
        fields = {
            "key": {"timestamp": "long"},
            "value": dict.fromkeys(map(str.upper, sensors), "float"),
        }
        return [
            (f"prod.{system_name}.cellar.flows-{role}", 1, schema_text(**fields[role]))
            for role in fields
        ]

    registry_df = make_registry(
        spark,
        *make_subjects("a", FLOW_SENSORS),
        *make_subjects("b", FLOW_SENSORS[::-1]),
    )
    plants_df = table(
        spark,
        "plants",
        [dict(plant_id=i, system_name=name) for i, name in enumerate("abc")],
    )
    flow_rows = [
        dict.fromkeys(FLOW_SENSORS, 1.0) | dict(plant_id=plant_id, event_ms=0)
        for plant_id in range(4)
    ]
    routed_df = wire.route_flow_records(
        table(spark, "flow_records", flow_rows), plants_df, registry_df
    )
    assert values(routed_df, "reason") == [
        None,
        "other_schema",
        "no_schema",
        "unknown_plant",
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_data_dir"])
def test_window_topic_scoring_matches_table_scoring(request, spark, folder):
    source_dir = request.getfixturevalue(folder)
    expected = []
    scores = {
        row["seq"]: row
        for row in run_in_duckdb(
            models_sql.MACHINE_STATE_SCORER, source_dir
        ).to_pylist()
    }
    for row in read_rows(source_dir, "window_records"):
        series = [
            [v for v in row[name] or () if v is not None] for name in MODEL_SERIES
        ]
        if all(series) and None not in (bounds := (row["begin_ms"], row["end_ms"])):
            key = (
                "0070000001"
                + b"".join(encode_avro("long", bound_ms) for bound_ms in bounds).hex()
            )
            value = bytes.fromhex("0070000002") + b"".join(
                encode_avro("doubles", x) for x in series
            )
            prediction = scores.get(row["seq"], {})
            expected.append(
                (
                    row["seq"],
                    row["plant_id"],
                    key,
                    hashlib.sha256(value).hexdigest(),
                    bounds[1],
                    bounds[1] + 300_000,
                    pytest.approx(prediction.get("score"), abs=1e-9),
                    prediction.get("verdict"),
                )
            )
    assert collect_tuples(
        models.window_topic_scoring(spark, source_dir), "*"
    ) == sorted(expected)


def test_decodes_multi_block_arrays_and_reports_corruption_reasons(spark):
    key = bytes.fromhex("0070000001 02 04")
    header = bytes.fromhex("0070000002")
    size_prefixed_block = (
        encode_avro("long", -2) + encode_avro("long", 16) + struct.pack("<2d", 1, 2)
    )
    value = (
        header
        + size_prefixed_block
        + encode_avro("doubles", [3])
        + bytes(len(MODEL_SERIES) - 1)
    )
    cases = [
        (key, value, None),
        (key[:-1], value, "bad_key_record"),
        (key, key, "unknown_value_schema"),
        (key, value + b"\0", "bad_value_record"),
        (key, header + encode_avro("long", 2**62), "bad_value_record"),
        (key, None, "no_value"),
    ]
    messages_df = table(
        spark,
        "window_messages",
        [dict(key_bytes=k, value_bytes=v) for k, v, _ in cases],
    )
    decoded_df = WindowTopic().decode(messages_df.coalesce(1))
    assert values(decoded_df, "reason") == [reason for *_, reason in cases]
    assert collect_tuples(decoded_df, "begin_ms", "end_ms", *MODEL_SERIES[:2])[0] == (
        1,
        2,
        [1, 2, 3],
        [],
    )
