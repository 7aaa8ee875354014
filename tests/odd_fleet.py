"""Generate a small fleet dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately malformed frames and JSON.
"""

import json
import math
import random
import struct

from heliolake import sensors
from heliolake.operators.window_topic import WindowTopic
from tests.building import at, encode_avro, ms

# The periods span the Unix epoch, midnight UTC, and the start of European daylight saving time.
PERIOD_STARTS_MS = (
    -400_000,
    ms("2024-03-29T23:52"),
    ms("2024-03-31T00:53"),
    ms("2024-03-31T11:50"),
)
PERIOD_DURATION_MS = 1_000_000
BUSY_PLANT, UNLISTED_PLANT = 1, 9
BUSY_STEPS_MS = (0, 1000, 4000, 10_000)
STEPS_MS = (0, 20_000, 30_001, 60_000) * 6 + (300_000,)

PLANTS = [
    dict(
        plant_id=1,
        system_name="alpha",
        latitude=49.0,
        longitude=8.4,
        tilt_deg=30.0,
        facing_deg=190.0,
        time_zone="Europe/Berlin",
    ),
    dict(
        plant_id=2,
        system_name="beta",
        latitude=-34.9,
        longitude=138.6,
        time_zone="Australia/Adelaide",
    ),
    dict(plant_id=3, system_name="beta.annex", latitude=math.nan, longitude=3.0),
    dict(plant_id=4, system_name="idle"),
]
CATALOG = [
    dict(sensor=sensor, unit=unit)
    for sensor, unit in [
        ("PSOP", "%"),
        ("CCH_1", ""),
        ("TNE_0", "°C"),
        ("TSW_9", None),
        ("note", None),
        ("count", "V"),
        ("level", "°C"),
        ("silent", "V"),
    ]
]
TOPIC_FIELDS = {
    "prod.alpha.controller": ("PSOP", "TOU", "CCH_1"),
    "prod.alpha.atrium.temperatures": ("TNE_0", "TNW_0", "TSW_9"),
    "prod.gamma.atrium.temperatures": ("TNE_3", "TSW_9"),
    "prod.alpha.cellar.flows": ("FVFS_SOP", "TVFS_SOP"),
    "prod.alpha.cellar__flows": ("FVFS_SOP",),
    "prod.beta.roof.solar_radiation": ("total_radiation", "sunshine_presence"),
    "prod.beta.annex.chiller": (
        "count",
        "level",
        "LEVEL",
        "note",
        "timestamp_service",
        "archive_seq",
        "a.b c",
    ),
    "prod.größe.x/y=z": ("level",),
    "prod.alpha.controller_rolling_median": ("PSOP",),
    "prod..": ("count",),
    "prod.alpha": ("count",),
    "Prod.alpha.controller": ("PSOP",),
    "dev": ("level",),
}
EDGE_CASE_VALUES = (
    None,
    3,
    2.0,
    -0.04,
    0.25,
    -7.45,
    "2",
    'Δp "high"\n',
    True,
    [1, 2],
    {"a": 1},
)
MALFORMED_JSON = (
    None,
    "",
    "{}",
    " { } ",
    "null",
    "42",
    "[1]",
    '"text"',
    '{"level":',
    '{"level":1} x',
    "{'a':1}",
)
MALFORMED_KEYS = (
    *MALFORMED_JSON,
    '{"timestamp":"5"}',
    '{"timestamp":5.0}',
    '{"timestamp":null}',
    '{"sent":5}',
)
MALFORMED_TOKENS = ("", "1.5", "--4", "١٢", "1 2", "1" * 16, "7 ")


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "plants": PLANTS,
        "sensor_catalog": CATALOG,
        **{f"{source}_records": _records(rng, source) for source in sensors.SOURCES},
        "topic_log": _with_duplicates(rng, _generate_messages(rng)),
        "api_events": _with_duplicates(rng, _generate_api_events(rng)),
        "device_frames": _generate_frames(rng),
        "schema_versions": _schemas(),
        "window_records": _windows(rng),
        "state_models": [_generate_model(rng, revision) for revision in (1, 2)],
        "wire_log": _generate_wire_messages(rng),
        "window_messages": _generate_window_messages(rng),
    }


def _sequence_by_arrival(rng: random.Random, rows: list[dict]) -> list[dict]:
    sorted_rows, seq = sorted(rows, key=lambda row: row["arrived_at"]), -50
    return [
        {**row, "seq": (seq := seq + rng.choice((1, 1, 2, 10**6)))}
        for row in sorted_rows
    ]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_arrival_time(rng: random.Random, event_ms: int):
    delay_ms = rng.choice((0,) * 20 + (-2000, 45_000, 400_000, 700_000, 90_000_000))
    actual_ms = (
        event_ms if event_ms > PERIOD_DURATION_MS else event_ms + ms("2024-03-29T08:00")
    )
    return at((actual_ms + delay_ms) // 5000 * 5000)


def _random_reading(rng: random.Random, sensor: str, nullable: bool):
    if sensor in ("cch_1", "sunshine_presence", "CCH_1"):
        return rng.choice((True,) * 5 + (False, False, None))
    if rng.random() < 0.06:
        return rng.choice(
            (math.nan, math.inf, -math.inf, 327.5, -0.0) + (None,) * 3 * nullable
        )
    if sensor == "total_radiation":
        return rng.choice((-1.0, 4.9, 5.0, 5.1, 80.3, 612.7))
    return (
        rng.choice((0.0, 55.0, 55.0))
        if sensor.startswith("p")
        else round(rng.uniform(10, 70), 2)
    )


def _records(rng: random.Random, source: str) -> list[dict]:
    rows = []
    for plant_id in (BUSY_PLANT, 2, 3, UNLISTED_PLANT):
        steps_ms = BUSY_STEPS_MS if plant_id == BUSY_PLANT else STEPS_MS
        for start_ms in (
            PERIOD_STARTS_MS
            if plant_id == BUSY_PLANT
            else rng.sample(PERIOD_STARTS_MS, 3)
        ):
            event_ms = start_ms
            while (
                event_ms := event_ms + rng.choice(steps_ms)
            ) < start_ms + PERIOD_DURATION_MS:
                readings = {
                    name: _random_reading(rng, name, source != "flow")
                    for name in sensors.SOURCE_SENSORS[source]
                }
                for _ in range(1 + (rng.random() < 0.05)):
                    rows.append(
                        dict(
                            readings,
                            plant_id=plant_id,
                            event_ms=event_ms,
                            arrived_at=_random_arrival_time(rng, event_ms),
                        )
                    )
    return _sequence_by_arrival(rng, rows)


def _random_event_ms(rng: random.Random) -> int:
    return rng.choice(PERIOD_STARTS_MS) + rng.randrange(0, PERIOD_DURATION_MS, 10_000)


def _random_field_value(rng: random.Random, name: str):
    if rng.random() < 0.06:
        return rng.choice(EDGE_CASE_VALUES)
    if name in ("count", "timestamp_service", "archive_seq"):
        return rng.randint(-9, 9)
    if name in ("CCH_1", "sunshine_presence"):
        return rng.random() < 0.5
    return (
        rng.choice((None, "ok", 1.5))
        if name == "note"
        else round(rng.uniform(-2, 40), rng.randint(0, 2))
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for topic in rng.choices(
        list(TOPIC_FIELDS), [6] + [1] * (len(TOPIC_FIELDS) - 1), k=700
    ):
        event_ms = _random_event_ms(rng)
        field_names = [name for name in TOPIC_FIELDS[topic] if rng.random() < 0.97]
        value = {
            name: _random_field_value(rng, name)
            for name in (field_names if rng.random() < 0.9 else reversed(field_names))
        }
        if rng.random() < 0.04:
            value[rng.choice(("timestamp", "psop", "extra"))] = rng.choice(
                (10_000, None, "late")
            )
        key_json = json.dumps({"timestamp": event_ms})
        value_json = json.dumps(value, indent=rng.choice((None, 1)))
        if any(isinstance(field_value, (list, dict)) for field_value in value.values()):
            value_json = json.dumps(value, separators=(",", ":"))
        rows.append(
            dict(
                topic=topic,
                key_json=(
                    key_json if rng.random() < 0.94 else rng.choice(MALFORMED_KEYS)
                ),
                value_json=(
                    value_json if rng.random() < 0.94 else rng.choice(MALFORMED_JSON)
                ),
                arrived_at=_random_arrival_time(rng, event_ms),
            )
        )
    return _sequence_by_arrival(rng, rows)


def _generate_api_events(rng: random.Random) -> list[dict]:
    return _sequence_by_arrival(
        rng,
        [
            dict(
                plant_id=rng.choice((1, 1, 2, 3, 4, UNLISTED_PLANT)),
                kind=rng.choice(
                    ("connect", "disconnect", "disconnect", "lookup", "Connect")
                ),
                session_id=rng.choice((None, *range(30))),
                topic=rng.choice((None, " prod.alpha", *TOPIC_FIELDS)),
                arrived_at=_random_arrival_time(rng, _random_event_ms(rng)),
            )
            for _ in range(300)
        ],
    )


def _generate_frames(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(250):
        event_ms = _random_event_ms(rng)
        frame_values = [
            event_ms // 1000,
            *(rng.randint(-500, 9000) for _ in range(rng.choice((1, 6, 6, 6, 7, 9)))),
        ]
        tokens = [
            (
                rng.choice(("{}", "{}", "{:+07d}", " {}\t", "{}\r\n", "\v{}\f")).format(
                    value
                )
                if rng.random() < 0.97
                else rng.choice(MALFORMED_TOKENS)
            )
            for value in frame_values
        ]
        rows.append(
            dict(
                mqtt_topic=rng.choice(
                    ("prod/alpha/cellar/flows",) * 3
                    + (
                        "prod/beta.annex/cellar/flows",
                        "prod/alpha/controller",
                        "prod/beta/cellar/flows",
                        "dev",
                    )
                ),
                payload=(
                    ";".join(tokens) if rng.random() < 0.95 else rng.choice((None, ""))
                ),
                arrived_at=_random_arrival_time(rng, event_ms),
            )
        )
    return _sequence_by_arrival(rng, rows)


def schema_text(**fields: str | list[str]) -> str:
    """Return a flat Avro record schema as a JSON string."""
    avro_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "made_up", "fields": avro_fields})


def _schemas() -> list[dict]:
    flow_fields = {name.upper(): "float" for name in sensors.FLOW_SENSORS}
    versions = [
        ("prod.alpha.cellar.flows-key", 1, schema_text(timestamp="long")),
        ("prod.alpha.cellar.flows_key-key", 1, schema_text(timestamp="long")),
        ("prod.alpha.cellar.flows-value", 2, schema_text(**flow_fields, volts="float")),
        ("prod.alpha.cellar.flows-value", 1, schema_text(**flow_fields)),
        ("prod.alpha.cellar.flows_value-value", 3, schema_text(other="int")),
        (
            "prod.alpha.controller-value",
            1,
            schema_text(PSOP=["float", "null"], CCH_1="boolean"),
        ),
        ("prod.alpha.controller-draft", 5, schema_text()),
        (
            "prod.beta.annex.chiller-value",
            1,
            schema_text(count="long", note=["null", "string"]),
        ),
        ("prod.beta.cellar.flows-value", 1, schema_text(**flow_fields)),
        ("prod.beta.cellar.flows-value", 2, '{"type":"record","fields":['),
        ("prod.größe_value-key", 1, schema_text(timestamp="long")),
        ("dev-value", 1, schema_text(level="double")),
        ("dev-key", 1, schema_text(timestamp="long")),
    ]
    return [
        dict(
            schema_id=f"{200 - index:08x}",
            subject=subject,
            version_no=version,
            schema_json=schema_json,
        )
        for index, (subject, version, schema_json) in enumerate(versions)
    ]


def _random_series(rng: random.Random, baseline: float) -> list | None:
    if rng.random() < 0.012:
        return rng.choice((None, [], [math.nan], [None, math.inf]))
    spread = rng.choice((0, 0.2, 5))
    return [
        (
            round(baseline + rng.uniform(-spread, spread), 1)
            if rng.random() < 0.97
            else rng.choice((None, math.nan, -math.inf, 0.0, 20.0, 60.0))
        )
        for _ in range(rng.choice((1, 2, 3, 4, 5, 8, 8, 13, 13, 30)))
    ]


def _windows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(120):
        end_ms = ms("2024-04-01T23:30") + rng.randrange(0, 3_600_000, 100_000)
        is_critical = rng.random() < 0.4
        rows.append(
            dict(
                {
                    name: _random_series(rng, rng.gauss(45 if is_critical else 30, 10))
                    for name in sensors.MODEL_SERIES
                },
                plant_id=rng.choice((1, 1, 2, 3, UNLISTED_PLANT)),
                begin_ms=rng.choice((end_ms - 590_000,) * 15 + (None,)),
                end_ms=rng.choice((end_ms,) * 15 + (None,)),
                critical=rng.choice((is_critical,) * 6 + (None,)),
                arrived_at=_random_arrival_time(rng, end_ms),
            )
        )
    return _sequence_by_arrival(rng, rows)


def _frame_record(rng: random.Random, schema_id: str, record: bytes) -> bytes | None:
    frame = bytes.fromhex(f"00{schema_id}") + record
    return (
        frame
        if rng.random() < 0.9
        else rng.choice((None, frame[:-1], frame + b"\0", frame[1:]))
    )


def _generate_wire_messages(rng: random.Random) -> list[dict]:
    topic = "prod.alpha.cellar.flows"
    schema_ids = {
        row["subject"]: row["schema_id"] for row in _schemas() if row["version_no"] == 1
    }
    return _sequence_by_arrival(
        rng,
        [
            dict(
                topic=topic,
                key_bytes=_frame_record(
                    rng, schema_ids[f"{topic}-key"], encode_avro("long", event_ms)
                ),
                value_bytes=_frame_record(
                    rng,
                    schema_ids[f"{topic}-value"],
                    struct.pack("<6f", *rng.sample(range(99), 6)),
                ),
                arrived_at=_random_arrival_time(rng, event_ms),
            )
            for event_ms in (_random_event_ms(rng) for _ in range(150))
        ],
    )


def _generate_window_messages(rng: random.Random) -> list[dict]:
    def encode_random_series() -> bytes:
        return b"".join(
            encode_avro("doubles", rng.sample(range(99), 3))
            for _ in sensors.MODEL_SERIES
        )

    return _sequence_by_arrival(
        rng,
        [
            dict(
                topic=WindowTopic.name,
                key_bytes=_frame_record(
                    rng,
                    WindowTopic.key_schema_id,
                    encode_avro("long", 0) + encode_avro("long", end_ms),
                ),
                value_bytes=_frame_record(
                    rng, WindowTopic.value_schema_id, encode_random_series()
                ),
                arrived_at=_random_arrival_time(rng, end_ms),
            )
            for end_ms in (_random_event_ms(rng) for _ in range(100))
        ],
    )


def _generate_model(rng: random.Random, revision: int) -> dict:
    calculators = (
        "mean",
        "median",
        "minimum",
        "maximum",
        "standard_deviation",
        "mean_change",
    )
    feature_names = sorted(
        f"{rng.choice(sensors.MODEL_SERIES)}__{calculator}"
        for calculator in calculators
    )
    return dict(
        revision=revision,
        feature_names=feature_names,
        centers=[
            0.0 if name.endswith(("deviation", "change")) else 35.0
            for name in feature_names
        ],
        spreads=[rng.uniform(1, 9) for _ in feature_names],
        components=[[rng.gauss(0, 1) for _ in feature_names] for _ in range(2)],
        weights=[1.5, -0.5],
        bias=0.1,
    )
