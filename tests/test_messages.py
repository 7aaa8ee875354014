"""Example-based tests for frame and JSON message parsing, display formatting and rolling medians."""

import json
import random

import pytest

from heliolake.functions import json_values
from heliolake.functions.numbers import float_to_decimal_double
from heliolake.functions.text import literal
from heliolake.operators import frames, medians, messages, sites, views
from heliolake.operators.ordered import Timeline
from heliolake.plans import views as view_plans
from heliolake.plans import views_sql
from heliolake.session import create_small_dataframe
from tests.building import log, ms, table, collect_tuples, values
from tests.comparing import assert_same_rows, run_in_duckdb

BY_SEQ = Timeline.by_time([], ["seq"], block_ms=3)


def test_frame_validation_is_all_or_nothing(spark):
    # All payloads, including the malformed ones, are synthetic.
    cases = {
        "1498044600;2130;-50;0;6420": (None, None),
        "1498044600;1;2;3;4;junk": (None, None),
        "1498044600;+1; 2;3;4\r\n": (None, None),
        "1498044600;1;x;3": ("too_short", None),
        "1498044600;1.5;2;3;4": ("not_integer", 1),
        "1498044600;1;;3;4": ("not_integer", 2),
        "1498044600;1;2;3;4\n5": ("not_integer", 4),
        None: ("no_payload", None),
    }
    parsed_df = frames.parse_payloads(
        table(spark, "device_frames", [{"payload": text} for text in cases]), "4"
    )
    assert collect_tuples(parsed_df, "reason", "bad_token") == list(cases.values())
    assert collect_tuples(parsed_df, "event_ms", "readings")[0] == (
        1498044600000,
        [21.3, -0.5, 0.0, 64.2],
    )


def test_is_object_requires_single_well_formed_json_object(spark):
    # The malformed JSON is synthetic.
    invalid_payloads = [
        None,
        "",
        "[{}]",
        '"{}"',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{}',
        '{"a":1}] x',
        "{'a':1}",
    ]
    result_df = log(spark, "{}", ' {"a" : [1]}\n', *invalid_payloads).selectExpr(
        "seq",
        f"{json_values.is_object('value_json')} AS a",
        f"{json_values.members('value_json')} IS NOT NULL AS b",
    )
    assert collect_tuples(result_df, "a", "b") == [(True, True)] * 2 + [
        (False, False)
    ] * len(invalid_payloads)


def test_fuzzed_json_parsing_matches_stdlib(spark):
    # Generate synthetic corrupt payloads by mutating random characters.
    rng = random.Random(5)
    valid_json = '{"a":-1.5e3,\n "b":"it\'s \\"\\u00e4\\"","c":[true,null,{}],"a":2}'
    payloads = [valid_json]
    for _ in range(3000):
        position = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *"{}[]\"',:\\\t\x00 0.-+eNx/"])
        payloads.append(
            valid_json[:position]
            + replacement
            + valid_json[position + rng.randint(0, 2) :]
        )

    def parse_with_stdlib(text: str) -> tuple:
        try:
            parsed = json.loads(text)
        except ValueError:
            return False, None, None
        return True, sorted(parsed), parsed.get("a")

    fields_expr = json_values.members("value_json")
    result_df = log(spark, *payloads).selectExpr(
        "seq",
        f"{json_values.is_object('value_json')} AS sound",
        f"array_sort(map_keys({fields_expr})) AS names",
        f"double({fields_expr}['a']) AS a",
    )
    assert collect_tuples(result_df, "sound", "names", "a") == list(
        map(parse_with_stdlib, payloads)
    )


def test_field_type_is_inferred_from_json_literal_syntax(spark):
    kinds = {
        "2": "integer",
        "-9223372036854775808": "integer",
        "9223372036854775808": "number",
        "2.0": "number",
        "2e0": "number",
        '"2"': "string",
        "true": "boolean",
        "null": "null",
        "[]": "nested",
        "{}": "nested",
    }
    parsed_df = messages.parse_messages(
        log(spark, *(f'{{"x":{text}}}' for text in kinds))
    )
    assert values(messages.explode_fields(parsed_df, ["seq"]), "kind") == list(
        kinds.values()
    )


def test_display_uses_decimal_rounding(spark):
    cases = {
        "40.0": "40",
        "1e3": "1000",
        "-0.0": "0",
        "0.25": "0.3",
        "-0.25": "-0.3",
        "1.15": "1.2",
        "-0.04": "0.0",
        "39.96": "40.0",
        "9007199254740993": "9007199254740993",
        "1e40": "1" + "0" * 40,
        "true": "True",
        "false": "False",
        '"1.25"': "1.25",
    }
    parsed_df = messages.parse_messages(
        log(spark, *(f'{{"x":{text}}}' for text in cases))
    )
    readings_df = views.get_catalogued_readings(
        parsed_df, table(spark, "sensor_catalog", [{"sensor": "x"}])
    )
    assert values(readings_df, "display") == list(cases.values())


def test_latest_message_uses_arrival_order_not_event_time(spark):
    rows = [
        dict(topic="prod.p.s", key_json=f'{{"timestamp":{t}}}', value_json='{"x":1}')
        for t in (2000, 1500)
    ]
    timestamped_df = messages.parse_message_timestamps(table(spark, "topic_log", rows))
    assert values(views.get_latest_messages(timestamped_df), "timestamp_s") == [1.5]
    assert values(views.get_freshest_by_system(timestamped_df), "mark_ms") == [2000]


@pytest.mark.parametrize("folder", ["data_dir", "odd_data_dir"])
def test_envelopes_serialise_each_message_as_single_line_json(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    feed_df = view_plans.live_envelope_feed(spark, data_dir)
    assert_same_rows(
        feed_df.drop("envelope"), run_in_duckdb(views_sql.ENVELOPE_COUNTS, data_dir)
    )
    log_rows = run_in_duckdb(
        "SELECT seq, value_json FROM topic_log", data_dir
    ).to_pylist()
    payloads = {row["seq"]: row["value_json"] for row in log_rows}
    for row in feed_df.collect():
        expected = {
            "topic": row.topic,
            "timestamp": row.timestamp_s,
            "data": json.loads(payloads[row.seq]),
        }
        assert "\n" not in row.envelope
        assert json.dumps(json.loads(row.envelope)) == json.dumps(expected)


def test_rolling_median_excludes_first_record(spark):
    rows = [
        dict(event_ms=10 * i, tou=value)
        for i, value in enumerate([100, 1, 9, 3, 7, 5, 8], 1)
    ]
    smoothed_df = medians.compute_record_medians(
        table(spark, "controller_records", rows), BY_SEQ, ["tou"]
    )
    assert collect_tuples(smoothed_df, "event_ms", "tou") == [(40, 5.0), (50, 7.0)]


def test_even_window_median_preserves_type_of_oldest_value(spark):
    series = {
        "cut": [9, -1, -2, -3, 0],
        "huge": [0, *range(2**63 - 4, 2**63)],
        "mixed": [0, 1, 2.5, 3.0, 4.0],
        "plain": [0, 1.0, 2, 3, 4],
        "spoiled": [0, 1, True, 1, 1],
        "tie": [False, True, True, False, False],
    }
    parsed_df = messages.parse_messages(
        log(
            spark,
            *(json.dumps(dict(zip(series, row))) for row in zip(*series.values())),
        )
    )
    smoothed_df = medians.compute_message_medians(parsed_df, BY_SEQ, 4).selectExpr(
        "event_ms", "inline(medians)"
    )
    assert collect_tuples(
        smoothed_df, "event_ms", "number", "whole", "flag", by="sensor"
    ) == [
        (40, -1.5, -1, None),
        (40, 2.0**63, 2**63 - 3, None),
        (40, 2.75, 2, None),
        (40, 2.5, None, None),
        (40, None, None, None),
        (40, None, None, True),
    ]


def test_floats_convert_to_shortest_decimal_representation(spark):
    expected = [
        21.3,
        -99.9,
        0.0,
        8191.999,
        12345.67,
        0.00012,
        1.2345678,
        1e-20,
        33673170.0,
        1e10,
        3.4e38,
    ]
    floats_df = create_small_dataframe(
        spark, list(enumerate(expected)), "seq bigint, x float"
    )
    assert (
        values(floats_df.selectExpr("seq", f"{float_to_decimal_double('x')} AS x"), "x")
        == expected
    )


def test_local_time_handles_dst_and_falls_back_to_utc(spark):
    plants_df = table(
        spark,
        "plants",
        [
            dict(plant_id=1, time_zone="Europe/Berlin"),
            dict(plant_id=2, time_zone="No/Where"),
        ],
    )
    dst_start_ms = ms("2024-03-31T01:00")
    events = [
        (1, dst_start_ms - 1),
        (1, dst_start_ms),
        (2, dst_start_ms),
        (3, -1),
        (1, 2**62),
    ]
    records_df = table(
        spark,
        "radiation_records",
        [dict(plant_id=plant_id, event_ms=t) for plant_id, t in events],
    )
    assert collect_tuples(
        sites.with_local_times(records_df, plants_df), "local_text", "utc_offset_s"
    ) == [
        ("31.03.2024 01:59:59", 3600),
        ("31.03.2024 03:00:00", 7200),
        ("31.03.2024 01:00:00", 0),
        ("31.12.1969 23:59:59", 0),
        (None, None),
    ]


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\d ${env:HOME} \n `é`"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
