"""Parsing of text frames from small devices: ``seconds;int;int;...`` with readings in hundredths."""

from pyspark.sql import DataFrame

from heliolake.functions import json_values, topics
from heliolake.functions.text import literal
from heliolake.operators.columns import derive, derive_once
from heliolake.sensors import FLOW_SENSORS
from heliolake.sources import registry

REJECTED_SCHEMA = "seq bigint, topic string, payload string, reason string, bad_token int, arrived_at timestamp"

_INTEGER_TOKEN = literal(r"\A\s*([+-]?[0-9]{1,15})\s*\z")


def parse_payloads(frames: DataFrame, field_count: str) -> DataFrame:
    """Parse each payload into ``event_ms`` and a ``readings`` array of length ``field_count``.

    An invalid frame is rejected entirely: ``reason`` is set, and for ``not_integer`` errors ``bad_token``
    is the index of the first non-integer token. Extra trailing tokens are ignored.
    """
    token_count_sql = f"({field_count} + 1)"
    tokens_sql = (
        f"slice(split(payload, ';', {token_count_sql} + 1), 1, {token_count_sql})"
    )
    number_sql = f"bigint(nullif(regexp_extract(token, {_INTEGER_TOKEN}, 1), ''))"
    parsed_df = derive_once(
        frames, _numbers=f"transform({tokens_sql}, token -> {number_sql})"
    )
    validated_df = derive_once(
        parsed_df,
        reason=f"""CASE
            WHEN payload IS NULL THEN 'no_payload'
            WHEN size(_numbers) < {token_count_sql} THEN 'too_short'
            WHEN exists(_numbers, n -> n IS NULL) THEN 'not_integer' END""",
    )
    first_invalid_sql = (
        "int(array_position(transform(_numbers, n -> n IS NULL), true) - 1)"
    )
    return derive(
        validated_df,
        bad_token=f"if(reason = 'not_integer', {first_invalid_sql}, null)",
        event_ms="get(_numbers, 0) * 1000",
        readings=f"transform(slice(_numbers, 2, {field_count}), n -> n / 100D)",
    ).drop("_numbers")


def ingest_frames(
    frames: DataFrame,
    schema_versions: DataFrame,
    prefix: str = topics.PRODUCTION_PREFIX,
) -> DataFrame:
    """Parse the frames of every topic under ``prefix`` using the topic's registered value schema."""
    with_topic_df = derive(frames, topic=topics.from_device_topic("mqtt_topic"))
    layouts_df = registry.get_value_layouts(schema_versions).select(
        "topic", "field_names"
    )
    joined_df = with_topic_df.where(topics.has_prefix("topic", prefix)).join(
        layouts_df, "topic"
    )
    return parse_payloads(joined_df, "size(field_names)")


def ingest_flow_frames(frames: DataFrame, plants: DataFrame) -> DataFrame:
    """Parse frames from the plants' flow meters, adding ``plant_id`` and one column per sensor."""
    meters_df = plants.selectExpr(
        "plant_id",
        f"{topics.topic_for('system_name', topics.FLOWS)} AS topic",
        f"{topics.device_topic_for('system_name', topics.FLOWS)} AS mqtt_topic",
    )
    parsed_df = parse_payloads(
        frames.join(meters_df, "mqtt_topic"), str(len(FLOW_SENSORS))
    )
    return derive(
        parsed_df,
        **{s: f"float(get(readings, {i}))" for i, s in enumerate(FLOW_SENSORS)},
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the frames that parsed successfully."""
    return parsed_df.where("reason IS NULL")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the frames that failed to parse, with their raw payload and rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select(
        "seq", "topic", "payload", "reason", "bad_token", "arrived_at"
    )


def to_log_messages(parsed_df: DataFrame) -> DataFrame:
    """Convert the accepted frames from :func:`ingest_frames` to log messages."""
    return filter_accepted(parsed_df).selectExpr(
        "seq",
        "topic",
        f"{json_values.build_timestamp_key('event_ms')} AS key_json",
        "to_json(map_from_arrays(field_names, readings)) AS value_json",
        "arrived_at",
    )
