"""Topic filtering, validation and parsing for messages in the JSON log."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from heliolake.functions import json_values, topics
from heliolake.functions.text import literal, literal_list, lookup, quoted
from heliolake.operators.columns import aggregate, derive, derive_once
from heliolake.sensors import MESSAGE_FIELDS
from heliolake.sizing import repartition_if_needed

MESSAGE_ID = ("topic", "seq")

# JSON value types accepted for each declared Avro type.
ACCEPTED_KINDS = {
    "float": ("integer", "number"),
    "double": ("integer", "number"),
    "int": ("integer",),
    "long": ("integer",),
    "boolean": ("boolean",),
    "string": ("string",),
}

_MISTYPED = "mistyped"


@dataclass(frozen=True)
class Subscription:
    """A topic filter. A topic must match every specified criterion.

    ``names`` are full topic names, ``sources`` match the part after the system name, and ``pattern``
    is an unanchored regular expression.
    """

    prefix: str = ""
    names: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()
    pattern: str | None = None

    @property
    def condition(self) -> str:
        """The filter as a SQL predicate on the ``topic`` column."""
        predicates = [topics.has_prefix("topic", self.prefix)]
        if self.names:
            predicates.append(f"topic IN ({literal_list(self.names)})")
        if self.sources:
            predicates.append(topics.has_source("topic", self.sources))
        if self.pattern:
            predicates.append(f"topic RLIKE {literal(self.pattern)}")
        return " AND ".join(predicates)


def subscribe(log_df: DataFrame, subscription: Subscription) -> DataFrame:
    """Filter the log to messages on the subscribed topics."""
    return log_df.where(subscription.condition)


def filter_by_source(
    log_df: DataFrame, source: str, prefix: str = topics.PRODUCTION_PREFIX
) -> DataFrame:
    """Filter the log to messages from one source, across all systems."""
    return subscribe(log_df, Subscription(prefix, sources=(source,)))


def deduplicate_messages(log_df: DataFrame) -> DataFrame:
    """Drop duplicate messages caused by at-least-once delivery."""
    return repartition_if_needed(log_df, *MESSAGE_ID).distinct()


def parse_message_timestamps(
    log_df: DataFrame, prefix: str = topics.PRODUCTION_PREFIX
) -> DataFrame:
    """Keep messages with an integer key timestamp and a non-empty object value; add ``event_ms``."""
    timestamped_df = _with_event_time(
        log_df, prefix, _valid=json_values.is_object("value_json")
    )
    return timestamped_df.where(
        f"_valid AND NOT {json_values.is_empty_object('value_json')}"
    ).drop("_valid")


def parse_messages(
    log_df: DataFrame, prefix: str = topics.PRODUCTION_PREFIX
) -> DataFrame:
    """Like :func:`parse_message_timestamps`, but also parse the JSON value into a ``fields`` map."""
    parsed_df = _with_event_time(
        log_df, prefix, fields=json_values.members("value_json")
    )
    return parsed_df.where("size(fields) > 0")


def explode_fields(messages_df: DataFrame, keep_columns: Iterable[str]) -> DataFrame:
    """Explode ``fields`` into one row per entry: ``sensor`` (the field name), ``value`` and ``kind``."""
    fields_df = messages_df.selectExpr(
        *keep_columns, "explode(fields) AS (sensor, value)"
    )
    return derive_once(fields_df, kind=json_values.kind("value"))


def explode_published_fields(log_df: DataFrame, value_type: str) -> DataFrame:
    """Return one ``sensor`` and ``value`` row per field. Messages are assumed to be well formed."""
    timestamped_df = derive(
        log_df, event_ms="bigint(get_json_object(key_json, '$.timestamp'))"
    )
    fields_sql = f"from_json(value_json, 'map<string, {value_type}>')"
    return timestamped_df.selectExpr(
        "seq", "topic", "event_ms", f"explode({fields_sql}) AS (sensor, value)"
    )


def with_verdicts(
    log_df: DataFrame, prefix: str = topics.PRODUCTION_PREFIX
) -> DataFrame:
    """Add ``archive_verdict`` and ``live_verdict``: ``ok``, or the first rejection reason."""
    checks = {
        "_key_ok": json_values.is_object("key_json"),
        "_value_ok": json_values.is_object("value_json"),
        "_time": json_values.parse_key_timestamp("key_json"),
    }
    common_cases_sql = f"""
        WHEN NOT {topics.has_prefix('topic', prefix)} THEN 'unsubscribed'
        WHEN NOT _key_ok THEN 'bad_key'
        WHEN NOT _value_ok THEN 'bad_value'"""
    return derive(
        derive_once(log_df, **checks),
        archive_verdict=f"""CASE {common_cases_sql}
            WHEN {topics.extract_source('topic')} IS NULL THEN 'short_topic'
            WHEN {json_values.is_empty_object('key_json')} THEN 'empty_key'
            ELSE 'ok' END""",
        live_verdict=f"""CASE {common_cases_sql}
            WHEN {json_values.is_empty_object('value_json')} THEN 'empty_value'
            WHEN _time IS NULL THEN 'no_timestamp'
            ELSE 'ok' END""",
    ).drop(*checks)


def decode_records(messages_df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Decode ``fields`` into one typed column per declared field, with lowercase column names.

    ``field_types`` maps field names to Avro primitive types. A value of the wrong type becomes null
    and counts toward ``mistyped_fields``; ``unknown_fields`` counts undeclared fields.
    """
    accepted_kinds_sql = lookup(
        {
            name: (*ACCEPTED_KINDS[avro_type], "null")
            for name, avro_type in field_types.items()
        }
    )
    type_matches_sql = f"array_contains({accepted_kinds_sql}[name], {json_values.kind('fields[name]')})"
    json_text_sql = f"if(NOT {type_matches_sql}, '{_MISTYPED}', to_json(fields[name]))"
    checked_df = derive_once(
        messages_df,
        _texts=f"transform(array({literal_list(field_types)}), name -> {json_text_sql})",
    )
    typed_columns = (
        f"{_cast_json_text_sql(f'_texts[{index}]', avro_type)} AS {quoted(name.lower())}"
        for index, (name, avro_type) in enumerate(field_types.items())
    )
    return checked_df.selectExpr(
        *(column for column in messages_df.columns if column != "fields"),
        *typed_columns,
        f"size(_texts) - size(array_remove(_texts, '{_MISTYPED}')) AS mistyped_fields",
        "size(fields) - size(array_compact(_texts)) AS unknown_fields",
    )


def as_records(
    log_df: DataFrame,
    source: str,
    plants_df: DataFrame,
    prefix: str = topics.PRODUCTION_PREFIX,
) -> DataFrame:
    """Decode one source's messages into records with ``plant_id``, dropping unknown plants."""
    parsed_df = parse_messages(
        deduplicate_messages(
            filter_by_source(log_df, topics.RECORD_TOPICS[source], prefix)
        ),
        prefix,
    )
    decoded_df = derive(
        decode_records(parsed_df, MESSAGE_FIELDS[source]),
        system_name=topics.extract_system("topic"),
    )
    return decoded_df.join(plants_df.select("system_name", "plant_id"), "system_name")


def summarise_subscription_traffic(
    log_df: DataFrame, subscriptions: Mapping[str, Subscription]
) -> DataFrame:
    """Count messages and value bytes per subscription and topic."""
    conditions = {
        name: subscription.condition for name, subscription in subscriptions.items()
    }
    subscribed_df = log_df.where(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    sizes_df = subscribed_df.selectExpr(
        *MESSAGE_ID, "coalesce(octet_length(value_json), 0) AS size"
    )
    traffic_df = aggregate(
        sizes_df.distinct(),
        ["topic"],
        messages="count(*)",
        first_seq="min(seq)",
        last_seq="max(seq)",
        value_bytes="sum(size)",
    )
    matches_sql = ", ".join(
        f"if({predicate}, {literal(name)}, null)"
        for name, predicate in conditions.items()
    )
    return traffic_df.selectExpr(
        f"explode(array_compact(array({matches_sql}))) AS subscription", "*"
    )


def list_topic_routes(log_df: DataFrame) -> DataFrame:
    """List each topic with its derived routing names and message count."""
    return aggregate(log_df, ["topic"], messages="count(DISTINCT seq)").selectExpr(
        "topic",
        f"{topics.extract_env('topic')} AS env",
        f"{topics.extract_system('topic')} AS system_name",
        f"{topics.extract_source('topic')} AS source",
        f"{topics.to_device_topic('topic')} AS mqtt_topic",
        f"{topics.archive_table('topic')} AS table_name",
        f"{topics.rolling_median_topic('topic')} AS median_topic",
        "messages",
    )


def _cast_json_text_sql(json_text_sql: str, avro_type: str) -> str:
    value_sql = (
        f"parse_json({json_text_sql})"
        if avro_type == "string"
        else f"""trim(BOTH '"' FROM {json_text_sql})"""
    )
    return f"if({json_text_sql} IN ('null', '{_MISTYPED}'), null, try_cast({value_sql} AS {avro_type}))"


def _with_event_time(log_df: DataFrame, prefix: str, **extra_columns: str) -> DataFrame:
    subscribed_df = log_df.where(topics.has_prefix("topic", prefix))
    timestamped_df = derive_once(
        subscribed_df,
        event_ms=json_values.parse_key_timestamp("key_json"),
        **extra_columns,
    )
    return timestamped_df.where("event_ms IS NOT NULL")
