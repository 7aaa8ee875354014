"""Views served to live viewers: latest messages, envelopes, catalogued readings and freshness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliolake.functions import display, json_values, topics
from heliolake.functions.times import ARRIVAL_MS
from heliolake.operators.columns import aggregate, derive, derive_once
from heliolake.operators.messages import (
    MESSAGE_ID,
    explode_fields,
    parse_message_timestamps,
)
from heliolake.operators.ordered import Timeline, highest, with_running_aggregates
from heliolake.operators.records import LAG_MS, union_all
from heliolake.session import checkpoint_to_storage
from heliolake.sizing import prefilter_by_keys

NOT_AVAILABLE = "topic not available"

# Event names for a subscriber's initial snapshot and for all subsequent messages.
SNAPSHOT_EVENT = "sensor_values_cache"
TAIL_EVENT = "sensor_values"

# Rank by latest event time, breaking ties by earliest arrival.
FRESHNESS_RANK = "struct(mark_ms, ~seq)"

# Order each topic's lookups and messages by arrival time; on ties, messages sort first.
_LOOKUP_ORDER = Timeline.by_time(
    ["topic"], ["arrived_at", "is_request", "seq"], ARRIVAL_MS
)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Streams require update or complete mode."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = aggregate(
        df, keys, _row=f"max_by(struct({', '.join(value_columns)}), {order_by})"
    )
    return latest.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per topic by arrival order, regardless of event time."""
    projected = messages.selectExpr(
        "topic", "seq", "event_ms / 1000D AS timestamp_s", "value_json AS data_json"
    )
    return get_latest_by_key(projected, ["topic"])


def match_lookups(
    events: DataFrame, log: DataFrame, prefix: str = topics.PRODUCTION_PREFIX
) -> DataFrame:
    """As-of join each lookup (``request_seq``) to its topic's latest message (``seq``, ``event_ms``).

    Only the requested topics are sorted, and message payloads are excluded from the sort.
    """
    sort_columns = (*_LOOKUP_ORDER.keys, *_LOOKUP_ORDER.order)
    requests = (
        derive(events.where("kind = 'lookup'"), is_request="true")
        .select(*sort_columns)
        .distinct()
    )
    filtered_log = derive(
        prefilter_by_keys(log, requests.select("topic").distinct(), ["topic"]),
        is_request="false",
    )
    timeline = _LOOKUP_ORDER.fitted_to(
        requests.union(filtered_log.select(*sort_columns))
    )
    messages = parse_message_timestamps(filtered_log, prefix).selectExpr(
        *sort_columns, "struct(seq, event_ms) AS message"
    )
    matched = with_running_aggregates(
        union_all([messages, requests]), timeline, answer=highest("message")
    )
    return matched.where("is_request").selectExpr(
        "seq AS request_seq", "topic", "answer.*"
    )


def answer_lookups(
    events: DataFrame, log: DataFrame, prefix: str = topics.PRODUCTION_PREFIX
) -> DataFrame:
    """Answer each lookup with its topic's latest message as of the request time."""
    matched = checkpoint_to_storage(match_lookups(events, log, prefix))
    payloads = prefilter_by_keys(
        log.select(*MESSAGE_ID, "value_json"), matched, MESSAGE_ID
    ).distinct()
    return matched.join(payloads, list(MESSAGE_ID), "left").selectExpr(
        "request_seq",
        "topic",
        "seq AS message_seq",
        "event_ms",
        "value_json AS data_json",
        f"if(seq IS NULL, '{NOT_AVAILABLE}', null) AS error",
    )


def build_envelopes(messages: DataFrame) -> DataFrame:
    """Wrap each raw payload in a single-line JSON envelope with its topic and timestamp in seconds."""
    header_sql = "to_json(named_struct('topic', topic, 'timestamp', cast(event_ms AS decimal(19)) * 0.001))"
    # Stripping line breaks is safe because well-formed JSON only has them between tokens.
    data_sql = r"replace(replace(value_json, '\n'), '\r')"
    envelope_sql = f"""concat(trim(TRAILING '}}' FROM {header_sql}), ',"data":', {data_sql}, '}}')"""
    return messages.selectExpr(*MESSAGE_ID, f"{envelope_sql} AS envelope", "arrived_at")


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """Extract each envelope's topic and timestamp, and count its total and null data fields."""
    schema = "topic string, timestamp double, data map<string, variant>"
    return derive_once(feed, _parsed=f"from_json(envelope, '{schema}')").selectExpr(
        "seq",
        "_parsed.topic",
        "_parsed.timestamp AS timestamp_s",
        "size(_parsed.data) AS field_count",
        "size(filter(map_values(_parsed.data), value -> is_variant_null(value))) AS null_count",
        "envelope",
    )


def to_subscriber_events(messages: DataFrame, event_name: str) -> DataFrame:
    """Convert messages to subscriber feed events."""
    return messages.selectExpr(
        f"'{event_name}' AS event_name",
        "seq",
        "topic",
        "event_ms",
        "value_json AS data_json",
        "arrived_at",
    )


def get_freshest_by_system(messages: DataFrame) -> DataFrame:
    """Return each system's latest event time and the first message to arrive with that time."""
    event_times = messages.where("event_ms > 0").selectExpr(
        f"{topics.extract_system('topic')} AS system_name",
        "event_ms AS mark_ms",
        "seq",
        "topic",
        f"{LAG_MS} AS lag_ms",
    )
    return get_latest_by_key(event_times, ["system_name"], FRESHNESS_RANK)


def get_catalogued_readings(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the numeric, boolean and string readings of catalogued sensors, with unit and display text."""
    fields = explode_fields(parsed, ["seq", "topic", "event_ms"]).where(
        "kind NOT IN ('null', 'nested')"
    )
    catalogued = fields.join(catalog.select("sensor", "unit"), "sensor")
    return derive(
        derive(catalogued, text=json_values.as_text("value", "kind")),
        reading=f"if({json_values.is_numeric('kind')}, try_cast(text AS double), null)",
        display=display.format_panel_value("text", "kind"),
    ).drop("value", "kind", "text")


def get_latest_readings(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest reading of each catalogued sensor per system, across its topics."""
    readings = get_catalogued_readings(
        get_latest_per_schema(parsed), catalog
    ).selectExpr(
        f"{topics.extract_system('topic')} AS system_name",
        "sensor",
        "seq",
        "topic",
        "event_ms",
        "unit",
        "display",
    )
    return get_latest_by_key(readings, ["system_name", "sensor"])


def get_latest_per_schema(parsed: DataFrame) -> DataFrame:
    """Return the last message to arrive per topic and payload schema (field names and value types).

    Only these can contain a sensor's latest reading, so the others need not be exploded. Each row also
    includes ``newest_ms``, the maximum event time in its group.
    """
    value_types_sql = (
        f"transform(map_values(fields), value -> {json_values.kind('value')})"
    )
    by_schema = aggregate(
        derive(
            parsed,
            _names="map_keys(fields)",
            _kinds=f"array_join({value_types_sql}, ',')",
        ),
        ["topic", "_names", "_kinds"],
        _last="max_by(struct(seq, event_ms, value_json), seq)",
        newest_ms="max(event_ms)",
    )
    latest = by_schema.selectExpr("topic", "_last.*", "newest_ms")
    return derive_once(latest, fields=json_values.members("value_json"))


def find_catalog_mismatches(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """List sensors that report but are not in the catalog, and catalogued ones that never report."""
    by_schema = aggregate(
        derive(parsed, names="map_keys(fields)"),
        ["topic", "names"],
        messages="count(*)",
        last_event_ms="max(event_ms)",
    )
    observed_sensors = aggregate(
        by_schema.selectExpr("*", "explode(names) AS sensor"),
        ["sensor"],
        messages="sum(messages)",
        topics="count(DISTINCT topic)",
        last_event_ms="max(last_event_ms)",
    )
    joined = observed_sensors.join(
        catalog.selectExpr("sensor", "true AS listed"), "sensor", "full"
    )
    return joined.where("listed IS NULL OR messages IS NULL").selectExpr(
        "sensor",
        "if(listed, 'silent', 'uncatalogued') AS finding",
        "coalesce(messages, 0L) AS messages",
        "coalesce(topics, 0L) AS topics",
        "last_event_ms",
    )
