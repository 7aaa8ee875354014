"""Live feed viewer metrics: concurrent connections and deliveries per session."""

from pyspark.sql import DataFrame

from heliolake.functions import topics
from heliolake.functions.text import literal
from heliolake.operators.columns import aggregate, derive, explode_rows_sql
from heliolake.operators.messages import MESSAGE_ID
from heliolake.operators.ordered import (
    Timeline,
    with_running_aggregates,
    total,
    with_clamped_running_sum,
)
from heliolake.operators.records import union_all
from heliolake.sensors import PLANT_KEY
from heliolake.session import checkpoint_to_storage

_MAX_TIMESTAMP_US = 2**62


def count_connections(events: DataFrame) -> DataFrame:
    """Count each plant's connected viewers after every connect and disconnect, clamped at 0."""
    connection_events = events.where("kind IN ('connect', 'disconnect')").select(
        "seq", *PLANT_KEY, "kind"
    )
    timeline = Timeline.by_quantiles(connection_events, PLANT_KEY, ["seq"])
    return with_clamped_running_sum(
        connection_events, timeline, "connected", "if(kind = 'connect', 1L, -1L)"
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Return each session's plant, ``opened_at`` and ``closed_at`` (null for open sessions)."""
    session_starts = aggregate(
        events.where("kind = 'connect' AND session_id IS NOT NULL"),
        ["session_id"],
        plant_id="min_by(plant_id, seq)",
        opened_at="min_by(arrived_at, seq)",
    )
    disconnects = events.where("kind = 'disconnect'").select("session_id", "arrived_at")
    session_ends = disconnects.join(session_starts, "session_id").where(
        "arrived_at >= opened_at"
    )
    return aggregate(
        union_all([session_starts, session_ends]),
        session_starts.columns,
        closed_at="min(arrived_at)",
    )


def count_deliveries(
    viewer_sessions: DataFrame,
    messages: DataFrame,
    plants: DataFrame,
    prefix: str = topics.PRODUCTION_PREFIX,
) -> DataFrame:
    """Count each session's initial snapshot messages, and the messages and bytes streamed afterwards.

    To avoid a range join between sessions and messages, running totals of each system's traffic are
    computed in arrival order and read at each session's open and close times.
    """
    feeds = plants.selectExpr(
        "plant_id", f"concat({literal(prefix)}, system_name) AS feed"
    )
    boundaries_sql = explode_rows_sql(
        [
            {"at_us": "unix_micros(opened_at)", "sign": "-1"},
            {
                "at_us": f"coalesce(unix_micros(closed_at), {_MAX_TIMESTAMP_US})",
                "sign": "1",
            },
        ]
    )
    session_boundaries = viewer_sessions.join(feeds, "plant_id", "left").selectExpr(
        "feed", "session_id", "plant_id", boundaries_sql
    )
    events = checkpoint_to_storage(
        union_all([_build_feed_traffic(messages, feeds), session_boundaries])
    )
    # Traffic rows have a null sign, so they sort before session boundaries with the same timestamp.
    timeline = Timeline.by_time(
        ["feed"], ["at_us", "sign", "seq", "session_id"], "at_us div 1000"
    )
    aggregates = {name: total(name) for name in ("topics", "messages", "bytes")}
    running_totals = with_running_aggregates(
        events, timeline.fitted_to(events), **aggregates
    )
    return aggregate(
        running_totals.where("sign IS NOT NULL"),
        ["session_id", "plant_id"],
        snapshot_messages="sum(if(sign < 0, coalesce(topics, 0L), 0L))",
        tail_messages="sum(sign * coalesce(messages, 0L))",
        tail_bytes="sum(sign * coalesce(bytes, 0L))",
    )


def _build_feed_traffic(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per message and one per topic's first arrival, for each matching feed."""
    with_sizes = derive(
        messages, at_us="unix_micros(arrived_at)", bytes="octet_length(value_json)"
    )
    deduplicated = checkpoint_to_storage(
        with_sizes.select(*MESSAGE_ID, "at_us", "bytes").distinct()
    )
    first_arrivals = aggregate(deduplicated, ["topic"], at_us="min(at_us)")
    traffic = union_all(
        [derive(deduplicated, messages="1"), derive(first_arrivals, topics="1")]
    )
    # System names may contain dots, so every dot-delimited prefix of the topic is a candidate feed.
    dot_count_sql = "length(topic) - length(replace(topic, '.'))"
    prefixes_sql = f"transform(array_repeat(topic, {dot_count_sql}), (name, i) -> substring_index(name, '.', i + 1))"
    candidates = traffic.selectExpr("*", f"explode({prefixes_sql}) AS feed").drop(
        "topic"
    )
    return candidates.join(feeds, "feed", "left_semi")
