"""Queries for live views of the message log and for viewer activity metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions import display, topics
from heliolake.operators import atrium, messages, viewers, views
from heliolake.plans import inputs
from heliolake.session import new_run_path
from heliolake.sources.tables import read_table, stream_table
from heliolake.streaming import serving

SUBSCRIBER_JOINED_AT = datetime(2024, 3, 31, 12)


def latest_value_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a serving table of each topic's latest message, and return it."""
    cache = serving.LatestValueCache(spark, new_run_path(spark, "latest_value_cache"))
    return cache.catch_up(stream_table(spark, data_dir, "topic_log")).table.read()


def live_envelope_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON envelope per valid message, and return the feed with the parsed envelope fields."""
    job = serving.EnvelopeFeed(spark, new_run_path(spark, "live_envelope_feed"))
    return views.parse_envelopes(
        job.catch_up(stream_table(spark, data_dir, "topic_log")).feed.read()
    )


def plant_sensor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a serving table of every system's current readings, and return it."""
    catalog_df = read_table(spark, data_dir, "sensor_catalog")
    panel = serving.SensorPanel(
        spark, new_run_path(spark, "plant_sensor_panel"), catalog_df
    )
    return panel.catch_up(stream_table(spark, data_dir, "topic_log")).table.read()


def freshness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a serving table of each system's latest event time and lag."""
    monitor = serving.FreshnessMonitor(spark, new_run_path(spark, "freshness_monitor"))
    return monitor.catch_up(stream_table(spark, data_dir, "topic_log")).table.read()


def snapshot_then_tail(
    spark: SparkSession, data_dir: str, joined_at: datetime = SUBSCRIBER_JOINED_AT
) -> DataFrame:
    """Return a subscriber's feed: a snapshot of each topic's latest message, then all subsequent messages."""
    subscriber = serving.SubscriberFeed(
        spark, new_run_path(spark, "snapshot_then_tail"), joined_at
    )
    subscriber.send_snapshot(read_table(spark, data_dir, "topic_log"))
    return (
        subscriber.catch_up(stream_table(spark, data_dir, "topic_log"))
        .feed.read()
        .drop("arrived_at")
    )


def lookup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each API lookup against the log as of its request time."""
    return views.answer_lookups(
        read_table(spark, data_dir, "api_events"), inputs.log(spark, data_dir)
    )


def readings_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogued reading in the log, with its unit and display text."""
    parsed_df = messages.parse_messages(inputs.read_deduplicated_log(spark, data_dir))
    readings_df = views.get_catalogued_readings(
        parsed_df, read_table(spark, data_dir, "sensor_catalog")
    )
    display_expr = f"{display.with_unit('display', 'unit')} AS display"
    return readings_df.selectExpr(
        "seq", "sensor", "topic", "event_ms", "reading", "unit", display_expr
    )


def uncatalogued_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting sensors missing from the catalog, and catalogued sensors that never report."""
    parsed_df = messages.parse_messages(inputs.read_deduplicated_log(spark, data_dir))
    return views.find_catalog_mismatches(
        parsed_df, read_table(spark, data_dir, "sensor_catalog")
    )


def atrium_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each atrium's current temperatures and the local time of its latest measurement."""
    return atrium.get_current_temperatures(
        messages.parse_messages(
            messages.filter_by_source(inputs.log(spark, data_dir), topics.ATRIUM)
        ),
        read_table(spark, data_dir, "sensor_catalog"),
        read_table(spark, data_dir, "plants"),
    )


def atrium_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly temperature difference between each height and the floor, per atrium."""
    log_df = messages.filter_by_source(inputs.log(spark, data_dir), topics.ATRIUM)
    return atrium.compute_height_profile(messages.parse_message_timestamps(log_df))


def open_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of open viewer connections per plant at each event."""
    return viewers.count_connections(read_table(spark, data_dir, "api_events"))


def subscriber_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and bytes that the live feed sent to each viewer session."""
    return viewers.count_deliveries(
        viewers.build_sessions(read_table(spark, data_dir, "api_events")),
        messages.parse_message_timestamps(inputs.log(spark, data_dir)),
        read_table(spark, data_dir, "plants"),
    )
