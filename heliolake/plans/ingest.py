"""Ingestion queries for device frames, binary and JSON messages, topics and their schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions import topics
from heliolake.operators import frames, messages, schemas, wire
from heliolake.operators.columns import derive
from heliolake.operators.messages import Subscription
from heliolake.operators.ordered import with_global_row_number
from heliolake.operators.records import union_all, union_streams
from heliolake.plans import inputs
from heliolake.sensors import MESSAGE_FIELDS
from heliolake.session import checkpoint_to_storage, new_run_path, run_concurrently
from heliolake.sizing import repartition_if_needed
from heliolake.sources import registry
from heliolake.sources.logs import TopicLog
from heliolake.sources.outputs import overwrite_and_read
from heliolake.sources.tables import SCHEMAS, read_table, stream_table
from heliolake.streaming.publishers import (
    FrameBridge,
    RecordDecoder,
    TopicReplay,
    WirePublisher,
    WireTranscoder,
)

MODEL_TOPICS = Subscription(
    topics.PRODUCTION_PREFIX, sources=tuple(topics.RECORD_TOPICS.values())
)
REPLAY_START = datetime(2024, 3, 30)
SOLAR_PATTERN = "solar_(radiation|mixing)"

_HEX_COLUMNS = tuple(
    f"lower(hex({role}_bytes)) AS {role}_hex" for role in registry.ROLES
)


def frame_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest device frames into the topic log and return all published readings."""
    versions = read_table(spark, data_dir, "schema_versions")
    bridge = FrameBridge(spark, new_run_path(spark, "frame_bridge"), versions)
    log = bridge.catch_up(stream_table(spark, data_dir, "device_frames")).log
    return messages.explode_published_fields(log.read(), "float").withColumnRenamed(
        "value", "reading"
    )


def rejected_frames(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the frames that the bridge cannot parse to a dead-letter table, and return it."""
    parsed = frames.ingest_frames(
        repartition_if_needed(read_table(spark, data_dir, "device_frames"), "seq"),
        read_table(spark, data_dir, "schema_versions"),
    )
    dead_letters = overwrite_and_read(
        frames.filter_rejected(parsed), target or new_run_path(spark, "rejected_frames")
    )
    return dead_letters.drop("arrived_at")


def decode_wire_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode binary messages into one row per field and quarantine those that fail to decode."""
    decoded = wire.decode_messages(
        repartition_if_needed(read_table(spark, data_dir, "wire_log"), "seq"),
        read_table(spark, data_dir, "schema_versions"),
    )
    overwrite_and_read(
        wire.undecodable(decoded), target or new_run_path(spark, "undecodable_messages")
    )
    return wire.explode_field_values(decoded)


def wire_to_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode the binary log to JSON for the archive and views, and return the JSON log."""
    versions = read_table(spark, data_dir, "schema_versions")
    transcoder = WireTranscoder(
        spark, new_run_path(spark, "wire_to_json_log"), versions
    )
    return (
        transcoder.catch_up(stream_table(spark, data_dir, "wire_log"))
        .log.read()
        .drop("arrived_at")
    )


def publish_wire_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish flow records as binary messages, and return the written bytes in hex."""
    routed = wire.route_flow_records(
        *(
            read_table(spark, data_dir, name)
            for name in ("flow_records", "plants", "schema_versions")
        )
    )
    target = target or new_run_path(spark, "publish_wire_records")
    log = TopicLog(spark, f"{target}/log", SCHEMAS["wire_log"])
    batch_number = log.next_number()
    run_concurrently(
        spark,
        [
            lambda: log.publish(wire.encode_flow_records(routed), batch_number),
            lambda: overwrite_and_read(
                routed.where("reason IS NOT NULL"), f"{target}/unpublished"
            ),
        ],
    )
    return log.read_batch(batch_number).selectExpr("seq", "topic", *_HEX_COLUMNS)


def json_to_wire_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish every topic in wire format, and return each message's status and written bytes in hex."""
    versions = read_table(spark, data_dir, "schema_versions")
    publisher = WirePublisher(
        spark, target or new_run_path(spark, "json_to_wire_log"), versions
    )
    publisher.catch_up(stream_table(spark, data_dir, "topic_log"))
    published = publisher.log.read().selectExpr(
        "seq", "topic", f"'{wire.PUBLISHED}' AS status", *_HEX_COLUMNS
    )
    return union_all(
        [published, publisher.quarantine.read().select("seq", "topic", "status")]
    )


def bridged_wire_readings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest device frames, publish them in wire format, and return the readings that a consumer decodes."""
    versions = read_table(spark, data_dir, "schema_versions")
    target = target or new_run_path(spark, "bridged_wire_readings")
    bridge = FrameBridge(spark, f"{target}/bridge", versions)
    bridge.catch_up(stream_table(spark, data_dir, "device_frames"))
    publisher = WirePublisher(spark, f"{target}/wire", versions).catch_up(
        bridge.log.stream()
    )
    decoded = wire.explode_field_values(
        wire.decode_messages(publisher.log.read(), versions)
    )
    return decoded.selectExpr(
        "seq", "topic", "event_ms", "sensor", "float(fractional) AS reading"
    )


def decode_controller_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse controller JSON messages into typed columns, counting fields that do not match the schema."""
    log = messages.filter_by_source(
        read_table(spark, data_dir, "topic_log"), topics.CONTROLLER
    )
    parsed = messages.parse_messages(messages.deduplicate_messages(log)).selectExpr(
        "seq", f"{topics.extract_system('topic')} AS system_name", "event_ms", "fields"
    )
    return messages.decode_records(parsed, MESSAGE_FIELDS["controller"])


def log_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log into the three record tables that the window jobs read, and return their union."""
    decoder = RecordDecoder(
        spark,
        new_run_path(spark, "log_to_records"),
        read_table(spark, data_dir, "plants"),
    )
    tables = decoder.catch_up(stream_table(spark, data_dir, "topic_log")).records
    all_records = union_streams(
        {source: table.read() for source, table in tables.items()}
    )
    return all_records.drop("source_rank", "arrived_at")


def message_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate messages for the archive and live views, and quarantine failures on subscribed topics."""
    is_invalid = "archive_verdict <> 'unsubscribed' AND (archive_verdict <> 'ok' OR live_verdict <> 'ok')"
    # Keep JSON payloads only for invalid messages to reduce shuffle size during deduplication.
    payloads = {
        name: f"if({is_invalid}, {name}, null)" for name in ("key_json", "value_json")
    }
    results = checkpoint_to_storage(
        derive(
            messages.with_verdicts(inputs.log(spark, data_dir)), **payloads
        ).distinct()
    )
    overwrite_and_read(
        results.where(is_invalid), target or new_run_path(spark, "invalid_messages")
    )
    return results.select("seq", "topic", "archive_verdict", "live_verdict")


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    subscription: Subscription = MODEL_TOPICS,
    since: datetime = REPLAY_START,
) -> DataFrame:
    """Replay the model's input topics from a start time into a new log, with each message's offset."""
    replay = TopicReplay(
        spark, new_run_path(spark, "topic_replay"), subscription, since
    )
    log = replay.catch_up(stream_table(spark, data_dir, "topic_log")).log
    return log.read().select("seq", "topic", "topic_offset", "key_json", "value_json")


def topic_pattern_scan(
    spark: SparkSession, data_dir: str, pattern: str = SOLAR_PATTERN
) -> DataFrame:
    """Compare traffic between a subscription to all production topics and a regex subscription."""
    subscriptions = {
        "prefix": Subscription(topics.PRODUCTION_PREFIX),
        "pattern": Subscription(pattern=pattern),
    }
    return messages.summarise_subscription_traffic(
        read_table(spark, data_dir, "topic_log"), subscriptions
    )


def topic_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's topics with their name components, device topic, archive table and smoothed topic."""
    return messages.list_topic_routes(read_table(spark, data_dir, "topic_log"))


def schema_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema registry's topics, ranked by name, with their latest key and value schemas."""
    latest_schemas = registry.get_latest_schemas(
        read_table(spark, data_dir, "schema_versions")
    )
    return with_global_row_number(latest_schemas, ["topic"], "list_rank").select(
        "topic",
        "list_rank",
        "key_version",
        "key_schema",
        "value_version",
        "value_schema",
    )


def attach_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each message with the IDs and versions of its topic's latest schemas."""
    log = read_table(spark, data_dir, "topic_log").select("seq", "topic").distinct()
    return schemas.with_latest_schemas(
        log, read_table(spark, data_dir, "schema_versions")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between logged values and their topic's latest value schema."""
    return schemas.drift(
        inputs.log(spark, data_dir), read_table(spark, data_dir, "schema_versions")
    )
