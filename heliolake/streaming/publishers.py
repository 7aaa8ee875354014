"""Streaming jobs that transform an input stream and publish it to topics in another log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions import json_values, times, topics
from heliolake.functions.text import literal
from heliolake.operators import frames, medians, messages, sites, wire
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.messages import Subscription
from heliolake.operators.ordered import Reach, Timeline, with_running_aggregates, total
from heliolake.operators.window_topic import WindowTopic, validate_windows
from heliolake.sensors import PLANT_KEY, SOURCES
from heliolake.session import cached, create_small_dataframe
from heliolake.sizing import repartition_if_needed
from heliolake.sources.logs import TopicLog
from heliolake.sources.outputs import AppendTable, KeyedTable
from heliolake.sources.tables import SCHEMAS, table_path
from heliolake.streaming.job import (
    DeduplicationState,
    OrderedLogJob,
    StreamJob,
    union_with_state,
)


class FrameBridge(StreamJob):
    """Publishes device frames as typed messages to ``log``; invalid frames go to ``quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        versions: DataFrame,
        prefix: str = topics.PRODUCTION_PREFIX,
    ):
        super().__init__(spark, target)
        self.versions, self.prefix = versions, prefix
        self.log = TopicLog(spark, self.folder / "log")
        self.quarantine = AppendTable(
            spark, self.folder / "quarantine", frames.REJECTED_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            frames.ingest_frames(
                repartition_if_needed(batch_df, "seq"), self.versions, self.prefix
            )
        ) as parsed_df:
            self._together(
                lambda: self.log.publish(frames.to_log_messages(parsed_df), batch_id),
                lambda: self.quarantine.append(
                    frames.filter_rejected(parsed_df), batch_id
                ),
            )


class WireTranscoder(StreamJob):
    """Transcodes a binary log to ``log`` for JSON consumers; undecodable messages go to ``quarantine``."""

    def __init__(self, spark: SparkSession, target: str, versions: DataFrame):
        super().__init__(spark, target)
        self.versions = versions
        self.log = TopicLog(spark, self.folder / "log")
        self.quarantine = AppendTable(
            spark, self.folder / "quarantine", wire.UNDECODABLE_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            wire.decode_messages(repartition_if_needed(batch_df, "seq"), self.versions)
        ) as decoded_df:
            self._together(
                lambda: self.log.publish(wire.as_messages(decoded_df), batch_id),
                lambda: self.quarantine.append(wire.undecodable(decoded_df), batch_id),
            )


class WirePublisher(StreamJob):
    """Publishes deduplicated JSON messages from any topic to ``log`` in binary, using their registered schemas.

    Messages that match no schema are written unchanged to ``quarantine``, with their ``status``.
    """

    def __init__(self, spark: SparkSession, target: str, versions: DataFrame):
        super().__init__(spark, target)
        self.versions = versions
        self.log = TopicLog(spark, self.folder / "log", SCHEMAS["wire_log"])
        quarantine_schema = f"{SCHEMAS['topic_log']}, status string"
        self.quarantine = AppendTable(
            spark, self.folder / "quarantine", quarantine_schema
        )
        self._deliveries = DeduplicationState(spark, self.folder)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = messages.deduplicate_messages(
            self._deliveries.without_repeats(batch_df, batch_id)
        )
        with cached(wire.encode_messages(new_df, self.versions)) as encoded_df:
            self._together(
                lambda: self.log.publish(
                    encoded_df.where(f"status = '{wire.PUBLISHED}'"), batch_id
                ),
                lambda: self.quarantine.append(
                    encoded_df.where(f"status <> '{wire.PUBLISHED}'"), batch_id
                ),
            )
        self._deliveries.note(batch_df, batch_id)


class WindowPublisher(StreamJob):
    """Publishes packed windows to ``messages`` in binary, and their two schemas to ``schemas``.

    Windows missing either timestamp, or containing an empty array, go to ``unpublished`` with a reason.
    """

    def __init__(
        self, spark: SparkSession, target: str, topic: WindowTopic = WindowTopic()
    ):
        super().__init__(spark, target)
        self.topic = topic
        self.messages = AppendTable(
            spark, self.folder / "messages", SCHEMAS["window_messages"]
        )
        self.schemas = AppendTable(
            spark, self.folder / "schemas", SCHEMAS["schema_versions"]
        )
        unpublished_schema = f"{SCHEMAS['window_records']}, reason string"
        self.unpublished = AppendTable(
            spark, self.folder / "unpublished", unpublished_schema
        )
        self._registered = False

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._registered:
            versions_df = create_small_dataframe(
                self.spark, self.topic.schema_versions(), self.schemas.schema
            )
            self.schemas.append(versions_df.exceptAll(self.schemas.read()), batch_id)
            self._registered = True
        validated_df = validate_windows(repartition_if_needed(batch_df, "seq"))
        self._together(
            lambda: self.messages.append(self.topic.encode(validated_df), batch_id),
            lambda: self.unpublished.append(
                validated_df.where("reason IS NOT NULL"), batch_id
            ),
        )


class RecordDecoder(StreamJob):
    """Decodes the plants' controller, pyranometer and flow topics into the typed ``records`` tables."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        plants: DataFrame,
        prefix: str = topics.PRODUCTION_PREFIX,
    ):
        super().__init__(spark, target)
        self.plants, self.prefix = plants, prefix
        self.records = {
            source: KeyedTable(
                spark,
                table_path(target, f"{source}_records"),
                SCHEMAS[f"{source}_records"],
                (*PLANT_KEY, "seq"),
                "arrived_at",
            )
            for source in SOURCES
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sources = tuple(topics.RECORD_TOPICS.values())
        return messages.subscribe(stream_df, Subscription(self.prefix, sources=sources))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._together(
            *(
                partial(
                    table.insert_new_only,
                    messages.as_records(batch_df, source, self.plants, self.prefix),
                )
                for source, table in self.records.items()
            )
        )


class TiltedIrradianceFeed(StreamJob):
    """Derives the irradiance on the collectors from pyranometer records.

    Writes one row per record to ``results`` and publishes non-null values to each plant's derived topic in ``log``.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        plants: DataFrame,
        source: str = topics.TILTED_RADIATION,
        min_altitude_deg: float | None = None,
    ):
        super().__init__(spark, target)
        self.plants = plants
        self.source = source
        self.min_altitude_deg = min_altitude_deg
        self.log = TopicLog(spark, self.folder / "log")
        self.results = AppendTable(
            spark,
            self.folder / "results",
            "seq bigint, plant_id bigint, event_ms bigint, irradiance double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sun_position_df = sites.with_sun_position(
            sites.with_site(batch_df, self.plants)
        )
        irradiance_df = sites.with_tilted_irradiance(
            sun_position_df, self.min_altitude_deg
        )
        sensor_literal = literal(self.source.rpartition(".")[2])
        output_df = irradiance_df.where("irradiance IS NOT NULL").selectExpr(
            "seq",
            f"{topics.topic_for('system_name', self.source)} AS topic",
            f"{json_values.build_timestamp_key('event_ms')} AS key_json",
            f"to_json(named_struct({sensor_literal}, irradiance)) AS value_json",
            "arrived_at",
        )
        self._together(
            lambda: self.log.publish(output_df, batch_id),
            lambda: self.results.append(irradiance_df, batch_id),
        )


class RollingMedianFeed(OrderedLogJob):
    """Publishes the rolling medians of each matching topic to a derived topic in ``log``.

    If the window's oldest value is an integer, the median is truncated toward zero and published as an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        width: int = medians.DEFAULT_WINDOW_SIZE,
        pattern: str | None = None,
        suffix: str = topics.MEDIAN_SUFFIX,
    ):
        super().__init__(spark, target)
        self.width, self.pattern = width, pattern
        self._smoothed_topic = topics.rolling_median_topic("topic", suffix)
        self.log = TopicLog(spark, self.folder / "log")
        self._buffers = self._state("buffers")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        subscribed_df = messages.subscribe(
            stream_df, Subscription(pattern=self.pattern)
        )
        return subscribed_df.where(f"{self._smoothed_topic} IS NOT NULL")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = messages.deduplicate_messages(
            self._in_order(batch_df, self._buffers, batch_id)
        )
        log_df = union_with_state(new_df, self._buffers, batch_id)
        timeline = Timeline.by_quantiles(batch_df, ["topic"], ["seq"])
        medians_df = medians.compute_message_medians(
            messages.parse_messages(log_df, ""), timeline, self.width
        )
        value_expr = "coalesce(m.whole::variant, m.number::variant, m.flag::variant)"
        output_df = medians_df.where("NOT carried").selectExpr(
            "seq",
            f"{self._smoothed_topic} AS topic",
            f"{json_values.build_timestamp_key('event_ms')} AS key_json",
            f"to_json(map_from_arrays(medians.sensor, transform(medians, m -> {value_expr}))) AS value_json",
            "arrived_at",
        )
        rank_expr = "row_number() OVER (PARTITION BY topic ORDER BY seq DESC)"
        buffer_df = derive(
            messages.parse_message_timestamps(log_df, ""), age=rank_expr
        ).where(f"age <= {self.width}")
        self._together(
            lambda: self.log.publish(output_df, batch_id),
            lambda: self._buffers.replace(buffer_df.select(batch_df.columns), batch_id),
        )


class TopicReplay(OrderedLogJob):
    """Replays subscribed messages from a start time into ``log``, each with its ``topic_offset``.

    Offsets are assigned per topic, starting at the first message the source delivers.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        subscription: Subscription,
        since: datetime | None = None,
    ):
        super().__init__(spark, target)
        self.subscription = subscription
        self.since = since
        self.log = TopicLog(
            spark, self.folder / "log", f"{SCHEMAS['topic_log']}, topic_offset bigint"
        )
        self._positions = self._state("positions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.subscribe(stream_df, self.subscription)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = derive(
            self._in_order(batch_df, self._positions, batch_id).distinct(),
            messages="1L",
        )
        counts_df = union_with_state(new_df, self._positions, batch_id)
        timeline = Timeline.by_quantiles(batch_df, ["topic"], ["seq"])
        running_counts_df = with_running_aggregates(
            counts_df, timeline, earlier=total("messages", Reach.BEFORE)
        )
        output_df = derive(
            running_counts_df.where("NOT carried"), topic_offset="coalesce(earlier, 0L)"
        )
        if self.since:
            output_df = output_df.where(
                f"arrived_at >= {times.timestamp_literal(self.since)}"
            )
        positions_df = aggregate(
            counts_df, ["topic"], seq="max(seq)", messages="sum(messages)"
        )
        self._together(
            lambda: self.log.publish(output_df, batch_id),
            lambda: self._positions.replace(positions_df, batch_id),
        )
