"""Streaming jobs that maintain the serving tables and feeds for live views."""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions import times, topics
from heliolake.operators import messages, views
from heliolake.operators.messages import MESSAGE_ID, Subscription
from heliolake.sizing import repartition_if_needed
from heliolake.sources.outputs import KeyedTable, VersionedTable
from heliolake.streaming.job import StreamJob


class _LiveJob(StreamJob):
    def __init__(
        self, spark: SparkSession, target: str, prefix: str = topics.PRODUCTION_PREFIX
    ):
        super().__init__(spark, target)
        self.prefix = prefix

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.subscribe(stream_df, Subscription(self.prefix))


class _ServingJob(_LiveJob):
    """Upserts the highest-ranked row per key into ``table``, so input order and replays do not affect the result."""

    keys: tuple[str, ...]
    rank = "seq"

    def __init__(
        self, spark: SparkSession, target: str, prefix: str = topics.PRODUCTION_PREFIX
    ):
        super().__init__(spark, target, prefix)
        self.table = VersionedTable(spark, self.folder / "table")

    @abstractmethod
    def best_rows(self, log_df: DataFrame) -> DataFrame:
        """Reduce a batch of log messages to one row per key."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            self.best_rows(repartition_if_needed(batch_df, *MESSAGE_ID)),
            lambda existing_df, updates_df: views.get_latest_by_key(
                existing_df.unionByName(updates_df), self.keys, self.rank
            ),
        )


class LatestValueCache(_ServingJob):
    """Serves the most recently received message for each topic."""

    keys = ("topic",)

    def best_rows(self, log_df: DataFrame) -> DataFrame:
        return views.get_latest_messages(
            messages.parse_message_timestamps(log_df, self.prefix)
        )


class FreshnessMonitor(_ServingJob):
    """Serves each system's latest event time and its arrival delay."""

    keys = ("system_name",)
    rank = views.FRESHNESS_RANK

    def best_rows(self, log_df: DataFrame) -> DataFrame:
        return views.get_freshest_by_system(
            messages.parse_message_timestamps(log_df, self.prefix)
        )


class SensorPanel(_ServingJob):
    """Serves the current display value of every catalogued sensor in each system."""

    keys = ("system_name", "sensor")

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        catalog: DataFrame,
        prefix: str = topics.PRODUCTION_PREFIX,
    ):
        super().__init__(spark, target, prefix)
        self.catalog = catalog

    def best_rows(self, log_df: DataFrame) -> DataFrame:
        return views.get_latest_readings(
            messages.parse_messages(log_df, self.prefix), self.catalog
        )


class EnvelopeFeed(_LiveJob):
    """Appends one JSON envelope per valid message to ``feed``, ignoring duplicate deliveries."""

    def __init__(
        self, spark: SparkSession, target: str, prefix: str = topics.PRODUCTION_PREFIX
    ):
        super().__init__(spark, target, prefix)
        schema = "topic string, seq bigint, envelope string, arrived_at timestamp"
        self.feed = KeyedTable(
            spark, self.folder / "feed", schema, MESSAGE_ID, "arrived_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = messages.parse_message_timestamps(
            messages.deduplicate_messages(batch_df), self.prefix
        )
        self.feed.insert_new_only(views.build_envelopes(parsed_df))


class SubscriberFeed(_LiveJob):
    """Writes a subscriber's ``feed``: a snapshot of the latest messages as of ``joined_at``, then all later ones."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        joined_at: datetime,
        prefix: str = topics.PRODUCTION_PREFIX,
    ):
        super().__init__(spark, target, prefix)
        self._after_joining = f"arrived_at > {times.timestamp_literal(joined_at)}"
        schema = (
            "event_name string, seq bigint, topic string, event_ms bigint, data_json string,"
            " arrived_at timestamp"
        )
        self.feed = KeyedTable(
            spark, self.folder / "feed", schema, MESSAGE_ID, "arrived_at"
        )

    def send_snapshot(self, history_df: DataFrame) -> None:
        """Write the initial snapshot unless it has already been written. Call this before starting the job."""
        if self.folder.has("snapshot-sent"):
            return
        prior_df = repartition_if_needed(
            history_df.where(f"NOT {self._after_joining}"), *MESSAGE_ID
        )
        latest_df = views.get_latest_by_key(
            messages.parse_message_timestamps(prior_df, self.prefix), ["topic"]
        )
        self.feed.insert_new_only(
            views.to_subscriber_events(latest_df, views.SNAPSHOT_EVENT)
        )
        self.folder.write_bytes("snapshot-sent", b"")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.folder.has("snapshot-sent"):
            raise RuntimeError("send the snapshot before starting the tail")
        return super().prepare(stream_df).where(self._after_joining)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = messages.parse_message_timestamps(
            messages.deduplicate_messages(batch_df), self.prefix
        )
        self.feed.insert_new_only(
            views.to_subscriber_events(parsed_df, views.TAIL_EVENT)
        )
