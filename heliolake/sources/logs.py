"""Topic logs backed by Parquet files or Kafka.

Every log exposes ``seq``, ``topic``, a key, a value and ``arrived_at``. Keys and values
are JSON text (``key_json``, ``value_json``) or binary (``key_bytes``, ``value_bytes``).
"""

import re
import zlib
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heliolake.functions.times import ARRIVAL_MS, epoch_micros
from heliolake.operators.columns import derive
from heliolake.operators.messages import Subscription, subscribe
from heliolake.operators.ordered import with_global_row_number
from heliolake.sources.outputs import AppendTable, VersionedTable
from heliolake.sources.tables import SCHEMAS

TOPIC_BUCKETS = 8
KAFKA_POSITION = "kafka_position"


class TopicLog(AppendTable):
    """A Parquet message log that can be read by topic.

    A fleet has too many topics for one partition each. Topics are hashed into a few buckets and sorted
    within files, so readers can prune other buckets and skip most row groups using their statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str = SCHEMAS["topic_log"],
    ):
        super().__init__(spark, path, schema)

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Atomically append the messages as batch ``batch_id``."""
        bucket_expr = f"pmod(crc32(binary(topic)), {TOPIC_BUCKETS}) AS topic_bucket"
        sorted_df = messages.selectExpr("*", bucket_expr).sortWithinPartitions(
            "topic_bucket", "topic", "seq"
        )
        self.append(sorted_df, batch_id, ["topic_bucket"])

    def read_topics(self, names: Collection[str]) -> DataFrame:
        """Return the messages of the named topics."""
        buckets = {zlib.crc32(name.encode()) % TOPIC_BUCKETS for name in names}
        paths = [
            path
            for bucket in buckets
            for path in self.folder.find(f"batch=*/topic_bucket={bucket}")
        ]
        return subscribe(self._load(paths), Subscription(names=tuple(names)))


def kafka_options(
    servers: str, subscription: Subscription, since: datetime | None = None
) -> dict[str, str]:
    """Return Kafka source options that start at ``since``, or at the latest offsets by default.

    The options may match a superset of the subscribed topics.
    """
    options = {"kafka.bootstrap.servers": servers}
    if since:
        options["startingTimestamp"] = str(epoch_micros(since) // 1000)
        # A partition with no messages since that timestamp starts at its latest offset instead of failing.
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = "latest"
    if subscription.names:
        return options | {"subscribe": ",".join(subscription.names)}
    return options | {"subscribePattern": re.escape(subscription.prefix) + ".*"}


def stream_kafka(
    spark: SparkSession, options: Mapping[str, str], binary: bool = False
) -> DataFrame:
    """Stream Kafka topics as log rows. Requires Spark's Kafka connector on the classpath."""
    return from_kafka(
        spark.readStream.format("kafka").options(**options).load(), binary
    )


def from_kafka(records: DataFrame, binary: bool = False) -> DataFrame:
    """Convert Kafka source records to log rows, preserving their partition and offset.

    Spark's checkpoint tracks each partition's offset. ``seq`` is null until :func:`numbered` assigns it.
    """
    payload_exprs = (
        (
            f"{role} AS {role}_bytes"
            if binary
            else f"make_valid_utf8(string({role})) AS {role}_json"
        )
        for role in ("key", "value")
    )
    position_expr = f"struct(partition, offset) AS {KAFKA_POSITION}"
    return records.selectExpr(
        "bigint(null) AS seq",
        "topic",
        *payload_exprs,
        "timestamp AS arrived_at",
        position_expr,
    )


def numbered(
    batch_df: DataFrame, counter_table: VersionedTable, batch_id: int
) -> DataFrame:
    """Assign ``seq`` to a :func:`from_kafka` micro-batch, increasing across batches and stable on retry.

    Offsets are not comparable across partitions, so rows are ordered by append time, topic, partition
    and offset; topics must use ``LogAppendTime``. Append time also sets a lower bound on ``seq``, so a
    fresh run starts above earlier runs.
    """
    next_seq = (
        counter_table.read(batch_id).first().next_seq
        if counter_table.exists(batch_id)
        else 0
    )
    start_expr = f"greatest({next_seq}L, min({ARRIVAL_MS}) * 1000000)"
    counter_table.replace(
        batch_df.selectExpr(
            f"{start_expr} AS first_seq", f"{start_expr} + count(*) AS next_seq"
        ),
        batch_id,
    )
    numbered_df = with_global_row_number(
        batch_df, ["arrived_at", "topic", KAFKA_POSITION], "_place"
    )
    seq_expr = f"{counter_table.read(batch_id + 1).first().first_seq}L + _place - 1"
    return derive(numbered_df, seq=seq_expr).drop("_place", KAFKA_POSITION)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert log rows to the schema expected by Spark's Kafka sink."""
    suffix = "bytes" if "key_bytes" in messages.columns else "json"
    return messages.selectExpr(
        "topic", f"binary(key_{suffix}) AS key", f"binary(value_{suffix}) AS value"
    )
