"""Base classes and helpers for streaming jobs.

Jobs process each micro-batch with the same operators used for historical data. State, such as a plant's
latest record, is stored in a small table versioned by batch ID and unioned with the next batch. Unlike
per-key state functions, this lets a high-volume plant or a large backlog be spread across many tasks.

Spark commits progress only after a batch has been processed, and retries failed batches. All writes
are therefore idempotent, and a retried batch reads the state from before its first attempt.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heliolake.functions.times import ARRIVAL_MS
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.messages import MESSAGE_ID
from heliolake.session import run_concurrently
from heliolake.sources import logs
from heliolake.sources.files import Folder, escape_glob
from heliolake.sources.outputs import AppendTable, KeyedTable, VersionedTable
from heliolake.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

OUT_OF_ORDER = "out_of_order"


class StreamJob(ABC):
    """Base class for streaming jobs. Restarting with the same target resumes from the checkpoint."""

    # Glob pattern, relative to the target, matching output paths that are named by batch ID.
    numbered_output = "*/batch=*"

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.folder = Folder(spark, target)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter and project the stream. Unlike steps in :meth:`process`, these are pushed down to the scan."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        hold_back_ms: int = 0,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"20 seconds"``, or ``availableNow`` by default.

        With ``hold_back_ms``, each row is buffered until another arrives at least that much later. This
        keeps merged streams in arrival order even if one source's files lag behind the others.
        """
        if not self.folder.has("checkpoint") and self.folder.find(self.numbered_output):
            raise RuntimeError(
                f"{self.folder.path} has output but no checkpoint, so new batches would be taken for"
                " repeats; restore the checkpoint or choose a new target"
            )
        buffer_state = self._state("held_back")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if logs.KAFKA_POSITION in batch_df.columns:
                batch_df = logs.numbered(batch_df, self._state("next_seq"), batch_id)
            if hold_back_ms or buffer_state.exists(batch_id):
                batch_df = _get_ready_rows(
                    batch_df, buffer_state, batch_id, hold_back_ms
                )
            self.process(batch_df, batch_id)

        return start(
            self.prepare(stream_df).writeStream.foreachBatch(process_batch),
            self.folder,
            trigger_interval,
        )

    def catch_up(self, stream_df: DataFrame, hold_back_ms: int = 0) -> Self:
        """Process all available data, then stop. Log a warning if any rows are still buffered."""
        self.start(stream_df, hold_back_ms=hold_back_ms).awaitTermination()
        if buffered_count := self.rows_held_back():
            logger.warning(
                "%d rows are held back; the next run handles them", buffered_count
            )
        return self

    def rows_held_back(self) -> int:
        """Count the rows buffered pending later arrivals. A batch without ``hold_back_ms`` flushes them."""
        buffer_state = self._state("held_back")
        return buffer_state.read().count() if buffer_state.exists() else 0

    def _state(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.folder / f"state/{name}")

    def _together(self, *writes: Callable[[], object]) -> None:
        run_concurrently(self.spark, writes)


class DeduplicationState:
    """Tracks the batch in which each message was first seen, to deduplicate across batches."""

    def __init__(self, spark: SparkSession, target: Folder):
        schema = "topic string, seq bigint, arrived_at timestamp, first_batch bigint"
        self._table = KeyedTable(
            spark, target / "state/deliveries", schema, MESSAGE_ID, "arrived_at"
        )

    def note(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the batch's message IDs as seen."""
        ids_df = batch_df.select(*MESSAGE_ID, "arrived_at").distinct()
        self._table.insert_new_only(derive(ids_df, first_batch=f"{batch_id}L"))

    def without_repeats(self, log_df: DataFrame, batch_id: int) -> DataFrame:
        """Drop messages already seen in an earlier batch."""
        if not self._table.folder.has(""):
            return log_df
        seen_df = self._table.read_around(log_df).where(f"first_batch < {batch_id}")
        return log_df.join(seen_df, list(MESSAGE_ID), "left_anti").select(
            log_df.columns
        )


class OrderedLogJob(StreamJob):
    """Base class for jobs that process each topic's messages in ``seq`` order.

    A message cannot be reordered once a later one from its topic has been processed. It is dropped if it
    is a duplicate delivery, and otherwise written to ``late`` with a reason.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.late = AppendTable(
            spark, self.folder / "late", f"{SCHEMAS['topic_log']}, reason string"
        )
        self._deliveries = DeduplicationState(spark, self.folder)

    def _in_order(
        self, batch_df: DataFrame, state: VersionedTable, batch_id: int
    ) -> DataFrame:
        """Return messages whose ``seq`` is above their topic's high-water mark in the state table."""
        self._deliveries.note(batch_df, batch_id)
        if not state.exists(batch_id):
            return batch_df
        max_seq_df = aggregate(state.read(batch_id), ["topic"], reached="max(seq)")
        joined_df = batch_df.join(max_seq_df, "topic", "left")
        late_df = self._deliveries.without_repeats(
            joined_df.where("seq <= reached"), batch_id
        ).distinct()
        self.late.append(derive(late_df, reason=f"'{OUT_OF_ORDER}'"), batch_id)
        return joined_df.where("coalesce(seq > reached, true)").select(batch_df.columns)


def start(
    writer: DataStreamWriter, target: Folder, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming write with its checkpoint in the target folder."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", target / "checkpoint")
        .trigger(**trigger)
        .start()
    )


def drain_to_table(stream_df: DataFrame, target: str) -> DataFrame:
    """Append all available stream data to a table, exactly once, and return the table."""
    spark = stream_df.sparkSession
    folder = Folder(spark, target)
    start(
        stream_df.writeStream.format("parquet").option("path", folder / "rows"), folder
    ).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(escape_glob(folder / "rows"))


def union_with_state(
    batch_df: DataFrame, state: VersionedTable, batch_id: int
) -> DataFrame:
    """Union the batch with state from earlier batches; ``carried`` is true for the state rows."""
    new_df = batch_df.selectExpr("*", "false AS carried")
    if not state.exists(batch_id):
        return new_df
    state_df = state.read(batch_id).selectExpr("*", "true AS carried")
    return new_df.unionByName(state_df, allowMissingColumns=True)


def _get_ready_rows(
    batch_df: DataFrame, buffer_state: VersionedTable, batch_id: int, hold_back_ms: int
) -> DataFrame:
    combined_df = union_with_state(batch_df, buffer_state, batch_id).drop("carried")
    max_arrival_ms = combined_df.selectExpr(f"coalesce(max({ARRIVAL_MS}), 0L)").first()[
        0
    ]
    ready_condition = f"{ARRIVAL_MS} <= {max_arrival_ms - hold_back_ms}L"
    buffer_state.replace(combined_df.where(f"NOT {ready_condition}"), batch_id)
    return combined_df.where(ready_condition)
