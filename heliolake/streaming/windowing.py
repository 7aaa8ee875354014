"""Sliding-window processing for streams."""

import logging
from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from heliolake.functions.numbers import unbiased_kurtosis, unbiased_skewness
from heliolake.functions.times import ARRIVAL_MS, MINUTE_MS, fits_timestamp
from heliolake.operators import halves, measures, statistics, tiles, windows
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.records import MERGED_ARRIVAL_ORDER, RECORD_KEY
from heliolake.operators.windows import Sliding, Windowed
from heliolake.sensors import MODEL_SENSORS, MODEL_SERIES, PLANT_KEY
from heliolake.session import create_small_dataframe
from heliolake.sources.files import escape_glob
from heliolake.sources.outputs import AppendTable, VersionedTable
from heliolake.sources.partitions import PartitionSpec
from heliolake.streaming.job import StreamJob, union_with_state, drain_to_table

logger = logging.getLogger(__name__)

MODEL_INPUT = (*RECORD_KEY, *MERGED_ARRIVAL_ORDER.order, *MODEL_SENSORS.values())


class ClosedWindowJob(StreamJob):
    """Base class for jobs that process each plant's window once, when a newer record closes it.

    Spark's built-in watermark is global and advances only between micro-batches, so a plant whose clock
    runs ahead would close every other plant's windows. These jobs use a per-plant watermark that
    advances record by record. The input is the merged record streams, in arrival order.
    """

    def __init__(self, spark: SparkSession, target: str, sliding: Sliding = Sliding()):
        super().__init__(spark, target)
        self.sliding = sliding
        self._marks = self._state("marks")
        self._open_records = self._state("open_records")

    @abstractmethod
    def closed(self, windowed: Windowed, batch_id: int) -> None:
        """Process the windows closed by one micro-batch."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = union_with_state(batch_df, self._open_records, batch_id)
        # The record that set a plant's watermark is in an open window, so it is always retained in state.
        new_watermarks_df = aggregate(
            records_df,
            PLANT_KEY,
            mark_ms="max(event_ms)",
            previous_mark_ms="max(if(carried, event_ms, null))",
            last_arrival="max(arrived_at)",
        )
        self._marks.replace(new_watermarks_df, batch_id)
        watermarks_df = self._marks.read(batch_id + 1)
        records_df = records_df.drop("carried")
        open_condition = (
            f"{self.sliding.last('event_ms')} >= {self.sliding.first('mark_ms')}"
        )
        open_records_df = (
            records_df.join(watermarks_df, list(PLANT_KEY))
            .where(open_condition)
            .select(batch_df.columns)
        )
        windowed = windows.assign_closed_windows(
            records_df, watermarks_df, MERGED_ARRIVAL_ORDER, self.sliding
        )
        self._together(
            lambda: self.closed(windowed, batch_id),
            lambda: self._open_records.replace(open_records_df, batch_id),
        )


class WindowPackingFeed(ClosedWindowJob):
    """Publishes complete packed windows to ``topic``, and closed and incomplete window counts to ``counts``.

    The topic folder uses the scorer's input schema. A window's ``seq`` is derived from its plant and window
    index, so it is stable across retries. Its ``arrived_at`` is the latest arrival in the batch that closed it.
    """

    def __init__(self, spark: SparkSession, target: str, sliding: Sliding = Sliding()):
        super().__init__(spark, target, sliding)
        series_schema = ", ".join(f"{series} array<double>" for series in MODEL_SERIES)
        key_schema = "seq bigint, plant_id bigint, window_start_ms bigint, begin_ms bigint, end_ms bigint"
        self.topic = AppendTable(
            spark,
            self.folder / "windows",
            f"{key_schema}, {series_schema}, arrived_at timestamp",
        )
        self.counts = AppendTable(
            spark, self.folder / "counts", "closed bigint, incomplete bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*MODEL_INPUT)

    def closed(self, windowed: Windowed, batch_id: int) -> None:
        observation = Observation()
        packed_df = halves.pack_half_windows(windowed).observe(
            observation,
            expr("count(*) AS closed"),
            expr("count_if(NOT complete) AS incomplete"),
        )
        watermarks_df = self._marks.read(batch_id + 1)
        max_arrival_us = watermarks_df.selectExpr(
            "coalesce(unix_micros(max(last_arrival)), 0L)"
        ).first()[0]
        metadata_exprs = {
            "seq": self.sliding.unique_id("plant_id"),
            "arrived_at": f"timestamp_micros({max_arrival_us}L)",
        }
        self.topic.append(
            derive(halves.filter_complete_windows(packed_df), **metadata_exprs),
            batch_id,
        )
        closed_count, incomplete_count = (
            observation.get[name] for name in ("closed", "incomplete")
        )
        logger.info(
            "batch %d: %d of %d closed windows were incomplete",
            batch_id,
            incomplete_count,
            closed_count,
        )
        self.counts.append(
            create_small_dataframe(
                self.spark, [(closed_count, incomplete_count)], self.counts.schema
            ),
            batch_id,
        )


class WindowFunctionFeed(ClosedWindowJob):
    """Applies a user-defined function to each closed window and appends its output to ``results``."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        function: tiles.WindowFunction,
        schema: str,
        sliding: Sliding = Sliding(),
    ):
        super().__init__(spark, target, sliding)
        self.function = function
        self.results = AppendTable(spark, self.folder / "results", schema)

    def closed(self, windowed: Windowed, batch_id: int) -> None:
        self.results.append(
            tiles.apply_window(windowed, self.function, self.results.schema), batch_id
        )


class WindowStatistics(StreamJob):
    """Upserts min, max, mean and standard deviation per window into ``table``, including any late records.

    The table is the only state, since its aggregates can be merged with new ones. Each batch rewrites
    only the hour and plant-bucket partitions that it affects.
    """

    numbered_output = "statistics/version-*"
    split = PartitionSpec.by_hour("window_start_ms").and_bucket("plant_id", 8)

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        sensors: Sequence[str],
        sliding: Sliding = Sliding(),
    ):
        super().__init__(spark, target)
        self.sensors, self.sliding = sensors, sliding
        schema = (
            "plant_id bigint, window_start_ms bigint, sensor string,"
            " n bigint, minimum double, maximum double, mean double, stddev double"
        )
        self.table = VersionedTable(
            spark, self.folder / "statistics", schema, self.split
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", *RECORD_KEY, *self.sensors)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed = windows.assign_event_time_windows(batch_df, self.sliding)
        batch_stats_df = statistics.aggregate_by_window(
            windowed, self.sensors, measures.RANGE_AND_SPREAD
        )
        window_starts_df = windowed.in_windows(
            windowed.rows.select(*windowed.pane_id).distinct()
        )
        self.table.upsert(
            batch_stats_df,
            statistics.pooled,
            batch_id,
            self.split.folders_of(window_starts_df),
        )


class WatermarkedStatistics(StreamJob):
    """Appends each window's statistical moments once, after Spark's global watermark has passed it.

    Spark would let one skewed clock close every plant's windows, and would silently drop late records.
    Records are therefore validated first and written to ``admitted``, or to ``set_aside`` with a reason:
    ``ahead`` if event time exceeds arrival time by more than the delay, or ``late`` if it is behind the
    watermark, which starts at the epoch. Clock skew thus cannot advance the watermark past arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        sensors: Sequence[str],
        sliding: Sliding = Sliding(),
        delay_ms: int = MINUTE_MS,
    ):
        super().__init__(spark, target)
        self.sensors = sensors
        self.sliding = sliding
        self.delay_ms = delay_ms
        sensor_schema = ", ".join(f"{name} float" for name in sensors)
        schema = f"seq bigint, plant_id bigint, event_ms bigint, {sensor_schema}, arrived_at timestamp"
        self.admitted = AppendTable(spark, self.folder / "admitted", schema)
        self.set_aside = AppendTable(
            spark, self.folder / "set_aside", f"{schema}, reason string"
        )
        self._watermark = self._state("watermark")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(self.admitted.schema.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark_ms = (
            self._watermark.read(batch_id).first().mark_ms
            if self._watermark.exists(batch_id)
            else 0
        )
        reason_expr = f"""CASE WHEN event_ms > {ARRIVAL_MS} + {self.delay_ms} THEN 'ahead'
            WHEN event_ms < {watermark_ms}L THEN 'late' END"""
        validated_df = derive(batch_df, reason=reason_expr)
        valid_df = validated_df.where("reason IS NULL")
        new_watermark_df = valid_df.selectExpr(
            f"greatest({watermark_ms}L, max(event_ms) - {self.delay_ms}) AS mark_ms"
        )
        self._together(
            lambda: self.admitted.append(valid_df, batch_id),
            lambda: self.set_aside.append(
                validated_df.where("reason IS NOT NULL"), batch_id
            ),
            lambda: self._watermark.replace(new_watermark_df, batch_id),
        )
        drain_to_table(self._moments(), self.folder / "statistics")

    def statistics(self) -> DataFrame:
        """Return the window statistics written so far."""
        schema = self._moments().schema
        relative_path = "statistics/rows"
        if not self.folder.has(relative_path):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            escape_glob(self.folder / relative_path)
        )

    def _moments(self) -> DataFrame:
        watermarked_df = with_event_time(
            self.admitted.stream(), f"{self.delay_ms} milliseconds"
        )
        return watermarked_statistics(watermarked_df, self.sensors, self.sliding)


def with_event_time(records_df: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Add an ``event_time`` timestamp column and set Spark's global watermark on it."""
    event_time_expr = (
        f"if({fits_timestamp('event_ms')}, timestamp_millis(event_ms), null)"
    )
    return derive(records_df, event_time=event_time_expr).withWatermark(
        "event_time", delay
    )


def watermarked_statistics(
    watermarked_df: DataFrame,
    sensors: Sequence[str],
    sliding: Sliding = Sliding(),
    keys: Sequence[str] = PLANT_KEY,
) -> DataFrame:
    """Emit each window's statistical moments once, when the watermark from :func:`with_event_time` passes it.

    Uses Spark's state store. Suitable for a single plant, or for plants with synchronized clocks.
    Records are excluded from windows that the watermark, which starts at the epoch, has already passed.
    """
    window_expr = f"window(event_time, '{sliding.size_ms} milliseconds', '{sliding.slide_ms} milliseconds')"
    readings_df = statistics.unpivot_finite_readings(
        watermarked_df, (*keys, "event_time"), sensors
    )
    stats_df = aggregate(
        derive(readings_df, span=window_expr),
        (*keys, "span", "sensor"),
        n="count(*)",
        minimum="min(x)",
        maximum="max(x)",
        mean="avg(x)",
        stddev="stddev(x)",
        skewness=unbiased_skewness("skewness(x)", "count(*)"),
        kurtosis=unbiased_kurtosis("kurtosis(x)", "count(*)"),
    )
    window_start_expr = "unix_millis(span.start) AS window_start_ms"
    return stats_df.selectExpr(
        *keys, window_start_expr, "sensor", "n", *measures.MOMENTS.names
    )
