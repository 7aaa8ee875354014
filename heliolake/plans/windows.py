"""Sliding-window queries over the record streams, and longer-term statistics."""

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions.times import MINUTE_MS
from heliolake.operators import halves, measures, spikes, statistics, windows
from heliolake.operators.records import union_all
from heliolake.operators.windows import Sliding
from heliolake.plans import inputs
from heliolake.sensors import (
    CONTROLLER_TEMPERATURES,
    FLOW_SENSORS,
    RADIATION_FLOATS,
    STATISTICS_SENSORS,
)
from heliolake.session import new_run_path
from heliolake.sources.outputs import overwrite_and_read
from heliolake.sources.tables import read_records, read_table, stream_table
from heliolake.streaming.windowing import (
    WatermarkedStatistics,
    WindowPackingFeed,
    WindowStatistics,
)

SPIKE_WINDOWS = Sliding(10 * MINUTE_MS, 10 * MINUTE_MS)


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's first and last event time, their midpoint, and its record counts."""
    return halves.bounds(inputs.read_windowed_history(spark, data_dir))


def window_packing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each streaming window into half-window arrays as it closes, and return the published windows."""
    feed = WindowPackingFeed(spark, new_run_path(spark, "window_packing_feed"))
    return (
        feed.catch_up(inputs.read_merged_stream(spark, data_dir))
        .topic.read()
        .drop("seq", "arrived_at")
    )


def half_window_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Pack all complete historical windows, including late records, and overwrite the target table."""
    packed_df = halves.filter_complete_windows(
        halves.pack_half_windows(inputs.read_windowed_history(spark, data_dir))
    )
    return overwrite_and_read(
        packed_df, target or new_run_path(spark, "half_window_backfill")
    )


def incomplete_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that cannot be scored, with the series missing from each."""
    return windows.find_missing_series(inputs.read_windowed_history(spark, data_dir))


def half_window_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each model sensor's mean between the halves of every complete window."""
    return halves.mean_shifts(inputs.read_windowed_history(spark, data_dir))


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, mean, standard deviation, skewness and kurtosis per window and sensor."""
    windowed_df = inputs.read_windowed_history(spark, data_dir)
    return statistics.aggregate_by_window(
        windowed_df, STATISTICS_SENSORS, measures.MOMENTS
    )


def window_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deciles per window and sensor."""
    windowed_df = inputs.read_windowed_history(spark, data_dir)
    return statistics.aggregate_by_window(
        windowed_df, STATISTICS_SENSORS, measures.DECILES
    )


def window_stats_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per window, with fifteen statistics for each of twenty sensors as columns."""
    return statistics.matrix(
        inputs.read_windowed_history(spark, data_dir), STATISTICS_SENSORS
    )


def window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update flow meter window statistics from a stream, and return the final table."""
    job = WindowStatistics(
        spark, new_run_path(spark, "window_stats_stream"), FLOW_SENSORS
    )
    return job.catch_up(stream_table(spark, data_dir, "flow_records")).table.read()


def watermarked_radiation_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append pyranometer window statistics once the fleet-wide watermark has passed each window.

    Records that are timestamped too far ahead or arrive too late go to ``set_aside`` under the target.
    """
    job = WatermarkedStatistics(
        spark, target or new_run_path(spark, "radiation_stats"), RADIATION_FLOATS
    )
    return job.catch_up(stream_table(spark, data_dir, "radiation_records")).statistics()


def window_function_spikes(
    spark: SparkSession, data_dir: str, spec: Sliding = SPIKE_WINDOWS
) -> DataFrame:
    """Detect temperature outliers relative to the window median, as an example of a window function."""
    controller_df = windows.assign_event_time_windows(
        read_table(spark, data_dir, "controller_records"), spec
    )
    return spikes.find_spikes(controller_df, CONTROLLER_TEMPERATURES)


def daily_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily deciles per sensor across all plants."""
    return union_all(
        [
            statistics.estimate_daily_deciles(
                source_df, [s for s in STATISTICS_SENSORS if s in source_df.columns]
            )
            for source_df in read_records(spark, data_dir).values()
        ]
    )


def lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of delivery lag per plant and source stream."""
    return statistics.estimate_lag_quantiles(
        inputs.read_merged_history(spark, data_dir)
    )
