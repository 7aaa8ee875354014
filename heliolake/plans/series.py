"""Time-series queries on sensor streams: merging, smoothing, freshness, gaps and state transitions."""

from pyspark.sql import DataFrame, SparkSession

from heliolake.operators import health, medians, messages, records, series, sites, sky
from heliolake.operators.columns import derive
from heliolake.operators.ordered import Timeline
from heliolake.operators.records import MERGED_EVENT_ORDER, RECORD_ID, RECORD_KEY
from heliolake.plans import inputs
from heliolake.sensors import (
    CONTROLLER_FLOATS,
    PLANT_KEY,
    SOURCE_FLOATS,
    SOURCE_SENSORS,
)
from heliolake.session import new_run_path
from heliolake.sizing import get_scan_task_count
from heliolake.sources.tables import read_records, read_table, stream_table
from heliolake.streaming.job import drain_to_table
from heliolake.streaming.monitors import StateMonitor
from heliolake.streaming.publishers import RollingMedianFeed

ALIGNED_SENSORS = {
    "controller": ("psop", "psos", "pc_1", "tsopo", "tsopi", "tco_1", "tci_1"),
    "radiation": ("total_radiation",),
    "flow": ("fvfs_sop", "fvfs_c_1"),
}


def union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the union of the three record sources into one wide table, and return it."""
    sensors = (name for names in SOURCE_SENSORS.values() for name in names)
    merged_df = inputs.read_merged_stream(spark, data_dir)
    return drain_to_table(
        merged_df.select(*RECORD_ID, *sensors), new_run_path(spark, "union_records")
    )


def select_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of the model's sensors in long format."""
    source_dfs = read_records(spark, data_dir).values()
    return records.union_all(
        [records.select_sensors(source_df) for source_df in source_dfs]
    )


def local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pyranometer record's event time to its plant's local time."""
    local_times_df = sites.with_local_times(
        read_table(spark, data_dir, "radiation_records"),
        read_table(spark, data_dir, "plants"),
    )
    return local_times_df.select(
        "seq", *PLANT_KEY, "timestamp_s", "local_text", "local_clock", "utc_offset_s"
    )


def asof_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each record with the latest values of all three streams as of its event time."""
    output_columns = (
        *RECORD_ID,
        *(name for names in ALIGNED_SENSORS.values() for name in names),
    )
    merged_df = inputs.read_merged_history(spark, data_dir).select(
        *output_columns, "source_rank"
    )
    return series.align_as_of(merged_df, MERGED_EVENT_ORDER, ALIGNED_SENSORS).select(
        *output_columns
    )


def rolling_median(
    spark: SparkSession, data_dir: str, window_size: int = medians.DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute rolling medians over each plant's last ``window_size`` controller records."""
    controller_df = read_table(spark, data_dir, "controller_records").drop(
        "cch_1", "arrived_at"
    )
    timeline = Timeline.by_quantiles(controller_df, PLANT_KEY, ["seq"])
    return medians.compute_record_medians(
        controller_df, timeline, CONTROLLER_FLOATS, window_size
    )


def rolling_median_typed(
    spark: SparkSession, data_dir: str, window_size: int = 4
) -> DataFrame:
    """Compute rolling medians over the logged messages, preserving integer and boolean types."""
    log_df = read_table(spark, data_dir, "topic_log")
    parsed_df = messages.parse_messages(messages.deduplicate_messages(log_df))
    medians_df = medians.compute_message_medians(
        parsed_df, Timeline.by_quantiles(log_df, ["topic"], ["seq"]), window_size
    )
    message_columns = ("seq", "topic", "event_ms")
    return (
        medians_df.selectExpr(*message_columns, "inline(medians)")
        .where("number IS NOT NULL OR flag IS NOT NULL")
        .selectExpr(
            *message_columns,
            "sensor",
            "whole",
            "if(whole IS NULL, number, null) AS fractional",
            "flag",
        )
    )


def rolling_median_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a rolling-median topic for each source topic, and return the published message fields."""
    feed = RollingMedianFeed(spark, new_run_path(spark, "rolling_median_feed"))
    output_log = feed.catch_up(stream_table(spark, data_dir, "topic_log")).log
    is_boolean = "value IN ('true', 'false')"
    return derive(
        messages.explode_published_fields(output_log.read(), "string"),
        median_number=f"if({is_boolean}, null, double(value))",
        median_flag=f"if({is_boolean}, value = 'true', null)",
    ).drop("value")


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that advanced their plant's event-time watermark, with their ingestion lag."""
    advances_df = series.find_watermark_advances(
        inputs.read_merged_history(spark, data_dir)
    )
    return advances_df.select(*RECORD_ID, "previous_mark_ms", "lag_ms")


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that arrived out of order, with the number of windows that each missed."""
    late_df = series.out_of_order(inputs.read_merged_history(spark, data_dir))
    return late_df.select(*RECORD_ID, "mark_ms", "missed_windows")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List long gaps per stream; records from other streams during a gap indicate a device-only outage."""
    return series.find_reporting_gaps(inputs.read_merged_history(spark, data_dir))


def chiller_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each on/off transition of the chiller request, with the time since the previous transition."""
    return series.find_request_changes(
        records.deduplicate_records(read_table(spark, data_dir, "controller_records"))
    )


def chiller_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each continuous chiller run and its tank temperatures."""
    return series.summarise_request_runs(
        records.deduplicate_records(read_table(spark, data_dir, "controller_records"))
    )


def day_night_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each plant's radiation history into day and night periods."""
    return sky.summarise_day_night_periods(
        read_table(spark, data_dir, "radiation_records")
    )


def cloud_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each pyranometer record as day or night, and as cloudy or clear."""
    labelled_df = sky.with_sky_state(read_table(spark, data_dir, "radiation_records"))
    return labelled_df.select("seq", *RECORD_KEY, "night", "cloudy")


def plant_state_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the night, cloud and recooler fan states on the live streams, and return every transition."""
    merged_df = inputs.read_merged_stream(spark, data_dir, "radiation", "controller")
    monitor = StateMonitor(spark, new_run_path(spark, "plant_state_monitor"))
    return monitor.catch_up(merged_df).changes.read().drop("arrived_at")


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid reading counts and the longest dropout and flatline per plant, day and sensor."""

    def compute_source_health(source: str, source_df: DataFrame) -> DataFrame:
        task_count = get_scan_task_count(source_df, health.RECORDS_PER_TASK)
        deduplicated_df = records.deduplicate_records(
            source_df.repartition(task_count, *RECORD_KEY)
        )
        return health.compute_daily_health(
            deduplicated_df, SOURCE_FLOATS[source], tasks=task_count
        )

    return records.union_all(
        [compute_source_health(*item) for item in read_records(spark, data_dir).items()]
    )
