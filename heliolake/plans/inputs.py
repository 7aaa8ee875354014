"""Input readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from heliolake.operators import windows
from heliolake.operators.messages import MESSAGE_ID, deduplicate_messages
from heliolake.operators.records import union_streams
from heliolake.operators.windows import Windowed
from heliolake.sizing import repartition_if_needed
from heliolake.sources.tables import read_records, read_table, stream_records

PACKED_ID = ("seq", "plant_id")


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON log, including duplicates, and repartition it if needed for parallel parsing."""
    return repartition_if_needed(read_table(spark, data_dir, "topic_log"), *MESSAGE_ID)


def read_deduplicated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON log and deduplicate its messages."""
    return deduplicate_messages(read_table(spark, data_dir, "topic_log"))


def read_merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored records of all three streams into one batch DataFrame."""
    return union_streams(read_records(spark, data_dir))


def read_merged_stream(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Union the given record streams (all three by default) into one streaming DataFrame."""
    return union_streams(stream_records(spark, data_dir, *sources))


def read_windowed_history(spark: SparkSession, data_dir: str) -> Windowed:
    """Assign all stored records to sliding event-time windows per plant."""
    return windows.assign_event_time_windows(read_merged_history(spark, data_dir))


def read_packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored packed windows and repartition them if needed for parallel feature extraction."""
    return repartition_if_needed(read_table(spark, data_dir, "window_records"), "seq")
