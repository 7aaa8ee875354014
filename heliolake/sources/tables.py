"""Input table schemas and their batch and streaming readers."""

import re

from pyspark.sql import DataFrame, SparkSession

from heliolake import sensors


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _record_schema(sensors_ddl: str) -> str:
    return f"seq bigint, plant_id bigint, event_ms bigint, {sensors_ddl}, arrived_at timestamp"


SCHEMAS = {
    "plants": (
        "plant_id bigint, system_name string, latitude double, longitude double,"
        " elevation_m double, tilt_deg double, facing_deg double, time_zone string"
    ),
    "controller_records": _record_schema(
        f"{_columns_ddl(sensors.CONTROLLER_FLOATS, 'float')}, cch_1 boolean"
    ),
    "radiation_records": _record_schema(
        f"{_columns_ddl(sensors.RADIATION_FLOATS, 'float')}, sunshine_presence boolean"
    ),
    "flow_records": _record_schema(_columns_ddl(sensors.FLOW_SENSORS, "float")),
    "device_frames": "seq bigint, mqtt_topic string, payload string, arrived_at timestamp",
    "topic_log": (
        "seq bigint, topic string, key_json string, value_json string, arrived_at timestamp"
    ),
    "wire_log": (
        "seq bigint, topic string, key_bytes binary, value_bytes binary, arrived_at timestamp"
    ),
    "window_records": (
        "seq bigint, plant_id bigint, begin_ms bigint, end_ms bigint,"
        f" {_columns_ddl(sensors.MODEL_SERIES, 'array<double>')}, critical boolean, arrived_at timestamp"
    ),
    "window_messages": (
        "seq bigint, plant_id bigint, topic string, key_bytes binary, value_bytes binary,"
        " arrived_at timestamp"
    ),
    "api_events": (
        "seq bigint, plant_id bigint, kind string, session_id bigint, topic string,"
        " arrived_at timestamp"
    ),
    "schema_versions": "schema_id string, subject string, version_no int, schema_json string",
    "sensor_catalog": "sensor string, unit string, description string",
    "state_models": (
        "revision bigint, feature_names array<string>, centers array<double>,"
        " spreads array<double>, components array<array<double>>, weights array<double>,"
        " bias double"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a batch DataFrame."""
    return read_path(spark, table_path(data_dir, table_name), table_name)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from ``data_dir`` as files are added to it."""
    return stream_path(spark, table_path(data_dir, table_name), table_name)


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files from ``path`` using the named table's schema."""
    return (
        spark.read.schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_path(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the named table's schema.

    Files are processed oldest first. Set ``files_per_batch`` only if that matches arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_as_glob_pattern(path) if path.endswith(".parquet") else path)


def read_records(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Return batch DataFrames of records keyed by source, defaulting to all three sources."""
    source_names = sources or sensors.SOURCES
    return {
        source: read_table(spark, data_dir, f"{source}_records")
        for source in source_names
    }


def stream_records(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Return streaming DataFrames of records keyed by source, defaulting to all three sources."""
    source_names = sources or sensors.SOURCES
    return {
        source: stream_table(spark, data_dir, f"{source}_records")
        for source in source_names
    }


def _as_glob_pattern(path: str) -> str:
    # The file stream source treats a plain path as a directory, whereas a glob can also match a single file.
    return re.sub(r"t$", "[t]", path)
