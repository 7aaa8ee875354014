"""Helpers for building small test input tables. Columns omitted from a row default to null."""

import struct
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliolake.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
STRUCT_FORMATS = {"float": "<f", "double": "<d", "boolean": "?"}


def at(epoch_ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_ms)


def ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 UTC timestamp to epoch milliseconds."""
    return (
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc) - EPOCH
    ) // timedelta(milliseconds=1)


def encode_avro(avro_type: str, value) -> bytes:
    """Encode a value as Avro binary. The ``doubles`` type denotes a non-empty array of doubles."""
    if avro_type in STRUCT_FORMATS:
        return struct.pack(STRUCT_FORMATS[avro_type], value)
    if avro_type == "doubles":
        return encode_avro("long", len(value)) + struct.pack(f"<{len(value)}dx", *value)
    if avro_type in ("string", "bytes"):
        payload = value.encode() if avro_type == "string" else value
        return encode_avro("long", len(payload)) + payload
    zigzag = abs(2 * value + (value < 0))
    varint_bytes = []
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, zigzag])


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. By default, rows belong to plant 1 and arrive one second apart in list order."""
    rows_with_defaults = [
        {"seq": i, "plant_id": 1, "arrived_at": at(1000 * i), **row}
        for i, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def log(
    spark: SparkSession, *payloads: str | None, topic: str = "prod.plant.cellar.chiller"
) -> DataFrame:
    """Build a single-topic log from the given payloads, with timestamps 10, 20, 30 and so on."""
    rows = [
        {"topic": topic, "key_json": f'{{"timestamp":{10 * i}}}', "value_json": payload}
        for i, payload in enumerate(payloads, 1)
    ]
    return table(spark, "topic_log", rows)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to the folder as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str, by: str = "seq") -> list[tuple]:
    """Collect the given columns as tuples, sorted by the space-separated columns in ``by``."""
    return [tuple(row) for row in df.orderBy(*by.split()).select(*columns).collect()]


def values(df: DataFrame, column: str, by: str = "seq") -> list:
    return [value for (value,) in collect_tuples(df, column, by=by)]
