"""DataFrame helpers shared by the corpus operators."""

import pickle
import string
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from heliolake.functions.text import quoted
from heliolake.llm.batches import iter_chunks
from heliolake.session import checkpoint_to_storage
from heliolake.sizing import repartition_if_needed

MAX_BROADCAST_BYTES_SETTING = "spark.heliolake.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 16 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BYTES_PER_TASK = 1024 * 1024


def column(name: str) -> Column:
    """Return a column by name, quoting any special characters."""
    return col(quoted(name))


def text_of(name: str) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # lower() is much faster, but would also change non-ASCII letters.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a compact join key from the id and text, to distinguish rows with null or duplicate ids."""
    return struct(
        xxhash64(column(id_col)).alias("of_id"),
        xxhash64(column(text_col)).alias("of_text"),
    )


def prepare_corpus(docs: DataFrame) -> DataFrame:
    """Prepare a scanned corpus for expensive work: partition it across all cores and cap Arrow batches at 4 MB.

    The batch size is a session-wide setting, so an existing value is not overridden. Spark's default
    is sixteen times as large, and an executor holds several batches per task in off-heap memory.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, "4m"))
    return repartition_if_needed(docs)


def chunked_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap an array function in an Arrow UDF that passes it a bounded number of bytes per call."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply_in_chunks, return_type)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload(bytes):
    """Bytes that unpickle to the object they encode. A plain broadcast would pickle its class by reference."""

    def __reduce__(self):
        return pickle.loads, (bytes(self),)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def append_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, replacing input columns of the same names.

    The struct passes through a generator, so Spark evaluates it once regardless of downstream field usage.
    """
    temp_col = temp_column_name()
    with_struct = df.select("*", explode(array(struct_col)).alias(temp_col))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and coalesce its partitions to suit its size."""
    return _materialize_with_size(df)[0]


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, with a broadcast hint if its measured size is within the limit.

    Larger tables get a sort-merge hint. Because this side is materialized, both sides use plain shuffles,
    so adaptive query execution can split a skewed key across many tasks.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    table, size_bytes = _materialize_with_size(df)
    return table.hint("broadcast" if size_bytes <= max_bytes else "merge")


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    table = checkpoint_to_storage(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    row_bytes = sum(_bytes(column(field.name), field.dataType) for field in df.schema)
    size_bytes = table.coalesce(parallelism).agg(F.sum(row_bytes)).first()[0] or 0
    return table.coalesce(size_bytes // _MIN_BYTES_PER_TASK + 1), size_bytes


def _bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-row size in bytes. Array elements must be fixed-width."""
    match data_type:
        case StructType():
            return 8 + sum(
                _bytes(value[field.name], field.dataType) for field in data_type
            )
        case ArrayType():
            return 8 + 8 * zeroifnull(array_size(value))
        case StringType() | BinaryType():
            return 8 + zeroifnull(octet_length(value))
        case _:
            return lit(8)


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Keep ("left_semi") or drop ("left_anti") the rows whose key is in the single-column ``keys`` table."""
    temp_col = temp_column_name()
    return df.join(keys.toDF(temp_col), key == col(temp_col), how)
