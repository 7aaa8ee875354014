"""Size-based partitioning and broadcast heuristics. They affect execution, never results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heliolake.session import checkpoint_to_storage

MAX_GROUP_ROWS_SETTING = "spark.heliolake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_DIGESTS = 2_000_000
ROWS_PER_FIT_TASK = 100_000

_BYTES_PER_ROW = 32
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task may process for one key and time range."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one task. Triggers a count unless the estimated size is too large."""
    max_rows = get_max_group_rows(df.sparkSession)
    return (
        _estimate_size_bytes(df) <= _BYTES_PER_ROW * max_rows and df.count() <= max_rows
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has few rows. Assumes a narrow, fixed-width schema."""
    checkpointed_df = checkpoint_to_storage(df)
    return (
        checkpointed_df.hint("broadcast")
        if checkpointed_df.count() <= MAX_BROADCAST_ROWS
        else checkpointed_df
    )


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows whose key occurs in a cached batch.

    A small batch's key hashes are broadcast for a semi join, so a later join need not shuffle all stored
    rows. For a large batch, the stored rows are returned unfiltered.
    """
    if batch_df.count() > MAX_BROADCAST_DIGESTS:
        return stored_df
    digest_expr = f"xxhash64({', '.join(keys)}) AS _digest"
    digests_df = batch_df.selectExpr(digest_expr).hint("broadcast")
    return (
        stored_df.selectExpr("*", digest_expr)
        .join(digests_df, "_digest", "left_semi")
        .drop("_digest")
    )


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks in a shuffle stage for this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_fit_task_count(row_count: int) -> int:
    """Return the task count for an iterative model fit, which relaunches its tasks on every iteration."""
    return max(1, math.ceil(row_count / ROWS_PER_FIT_TASK))


def get_scan_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Count ``df`` and return the task count for ``rows_per_task``, rounded up to a multiple of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(df.count() / (cores * rows_per_task)))


def repartition_if_needed(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a batch scan before expensive per-row work, only if it is too small to use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or _estimate_size_bytes(df) >= cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(cores, *partition_cols)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
