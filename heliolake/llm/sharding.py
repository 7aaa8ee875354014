"""Size-bounded corpus sharding with extendible hashing, implemented in pure Spark SQL.

A shard holds the rows that share a hash prefix. All rows start in one bucket, and an oversized bucket
splits on the next hash bit without affecting the others. Shard assignment is therefore independent of
partitioning and row order, and as a corpus grows, rows only move from a shard to its child shards.
Based on Fagin, Nievergelt, Pippenger and Strong, "Extendible Hashing" (1979).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from heliolake.llm.frames import (
    column,
    filter_by_keys,
    materialize_lookup,
    temp_column_name,
    append_struct_fields,
)
from heliolake.session import checkpoint_to_storage

DEFAULT_MAX_BYTES = 16 * 1024 * 1024
HASH_BITS = 63
# Each pass aggregates bucket sizes for this many levels, so even millions of shards take two or three passes.
_BITS_PER_PASS = 12


def build_shard_directory(
    docs: DataFrame,
    max_bytes: int = DEFAULT_MAX_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each non-empty shard's ``depth``, hash ``prefix``, ``shard_rows`` and ``shard_bytes``.

    Sizes are UTF-8 text bytes, with null counted as zero. Id and text are hashed together, so skewed
    sources, duplicate texts, and null or duplicate ids are all distributed evenly. A shard exceeds the
    limit only if no hash bit can split it: it holds a single row or duplicates of one (id, text) pair.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending_rows = checkpoint_to_storage(
        docs.select(
            _row_hash(id_col, text_col).alias("hash"), _text_size_bytes(text_col)
        )
    )
    shards = []
    for min_depth in range(0, HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, HASH_BITS)
        buckets = checkpoint_to_storage(
            _find_reachable_buckets(pending_rows, min_depth, max_depth, max_bytes)
        )
        shards.append(buckets.where("NOT splits").drop("splits"))
        oversized = buckets.where(f"splits AND depth = {max_depth}").select("prefix")
        if oversized.isEmpty():
            break
        prefix = shiftright("hash", HASH_BITS - max_depth)
        pending_rows = filter_by_keys(
            pending_rows, prefix, materialize_lookup(oversized), "left_semi"
        )
    return reduce(DataFrame.unionByName, shards)


def assign_shards(
    docs: DataFrame,
    max_bytes: int = DEFAULT_MAX_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``shard`` (``b`` plus the binary hash prefix), ``n_bytes`` and ``shard_bytes``.

    See ``build_shard_directory`` for sizing and edge cases.
    """
    shards = build_shard_directory(docs, max_bytes, id_col, text_col)
    n_shards, max_depth = shards.agg(count("*"), F.max("depth")).first()
    # The directory is indexed by this many bits, and a shallower shard fills several slots. A few very
    # large rows can make some shards much deeper; those share a slot to avoid doubling the directory.
    index_bits = min(max_depth or 0, n_shards.bit_length())
    first_slot_sql = (
        f"shiftright(shiftleft(prefix, {HASH_BITS} - depth), {HASH_BITS - index_bits})"
    )
    slots_sql = f"explode(sequence({first_slot_sql}, {first_slot_sql} + shiftleft(1L, greatest(0, {index_bits} - depth)) - 1))"
    entry_col = temp_column_name()
    hash_col = temp_column_name()
    directory = materialize_lookup(
        shards.selectExpr("*", f"{slots_sql} AS slot")
    ).select(struct("*").alias(entry_col))

    join_condition = (
        f"shiftright({hash_col}, {HASH_BITS - index_bits}) = {entry_col}.slot"
        f" AND shiftright({hash_col}, {HASH_BITS} - {entry_col}.depth) = {entry_col}.prefix"
    )
    joined = docs.select("*", _row_hash(id_col, text_col).alias(hash_col)).join(
        directory, expr(join_condition), "left"
    )
    shard_name = expr(
        f"concat('b', lpad(bin({entry_col}.prefix), {entry_col}.depth, '0'))"
    ).alias("shard")
    outputs = struct(
        shard_name,
        _text_size_bytes(text_col),
        col(f"{entry_col}.shard_bytes").alias("shard_bytes"),
    )
    return append_struct_fields(joined, outputs).drop(entry_col, hash_col)


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, one Parquet file per shard, and read it back."""
    sharded_docs.repartition("shard").write.partitionBy("shard").parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _row_hash(id_col: str, text_col: str) -> Column:
    return shiftrightunsigned(
        xxhash64(column(id_col), column(text_col)), 64 - HASH_BITS
    )


def _text_size_bytes(text_col: str) -> Column:
    n_bytes = octet_length(column(text_col).cast("string"))
    return coalesce(n_bytes, lit(0)).cast("long").alias("n_bytes")


def _find_reachable_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the depth range reachable by splitting, and whether each must split again."""
    leaf_stats = df.groupBy(shiftright("hash", HASH_BITS - max_depth)).agg(
        count("*").alias("shard_rows"),
        F.sum("n_bytes").alias("shard_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    stats_by_depth = leaf_stats.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    )
    buckets = stats_by_depth.groupBy(
        "depth", expr(f"shiftright(lowest, {HASH_BITS} - depth) AS prefix")
    ).agg(
        F.sum("shard_rows").alias("shard_rows"),
        F.sum("shard_bytes").alias("shard_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    sibling_window = "OVER (PARTITION BY depth, shiftright(prefix, 1))"
    flagged_buckets = buckets.selectExpr(
        "*",
        f"shard_bytes > {max_bytes} AND lowest < highest AS splits",
        f"sum(shard_bytes) {sibling_window} > {max_bytes} AND min(lowest) {sibling_window} < max(highest) {sibling_window} AS reached",
    )
    reachable_buckets = flagged_buckets.where("reached OR depth = 0")
    return reachable_buckets.select(
        "depth", "prefix", "shard_rows", "shard_bytes", "splits"
    )
