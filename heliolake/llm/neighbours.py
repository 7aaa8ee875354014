"""Nearest-neighbour search by inner product, using random rotation and one-bit quantisation.

Each vector is encoded as the bit-packed signs of its rotated unit vector, plus two correction factors: its
norm and the cosine between the rotated vector and its signs. These give an unbiased estimate of any inner
product and an error bound. Only vectors whose upper bound reaches a query's current top-k scores
are scored exactly. Based on Gao and Long, "RaBitQ" (2024).

Queries and vectors are hash-partitioned into blocks by id. Each task processes one block of each, so its
memory use is bounded regardless of the number of queries, vectors or duplicate vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, row_number, size

from heliolake.llm.batches import TextBuffer, struct_array
from heliolake.llm.frames import (
    column,
    materialize_lookup,
    chunked_udf,
    append_struct_fields,
)
from heliolake.session import checkpoint_to_storage

DEFAULT_BLOCK_VALUES = 1 << 20
# Estimates are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class RandomRotation:
    """A random rotation into at least ``min_bits`` dimensions. More bits give tighter bounds."""

    min_bits: int = 256
    seed: int = 0

    def matrix(self, dimension: int) -> np.ndarray:
        """Return a matrix with one orthonormal row per input dimension, deterministic across machines."""
        num_bits = 8 * math.ceil(max(self.min_bits, dimension) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((num_bits, dimension))
        )
        return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class VectorIndex:
    """An index with columns ``id``, ``vector``, ``dimension``, ``code``, ``norm`` and ``alignment``."""

    entries: DataFrame
    rotation: RandomRotation


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    rotation: RandomRotation = RandomRotation(),
) -> VectorIndex:
    """Build an index by encoding every valid vector.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null, NaN or
    infinity. Ids must be integers. Duplicate ids keep their lexicographically smallest valid vector.
    """
    encode_udf = chunked_udf(
        lambda chunk: _encode(chunk, rotation),
        "code binary, norm double, alignment double",
    )
    encoded_df = append_struct_fields(
        _select_valid_vectors(vectors, id_col, vector_col), encode_udf(col("vector"))
    )
    return VectorIndex(checkpoint_to_storage(encoded_df), rotation)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own_id: bool = True,
    deviations: float = 3.0,
    block_values: int = DEFAULT_BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as query_id, rank, vec_id and score.

    ``score`` is the exact inner product in double precision, with ties broken by ascending id. Queries are
    validated as in ``build_index`` and compared only with vectors of the same dimension. The error bound
    spans ``deviations`` standard deviations; at 3, a neighbour at the top-k cutoff is missed about once in 700.
    Each block holds about ``block_values`` vector components.
    """
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries_df = checkpoint_to_storage(
        _select_valid_vectors(queries, id_col, vector_col)
    )
    rotation = index.rotation

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("dimension").agg(
            ceil(F.sum("dimension") / block_values).alias(f"{block_col}s")
        )

    block_counts_df = count_blocks(valid_queries_df, "query_block").join(
        count_blocks(index.entries, "index_block"), "dimension"
    )
    block_counts_df = materialize_lookup(block_counts_df)

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        replicated_df = df.join(block_counts_df, "dimension").selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )
        return replicated_df.groupBy("dimension", "query_block", "index_block")

    def search_tile(tile_queries: pa.Table, entries: pa.Table) -> pa.Table:
        return _search_tile(
            tile_queries, entries, rotation, k, deviations, exclude_own_id
        )

    index_groups = group_by_tile(index.entries, "index_block", "query_block")
    tiles = group_by_tile(valid_queries_df, "query_block", "index_block").cogroup(
        index_groups
    )
    candidates_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


class InnerProductEstimator:
    """Estimates inner products and error bounds for index entries from only their codes and correction factors."""

    def __init__(self, entries: pa.Table, matrix: np.ndarray, deviations: float):
        num_bits = matrix.shape[1]
        norms = entries["norm"].to_numpy()
        alignments = entries["alignment"].to_numpy()
        sign_bits = np.unpackbits(
            TextBuffer(entries["code"].combine_chunks()).data
        ).reshape(-1, num_bits)
        std_errors = (
            np.sqrt(np.maximum(0, 1 - alignments**2) / (num_bits - 1)) / alignments
        )
        self.errors = norms * (deviations * std_errors + _ROUNDING_TOLERANCE)
        self._signs = np.where(sign_bits, np.float32(1), np.float32(-1))
        self._scales = norms / (alignments * math.sqrt(num_bits))
        self._matrix = matrix

    def estimates(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Estimate the inner product of each unit vector with each entry, to within ``errors``."""
        return (
            (unit_vectors @ self._matrix).astype(np.float32) @ self._signs.T
        ) * self._scales


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = column(vector_col)
    # Keep single-precision vectors as they are to halve the shuffle size. Tasks upcast them losslessly.
    if df.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    projected_df = df.select(
        column(id_col).cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = projected_df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2 norms and unit vectors. Scaling first avoids overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (max_abs * scaled_norms)[:, 0], vectors / max_abs / scaled_norms


def _encode(vectors: pa.ListArray, rotation: RandomRotation) -> pa.StructArray:
    dimensions = vectors.value_lengths().to_numpy()
    codes = np.empty(len(vectors), object)
    norms = np.empty(len(vectors))
    alignments = np.empty(len(vectors))
    for dimension in np.unique(dimensions):
        row_idx = np.flatnonzero(dimensions == dimension)
        norms[row_idx], unit_vectors = _normalize_vectors(
            _as_matrix(vectors.take(row_idx))
        )
        rotated = unit_vectors @ rotation.matrix(dimension)
        codes[row_idx] = np.fromiter(
            map(bytes, np.packbits(rotated > 0, axis=1)), object
        )
        alignments[row_idx] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return struct_array(
        code=pa.array(codes, pa.binary()), norm=norms, alignment=alignments
    )


def _search_tile(
    queries: pa.Table,
    entries: pa.Table,
    rotation: RandomRotation,
    k: int,
    deviations: float,
    exclude_own_id: bool,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(entries):
        ids = entries["id"].to_numpy()
        vectors = _as_matrix(entries["vector"])
        estimator = InnerProductEstimator(
            entries, rotation.matrix(vectors.shape[1]), deviations
        )
        for batch in queries.to_batches(max(1, DEFAULT_BLOCK_VALUES // len(entries))):
            query_vectors = _as_matrix(batch["vector"])
            norms, unit_vectors = _normalize_vectors(query_vectors)
            upper_bounds = norms[:, None] * (
                estimator.estimates(unit_vectors) + estimator.errors
            )
            for query_id, query, query_bounds in zip(
                batch["id"].to_numpy(), query_vectors, upper_bounds, strict=True
            ):
                # Fetch k + 1 results, because the query's own row may be among them.
                row_idx, scores = _rerank(query, query_bounds, vectors, k + 1)
                top_idx = np.lexsort((ids[row_idx], -scores))[: k + 1]
                top_idx = (
                    top_idx[ids[row_idx[top_idx]] != query_id]
                    if exclude_own_id
                    else top_idx
                )[:k]
                results.append(
                    (
                        np.full(len(top_idx), query_id),
                        ids[row_idx[top_idx]],
                        scores[top_idx],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "vec_id", "score"],
    )


def _rerank(
    query: np.ndarray, upper_bounds: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Exactly score the vectors with the highest upper bounds, then any whose bound reaches their k-th best score."""
    seed_idx = np.argpartition(-upper_bounds, min(3 * k, len(upper_bounds)) - 1)[
        : 3 * k
    ]
    seed_scores = (vectors[seed_idx] * query).sum(axis=1)
    is_candidate = upper_bounds >= np.sort(seed_scores)[-k:][0]
    is_candidate[seed_idx] = False
    candidate_idx = np.flatnonzero(is_candidate)
    return np.append(seed_idx, candidate_idx), np.append(
        seed_scores, (vectors[candidate_idx] * query).sum(axis=1)
    )
