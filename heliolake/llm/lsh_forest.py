"""Generate candidate pairs of similar sets using a forest of prefix tries over MinHash signatures.

In each tree, a set's label is a few digits of its signature. Two sets with similarity ``s`` share a prefix
of ``d`` digits with probability ``s ** d``. The tries are stored as one sorted table of labels, where
each node is a contiguous run of rows. Range partitioning spreads even heavily skewed nodes across tasks.
Based on Bawa, Condie and Ganesan, "LSH Forest" (2005).

The search starts with long prefixes and shortens them adaptively per set. A set with more candidates may
also have more missed matches, so its search continues until *all* of its matches are found with the target
probability. Most sets have no candidates and finish immediately. Finished sets are excluded at shorter
prefixes, which is safe because similarity is symmetric.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, explode, size

from heliolake.llm.batches import (
    sizes_to_bounds,
    mix64,
    split_at_bounds,
    concat_ranges,
    struct_array,
)
from heliolake.llm.frames import materialize_lookup, chunked_udf, stored
from heliolake.llm.shingles import shingle_sets

# A label is packed into a long: one byte for the tree index and one byte per digit.
LABEL_DIGITS = 7
MAX_TREES = 128


@dataclass(frozen=True)
class LshForest:
    """A MinHash LSH forest, configured by a similarity threshold and a per-document recall target."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and shingle_words positive"
            )
        if (
            not 0 < self.trees <= MAX_TREES
            or self.miss_probability(1) > 1 - self.recall
        ):
            raise ValueError(
                f"trees must be enough for the recall, and at most {MAX_TREES}"
            )

    def miss_probability(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of this length in any tree."""
        return (1 - self.threshold**depth) ** self.trees

    def shingles(self, text: Column) -> Column:
        """Return the text's shingle set."""
        return chunked_udf(
            lambda texts: shingle_sets(texts, self.shingle_words), "array<long>"
        )(text)

    def sketch(self, text: Column) -> Column:
        """Return the 128-bit ``digest`` and the ``labels`` of the shingle set. An empty set has a null digest."""
        return chunked_udf(self._sketch, "digest binary, labels array<long>")(text)

    def meetings(self, sets_df: DataFrame) -> DataFrame:
        """Given ``set_id`` and ``labels``, return each ``set_id`` with the ``head`` of every node it shares.

        A node's head is its minimum ``set_id``. Sets with the same head form candidate pairs.
        """
        candidate_dfs = []
        active_df = sets_df.select("set_id", "labels")
        for depth in range(LABEL_DIGITS, 0, -1):
            miss_prob = self.miss_probability(depth)
            if miss_prob > 1 - self.recall:
                continue
            members_df = stored(_find_shared_nodes(active_df, depth))
            candidate_dfs.append(members_df.select("set_id", "head"))
            below_recall_df = members_df.where(
                col("node_size") * miss_prob > 1 - self.recall
            ).select("set_id")
            if below_recall_df.isEmpty():
                break
            active_df = stored(
                active_df.join(
                    materialize_lookup(below_recall_df.distinct()),
                    "set_id",
                    "left_semi",
                )
            )
        return reduce(DataFrame.unionByName, candidate_dfs)

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, self.shingle_words)
        bounds = sets.offsets.to_numpy()
        shingles = sets.values.to_numpy()
        is_nonempty = np.diff(bounds) > 0

        # The shingle hashes are already well mixed, so an odd multiplier is a sufficient permutation.
        multipliers = (
            mix64(np.arange(1, self.trees * LABEL_DIGITS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        hashes32 = shingles.astype(np.uint32)
        starts = bounds[:-1][is_nonempty].astype(np.intp)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        digits = (mix64(minhashes.astype(np.uint64)) & 0xFF).astype(np.int64)
        labels = np.arange(self.trees)[:, None]
        for level_digits in np.split(digits, LABEL_DIGITS):
            labels = labels << 8 | level_digits

        digests = [
            hashlib.sha256(shingle_set).digest()[:16]
            for shingle_set in split_at_bounds(shingles, bounds)
        ]
        return struct_array(
            digest=pa.array(digests, pa.binary(), mask=~is_nonempty),
            labels=pa.ListArray.from_arrays(
                sizes_to_bounds(is_nonempty * self.trees), labels.T.ravel()
            ),
        )


def _find_shared_nodes(sets_df: DataFrame, depth: int) -> DataFrame:
    """Return set_id, head and the maximum node_size for sets in multi-member nodes at the given depth."""
    entries_df = sets_df.select(explode("labels").alias("label"), "set_id")
    sorted_df = entries_df.repartitionByRange("label", "set_id").sortWithinPartitions(
        "label"
    )
    schema = "node long, members array<long>, at_edge boolean"
    runs_df = stored(
        sorted_df.mapInArrow(lambda batches: _find_prefix_runs(batches, depth), schema)
    )
    boundary_nodes_df = (
        runs_df.where("at_edge")
        .groupBy("node")
        .agg(
            F.sum(size("members")).alias("node_size"),
            F.min(array_min("members")).alias("head"),
        )
    )
    nodes_df = runs_df.join(
        materialize_lookup(boundary_nodes_df), "node", "left"
    ).selectExpr(
        "members",
        "coalesce(head, array_min(members)) AS head",
        "coalesce(node_size, size(members)) AS node_size",
    )
    members_df = nodes_df.where("node_size > 1").select(
        "head", "node_size", explode("members").alias("set_id")
    )
    return members_df.groupBy("set_id", "head").agg(
        F.max("node_size").alias("node_size")
    )


def _find_prefix_runs(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of equal prefixes. Single-row runs are kept only at batch boundaries, where they may continue."""
    for batch in filter(len, batches):
        prefixes = batch["label"].to_numpy() >> 8 * (LABEL_DIGITS - depth)
        starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
        sizes = np.diff(starts, append=len(prefixes))
        at_edge = (starts == 0) | (starts + sizes == len(prefixes))
        keep_mask = at_edge | (sizes > 1)
        members = batch["set_id"].take(
            concat_ranges(starts[keep_mask], sizes[keep_mask])
        )
        yield pa.record_batch(
            {
                "node": prefixes[starts[keep_mask]],
                "members": pa.ListArray.from_arrays(
                    sizes_to_bounds(sizes[keep_mask]), members
                ),
                "at_edge": at_edge[keep_mask],
            }
        )
