"""Exact Jaccard verification of candidate sets, without materializing the candidate pairs.

Each set is grouped by its smallest candidate head. A *host* group runs the comparisons among its own
members, and between them and *guests*: sets from groups with a higher id that share a head with it. Every
candidate pair is thus compared exactly once. Members and guests are split into bounded-size blocks, and a
task compares one *tile*, or pair of blocks, as a matrix. It returns only each set's link count and
spanning edges for the connected components.

Jaccard distance is a metric, so by the triangle inequality all members of a large group within half the
maximum distance of a centre are linked to each other. Links inside this *core* are counted without
pairwise comparison, which keeps the cost linear for a very large group of near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, expr, lit, size

from heliolake.llm.frames import materialize_lookup

DEFAULT_BLOCK_SETS = 1024

# A group of up to this many sets fits in one block. Anything bigger is treated as a large group.
_SMALL_GROUP_SIZE = 64
# A set with more shingles than this counts as multiple sets towards the block size.
_SHINGLES_PER_SET = 1024
# Results are correct for any centre, so a sample of about this many members is enough to compute one.
_CENTRE_SAMPLE_SIZE = 31
_MATRIX_COLUMNS = 4096
_CORE, _MEMBER, _GUEST = range(3)


def verify_candidates(
    sets: DataFrame,
    candidates: DataFrame,
    threshold: float,
    block_sets: int = DEFAULT_BLOCK_SETS,
) -> DataFrame:
    """Link candidate sets whose Jaccard similarity is at least ``threshold``.

    ``sets`` must be materialized, with ``set_id``, ``group``, ``shingles`` and the number of ``copies``.
    ``candidates`` has ``set_id`` and ``head``. Returns ``set_id``, ``links`` and ``linked_to``: a set's
    ``links`` sum to the copies of all its matches, and the ``linked_to`` edges span each connected component.
    """
    cores = materialize_lookup(
        _find_core_sets(sets, threshold, min(_SMALL_GROUP_SIZE, block_sets))
    )
    totals = cores.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("set_id").alias("linked_to")
    )
    core_links = cores.join(materialize_lookup(totals), "group")
    core_links = core_links.selectExpr("set_id", "total - copies AS links", "linked_to")

    roles = cores.select("set_id", lit(_CORE).alias("role"))
    members = (
        sets.join(roles, "set_id", "left")
        .fillna({"role": _MEMBER})
        .withColumn("host", col("group"))
    )
    guests = sets.join(
        materialize_lookup(_find_group_pairs(sets, candidates)), "group"
    ).withColumn("role", lit(_GUEST))

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, key[1].as_py(), key[2].as_py(), threshold)

    tiles = _replicate_to_tiles(members.unionByName(guests), block_sets).groupBy(
        "host", "low_block", "high_block"
    )
    return tiles.applyInArrow(
        compare, "set_id long, links long, linked_to long"
    ).unionByName(core_links)


def _find_core_sets(
    sets: DataFrame, threshold: float, small_group_size: int
) -> DataFrame:
    """Return the sets in large groups that are close to the centre, the shingles held by most members."""
    large_groups = materialize_lookup(
        sets.groupBy("group").count().where(col("count") > small_group_size)
    )
    sampled = sets.join(large_groups, "group").where(
        f"pmod(xxhash64(set_id), count) < {_CENTRE_SAMPLE_SIZE}"
    )
    centres = sampled.select("group", "shingles").groupBy("group")
    centres = materialize_lookup(
        centres.applyInArrow(_compute_majority_centre, "group long, centre array<long>")
    )
    overlap = size(array_intersect("shingles", "centre"))
    # Equivalent to overlap / (sizes - overlap) > core_threshold; strict to leave a margin for rounding.
    core_threshold = (1 + threshold) / 2 + 1e-9
    is_core = overlap * (1 + core_threshold) > core_threshold * (
        size("shingles") + size("centre")
    )
    return (
        sets.join(centres, "group").where(is_core).select("set_id", "group", "copies")
    )


def _compute_majority_centre(voters: pa.Table) -> pa.Table:
    shingles, votes = np.unique(
        voters["shingles"].combine_chunks().flatten().to_numpy(), return_counts=True
    )
    centre = pa.array([shingles[2 * votes > len(voters)]], pa.list_(pa.int64()))
    return pa.table({"group": voters["group"][:1], "centre": centre})


def _find_group_pairs(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each ``group`` with every lower-id group (``host``) that shares a head with it.

    Even in a large node, few members have a smaller candidate head, so few groups share any one head.
    """
    head_groups = (
        candidates.join(sets.select("set_id", "group"), "set_id")
        .select("head", "group")
        .distinct()
    )
    pairs = head_groups.join(head_groups.toDF("head", "host"), "head").where(
        "host < group"
    )
    return pairs.select("group", "host").distinct()


def _replicate_to_tiles(assigned_sets: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each set to every tile (pair of blocks) in which it is compared.

    A host's blocks are numbered in role order. Core-core and guest-guest tiles are skipped.
    Block size grows with the square root of the host's weighted set count, up to ``block_sets``, so
    medium groups still spread across many tasks while very large ones need less replication.
    """
    weight = f"greatest(1, size(shingles) / {_SHINGLES_PER_SET})"
    block_size = f"least({block_sets}, greatest({_SMALL_GROUP_SIZE}, 2.5D * sqrt(sum({weight}))))"
    n_core, n_member, n_guest = (
        f"ceil(sum(if(role = {role}, {weight}, 0)) / {block_size})"
        for role in (_CORE, _MEMBER, _GUEST)
    )
    offsets = f"array(0L, {n_core}, {n_core} + {n_member}, {n_core} + {n_member} + {n_guest}) AS firsts"
    with_blocks = assigned_sets.join(
        materialize_lookup(assigned_sets.groupBy("host").agg(expr(offsets))), "host"
    ).selectExpr(
        "*",
        "firsts[role] + pmod(xxhash64(set_id, host), firsts[role + 1] - firsts[role]) AS block",
        f"firsts[if(role = {_CORE}, {_MEMBER}, {_CORE})] AS first_partner",
        f"firsts[if(role = {_GUEST}, {_GUEST}, {_GUEST + 1})] - 1 AS last_partner",
    )
    partner_blocks = (
        "if(first_partner <= last_partner, sequence(first_partner, last_partner), NULL)"
    )
    return with_blocks.selectExpr(
        "*", f"explode({partner_blocks}) AS partner"
    ).selectExpr(
        "host",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "block",
        "set_id",
        "copies",
        "shingles",
    )


def _compare_tile(
    tile: pa.Table, low_block: int, high_block: int, threshold: float
) -> pa.Table:
    tile = tile.sort_by("set_id")
    ids, blocks, copies = (
        tile[name].to_numpy() for name in ("set_id", "block", "copies")
    )
    left = blocks == low_block
    right = blocks == high_block
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy()
    overlap = _count_intersections(shingles.flatten().to_numpy(), sizes, left, right)
    is_similar = overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    adjacency = is_similar & (ids[left, None] != ids[right])

    links = np.zeros_like(copies)
    links[left], links[right] = adjacency @ copies[right], copies[left] @ adjacency
    result = pa.table(
        {
            "set_id": ids,
            "links": links,
            "linked_to": ids[_find_component_roots(adjacency, left, right)],
        }
    )
    return result.filter(links > 0)


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component."""
    roots, previous = np.arange(len(left)), None
    while not np.array_equal(roots, previous):
        previous = roots.copy()
        for side, other_side, edges in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            min_neighbour_root = np.where(edges, roots[other_side], len(roots)).min(
                axis=1, initial=len(roots)
            )
            roots[side] = np.minimum(roots[side], min_neighbour_root)
        roots = roots[roots]
    return roots


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute all left-right intersection sizes as an incidence matrix product over the repeated shingles."""
    order = np.argsort(shingles)
    is_repeat = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    overlap = np.zeros((left.sum(), right.sum()))
    for offset in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS])
        incidence = np.zeros((len(sizes), columns[end - 1] - offset + 1), np.float32)
        incidence[rows[start:end], columns[start:end] - offset] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap
