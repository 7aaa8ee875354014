"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliolake.llm.batches import hash_strings, mix64


class PerfectHash:
    """Maps ``n`` distinct keys to exactly ``n`` slots, with vectorised lookups at one probe per key.

    A key's hash selects a bucket. A multi-key bucket stores the seed that hashes its keys to free
    slots; a single-key bucket stores the bitwise complement of its slot.
    """

    def __init__(self, keys: pa.Array, values: np.ndarray):
        hashes = hash_strings(keys)
        if len(np.unique(hashes)) < len(keys) or not len(keys):
            raise ValueError(
                "a perfect hash needs at least one key, and keys with distinct hashes"
            )
        self._displacements = _compute_displacements(hashes)
        slot_order = np.argsort(self.slots(keys))
        self._keys = keys.take(slot_order)
        self._values = values[slot_order]

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return the slot for each key. An unknown key maps to another key's slot."""
        hashes = hash_strings(keys)
        size = len(self._displacements)
        displacements = self._displacements[hashes % size]
        return np.where(
            displacements < 0,
            ~displacements,
            _hash_to_slots(hashes, displacements, size),
        )

    def get(self, keys: pa.Array) -> np.ndarray:
        """Return each key's value, or -1 if missing. Keys are compared bytewise to rule out false positives."""
        slots = self.slots(keys)
        return np.where(
            np.asarray(pc.equal(self._keys.take(slots), keys)), self._values[slots], -1
        )


def _hash_to_slots(
    hashes: np.ndarray, seeds: np.ndarray | int, size: int
) -> np.ndarray:
    return (mix64(hashes + np.asarray(seeds).astype(np.uint64)) % size).astype(np.int64)


def _compute_displacements(hashes: np.ndarray) -> np.ndarray:
    size = len(hashes)
    buckets = (hashes % size).astype(np.int64)
    bucket_sizes = np.bincount(buckets)[buckets]
    displacements = np.zeros(size, np.int32)
    is_occupied = np.zeros(size, bool)
    for keys_per_bucket in range(bucket_sizes.max(), 1, -1):
        pending_idx = np.flatnonzero(bucket_sizes == keys_per_bucket)
        seeds = itertools.count()
        while len(pending_idx):
            seed = next(seeds)
            slots = _hash_to_slots(hashes[pending_idx], seed, size)
            has_collision = is_occupied[slots] | (np.bincount(slots)[slots] > 1)
            is_assigned = ~np.isin(
                buckets[pending_idx], buckets[pending_idx[has_collision]]
            )
            displacements[buckets[pending_idx[is_assigned]]] = seed
            is_occupied[slots[is_assigned]] = True
            pending_idx = pending_idx[~is_assigned]
    displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return displacements
