"""Byte-level byte-pair encoding (BPE) and decoding using a supplied rank table.

Text is split into pre-tokens according to SPLIT_PATTERN. Pre-tokens already in the vocabulary are
looked up with a minimal perfect hash. The rest are merged from their bytes, lowest rank first, using
a heap over a linked list, which takes O(n log n) even for a very long pre-token.
"""

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from heliolake.llm.batches import (
    SPACE,
    TextBuffer,
    sizes_to_bounds,
    hash_strings,
    struct_array,
)
from heliolake.llm.frames import (
    broadcast_model,
    column,
    chunked_udf,
    text_of,
    append_struct_fields,
)
from heliolake.llm.perfect_hash import PerfectHash

# Pre-tokenizer regex for the supported rank files. ``pre_token_bounds`` is its vectorised equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary is broadcast to every worker. This limit is several times the largest public vocabulary.
MAX_IDS = 1 << 20

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Each worker caches merged pre-tokens and their IDs, and resets the cache once it exceeds this size.
_MERGE_CACHE_BYTES = 48 * 1024 * 1024
_MERGE_CACHE_SLOTS = 1 << 22


class Vocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        id_to_token = {rank: token for token, rank in ranks.items()}
        if (
            len(id_to_token) < len(ranks)
            or min(id_to_token) < 0
            or max(id_to_token) >= MAX_IDS
        ):
            raise ValueError(
                f"ranks must be distinct, not negative and below {MAX_IDS}"
            )
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._ranks = dict(ranks)
        self._whole = PerfectHash(
            pa.array(list(ranks), pa.large_binary()), np.fromiter(id_to_token, np.int32)
        )
        self._recent: _MergeCache | None = None

    @classmethod
    def load(cls, name: str = DEFAULT_RANK_FILE, folder: str | None = None) -> Self:
        """Load a rank file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        split_offsets = pre_token_bounds(texts)
        pre_tokens = _binary(split_offsets, texts.data).dictionary_encode()
        vocab_ids = self._whole.get(pre_tokens.dictionary).astype(np.int32)
        miss_indices = np.flatnonzero(vocab_ids < 0)
        merged_ids = self._merge_all(pre_tokens.dictionary.take(miss_indices))
        # Pack each pre-token's IDs into one byte string so a single take() gathers the IDs for all texts.
        encodings = pa.concat_arrays(
            [_binary(4 * np.arange(len(vocab_ids) + 1), vocab_ids), merged_ids]
        )
        encoding_indices = np.arange(len(vocab_ids))
        encoding_indices[miss_indices] = len(vocab_ids) + np.arange(len(miss_indices))
        packed = TextBuffer(
            encodings.take(encoding_indices[pre_tokens.indices.to_numpy()])
        )
        bounds = packed.bounds[np.searchsorted(split_offsets, texts.bounds)] // 4
        return pa.ListArray.from_arrays(bounds, packed.data.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of IDs to bytes; null if the list is null or contains a null or unknown ID."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        bounds = sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens, mask=ids.is_null()), b""
        )

    def _merge_all(self, pre_tokens: pa.Array) -> pa.Array:
        if self._recent is None or self._recent.is_full:
            self._recent = _MergeCache(self._ranks)
        return self._recent.packed_ids(pre_tokens.cast(pa.binary())).cast(
            pa.large_binary()
        )


class _MergeCache:
    """Array-backed merge cache, a quarter the size of a dict. Each hash slot points to its latest row."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._rows = np.zeros(_MERGE_CACHE_SLOTS, np.int32)
        self._pre_tokens = self._packed = pa.array([b""])

    @property
    def is_full(self) -> bool:
        return self._pre_tokens.nbytes + self._packed.nbytes > _MERGE_CACHE_BYTES

    def packed_ids(self, pre_tokens: pa.BinaryArray) -> pa.BinaryArray:
        slots = hash_strings(pre_tokens) % _MERGE_CACHE_SLOTS
        rows = self._rows[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._pre_tokens.take(rows), pre_tokens)
        )
        rows[miss_indices] = self._rows[slots[miss_indices]] = len(
            self._packed
        ) + np.arange(len(miss_indices))
        uncached = pre_tokens.take(miss_indices)
        packed = [
            array("i", merge_bytes(pre_token, self._ranks)).tobytes()
            for pre_token in np.asarray(uncached)
        ]
        self._pre_tokens = pa.concat_arrays([self._pre_tokens, uncached])
        self._packed = pa.concat_arrays([self._packed, pa.array(packed, pa.binary())])
        return self._packed.take(rows)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, without special tokens. Null text gives an empty array."""
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)
    encode_udf = chunked_udf(
        lambda texts: broadcast_vocab.value.encode(TextBuffer(texts)), "array<int>"
    )
    return append_struct_fields(
        docs, struct(encode_udf(text_of(text_col)).alias("ids"))
    )


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column; null for a null list or any null or unknown ID."""
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)
    decode_udf = chunked_udf(lambda ids: broadcast_vocab.value.decode(ids), "binary")
    return append_struct_fields(
        docs, struct(decode_udf(column(ids_col).cast("array<long>")).alias("decoded"))
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two."""
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_decode(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_vocab.value.encode(TextBuffer(texts))
        return struct_array(ids=ids, decoded=broadcast_vocab.value.decode(ids))

    return append_struct_fields(
        docs,
        chunked_udf(encode_decode, "ids array<int>, decoded binary")(text_of(text_col)),
    )


def pre_token_bounds(texts: TextBuffer) -> np.ndarray:
    """Return the starting byte offset of each SPLIT_PATTERN match, followed by the final end offset."""
    characters, kinds = texts.characters, texts.kinds
    is_text_start = np.zeros(len(characters) + 1, bool)
    is_text_start[texts.character_bounds] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= kinds[1:] != kinds[:-1]

    # Split off the last character of a non-trailing whitespace run. A space becomes the next pre-token's prefix.
    last_spaces = np.flatnonzero(
        (kinds == SPACE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[characters[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((characters == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction, 1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[characters[positions + offset] == ord(letter)]
        is_boundary[positions + 1] = False
        is_boundary[positions + 1 + len(contraction)] = True
    return texts.byte_offsets[is_boundary]


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all BPE merges to a pre-token, lowest rank then leftmost first, and return the token IDs.

    Segments form a doubly linked list indexed by start offset. Pairs invalidated by an earlier merge
    stay in the heap and are skipped when popped (lazy deletion).
    """
    size, get_rank = len(pre_token), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(pre_token[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pre_token[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_start[start]]])
        start = next_start[start]
    return ids


def _binary(bounds: np.ndarray, content: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
