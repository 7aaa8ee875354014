"""NumPy and Arrow helpers for vectorised text processing in size-limited chunks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
OTHER, LETTER, NUMBER, SPACE = range(4)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TextBuffer:
    """Contiguous string buffer. String ``i`` is ``data[bounds[i]:bounds[i + 1]]``; nulls become empty."""

    def __init__(self, strings: pa.Array):
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        self.data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    @cached_property
    def characters(self) -> np.ndarray:
        """Unicode code points of the entire buffer."""
        return np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")

    @cached_property
    def leads(self) -> np.ndarray:
        """Boolean mask of the bytes that start a UTF-8 character."""
        return self.data & 0xC0 != 0x80

    @cached_property
    def byte_offsets(self) -> np.ndarray:
        """Start offset of each character in ``data``, followed by the final end offset."""
        return np.flatnonzero(np.append(self.leads, True))

    @cached_property
    def character_bounds(self) -> np.ndarray:
        """``bounds`` converted to character offsets."""
        return np.searchsorted(self.byte_offsets, self.bounds)

    @cached_property
    def kinds(self) -> np.ndarray:
        """Unicode class of each character: LETTER, NUMBER, SPACE or OTHER."""
        counts = np.bincount(self.characters)
        code_points = np.flatnonzero(counts)
        unique_chars = pa.array(map(chr, code_points), pa.string())
        kind_lookup = np.full(len(counts), OTHER, np.uint8)
        kind_lookup[code_points[np.asarray(pc.utf8_is_alpha(unique_chars))]] = LETTER
        kind_lookup[code_points[np.asarray(pc.utf8_is_numeric(unique_chars))]] = NUMBER
        kind_lookup[np.intersect1d(code_points, _WHITE_SPACE)] = SPACE
        return kind_lookup.take(self.characters)


def iter_chunks[T: (pa.Array, pa.RecordBatch)](rows: T) -> Iterator[T]:
    """Yield consecutive chunks of at most CHUNK_BYTES. An oversized row gets its own chunk."""
    if len(rows) > 1 and rows.nbytes > CHUNK_BYTES:
        yield from iter_chunks(rows[: len(rows) // 2])
        yield from iter_chunks(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_at_bounds(values: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the slice of ``values`` between each pair of consecutive bounds."""
    return (values[start:end] for start, end in pairwise(bounds.tolist()))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - sizes_to_bounds(sizes)[:-1], sizes
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in eight-byte blocks."""
    n_blocks = np.maximum(1, (ends - starts + 7) // 8)
    offsets = np.repeat(starts, n_blocks) + 8 * concat_ranges(
        np.zeros_like(starts), n_blocks
    )
    remaining = np.repeat(ends, n_blocks) - offsets
    unaligned_view = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    blocks = unaligned_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(blocks + remaining.astype(np.uint64) * _GOLDEN_RATIO),
        sizes_to_bounds(n_blocks)[:-1],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    buffer = TextBuffer(strings)
    return hash_spans(buffer.data, buffer.bounds[:-1], buffer.bounds[1:])


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
