"""Word shingle sets for text similarity, with each shingle represented as a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliolake.llm.batches import (
    TextBuffer,
    sizes_to_bounds,
    hash_spans,
    mix64,
    split_at_bounds,
    concat_ranges,
)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(strings: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, deduplicated hashes of each text's ``width``-word shingles.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. A text with fewer than
    ``width`` words yields one shingle of all its words, and a text without words yields none.
    """
    texts = TextBuffer(
        pc.binary_join_element_wise(pc.utf8_lower(strings).cast(pa.string()), "", " ")
    )
    word_bounds = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(texts.data), prepend=False))
    starts, ends = word_bounds[::2], word_bounds[1::2]
    word_counts = np.diff(np.searchsorted(starts, texts.bounds))

    # Zero-pad each text's word hashes so that no shingle crosses into the next text.
    text_offsets = sizes_to_bounds(word_counts + width)
    word_hashes = np.zeros(text_offsets[-1] + width, np.uint64)
    word_hashes[concat_ranges(text_offsets[:-1], word_counts)] = hash_spans(
        texts.data, starts, ends
    )
    rolling_hashes = np.zeros(text_offsets[-1], np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + word_hashes[offset : offset + len(rolling_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix64(
        rolling_hashes[concat_ranges(text_offsets[:-1], shingle_counts)]
    ).view(np.int64)
    bounds = sizes_to_bounds(shingle_counts)
    for text_hashes in split_at_bounds(hashes, bounds):
        text_hashes.sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[bounds] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    return pa.ListArray.from_arrays(
        np.searchsorted(distinct_indices, bounds), hashes[distinct_indices]
    )
