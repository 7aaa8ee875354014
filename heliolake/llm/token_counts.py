"""Per-section and per-field token counts that add up to the document's total.

Encoding sections separately produces different tokens from those a model sees. Each document is therefore
encoded once, each token is mapped to its character span, and the spans are joined to the sections by
overlap. The join is a binary search over sorted spans within the task, so tokens are never shuffled. A
token that overlaps several sections is assigned to exactly one, according to the attribution rule:

- ``largest``: the section with the largest character overlap
- ``first``: the section whose overlap starts first
- ``last``: the section whose overlap ends last

Ties go to the section listed first. All functions add the same columns:

- ``n_tokens``: the total token count; 0 for null or empty text
- ``sections``: each section's ``name``, ``start`` and ``end`` (code points, end exclusive) and ``n_tokens``
- ``n_crossing``: the number of tokens that overlap multiple sections
- ``n_unassigned``: the number of tokens that overlap no section
"""

import re
from collections.abc import Callable, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct

from heliolake.llm.batches import (
    TextBuffer,
    sizes_to_bounds,
    concat_ranges,
    struct_array,
)
from heliolake.llm.bpe import Vocabulary
from heliolake.llm.frames import (
    broadcast_model,
    column,
    chunked_udf,
    text_of,
    append_struct_fields,
)

AttributionRule = Literal["largest", "first", "last"]

# Matches include their trailing punctuation and whitespace.
SENTENCE_PATTERN = r"[^.!?\n]+[.!?\s]*"
LINE_PATTERN = r"[^\n]+\n*"

_SPANS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_RESULT_SCHEMA = (
    "n_tokens long, n_crossing long, n_unassigned long,"
    " sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


def count_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SENTENCE_PATTERN,
    text_col: str = "text",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Attribute tokens to the matches of a Python regular expression. Section names are null."""
    find_matches = re.compile(pattern).finditer

    def find_sections(batch: pa.StructArray) -> pa.ListArray:
        spans_per_text = [
            [match.span() for match in find_matches(text)]
            for text in batch.field("text").to_pylist()
        ]
        starts, ends = (
            np.array([span for spans in spans_per_text for span in spans], np.int64)
            .reshape(-1, 2)
            .T
        )
        spans = struct_array(
            name=pa.nulls(len(starts), pa.string()), start=starts, end=ends
        )
        return pa.ListArray.from_arrays(
            sizes_to_bounds(np.fromiter(map(len, spans_per_text), np.int64)), spans
        )

    return _add_token_counts(
        docs, vocabulary, struct(text_of(text_col).alias("text")), find_sections, rule
    )


def count_by_span(
    docs: DataFrame,
    vocabulary: Vocabulary,
    spans_col: str,
    text_col: str = "text",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Attribute tokens to an array of (name, start, end) spans, which may overlap and be in any order.

    Spans are clipped to the text. A span that is null, reversed or missing a bound gets no tokens, and a
    null array yields no sections.
    """
    return _count_with_spans(
        docs, vocabulary, text_of(text_col), column(spans_col), rule
    )


def count_by_field(
    df: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Concatenate columns, such as a prompt and its answer, and attribute the resulting tokens to them.

    Null fields are treated as empty. Tokens entirely within a separator are unassigned.
    """
    spans, start = [], lit(0)
    for name in fields:
        end = start + length(text_of(name))
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(text_of, fields))
    return _count_with_spans(df, vocabulary, text, array(*spans), rule)


def _count_with_spans(
    df: DataFrame,
    vocabulary: Vocabulary,
    text: Column,
    spans: Column,
    rule: AttributionRule,
) -> DataFrame:
    inputs = struct(text.alias("text"), spans.cast(_SPANS_SCHEMA).alias("spans"))
    return _add_token_counts(
        df, vocabulary, inputs, lambda batch: batch.field("spans"), rule
    )


def _add_token_counts(
    df: DataFrame,
    vocabulary: Vocabulary,
    inputs: Column,
    get_sections: Callable[[pa.StructArray], pa.ListArray],
    rule: AttributionRule,
) -> DataFrame:
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"rule must be one of {get_args(AttributionRule)}, not {rule!r}"
        )
    broadcast_vocabulary = broadcast_model(df.sparkSession, vocabulary)

    def attribute_batch(batch: pa.StructArray) -> pa.StructArray:
        return _attribute_tokens(
            broadcast_vocabulary.value,
            TextBuffer(batch.field("text")),
            get_sections(batch),
            rule,
        )

    return append_struct_fields(
        df, chunked_udf(attribute_batch, _RESULT_SCHEMA)(inputs)
    )


def _attribute_tokens(
    vocabulary: Vocabulary,
    texts: TextBuffer,
    sections: pa.ListArray,
    rule: AttributionRule,
) -> pa.StructArray:
    token_ids = vocabulary.encode(texts)
    token_starts, token_ends = _character_spans(vocabulary, texts, token_ids.values)
    sections_per_text = sections.value_lengths().fill_null(0).to_numpy()
    names, raw_starts, raw_ends = sections.flatten().flatten()
    text_offsets = np.repeat(texts.character_bounds[:-1], sections_per_text)
    text_lengths = np.repeat(np.diff(texts.character_bounds), sections_per_text)
    starts = text_offsets + np.clip(
        raw_starts.fill_null(len(texts.data)).to_numpy(), 0, text_lengths
    )
    ends = text_offsets + np.clip(raw_ends.fill_null(0).to_numpy(), 0, text_lengths)

    first_token_indices = np.searchsorted(token_ends, starts, side="right")
    overlap_counts = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token_indices, 0
    )
    token_indices = concat_ranges(first_token_indices, overlap_counts)
    section_indices = np.repeat(np.arange(len(starts)), overlap_counts)
    sections_per_token = np.bincount(token_indices, minlength=len(token_starts))

    is_crossing = sections_per_token[token_indices] > 1
    token_indices = token_indices[is_crossing]
    section_indices = section_indices[is_crossing]
    overlap_starts = np.maximum(token_starts[token_indices], starts[section_indices])
    overlap_ends = np.minimum(token_ends[token_indices], ends[section_indices])
    order = np.lexsort(
        (
            {
                "largest": overlap_starts - overlap_ends,
                "first": overlap_starts,
                "last": -overlap_ends,
            }[rule],
            token_indices,
        )
    )
    rejected_sections = section_indices[order][
        np.diff(token_indices[order], prepend=-1) == 0
    ]
    assigned_counts = overlap_counts - np.bincount(
        rejected_sections, minlength=len(starts)
    )

    token_bounds = token_ids.offsets.to_numpy().astype(np.int64)
    sections_with_counts = struct_array(
        name=names, start=raw_starts, end=raw_ends, n_tokens=assigned_counts
    )
    return struct_array(
        n_tokens=np.diff(token_bounds),
        n_crossing=np.diff(
            np.searchsorted(np.flatnonzero(sections_per_token > 1), token_bounds)
        ),
        n_unassigned=np.diff(
            np.searchsorted(np.flatnonzero(sections_per_token == 0), token_bounds)
        ),
        sections=pa.ListArray.from_arrays(
            sizes_to_bounds(sections_per_text), sections_with_counts
        ),
    )


def _character_spans(
    vocabulary: Vocabulary, texts: TextBuffer, token_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span. Tokens that split a multi-byte character all include it."""
    byte_bounds = sizes_to_bounds(
        pc.binary_length(vocabulary.tokens).take(token_ids).to_numpy()
    )
    cumulative_chars = np.cumsum(texts.leads, dtype=np.int32)
    return cumulative_chars[byte_bounds[:-1]].astype(np.int64) - 1, cumulative_chars[
        byte_bounds[1:] - 1
    ].astype(np.int64)
