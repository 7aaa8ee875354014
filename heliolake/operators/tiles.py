"""Vectorised sliding-window computations, partitioned by tile.

Spark shuffles and sorts the records by key and tile. A task then locates the records of many
overlapping windows at once by index arithmetic, which is several times cheaper than updating thirty
aggregation buffers per reading. Tile sizes are checked first to detect skew. A tile too large for one task
uses a fallback that gives the same result: where possible a regular aggregation, which reduces dense data
before the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliolake.operators.windows import Windowed, assign_event_time_windows
from heliolake.sizing import broadcast_if_small, fits_one_task, get_max_group_rows

_READINGS_PER_CHUNK = 250_000


@dataclass(frozen=True)
class Members:
    """Row indices grouped by window: ``windows[i]`` has ``counts[i]`` entries at offset ``starts[i]``."""

    rows: np.ndarray
    windows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, windows: np.ndarray, counts: np.ndarray) -> "Members":
        """Split row indices into consecutive groups sized by ``counts``, dropping empty windows."""
        non_empty = counts > 0
        return cls(
            rows,
            windows[non_empty],
            (np.cumsum(counts) - counts)[non_empty],
            counts[non_empty],
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count, per window, the members for which ``mask`` is true."""
        return np.add.reduceat(mask, self.starts, dtype=np.int64)

    def where(self, mask: np.ndarray) -> "Members":
        """Keep the members for which ``mask`` is true."""
        return Members.of(self.rows[mask], self.windows, self.count(mask))

    def reduce(self, function: np.ufunc, member_values: np.ndarray) -> np.ndarray:
        """Reduce per-member values to one value per window."""
        return function.reduceat(member_values, self.starts)

    def repeat(self, window_values: np.ndarray) -> np.ndarray:
        """Repeat each window's value once per member."""
        return np.repeat(window_values, self.counts)


class Windows:
    """A chunk of non-empty windows, indexed from 0, and their sorted records."""

    def __init__(
        self,
        records: pa.RecordBatch,
        first: np.ndarray,
        last: np.ndarray,
        ids: np.ndarray,
    ):
        self._records = records
        self._first = first
        self._last = last
        self._ids = ids

    def __len__(self) -> int:
        return len(self._ids)

    def column(self, name: str) -> np.ndarray:
        """Return a column as a NumPy array; null floats become NaN."""
        return self._records[name].to_numpy(zero_copy_only=False)

    def present(self, name: str) -> np.ndarray:
        """Return a boolean mask of the column's non-null values."""
        return self._records[name].is_valid().to_numpy(zero_copy_only=False)

    def members(self, mask: np.ndarray | None = None) -> Members:
        """Return each window's row indices in order, optionally filtered by ``mask``."""
        row_indices = (
            np.arange(len(self._first)) if mask is None else np.flatnonzero(mask)
        )
        last = self._last[row_indices]
        last_cummax = np.maximum.accumulate(last)
        starts = np.searchsorted(last_cummax, self._ids)
        counts = np.maximum(
            np.searchsorted(self._first[row_indices], self._ids, "right") - starts, 0
        )
        positions = np.arange(counts.sum()) + np.repeat(
            starts - np.cumsum(counts) + counts, counts
        )
        members = Members.of(row_indices[positions], np.arange(len(self)), counts)
        if np.array_equal(last, last_cummax):
            return members
        # A late record is sorted among newer records, so exclude it from their later windows.
        return members.where(
            last[positions] >= members.repeat(self._ids[members.windows])
        )


# Pairs of window indices and output columns, with one value per window in each column.
KernelResults = Iterator[tuple[np.ndarray, Sequence[np.ndarray | pa.Array]]]
Kernel = Callable[[Windows], KernelResults]
# Computes a result from records with ``_first`` and ``_last`` columns.
TileStrategy = Callable[[DataFrame], DataFrame]
WindowFunction = Callable[[pd.DataFrame], pd.DataFrame | None]


def summarise(
    windowed: Windowed,
    kernel: Kernel,
    schema: str,
    skew_strategy: TileStrategy | None = None,
) -> DataFrame:
    """Run ``kernel`` over the tiles and return the window id columns plus those declared in ``schema``.

    Without a ``skew_strategy``, oversized tiles are split into tiles one window long. Each record is then
    shuffled twice, and a task holds the records of at most two windows at a time.
    """
    key_fields = [windowed.rows.schema[key] for key in windowed.keys]
    output_schema = StructType(
        [*key_fields, *StructType.fromDDL(f"window_start_ms bigint, {schema}")]
    )
    map_fn = partial(
        _run_kernel,
        kernel=kernel,
        keys=windowed.keys,
        slide_ms=windowed.sliding.slide_ms,
    )
    tile_keys = (*windowed.keys, "_tile")

    def process_tiles(tiled: DataFrame) -> DataFrame:
        ordered = tiled.repartition(*tile_keys).sortWithinPartitions(
            *tile_keys, *windowed.order
        )
        return ordered.mapInArrow(
            partial(map_fn, schema=to_arrow_schema(output_schema)), output_schema
        )

    def split_and_process_tiles(rows: DataFrame) -> DataFrame:
        return process_tiles(windowed.in_tiles(rows, window_lengths=1))

    return _dispatch_by_tile_size(
        windowed, process_tiles, skew_strategy or split_and_process_tiles
    )


def apply_window(
    windowed: Windowed, function: WindowFunction, schema: StructType | str
) -> DataFrame:
    """Apply ``function`` to each window's sorted records and concatenate the results.

    The records include ``window_start_ms``. Data is partitioned by window, and because the function
    receives a whole window, each one must fit in a task's memory.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    window_id = windowed.window_id
    map_fn = partial(
        _apply_window_function,
        function=function,
        window_id=window_id,
        schema=to_arrow_schema(output_schema),
    )
    exploded = (
        windowed.in_windows(windowed.rows)
        .drop("_first", "_last")
        .repartition(*window_id)
    )
    return exploded.sortWithinPartitions(*window_id, *windowed.order).mapInArrow(
        map_fn, output_schema
    )


def _dispatch_by_tile_size(
    windowed: Windowed, default_strategy: TileStrategy, skew_strategy: TileStrategy
) -> DataFrame:
    tiled = windowed.in_tiles(windowed.rows)
    if fits_one_task(windowed.times):
        return default_strategy(tiled)
    tile_keys = [*windowed.keys, "_tile"]
    sizes = (
        windowed.in_tiles(
            assign_event_time_windows(windowed.times, windowed.sliding).rows
        )
        .groupBy(tile_keys)
        .count()
    )
    skewed_tiles = sizes.where(
        f"count > {get_max_group_rows(tiled.sparkSession)}"
    ).select(tile_keys)
    if skewed_tiles.isEmpty():
        return default_strategy(tiled)
    skewed_tiles = broadcast_if_small(skewed_tiles)
    skewed_results = skew_strategy(
        tiled.join(skewed_tiles, tile_keys, "left_semi").drop("_tile")
    )
    return default_strategy(
        tiled.join(skewed_tiles, tile_keys, "left_anti")
    ).unionByName(skewed_results)


def _run_kernel(
    batches: Iterator[pa.RecordBatch],
    kernel: Kernel,
    keys: Sequence[str],
    slide_ms: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for records, starts in _rebatch_by_group(batches, (*keys, "_tile")):
        # Offset each tile's window ids into consecutive ranges so the tiles can be processed together.
        first = records["_first"].to_numpy()
        last = records["_last"].to_numpy()
        tile_widths = np.maximum.reduceat(last, starts) - first[starts] + 1
        row_counts = np.diff(starts, append=len(records))
        offsets = np.repeat(
            np.cumsum(tile_widths) - tile_widths - first[starts], row_counts
        )
        first, last = first + offsets, last + offsets
        last_cummax = np.maximum.accumulate(last)
        for ids in _chunk_window_ids(first, last):
            start_rows = np.searchsorted(last_cummax, ids)
            row_slice = slice(start_rows[0], np.searchsorted(first, ids[-1], "right"))
            for window_indices, columns in kernel(
                Windows(records[row_slice], first[row_slice], last[row_slice], ids)
            ):
                key_columns = [
                    records[key].take(start_rows[window_indices]) for key in keys
                ]
                start_ms = (
                    ids[window_indices] - offsets[start_rows[window_indices]]
                ) * slide_ms
                yield pa.record_batch([*key_columns, start_ms, *columns], schema=schema)


def _chunk_window_ids(first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """Split the ids of all non-empty windows into chunks whose readings fit in the CPU cache."""
    num_bins = last.max() + 2
    row_counts = np.cumsum(
        np.bincount(first, minlength=num_bins)
        - np.bincount(last + 1, minlength=num_bins)
    )
    ids = np.flatnonzero(row_counts)
    chunk_indices = np.cumsum(row_counts[ids]) // _READINGS_PER_CHUNK
    return np.split(ids, np.flatnonzero(np.diff(chunk_indices)) + 1)


def _apply_window_function(
    batches: Iterator[pa.RecordBatch],
    function: WindowFunction,
    window_id: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for records, starts in _rebatch_by_group(batches, window_id):
        pdf = records.to_pandas()
        bounds = zip(starts, [*starts[1:], len(pdf)])
        results = (
            function(pdf.iloc[start:end].reset_index(drop=True))
            for start, end in bounds
        )
        non_empty = [result for result in results if result is not None and len(result)]
        if non_empty:
            yield pa.RecordBatch.from_pandas(
                pd.concat(non_empty), schema, preserve_index=False
            )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries, yielding each with its group start offsets."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = _find_group_starts(batch, columns)[-1]
        if last_group_start:
            complete_groups = pa.concat_batches([*pending, batch[:last_group_start]])
            yield complete_groups, _find_group_starts(complete_groups, columns)
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        complete_groups = pa.concat_batches(pending)
        yield complete_groups, _find_group_starts(complete_groups, columns)


def _find_group_starts(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    codes = [
        pc.dictionary_encode(batch[name], "encode").indices.to_numpy()
        for name in columns
    ]
    return np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
