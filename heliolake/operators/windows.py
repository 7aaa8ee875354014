"""Sliding event-time windows and pane-based window aggregation.

A record belongs to many windows, thirty by default, but is not exploded per window before a shuffle.
Instead it stores its range of window indices and is shuffled once per *tile*, a run of consecutive
windows (an hour by default). Only records near a tile boundary are shuffled twice.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from heliolake.functions.numbers import floor_div
from heliolake.functions.times import MINUTE_MS, SECOND_MS
from heliolake.operators.columns import aggregate, derive, derive_once
from heliolake.operators.ordered import Timeline, highest, with_running_aggregates
from heliolake.sensors import MODEL_SENSORS, NEWER, OLDER, PLANT_KEY

# Split a window at the midpoint of its first and last event times, not of its boundaries.
SPLIT_MS = "begin_ms + (end_ms - begin_ms) div 2"

_WINDOW_LENGTHS_PER_TILE = 6


@dataclass(frozen=True)
class Sliding:
    """Half-open windows of ``size_ms``. The window with index k starts at ``k * slide_ms``."""

    size_ms: int = 10 * MINUTE_MS
    slide_ms: int = 20 * SECOND_MS

    def __post_init__(self):
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def overlap(self) -> int:
        """The maximum number of windows a record can belong to."""
        return math.ceil(self.size_ms / self.slide_ms)

    def first(self, time_ms: str) -> str:
        """Return SQL for the index of the first window that ends after ``time_ms``."""
        return f"({floor_div(f'{time_ms} - {self.size_ms}L', self.slide_ms)} + 1)"

    def last(self, time_ms: str) -> str:
        """Return SQL for the index of the last window that starts at or before ``time_ms``."""
        return floor_div(time_ms, self.slide_ms)

    def unique_id(self, key: str) -> str:
        """Return SQL for a time-ordered bigint id built from an integer key and ``window_start_ms``.

        The window index and key are bit-packed. If either is out of range, the id is a negative hash.
        """
        window_index = f"(window_start_ms div {self.slide_ms})"
        in_range = f"{key} BETWEEN 0 AND {2**31 - 1} AND {window_index} BETWEEN 0 AND {2**32 - 1}"
        hashed_id = f"xxhash64({key}, {window_index}) | shiftleft(1L, 63)"
        return f"if({in_range}, shiftleft({window_index}, 31) + {key}, {hashed_id})"


@dataclass(frozen=True)
class Windowed:
    """Records assigned to the windows with indices ``_first`` through ``_last``.

    ``order`` sorts the records within a window; ``_first`` is non-decreasing in that order. ``times`` is
    cheap to read and contains the keys and ``event_ms`` of these records, possibly along with others.
    """

    rows: DataFrame
    times: DataFrame
    sliding: Sliding
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def window_id(self) -> tuple[str, ...]:
        """The columns that identify a window in every result."""
        return (*self.keys, "window_start_ms")

    @property
    def pane_id(self) -> tuple[str, ...]:
        """The columns that identify a pane: the records that belong to exactly the same windows."""
        return (*self.keys, "_first", "_last")

    def carrying(self, *columns: str) -> "Windowed":
        """Select the given SQL expressions plus the key, event time, sort and window range columns."""
        required_columns = dict.fromkeys(
            (*self.keys, "event_ms", *self.order, "_first", "_last")
        )
        return replace(self, rows=self.rows.selectExpr(*required_columns, *columns))

    def in_tiles(
        self, rows: DataFrame, window_lengths: int = _WINDOW_LENGTHS_PER_TILE
    ) -> DataFrame:
        """Explode to one row per overlapping ``_tile``, clamping the window range to that tile."""
        tile_width = window_lengths * self.sliding.overlap
        tiles_sql = f"sequence({floor_div('_first', tile_width)}, {floor_div('_last', tile_width)})"
        return derive(
            rows.selectExpr("*", f"explode({tiles_sql}) AS _tile"),
            _first=f"greatest(_first, _tile * {tile_width})",
            _last=f"least(_last, _tile * {tile_width} + {tile_width - 1})",
        )

    def in_windows(self, rows: DataFrame) -> DataFrame:
        """Explode to one row per window, adding ``window_start_ms``."""
        slide_sql = f"{self.sliding.slide_ms}L"
        starts_sql = f"sequence(_first * {slide_sql}, _last * {slide_sql}, {slide_sql})"
        return rows.selectExpr("*", f"explode({starts_sql}) AS window_start_ms")


def assign_event_time_windows(
    records: DataFrame,
    window_spec: Sliding = Sliding(),
    keys: Sequence[str] = PLANT_KEY,
) -> Windowed:
    """Assign each record to all windows that cover its event time, however late it arrived."""
    rows = derive(
        records,
        _first=window_spec.first("event_ms"),
        _last=window_spec.last("event_ms"),
    )
    return Windowed(rows, records, window_spec, tuple(keys), ("event_ms", "seq"))


def assign_closed_windows(
    records: DataFrame,
    watermarks: DataFrame,
    timeline: Timeline,
    window_spec: Sliding = Sliding(),
) -> Windowed:
    """Assign each record to the windows that were open when it arrived and have since closed.

    A window closes when a record with the same key arrives with an event time at or past its end.
    ``timeline`` defines the arrival order. ``watermarks`` holds each key's maximum event time before
    these records (``previous_mark_ms``) and after them (``mark_ms``).
    """
    with_running_max = with_running_aggregates(
        records, timeline.fitted_to(records), _newest=highest("event_ms")
    )
    rows = derive(
        with_running_max.join(watermarks, list(timeline.keys)),
        _first=window_spec.first("greatest(_newest, previous_mark_ms)"),
        _last=f"least({window_spec.last('event_ms')}, {window_spec.first('mark_ms')} - 1)",
    )
    assigned = rows.where("_first <= _last").select(*records.columns, "_first", "_last")
    return Windowed(assigned, records, window_spec, timeline.keys, timeline.order)


def merge_panes(
    windowed: Windowed, pane_aggs: Mapping[str, str], window_aggs: Mapping[str, str]
) -> DataFrame:
    """Pre-aggregate records by pane, then merge the partial aggregates into windows.

    Both steps also compute ``begin_ms`` and ``end_ms``, the minimum and maximum event time. A tile has
    a fixed number of panes, regardless of how often a plant reports.
    """
    panes = aggregate(
        windowed.rows,
        windowed.pane_id,
        begin_ms="min(event_ms)",
        end_ms="max(event_ms)",
        **pane_aggs,
    )
    tiled_panes = windowed.in_tiles(panes).repartition(*windowed.keys, "_tile")
    return aggregate(
        windowed.in_windows(tiled_panes),
        (*windowed.window_id, "_tile"),
        begin_ms="min(begin_ms)",
        end_ms="max(end_ms)",
        **window_aggs,
    ).drop("_tile")


def find_missing_series(
    windowed: Windowed, sensors: Mapping[str, str] = MODEL_SENSORS
) -> DataFrame:
    """Return windows where a sensor has no reading in one or both halves, with the missing series names."""
    pane_aggs, window_aggs, missing_exprs = {}, {}, {}
    for name, column in sensors.items():
        for half, agg_fn, comparison_op in ((OLDER, "min", "<"), (NEWER, "max", ">=")):
            series = f"{name}_{half}"
            pane_aggs[series] = f"{agg_fn}(if({column} IS NULL, null, event_ms))"
            window_aggs[series] = f"{agg_fn}({series})"
            missing_exprs[series] = (
                f"if({series} {comparison_op} split_ms, null, '{series}')"
            )
    windows = derive(merge_panes(windowed, pane_aggs, window_aggs), split_ms=SPLIT_MS)
    missing_sql = f"array_compact(array({', '.join(missing_exprs[series] for series in sorted(missing_exprs))}))"
    return (
        derive_once(windows, _absent=missing_sql)
        .where("size(_absent) > 0")
        .selectExpr(
            *windowed.window_id,
            "begin_ms",
            "end_ms",
            "size(_absent) AS missing_count",
            "array_join(_absent, ',') AS missing",
        )
    )
