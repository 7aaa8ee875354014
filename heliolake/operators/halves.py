"""Split windows into older and newer halves as input for the machine-state model."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliolake.functions.numbers import (
    float_to_decimal_double,
    finite_or_null,
    format_double_array,
)
from heliolake.functions.text import literal
from heliolake.operators import tiles
from heliolake.operators.columns import aggregate, derive, derive_once, explode_rows_sql
from heliolake.operators.measures import means
from heliolake.operators.tiles import Members, KernelResults, Windows
from heliolake.operators.windows import SPLIT_MS, Windowed, merge_panes
from heliolake.sensors import MODEL_SENSORS, MODEL_SERIES, NEWER, OLDER
from heliolake.sizing import broadcast_if_small


@dataclass(frozen=True)
class Summary:
    """A statistic over a half-window's finite readings, implemented for both regular and dense tiles.

    ``over_tile`` takes a column of readings and its window members and returns one value (or NaN) per window.
    ``from_tallies`` is a SQL aggregate over one row per distinct reading ``x``, with its count ``k``, the sort
    keys of its ``first`` and ``last`` occurrence, and the half-window's ``mean``.
    """

    over_tile: Callable[[np.ndarray, Members], np.ndarray]
    from_tallies: str


MEAN = Summary(means, "max(mean)")

# The operator log uses uppercase names for the flow sensors.
_REPORT_LABELS = {"fvfs_sop": "FVFS_SOP", "fvfs_sos": "FVFS_SOS"}


def bounds(windowed: Windowed) -> DataFrame:
    """Return each window's event-time range and midpoint, with its total and older-half record counts."""
    windowed = windowed.carrying()

    def aggregate_dense_tiles(rows: DataFrame) -> DataFrame:
        segments_df, splits_df = _split_panes_at_midpoints(windowed, rows)
        counts_df = aggregate(
            segments_df,
            (*windowed.pane_id, "_piece"),
            k="count(*)",
            event_ms="min(event_ms)",
        )
        return aggregate(
            windowed.in_windows(counts_df).join(splits_df, list(windowed.window_id)),
            (*windowed.window_id, "begin_ms", "end_ms", "split_ms"),
            records="sum(k)",
            older_records="sum(if(event_ms < split_ms, k, 0))",
        )

    schema = "begin_ms bigint, end_ms bigint, split_ms bigint, records bigint, older_records bigint"
    return tiles.summarise(windowed, _bounds_kernel, schema, aggregate_dense_tiles)


def pack_half_windows(
    windowed: Windowed,
    sensors: Mapping[str, str] = MODEL_SENSORS,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Collect each sensor's non-null readings into arrays for the newer (``_t1``) and older (``_t2``) half.

    A window is ``complete`` if no array would be empty. Incomplete windows are returned without readings.
    ``only`` restricts which arrays are returned; the others still count toward completeness.
    """
    windowed = _with_readings(windowed, sensors)
    output_series = [
        series
        for series in _get_series_names(sensors)
        if only is None or series in only
    ]
    kernel = partial(_pack_kernel, sensors=tuple(sensors), returned=output_series)
    array_fields = ", ".join(f"{series} array<double>" for series in output_series)
    schema = f"begin_ms bigint, end_ms bigint, complete boolean, {array_fields}"
    return tiles.summarise(windowed, kernel, schema)


def filter_complete_windows(packed_df: DataFrame) -> DataFrame:
    """Keep the packed windows in which every sensor has a reading in both halves."""
    return packed_df.where("complete").drop("complete")


def summarise_halves(
    windowed: Windowed,
    summaries: Mapping[str, tuple[str, Summary]],
    sensors: Mapping[str, str] = MODEL_SENSORS,
) -> DataFrame:
    """Return ``end_ms`` and statistics over finite readings, for complete windows where all are defined.

    ``summaries`` maps each output column to a series, such as ``tou_t1``, and the statistic to compute.
    """
    windowed = _with_readings(windowed, sensors)
    series_funcs = [
        (series, summary.over_tile) for series, summary in summaries.values()
    ]
    kernel = partial(_summaries, sensors=tuple(sensors), wanted=series_funcs)
    schema = ", ".join(["end_ms bigint", *(f"{name} double" for name in summaries)])
    aggregate_dense_tiles = partial(
        _summarise_from_value_counts, windowed, tuple(sensors), summaries
    )
    return tiles.summarise(windowed, kernel, schema, aggregate_dense_tiles).dropna(
        subset=list(summaries)
    )


def mean_shifts(
    windowed: Windowed, sensors: Mapping[str, str] = MODEL_SENSORS
) -> DataFrame:
    """Compute each sensor's change in mean between halves, for windows where all means are finite."""
    summaries = {series: (series, MEAN) for series in _get_series_names(sensors)}
    unpivot_sql = explode_rows_sql(
        {
            "sensor": literal(name),
            "older_mean": f"{name}_{OLDER}",
            "newer_mean": f"{name}_{NEWER}",
        }
        for name in sensors
    )
    wide_df = summarise_halves(windowed, summaries, sensors)
    return derive(
        wide_df.selectExpr(*windowed.window_id, unpivot_sql),
        shift="newer_mean - older_mean",
    )


def unpivot_series(
    packed_df: DataFrame,
    id_columns: Sequence[str],
    series: Sequence[str] = MODEL_SERIES,
) -> DataFrame:
    """Unpivot to one row per window and array, with the ``series`` name and its ``readings``."""
    unpivot_sql = explode_rows_sql(
        {"series": literal(name), "readings": name} for name in series
    )
    return packed_df.selectExpr(*id_columns, unpivot_sql)


def melt(
    packed_df: DataFrame,
    id_columns: Sequence[str],
    series: Sequence[str] = MODEL_SERIES,
) -> DataFrame:
    """Drop null and NaN readings, then explode to one row per reading with its position after filtering."""
    valid_readings_sql = "filter(readings, reading -> reading <> double('nan'))"
    return unpivot_series(packed_df, id_columns, series).selectExpr(
        *id_columns, "series", f"posexplode({valid_readings_sql}) AS (pos, reading)"
    )


def with_report(packed_df: DataFrame) -> DataFrame:
    """Add ``lines``, the operator log text for each packed window, dropping windows with null bounds."""
    lines = ["concat('begin ', string(begin_ms), ' end ', string(end_ms))"]
    for series in MODEL_SERIES:
        sensor, _, half = series.rpartition("_")
        label = f"{_REPORT_LABELS.get(sensor, sensor)}_{half}"
        lines.append(
            f"concat('{label}: ', coalesce({format_double_array(series)}, 'null'))"
        )
    valid_df = packed_df.where("begin_ms IS NOT NULL AND end_ms IS NOT NULL")
    return derive_once(valid_df, lines=f"array({', '.join(lines)})")


def _get_series_names(sensors: Sequence[str]) -> list[str]:
    return [f"{name}_{half}" for half in (NEWER, OLDER) for name in sensors]


def _get_sensor_name(series: str) -> str:
    return series.rpartition("_")[0]


def _with_readings(windowed: Windowed, sensors: Mapping[str, str]) -> Windowed:
    return windowed.carrying(
        *(f"{float_to_decimal_double(raw)} AS {name}" for name, raw in sensors.items())
    )


def _split_panes_at_midpoints(
    windowed: Windowed, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their segment index ``_piece``, and each window's event-time range and midpoint.

    Each pane is split into segments at the midpoints of its windows. All records in a segment then fall in
    the same half of every window, so they can be pre-aggregated before being replicated per window.
    """
    window_id = list(windowed.window_id)
    pane_id = list(windowed.pane_id)
    splits_df = broadcast_if_small(
        derive(merge_panes(replace(windowed, rows=rows), {}, {}), split_ms=SPLIT_MS)
    )
    panes_df = aggregate(rows, pane_id, low="min(event_ms)", high="max(event_ms)")
    spanning_df = (
        windowed.in_windows(panes_df)
        .join(splits_df, window_id)
        .where("low < split_ms AND split_ms <= high")
    )
    pane_splits_df = broadcast_if_small(
        aggregate(spanning_df, pane_id, _cuts="collect_set(split_ms)")
    )
    segment_sql = "array_size(filter(_cuts, cut -> cut <= event_ms))"
    return (
        derive(rows.join(pane_splits_df, pane_id, "left"), _piece=segment_sql),
        splits_df,
    )


def _summarise_from_value_counts(
    windowed: Windowed,
    sensors: Sequence[str],
    summaries: Mapping[str, tuple[str, Summary]],
    rows: DataFrame,
) -> DataFrame:
    # Readings are quantised, so their cardinality stays low even in a dense segment.
    segments_df, splits_df = _split_panes_at_midpoints(windowed, rows)
    unpivot_sql = explode_rows_sql(
        {"sensor": literal(name), "raw": name} for name in sensors
    )
    readings_df = derive(
        segments_df.selectExpr("*", unpivot_sql).where("raw IS NOT NULL"),
        x=finite_or_null("raw"),
    )
    sort_key = f"struct({', '.join(windowed.order)})"
    segment_counts_df = aggregate(
        readings_df,
        (*windowed.pane_id, "_piece", "sensor", "x"),
        k="count(*)",
        event_ms="min(event_ms)",
        first=f"min({sort_key})",
        last=f"max({sort_key})",
    )
    window_keys = (*windowed.window_id, "end_ms")
    suffix_sql = f"if(event_ms < split_ms, '_{OLDER}', '_{NEWER}')"
    joined_df = windowed.in_windows(segment_counts_df).join(
        splits_df, list(windowed.window_id)
    )
    value_counts_df = aggregate(
        derive(joined_df, series=f"concat(sensor, {suffix_sql})"),
        (*window_keys, "series", "x"),
        k="if(x IS NULL, 0, sum(k))",
        first="if(x IS NULL, null, min(first))",
        last="if(x IS NULL, null, max(last))",
    )
    over_half = f"OVER (PARTITION BY {', '.join(window_keys)}, series)"
    agg_exprs = dict.fromkeys(summary.from_tallies for _, summary in summaries.values())
    aliases = {expr: f"_summary_{index}" for index, expr in enumerate(agg_exprs)}
    half_stats_df = aggregate(
        derive(
            value_counts_df,
            mean=f"try_divide(sum(k * x) {over_half}, sum(k) {over_half})",
        ),
        (*window_keys, "series"),
        **{alias: expr for expr, alias in aliases.items()},
    )
    pivot_exprs = {
        name: f"max(if(series = {literal(series)}, {aliases[summary.from_tallies]}, null))"
        for name, (series, summary) in summaries.items()
    }
    wide_df = aggregate(half_stats_df, window_keys, _halves="count(*)", **pivot_exprs)
    return wide_df.where(f"_halves = {2 * len(sensors)}").drop("_halves")


class _MidpointSplit:
    """Computes each window's event-time range and splits its members at the midpoint."""

    def __init__(self, windows: Windows):
        self._windows = windows
        self._times = windows.column("event_ms")
        self.records = windows.members()
        times = self._times[self.records.rows]
        self.begin = self.records.reduce(np.minimum, times)
        self.end = self.records.reduce(np.maximum, times)
        self.split = self.begin + (self.end - self.begin) // 2

    def is_older(self, members: Members) -> np.ndarray:
        return self._times[members.rows] < members.repeat(self.split[members.windows])

    def series(self, sensors: Sequence[str]) -> tuple[dict[str, Members], np.ndarray]:
        """Return the non-null members of each series, and a mask of windows with readings in every series."""
        halves = {}
        for sensor in sensors:
            members = self._windows.members(self._windows.present(sensor))
            older_mask = self.is_older(members)
            halves |= {
                f"{sensor}_{NEWER}": members.where(~older_mask),
                f"{sensor}_{OLDER}": members.where(older_mask),
            }
        non_empty_windows = np.concatenate([half.windows for half in halves.values()])
        return halves, np.bincount(
            non_empty_windows, minlength=len(self._windows)
        ) == len(halves)


def _bounds_kernel(windows: Windows) -> KernelResults:
    splitter = _MidpointSplit(windows)
    records = splitter.records
    older_counts = records.count(splitter.is_older(records))
    yield records.windows, [
        splitter.begin,
        splitter.end,
        splitter.split,
        records.counts,
        older_counts,
    ]


def _pack_kernel(
    windows: Windows, sensors: Sequence[str], returned: Sequence[str]
) -> KernelResults:
    splitter = _MidpointSplit(windows)
    halves, complete = splitter.series(sensors)
    arrays = []
    for series in returned:
        half = halves[series]
        output_mask = complete[half.windows]
        lengths = np.zeros(len(windows) + 1, np.int32)
        lengths[half.windows + 1] = half.counts * output_mask
        readings = windows.column(_get_sensor_name(series))[
            half.rows[half.repeat(output_mask)]
        ]
        arrays.append(
            pa.ListArray.from_arrays(lengths.cumsum(dtype=np.int32), readings)
        )
    yield np.arange(len(windows)), [splitter.begin, splitter.end, complete, *arrays]


def _summaries(
    windows: Windows, sensors: Sequence[str], wanted: Sequence[tuple[str, Summary]]
) -> KernelResults:
    splitter = _MidpointSplit(windows)
    halves, complete = splitter.series(sensors)
    columns = []
    for series, summary_func in wanted:
        readings = windows.column(_get_sensor_name(series))
        half = halves[series]
        finite_mask = np.isfinite(readings)[half.rows]
        half = half if finite_mask.all() else half.where(finite_mask)
        column = np.full(len(windows), np.nan)
        column[half.windows] = summary_func(readings, half)
        columns.append(column[complete])
    yield np.flatnonzero(complete), [splitter.end[complete], *columns]
