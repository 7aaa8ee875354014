"""Statistics of finite sensor readings: exact per window, approximate over long time ranges."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heliolake.functions.numbers import finite_or_null, floor_to, is_finite
from heliolake.functions.text import literal
from heliolake.functions.times import DAY_MS
from heliolake.operators import tiles
from heliolake.operators.columns import aggregate, derive, explode_rows_sql
from heliolake.operators.measures import (
    DECILE_SHARES,
    DECILES,
    MOMENTS,
    RANGE_AND_SPREAD,
    Measures,
)
from heliolake.operators.records import LAG_MS
from heliolake.operators.tiles import KernelResults, Windows
from heliolake.operators.windows import Windowed, merge_panes
from heliolake.sensors import PLANT_KEY


def unpivot_finite_readings(
    records: DataFrame, id_columns: Sequence[str], sensors: Sequence[str]
) -> DataFrame:
    """Return one row per record and finite reading: the ``sensor`` and its value ``x`` as a double."""
    unpivot_sql = explode_rows_sql(
        {"sensor": literal(name), "x": f"double({name})"} for name in sensors
    )
    return records.selectExpr(*id_columns, unpivot_sql).where(is_finite("x"))


def aggregate_by_sensor(
    records: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Return one row per key and sensor with a finite reading: ``n`` and the aggregates of ``{x}``.

    Sensors are aggregated in wide format and unpivoted afterwards to avoid exploding the input rows.
    """
    aggregates = {"n": "count({x})", **aggregates}
    wide = aggregate(
        derive(records, **{sensor: finite_or_null(sensor) for sensor in sensors}),
        keys,
        **{
            f"{s}__{name}": sql.format(x=s)
            for s in sensors
            for name, sql in aggregates.items()
        },
    )
    unpivot_sql = explode_rows_sql(
        {"sensor": literal(s), **{name: f"{s}__{name}" for name in aggregates}}
        for s in sensors
    )
    return wide.selectExpr(*keys, unpivot_sql).where("n > 0")


def aggregate_by_window(
    windowed: Windowed, sensors: Sequence[str], measures: Measures
) -> DataFrame:
    """Return one row per window and sensor with a finite reading: ``n`` and the measures."""
    windowed = windowed.carrying(*sensors)

    def aggregate_from_panes(rows: DataFrame) -> DataFrame:
        summaries = measures.from_panes(_to_windowed_readings(windowed, rows, sensors))
        return summaries.select(*windowed.window_id, "sensor", "n", *measures.names)

    schema = ", ".join(
        ["sensor string, n bigint", *(f"{name} double" for name in measures.names)]
    )
    kernel = partial(
        _long_format_kernel, sensors=tuple(sensors), compute=measures.over_tile
    )
    return tiles.summarise(windowed, kernel, schema, aggregate_from_panes)


def matrix(windowed: Windowed, sensors: Sequence[str]) -> DataFrame:
    """Return one row per window with all moments and deciles as ``<sensor>__<statistic>`` float columns.

    ``max_readings`` is the largest number of readings that any one sensor has in the window.
    """
    windowed = windowed.carrying(*sensors)
    stat_names = (*MOMENTS.names, *DECILES.names)
    aliases = {"minimum": "min", "maximum": "max"}
    stat_exprs = {
        f"{sensor}__{aliases.get(name, name)}": f"float(by_sensor['{sensor}'].{name})"
        for sensor in sensors
        for name in stat_names
    }

    def aggregate_from_panes(rows: DataFrame) -> DataFrame:
        readings = _to_windowed_readings(windowed, rows, sensors)
        window_id = list(windowed.window_id)
        sensor_stats = aggregate(
            MOMENTS.from_panes(readings).join(
                DECILES.from_panes(readings), [*window_id, "sensor", "n"]
            ),
            window_id,
            max_readings="max(n)",
            by_sensor=f"map_from_entries(collect_list(struct(sensor, struct({', '.join(stat_names)}))))",
        )
        window_stats = merge_panes(replace(windowed, rows=rows), {}, {}).join(
            sensor_stats, window_id, "left"
        )
        return derive(
            window_stats, max_readings="coalesce(max_readings, 0L)", **stat_exprs
        ).drop("by_sensor")

    stats_ddl = ", ".join(f"{name} float" for name in stat_exprs)
    schema = f"begin_ms bigint, end_ms bigint, max_readings bigint, {stats_ddl}"
    kernel = partial(
        _wide_format_kernel,
        sensors=tuple(sensors),
        computations=(MOMENTS.over_tile, DECILES.over_tile),
    )
    return tiles.summarise(windowed, kernel, schema, aggregate_from_panes)


def pooled(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge two :data:`RANGE_AND_SPREAD` results computed over disjoint sets of records."""
    keys = [
        name for name in stored.columns if name not in ("n", *RANGE_AND_SPREAD.names)
    ]
    sum_squares_within = "sum(coalesce(stddev * stddev, 0D) * (n - 1))"
    sum_squares_between = "pow(max(mean) - min(mean), 2) * min(n) * max(n) / sum(n)"
    return aggregate(
        stored.unionByName(added),
        keys,
        n="sum(n)",
        minimum="min(minimum)",
        maximum="max(maximum)",
        mean="if(min(mean) = max(mean), min(mean), sum(mean * n) / sum(n))",
        stddev=f"sqrt(try_divide({sum_squares_within} + {sum_squares_between}, sum(n) - 1))",
    )


def estimate_daily_deciles(
    records: DataFrame, sensors: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each sensor's deciles per UTC day across all plants, using bounded-size sketches."""
    percentiles_sql = (
        f"percentile_approx({{x}}, {DECILE_SHARES}, {round(1 / rank_error)})"
    )
    with_day = derive(records, day_ms=floor_to("event_ms", DAY_MS))
    return (
        aggregate_by_sensor(with_day, ["day_ms"], sensors, estimates=percentiles_sql)
        .selectExpr(
            "day_ms", "sensor", "n", "posexplode(estimates) AS (index, estimate)"
        )
        .selectExpr("day_ms", "sensor", "index + 1 AS decile", "n", "estimate")
    )


def estimate_lag_quantiles(records: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 delivery lag per source and plant."""
    percentiles_sql = (
        f"percentile_approx(lag_ms, array(0.5D, 0.95D, 0.99D), {round(1 / rank_error)})"
    )
    return aggregate(
        derive(records, lag_ms=LAG_MS),
        ("source", *PLANT_KEY),
        n="count(*)",
        min_lag_ms="min(lag_ms)",
        max_lag_ms="max(lag_ms)",
        p50_ms=f"{percentiles_sql}[0]",
        p95_ms=f"{percentiles_sql}[1]",
        p99_ms=f"{percentiles_sql}[2]",
    )


def _to_windowed_readings(
    windowed: Windowed, rows: DataFrame, sensors: Sequence[str]
) -> Windowed:
    return replace(
        windowed, rows=unpivot_finite_readings(rows, windowed.pane_id, sensors)
    )


def _long_format_kernel(
    windows: Windows, sensors: Sequence[str], compute: Callable
) -> KernelResults:
    for sensor in sensors:
        readings = windows.column(sensor)
        members = windows.members(np.isfinite(readings))
        columns = [pa.array(c, mask=np.isnan(c)) for c in compute(readings, members)]
        yield members.windows, [
            pa.repeat(sensor, len(members.windows)),
            members.counts,
            *columns,
        ]


def _wide_format_kernel(
    windows: Windows, sensors: Sequence[str], computations: Sequence[Callable]
) -> KernelResults:
    all_members = windows.members()
    event_times = windows.column("event_ms")[all_members.rows]
    max_readings = np.zeros(len(windows), np.int64)
    columns = []
    for sensor in sensors:
        readings = windows.column(sensor)
        members = windows.members(np.isfinite(readings))
        max_readings[members.windows] = np.maximum(
            max_readings[members.windows], members.counts
        )
        for values in (
            values for compute in computations for values in compute(readings, members)
        ):
            column = np.full(len(windows), np.nan, np.float32)
            column[members.windows] = values
            columns.append(pa.array(column, mask=np.isnan(column)))
    time_bounds = [
        all_members.reduce(ufunc, event_times) for ufunc in (np.minimum, np.maximum)
    ]
    yield all_members.windows, [*time_bounds, max_readings, *columns]
