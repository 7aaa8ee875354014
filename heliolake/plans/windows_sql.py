"""DuckDB SQL equivalents of the queries in :mod:`heliolake.plans.windows`."""

from heliolake.plans.shared_sql import ARRIVALS, RECORDS, floor_to
from heliolake.sensors import (
    CONTROLLER_TEMPERATURES,
    FLOW_SENSORS,
    MODEL_SENSORS,
    MODEL_SERIES,
    STATISTICS_SENSORS,
)


def _assign_windows(relation: str) -> str:
    start_expr = f"{floor_to('event_ms', 20_000)} - 20000 * unnest(range(30))"
    return f"(SELECT *, {start_expr} AS window_start_ms FROM {relation})"


def _assign_halves(windowed_relation: str) -> str:
    return f"""(
    SELECT *, min(event_ms) OVER w AS begin_ms, max(event_ms) OVER w AS end_ms,
        begin_ms + (end_ms - begin_ms) // 2 AS split_ms, if(event_ms < split_ms, 't2', 't1') AS half
    FROM {windowed_relation} WINDOW w AS (PARTITION BY plant_id, window_start_ms)
)"""


def _pack_series(windowed_relation: str, order_by: str) -> str:
    list_exprs = ", ".join(
        f"list({column}::VARCHAR::DOUBLE ORDER BY {order_by})"
        f" FILTER (half = '{half}' AND {column} IS NOT NULL) AS {name}_{half}"
        for half in ("t1", "t2")
        for name, column in MODEL_SENSORS.items()
    )
    return f"""(
    SELECT plant_id, window_start_ms, begin_ms, end_ms, {list_exprs} FROM {_assign_halves(windowed_relation)} GROUP BY ALL
)"""


def _unpivot_readings(relation: str, sensors: tuple[str, ...]) -> str:
    return f"""(
    SELECT seq, plant_id, event_ms, sensor, raw::DOUBLE AS x
    FROM (UNPIVOT {relation} ON {", ".join(sensors)} INTO NAME sensor VALUE raw) WHERE isfinite(raw)
)"""


_WINDOWED_RECORDS = _assign_windows(RECORDS)
_CLOSED_WINDOW_RECORDS = f"""(
    SELECT * FROM {_assign_windows(ARRIVALS)}
    QUALIFY window_start_ms + 600000 <= max(event_ms) OVER (PARTITION BY plant_id)
        AND coalesce(mark_ms < window_start_ms + 600000, true)
)"""
_IS_COMPLETE = " AND ".join(f"{series} IS NOT NULL" for series in MODEL_SERIES)
_MISSING_SERIES = ", ".join(
    f"if({series} IS NULL, '{series}', NULL)" for series in MODEL_SERIES
)
_WINDOW_READINGS = _assign_windows(_unpivot_readings(RECORDS, STATISTICS_SENSORS))

WINDOW_BOUNDS = f"""
SELECT plant_id, window_start_ms, begin_ms, end_ms, split_ms, count(*) AS records,
    count(*) FILTER (half = 't2') AS older_records
FROM {_assign_halves(_WINDOWED_RECORDS)} GROUP BY ALL
"""

WINDOW_PACKING_FEED = f"SELECT * FROM {_pack_series(_CLOSED_WINDOW_RECORDS, 'arrival')} WHERE {_IS_COMPLETE}"

HALF_WINDOW_BACKFILL = f"SELECT * FROM {_pack_series(_WINDOWED_RECORDS, 'event_ms, seq')} WHERE {_IS_COMPLETE}"

INCOMPLETE_WINDOWS = f"""
SELECT plant_id, window_start_ms, begin_ms, end_ms, count(*)::INT AS missing_count,
    string_agg(series, ',' ORDER BY series) AS missing
FROM (SELECT *, unnest([{_MISSING_SERIES}]) AS series FROM {_pack_series(_WINDOWED_RECORDS, "seq")})
WHERE series IS NOT NULL GROUP BY ALL
"""

_MODEL_COLUMNS = ", ".join(
    f"{column} AS '{name}'" for name, column in MODEL_SENSORS.items()
)

HALF_WINDOW_MEAN_SHIFT = f"""
SELECT plant_id, window_start_ms, sensor,
    avg(raw::VARCHAR::DOUBLE) FILTER (half = 't2') AS older_mean,
    avg(raw::VARCHAR::DOUBLE) FILTER (half = 't1') AS newer_mean, newer_mean - older_mean AS shift
FROM (UNPIVOT {_assign_halves(_WINDOWED_RECORDS)} ON {_MODEL_COLUMNS} INTO NAME sensor VALUE raw)
WHERE isfinite(raw) GROUP BY plant_id, window_start_ms, sensor
QUALIFY count(shift) OVER (PARTITION BY plant_id, window_start_ms) = {len(MODEL_SENSORS)}
"""

WINDOW_STATS = f"""
SELECT plant_id, window_start_ms, sensor, count(*) AS n, min(x) AS minimum, max(x) AS maximum,
    avg(x) AS mean, stddev_samp(x) AS stddev,
    if(minimum < maximum AND n > 2,
        avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2), NULL) AS skewness,
    if(minimum < maximum AND n > 3,
        ((n + 1) * (avg(d ** 4) / avg(d ** 2) ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)),
        NULL) AS kurtosis
FROM (
    SELECT *, x - avg(x) OVER (PARTITION BY plant_id, window_start_ms, sensor) AS d
    FROM {_WINDOW_READINGS}
) GROUP BY plant_id, window_start_ms, sensor
"""

_DECILES = {
    f"percentile_{p}": f"quantile_cont(x, {p / 100})" for p in range(10, 100, 10)
}

WINDOW_DECILES = f"""
SELECT plant_id, window_start_ms, sensor, count(*) AS n,
    {", ".join(f"{decile} AS {name}" for name, decile in _DECILES.items())}
FROM {_WINDOW_READINGS} GROUP BY ALL
"""

_STATISTICS = {"min": "minimum", "max": "maximum"} | {
    name: name for name in ("mean", "stddev", "skewness", "kurtosis", *_DECILES)
}
_PIVOT_COLUMNS = ", ".join(
    f"max(if(sensor = '{sensor}', {column}, NULL))::FLOAT AS {sensor}__{name}"
    for sensor in STATISTICS_SENSORS
    for name, column in _STATISTICS.items()
)

WINDOW_STATS_MATRIX = f"""
SELECT plant_id, window_start_ms, begin_ms, end_ms, coalesce(max(n), 0) AS max_readings, {_PIVOT_COLUMNS}
FROM ({WINDOW_BOUNDS}) LEFT JOIN ({WINDOW_STATS}) USING (plant_id, window_start_ms)
LEFT JOIN ({WINDOW_DECILES}) USING (plant_id, window_start_ms, sensor, n) GROUP BY ALL
"""

WINDOW_STATS_STREAM = f"""
SELECT plant_id, window_start_ms, sensor, count(*) AS n, min(x) AS minimum, max(x) AS maximum,
    avg(x) AS mean, stddev_samp(x) AS stddev
FROM {_assign_windows(_unpivot_readings("flow_records", FLOW_SENSORS))} GROUP BY ALL
"""

# The initial watermark is the Unix epoch, so windows that end at or before it are already closed.
WATERMARKED_RADIATION_STATS = f"""
WITH radiation_records AS (
    FROM main.radiation_records WHERE event_ms BETWEEN 0 AND epoch_us(arrived_at) // 1000 + 60000
)
SELECT * FROM ({WINDOW_STATS})
WHERE ends_with(sensor, 'radiation')
    AND window_start_ms + 600000 <= (SELECT max(event_ms) - 60000 FROM radiation_records)
"""

WINDOW_FUNCTION_SPIKES = f"""
SELECT seq, sensor, plant_id, {floor_to("event_ms", 600_000)} AS window_start_ms, event_ms,
    x AS reading, median(x) OVER (PARTITION BY plant_id, window_start_ms, sensor) AS window_median
FROM {_unpivot_readings("controller_records", CONTROLLER_TEMPERATURES)} QUALIFY abs(x - window_median) > 25
"""

# Approximate quantiles have no single expected value, so these return sorted values to check them against.
SORTED_DAILY_READINGS = f"""
SELECT {floor_to("event_ms", 86_400_000)} AS day_ms, sensor, list(x ORDER BY x) AS ordered
FROM {_unpivot_readings(RECORDS, STATISTICS_SENSORS)} GROUP BY ALL
"""

SORTED_LAGS = f"""
SELECT source, plant_id, list_sort(list(epoch_us(arrived_at) // 1000 - event_ms)) AS ordered
FROM {RECORDS} GROUP BY ALL
"""
