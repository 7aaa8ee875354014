"""DuckDB SQL equivalents of the queries in :mod:`heliolake.plans.series`."""

from heliolake.plans.shared_sql import (
    ARRIVALS,
    VALID_MESSAGES,
    RECORDS,
    explode_fields,
    first_per_key,
    floor_to,
    local_time,
    valid_messages,
)
from heliolake.sensors import CONTROLLER_FLOATS, MODEL_SENSORS, SOURCE_FLOATS

UNION_RECORDS = f"SELECT * EXCLUDE (source_rank, arrived_at) FROM {RECORDS}"

_MODEL_COLUMNS = ", ".join(
    f"{column} AS '{name}'" for name, column in MODEL_SENSORS.items()
)

SELECT_SENSORS = f"""
SELECT sensor, seq, plant_id, event_ms, x::VARCHAR::DOUBLE AS reading
FROM (UNPIVOT {RECORDS} ON {_MODEL_COLUMNS} INTO NAME sensor VALUE x)
"""

LOCAL_TIMES = f"""
SELECT seq, plant_id, event_ms / 1000 AS timestamp_s,
    strftime(wall, '%d.%m.%Y %H:%M:%S') AS local_text, strftime(wall, '%H:%M:%S') AS local_clock,
    ((epoch_ms(wall) - event_ms) // 1000)::INT AS utc_offset_s
FROM (
    SELECT *, {local_time("event_ms")} AS wall FROM radiation_records LEFT JOIN plants USING (plant_id)
)
"""


def _zero_if_unmatched(alias: str, *columns: str) -> str:
    return ", ".join(
        f"if({alias}.seq IS NULL, 0, {alias}.{column}) AS {column}"
        for column in columns
    )


ASOF_ALIGN = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY event_ms, source_rank, seq) AS step
    FROM {RECORDS}
)
SELECT o.source, o.seq, o.plant_id, o.event_ms,
    {_zero_if_unmatched("c", "psop", "psos", "pc_1", "tsopo", "tsopi", "tco_1", "tci_1")},
    {_zero_if_unmatched("r", "total_radiation")}, {_zero_if_unmatched("f", "fvfs_sop", "fvfs_c_1")}
FROM ordered o
ASOF LEFT JOIN (FROM ordered WHERE source = 'controller') c USING (plant_id, step)
ASOF LEFT JOIN (FROM ordered WHERE source = 'radiation') r USING (plant_id, step)
ASOF LEFT JOIN (FROM ordered WHERE source = 'flow') f USING (plant_id, step)
"""

_MEDIANS = ", ".join(
    f"""CASE WHEN count({name}) OVER five < 5 THEN NULL
        WHEN bool_or(isnan({name})) OVER five THEN 'NaN'::FLOAT
        ELSE quantile_disc({name}, 0.5) OVER five END AS {name}"""
    for name in CONTROLLER_FLOATS
)

ROLLING_MEDIAN = f"""
SELECT seq, plant_id, nth_value(event_ms, 3) OVER five AS event_ms, {_MEDIANS}
FROM controller_records WINDOW five AS (PARTITION BY plant_id ORDER BY seq ROWS 4 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY seq) > 5
"""


def _buffers(messages: str, window_size: int) -> str:
    return f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY seq) AS step FROM {messages}
), cells AS (
    SELECT topic, sensor, kind, text, step + age AS closing, age,
        if(kind IN ('integer', 'number'), try_cast(text AS DOUBLE), NULL) AS x
    FROM {explode_fields("numbered")}, range({window_size}) ages(age)
), summaries AS (
    SELECT topic, closing, sensor, max(kind) FILTER (age = {window_size - 1}) AS oldest_kind,
        if(count(x) = {window_size}, median(x), NULL) AS number,
        if(count(*) FILTER (kind = 'boolean') = {window_size},
            2 * count(*) FILTER (text = 'true') >= {window_size}, NULL) AS flag
    FROM cells WHERE closing > {window_size} GROUP BY ALL HAVING oldest_kind IS NOT NULL
), buffers AS (
    SELECT s.*, last.seq, middle.event_ms FROM summaries s
    JOIN numbered last ON last.topic = s.topic AND last.step = closing
    JOIN numbered middle ON middle.topic = s.topic AND middle.step = closing - {window_size} + 3
)"""


ROLLING_MEDIAN_TYPED = f"""{_buffers(VALID_MESSAGES, 4)}
SELECT seq, topic, event_ms, sensor,
    if(oldest_kind = 'integer', trunc(number), NULL)::BIGINT AS whole,
    if(oldest_kind = 'integer', NULL, number) AS fractional, flag
FROM buffers WHERE number IS NOT NULL OR flag IS NOT NULL
"""

ROLLING_MEDIAN_FEED = f"""{_buffers(valid_messages("NOT ends_with(topic, '_rolling_median')"), 5)}
SELECT seq, topic || '_rolling_median' AS topic, event_ms, sensor,
    if(oldest_kind = 'integer', trunc(number), number) AS median_number, flag AS median_flag
FROM buffers
"""

FRESHNESS_HISTORY = f"""
SELECT source, seq, plant_id, event_ms, greatest(mark_ms, 0) AS previous_mark_ms,
    epoch_us(arrived_at) // 1000 - event_ms AS lag_ms
FROM {ARRIVALS} WHERE event_ms > previous_mark_ms
"""

LATE_RECORDS = f"""
SELECT source, seq, plant_id, event_ms, mark_ms,
    len([k FOR k IN range(1, 31) IF {floor_to("event_ms", 20_000)} + 20000 * k <= mark_ms])::INT
        AS missed_windows
FROM {ARRIVALS} WHERE event_ms < mark_ms
"""

REPORTING_GAPS = f"""
WITH gaps AS (
    SELECT source, plant_id,
        lag(event_ms) OVER (PARTITION BY source, plant_id ORDER BY event_ms) AS from_ms,
        event_ms AS to_ms
    FROM {RECORDS} QUALIFY to_ms - from_ms > 300000
)
SELECT g.*, count(r.seq) AS other_records
FROM gaps g LEFT JOIN {RECORDS} r ON r.plant_id = g.plant_id AND r.source <> g.source
    AND r.event_ms > from_ms AND r.event_ms < to_ms
GROUP BY ALL
"""

CHILLER_EDGES = f"""
SELECT plant_id, event_ms, seq, if(request, 'on', 'off') AS edge,
    event_ms - lag(event_ms) OVER (PARTITION BY plant_id ORDER BY event_ms) AS since_ms
FROM (
    SELECT *, coalesce(cch_1, false) AS request FROM {first_per_key("controller_records")}
    QUALIFY request <> lag(request, 1, false) OVER (PARTITION BY plant_id ORDER BY event_ms)
)
"""

CHILLER_RUNS = f"""
WITH marked AS (
    SELECT *, coalesce(lag(cch_1) OVER w AND event_ms - lag(event_ms) OVER w <= 300000, false) AS goes_on
    FROM {first_per_key("controller_records")} WINDOW w AS (PARTITION BY plant_id ORDER BY event_ms)
), started AS (
    SELECT *, max(if(goes_on, NULL, event_ms)) OVER (PARTITION BY plant_id ORDER BY event_ms) AS start_ms
    FROM marked WHERE cch_1
)
SELECT plant_id, start_ms, max(event_ms) AS end_ms, count(*) AS records,
    avg(tsh0::DOUBLE) FILTER (isfinite(tsh0)) AS mean_hot,
    arg_max(tsc0::DOUBLE, event_ms) FILTER (isfinite(tsc0))
        - arg_min(tsc0::DOUBLE, event_ms) FILTER (isfinite(tsc0)) AS cold_change
FROM started GROUP BY ALL
"""


def _sky_state_cte(order_by: str, time_expr: str, hold: int) -> str:
    return f"""
WITH RECURSIVE steps AS (
    SELECT *, {time_expr} AS clock, if(isnan(total_radiation), NULL, total_radiation <= 5) AS dark,
        row_number() OVER (PARTITION BY plant_id ORDER BY {order_by}) AS step
    FROM radiation_records
), switches AS (
    SELECT plant_id, min(step) AS step, arg_min(clock, step) AS clock, true AS state
    FROM steps WHERE dark GROUP BY plant_id
    UNION ALL
    SELECT s.plant_id, min(s.step), arg_min(s.clock, s.step), s.dark
    FROM switches p JOIN steps s ON s.plant_id = p.plant_id AND s.step > p.step
        AND s.dark <> p.state AND s.clock > p.clock + {hold}
    GROUP BY s.plant_id, s.dark
), nights AS (
    SELECT s.*, coalesce(p.state, false) AS night, coalesce(p.step, 0) AS since
    FROM steps s ASOF LEFT JOIN switches p USING (plant_id, step)
), sky AS (
    SELECT n.*, NOT coalesce(d.sunshine_presence, false) AS cloudy
    FROM nights n ASOF LEFT JOIN (FROM nights WHERE NOT night) d USING (plant_id, step)
)"""


DAY_NIGHT_PERIODS = f"""{_sky_state_cte("event_ms, seq", "event_ms", 60_000)}
SELECT plant_id, row_number() OVER (PARTITION BY plant_id ORDER BY since) AS period_no, night,
    min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS records
FROM nights GROUP BY plant_id, since, night
"""

CLOUD_STATE = f"""{_sky_state_cte("event_ms, seq", "event_ms", 60_000)}
SELECT seq, plant_id, event_ms, night, cloudy FROM sky
"""

PLANT_STATE_MONITOR = f"""{_sky_state_cte("seq", "epoch_us(arrived_at)", 60_000_000)}
SELECT * FROM (
    SELECT plant_id, 'night' AS flag, seq, event_ms, night AS new_state FROM sky
    UNION ALL SELECT plant_id, 'cloudy', seq, event_ms, cloudy FROM sky
    UNION ALL SELECT plant_id, 'fan', seq, event_ms, coalesce(cch_1, false) FROM controller_records
) QUALIFY new_state <> lag(new_state, 1, flag = 'cloudy') OVER (PARTITION BY plant_id, flag ORDER BY seq)
"""

_FLOAT_READINGS = " UNION ALL ".join(
    f"SELECT plant_id, event_ms, unnest({list(names)}) AS sensor, unnest([{', '.join(names)}]) AS x"
    f" FROM {first_per_key(f'{source}_records')}"
    for source, names in SOURCE_FLOATS.items()
)

SENSOR_HEALTH = f"""
WITH readings AS (
    SELECT *, {floor_to("event_ms", 86_400_000)} AS day_ms, if(isfinite(x), x, NULL) AS level
    FROM ({_FLOAT_READINGS})
), breaks AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER w OR event_ms - lag(event_ms) OVER w > 300000 AS opens
    FROM readings WINDOW w AS (PARTITION BY plant_id, day_ms, sensor ORDER BY event_ms)
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY plant_id, day_ms, sensor ORDER BY event_ms) AS run
    FROM breaks
), timed AS (
    SELECT *, event_ms - min(event_ms) OVER (PARTITION BY plant_id, day_ms, sensor, run) AS lasted FROM runs
)
SELECT plant_id, day_ms, sensor, count(*) AS records, count(*) - count(x) AS null_values,
    count(x) - count(level) AS non_finite,
    count(*) FILTER (sensor LIKE 't%' AND sensor <> 'total_radiation' AND (level < -50 OR level > 200))
        AS implausible,
    max(if(level IS NULL, lasted, 0)) AS longest_dead_ms, max(if(level IS NULL, 0, lasted)) AS longest_flat_ms
FROM timed GROUP BY ALL
"""
