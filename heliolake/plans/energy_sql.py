"""DuckDB reference queries for :mod:`heliolake.plans.energy`."""

from heliolake.operators.energy import OVERVIEW_SENSORS
from heliolake.plans.shared_sql import ARRIVALS, first_per_key, floor_to, local_time


def _finite_or_null_sql(value: str) -> str:
    return f"if(isfinite({value}), {value}, NULL)"


def _durations_sql(table: str) -> str:
    return f"""(
    SELECT *, lead(event_ms) OVER (PARTITION BY plant_id ORDER BY event_ms) - event_ms AS gap_ms,
        if(gap_ms <= 300000, gap_ms, 0) AS lasted_ms, lasted_ms / 3600000 AS hours
    FROM {first_per_key(table)}
)"""


def _sun_position_sql(records: str) -> str:
    return f"""
WITH almanac AS (
    SELECT r.*, event_ms / 86400000 - 10957.5 AS d, radians({_finite_or_null_sql("latitude")}) AS lat,
        {_finite_or_null_sql("longitude")} AS lon,
        radians({_finite_or_null_sql("coalesce(tilt_deg, 45)")}) AS tilt,
        {_finite_or_null_sql("coalesce(facing_deg, 172)")} AS facing,
        {_finite_or_null_sql("total_radiation::DOUBLE")} AS total,
        {_finite_or_null_sql("diffuse_radiation::DOUBLE")} AS diffuse,
        radians(357.528 + 0.9856003 * d) AS g,
        radians(280.460 + 0.9856474 * d + 1.915 * sin(g) + 0.020 * sin(2 * g)) AS l,
        radians(23.439 - 0.0000004 * d) AS e
    FROM {records} r LEFT JOIN plants USING (plant_id)
), equatorial AS (
    SELECT *, asin(sin(e) * sin(l)) AS decl,
        radians(280.46061837 + 360.98564736629 * d + lon - degrees(atan2(cos(e) * sin(l), cos(l)))) AS h
    FROM almanac
), horizontal AS (
    SELECT *, degrees(asin(sin(lat) * sin(decl) + cos(lat) * cos(decl) * cos(h))) AS a,
        (degrees(atan2(sin(h), cos(h) * sin(lat) - tan(decl) * cos(lat))) + 180) % 360 AS azimuth_deg
    FROM equatorial
), sunlit AS (
    SELECT *, a + if(a >= -0.8333,
            (1013.25 / 1010) * (283 / 288) * (1.02 / 60) / tan(radians(a + 10.3 / (a + 5.11))), 0
        ) AS altitude_deg,
        diffuse + (total - diffuse) * (cos(tilt)
            + sin(tilt) * cos(radians(azimuth_deg - facing)) / tan(radians(nullif(altitude_deg, 0)))
        ) AS unclamped
    FROM horizontal
)"""


_SOLAR_KW = _finite_or_null_sql(
    "solar_flow * 1.033 / 60 * 3.680 * (tsopo::DOUBLE - tsopi::DOUBLE)"
)
_HVAC_KW = _finite_or_null_sql(
    "hvac_flow / 60 * 4.182 * (tco_1::DOUBLE - tci_1::DOUBLE)"
)
_POWER_COLUMNS = f"""
    if(f.seq IS NULL, 0, f.fvfs_sop::DOUBLE) AS solar_flow,
    if(f.seq IS NULL, 0, f.fvfs_c_1::DOUBLE) AS hvac_flow,
    NOT coalesce(psop = 0 AND psos = 0, false) AS solar_active,
    pc_1 IS DISTINCT FROM 0 AS hvac_active,
    if(solar_active, {_SOLAR_KW}, NULL) AS solar,
    if(hvac_active, {_HVAC_KW}, NULL) AS hvac"""

_CONTROLLER_WITH_FLOWS = f"""(
    SELECT c.*, c.event_ms - f.event_ms AS flow_age_ms, {_POWER_COLUMNS}
    FROM {_durations_sql("controller_records")} c
    ASOF LEFT JOIN {first_per_key("flow_records")} f USING (plant_id, event_ms)
)"""

SUN_POSITION = f"""{_sun_position_sql("radiation_records")}
SELECT seq, plant_id, event_ms, altitude_deg, azimuth_deg FROM sunlit
"""

TILTED_IRRADIANCE_FEED = f"""{_sun_position_sql("radiation_records")}
SELECT seq, plant_id, event_ms, if(unclamped < 0, 0, unclamped) AS irradiance FROM sunlit
"""

PLANT_POWER_MONITOR = f"""
WITH arrivals AS {ARRIVALS}, latest AS (
    SELECT source, seq, plant_id, event_ms,
        last_value(if(source = 'controller', seq, NULL) IGNORE NULLS) OVER w AS controller_seq,
        last_value(if(source = 'flow', seq, NULL) IGNORE NULLS) OVER w AS flow_seq
    FROM arrivals WINDOW w AS (PARTITION BY plant_id ORDER BY arrival)
), powers AS (
    SELECT latest.*, controller_seq IS NOT NULL AS started, {_POWER_COLUMNS}
    FROM latest LEFT JOIN controller_records c ON c.seq = controller_seq
    LEFT JOIN flow_records f ON f.seq = flow_seq
)
SELECT source, seq, plant_id, event_ms, started AND solar_active AS solar_active,
    abs(solar) AS solar_kw,
    CASE WHEN NOT (started AND hvac_active) THEN 'inactive'
        WHEN hvac < 0 THEN 'heating' WHEN hvac >= 0 THEN 'cooling' END AS hvac_mode,
    abs(hvac) AS hvac_kw
FROM powers
"""

_OVERVIEW_COLUMNS = [name for _, names in OVERVIEW_SENSORS.values() for name in names]

PLANT_OVERVIEW = f"""
WITH last_records AS (
    SELECT * FROM {ARRIVALS} QUALIFY arrival = max(arrival) OVER (PARTITION BY plant_id, source)
), readings AS (
    SELECT plant_id, unnest({_OVERVIEW_COLUMNS}) AS item, unnest([{", ".join(f"max({name})" for name in _OVERVIEW_COLUMNS)}]) AS x
    FROM last_records GROUP BY plant_id
), powers AS (
    SELECT plant_id, unnest(['solar_power', 'hvac_power']) AS item, unnest([solar_kw, hvac_kw]) AS kw,
        unnest([if(solar_active, 'active', 'inactive'), hvac_mode]) AS mode
    FROM (FROM last_records QUALIFY arrival = max(arrival) OVER (PARTITION BY plant_id))
    JOIN ({PLANT_POWER_MONITOR}) USING (plant_id, source, seq)
)
SELECT plant_id, item, NULL::VARCHAR AS mode, coalesce(
    try_cast(x::VARCHAR AS DECIMAL(38, 1)) || if(ends_with(item, 'radiation'), ' W/m²', ' °C'), '-'
) AS display FROM readings
UNION ALL SELECT plant_id, item, mode, coalesce(printf('%.2f kW', kw), '-') FROM powers
"""

THERMAL_POWER_HISTORY = f"""
SELECT plant_id, event_ms, unnest(['solar', 'hvac']) AS circuit,
    unnest([solar_active, hvac_active]) AS active, unnest([solar, hvac]) AS signed_kw, flow_age_ms
FROM {_CONTROLLER_WITH_FLOWS}
"""

DAILY_SOLAR_ENERGY = f"""
SELECT plant_id, {local_time("event_ms")}::DATE AS local_day,
    coalesce(sum(solar * hours) FILTER (solar > 0), 0) AS gained_kwh,
    coalesce(sum(-solar * hours) FILTER (solar < 0), 0) AS lost_kwh,
    coalesce(sum(lasted_ms) FILTER (solar IS NOT NULL), 0)::BIGINT AS active_ms
FROM {_CONTROLLER_WITH_FLOWS} LEFT JOIN plants USING (plant_id) GROUP BY ALL
"""

HOURLY_HVAC_ENERGY = f"""
SELECT plant_id, {floor_to("event_ms", 3_600_000)} AS hour_ms,
    coalesce(sum(-hvac * hours) FILTER (hvac < 0), 0) AS heating_kwh,
    coalesce(sum(hvac * hours) FILTER (hvac > 0), 0) AS cooling_kwh,
    max(abs(hvac)) AS peak_kw
FROM {_CONTROLLER_WITH_FLOWS} GROUP BY ALL
"""

DAILY_IRRADIATION = f"""
SELECT plant_id, {local_time("event_ms")}::DATE AS local_day,
    sum(greatest({_finite_or_null_sql("total_radiation::DOUBLE")}, 0) * hours) AS total_wh_m2,
    sum(greatest({_finite_or_null_sql("diffuse_radiation::DOUBLE")}, 0) * hours) AS diffuse_wh_m2,
    sum(lasted_ms)::BIGINT AS covered_ms,
    coalesce(sum(lasted_ms) FILTER (sunshine_presence), 0)::BIGINT AS sunshine_ms
FROM {_durations_sql("radiation_records")} LEFT JOIN plants USING (plant_id) GROUP BY ALL
"""

DAILY_TILTED_IRRADIATION = f"""{_sun_position_sql(_durations_sql("radiation_records"))}
SELECT plant_id, {floor_to("event_ms", 86_400_000)} AS day_ms, count(*) AS records,
    sum(greatest(if(altitude_deg < 5, diffuse, unclamped), 0) * hours) AS tilted_wh_m2
FROM sunlit WHERE unclamped IS NOT NULL GROUP BY ALL
"""

# The coefficient of v comes from partial regression: regress u out of y and v, then regress the residuals.
COLLECTOR_RESPONSE_FIT = f"""
WITH samples AS (
    SELECT plant_id, f.fvfs_sop::DOUBLE AS solar_flow, {_SOLAR_KW} AS y,
        total_radiation::DOUBLE AS u, (tsopo::DOUBLE + tsopi::DOUBLE) / 2 - tou::DOUBLE AS v
    FROM {first_per_key("controller_records")} c
    ASOF JOIN {first_per_key("radiation_records")} r USING (plant_id, event_ms)
    ASOF JOIN {first_per_key("flow_records")} f USING (plant_id, event_ms)
    WHERE isfinite(psop) AND psop > 0 AND isfinite(y) AND isfinite(u)
        AND c.event_ms - least(r.event_ms, f.event_ms) <= 300000
        AND tsopo BETWEEN -50 AND 200 AND tsopi BETWEEN -50 AND 200 AND tou BETWEEN -50 AND 200
), leftovers AS (
    SELECT *, y - regr_slope(y, u) OVER p * u AS y_left, v - regr_slope(v, u) OVER p * u AS v_left
    FROM samples WINDOW p AS (PARTITION BY plant_id)
), second AS (
    SELECT *, if(min(u) OVER p < max(u) OVER p AND min(v) OVER p < max(v) OVER p
        AND pow(corr(u, v) OVER p, 2) <= 0.9999, regr_slope(y_left, v_left) OVER p, NULL) AS b
    FROM leftovers WINDOW p AS (PARTITION BY plant_id)
), fitted AS (
    SELECT *, regr_slope(y - b * v, u) OVER (PARTITION BY plant_id) AS a FROM second
)
SELECT plant_id, count(*) AS samples, avg(y - a * u - b * v) AS intercept, max(a) AS per_irradiance,
    max(b) AS per_kelvin, stddev_pop(y - a * u - b * v) AS rmse
FROM fitted GROUP BY plant_id HAVING count(*) >= 10
"""
