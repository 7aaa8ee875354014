"""DuckDB SQL equivalents of the queries in :mod:`heliolake.plans.views`."""

from heliolake.plans.shared_sql import (
    VALID_MESSAGES,
    explode_fields,
    floor_to,
    local_time,
    valid_messages,
)

_ATRIUM_MESSAGES = valid_messages(
    r"regexp_full_match(topic, 'prod\.[^.]*\.atrium\.temperatures')"
)
_ONE_DECIMAL = "round(try_cast(text AS DECIMAL(38, 18)), 1)::VARCHAR"
_UNIT_SUFFIX = "if(unit <> '', ' ' || unit, '')"
_SUBSCRIBER_JOINED_AT = "TIMESTAMPTZ '2024-03-31 12:00:00+00'"

_READINGS = f"""(
    SELECT *, if(kind IN ('integer', 'number'), try_cast(text AS DOUBLE), NULL) AS reading,
        CASE WHEN kind = 'string' THEN text
            WHEN kind = 'boolean' THEN if(text = 'true', 'True', 'False')
            WHEN reading = floor(reading) THEN try_cast(text AS DECIMAL(38, 0))::VARCHAR
            ELSE {_ONE_DECIMAL} END AS display
    FROM {explode_fields(VALID_MESSAGES)} JOIN sensor_catalog USING (sensor)
    WHERE kind IN ('integer', 'number', 'boolean', 'string')
)"""

LATEST_VALUE_CACHE = f"""
SELECT topic, seq, event_ms / 1000 AS timestamp_s, value_json AS data_json
FROM {VALID_MESSAGES} QUALIFY seq = max(seq) OVER (PARTITION BY topic)
"""

# The serialized envelope is omitted because the same JSON value has many valid serializations.
ENVELOPE_COUNTS = f"""
SELECT seq, topic, event_ms / 1000 AS timestamp_s, count(*)::INT AS field_count,
    count(*) FILTER (kind = 'null')::INT AS null_count
FROM {explode_fields(VALID_MESSAGES)} GROUP BY ALL
"""

PLANT_SENSOR_PANEL = f"""
SELECT system_name, sensor, seq, topic, event_ms, unit, display
FROM {_READINGS} QUALIFY seq = max(seq) OVER (PARTITION BY system_name, sensor)
"""

FRESHNESS_MONITOR = f"""
SELECT system_name, event_ms AS mark_ms, seq, topic, epoch_us(arrived_at) // 1000 - event_ms AS lag_ms
FROM {VALID_MESSAGES} WHERE event_ms > 0
QUALIFY row_number() OVER (PARTITION BY system_name ORDER BY event_ms DESC, seq) = 1
"""

SNAPSHOT_THEN_TAIL = f"""
SELECT if(arrived_at > {_SUBSCRIBER_JOINED_AT}, 'sensor_values', 'sensor_values_cache') AS event_name,
    seq, topic, event_ms, value_json AS data_json
FROM {VALID_MESSAGES} QUALIFY arrived_at > {_SUBSCRIBER_JOINED_AT} OR seq = max(seq) OVER (PARTITION BY topic, event_name)
"""

LOOKUP_LATEST = f"""
SELECT r.seq AS request_seq, r.topic, m.seq AS message_seq, m.event_ms, m.value_json AS data_json,
    if(m.seq IS NULL, 'topic not available', NULL) AS error
FROM api_events r LEFT JOIN {VALID_MESSAGES} m ON m.topic = r.topic AND m.arrived_at <= r.arrived_at
WHERE r.kind = 'lookup' QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY m.seq DESC) = 1
"""

READINGS_WITH_UNITS = f"""
SELECT seq, sensor, topic, event_ms, reading, unit, display || {_UNIT_SUFFIX} AS display FROM {_READINGS}
"""

UNCATALOGUED_SENSORS = f"""
SELECT sensor, if(count(seq) = 0, 'silent', 'uncatalogued') AS finding, count(seq) AS messages,
    count(DISTINCT topic) AS topics, max(event_ms) AS last_event_ms
FROM {explode_fields(VALID_MESSAGES)} seen FULL JOIN sensor_catalog listed USING (sensor)
WHERE seen.sensor IS NULL OR listed.sensor IS NULL GROUP BY sensor
"""

ATRIUM_PANEL = f"""
SELECT system_name, sensor, seq, {_ONE_DECIMAL} || {_UNIT_SUFFIX} AS display,
    strftime({local_time("newest_ms")}, '%d.%m.%Y %H:%M:%S') AS updated_local
FROM {explode_fields(_ATRIUM_MESSAGES)}
JOIN (SELECT topic, max(event_ms) AS newest_ms FROM {_ATRIUM_MESSAGES} GROUP BY topic) USING (topic)
JOIN sensor_catalog USING (sensor) LEFT JOIN plants USING (system_name)
WHERE kind IN ('integer', 'number') QUALIFY seq = max(seq) OVER (PARTITION BY topic, sensor)
"""

ATRIUM_STRATIFICATION = f"""
WITH kept AS (
    SELECT * FROM {_ATRIUM_MESSAGES} QUALIFY seq = min(seq) OVER (PARTITION BY topic, event_ms)
), levels AS (
    SELECT system_name, {floor_to("event_ms", 3_600_000)} AS hour_ms, sensor[5]::INT AS height_level,
        count(*) AS n, avg(text::DOUBLE) AS mean,
        min(text::DOUBLE) AS minimum, max(text::DOUBLE) AS maximum
    FROM {explode_fields("kept")}
    WHERE regexp_full_match(sensor, 'T[NS][EW]_[0-9]') AND kind IN ('integer', 'number') GROUP BY ALL
)
SELECT levels.*, levels.mean - ground.mean AS above_floor
FROM levels LEFT JOIN (FROM levels WHERE height_level = 0) ground USING (system_name, hour_ms)
"""

OPEN_CONNECTIONS = """
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY seq) AS step
    FROM (SELECT DISTINCT seq, plant_id, kind FROM api_events WHERE kind IN ('connect', 'disconnect'))
), counted AS (
    SELECT *, (kind = 'connect')::BIGINT AS connected FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, greatest(c.connected + if(s.kind = 'connect', 1, -1), 0)
    FROM counted c JOIN steps s ON s.plant_id = c.plant_id AND s.step = c.step + 1
)
SELECT seq, plant_id, kind, connected FROM counted
"""

SUBSCRIBER_DELIVERIES = f"""
WITH sessions AS (
    SELECT session_id, plant_id, arrived_at AS opened_at, (
        SELECT min(d.arrived_at) FROM api_events d
        WHERE d.kind = 'disconnect' AND d.session_id = c.session_id AND d.arrived_at >= c.arrived_at
    ) AS closed_at
    FROM api_events c WHERE kind = 'connect' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq) = 1
), seen AS (
    SELECT session_id, plant_id, topic, value_json, arrived_at <= opened_at AS in_snapshot,
        NOT in_snapshot AND (closed_at IS NULL OR arrived_at <= closed_at) AS in_tail
    FROM sessions LEFT JOIN plants p USING (plant_id)
    LEFT JOIN {VALID_MESSAGES} ON starts_with(topic, 'prod.' || p.system_name || '.')
)
SELECT session_id, plant_id, count(DISTINCT topic) FILTER (in_snapshot) AS snapshot_messages,
    count(*) FILTER (in_tail) AS tail_messages,
    coalesce(sum(strlen(value_json)) FILTER (in_tail), 0)::BIGINT AS tail_bytes
FROM seen GROUP BY ALL
"""
