"""DuckDB reference queries for :mod:`heliolake.plans.archive`."""

from heliolake.plans.shared_sql import (
    as_json,
    explode_fields,
    first_per_key,
    floor_to,
    is_object,
    tokenize_frames,
)
from heliolake.sensors import (
    CONTROLLER_SENSORS,
    FLOW_SENSORS,
    SOURCE_FLOATS,
    SOURCE_SENSORS,
)

_ARCHIVE_CTES = f"""
WITH messages AS (
    SELECT DISTINCT seq, key_json, value_json, string_split(topic, '.') AS parts,
        parts[2] || '.public.' || array_to_string(parts[3:], '__') AS table_name
    FROM topic_log
    WHERE starts_with(topic, 'prod.') AND len(parts) >= 3 AND {is_object("value_json")}
        AND {is_object("key_json")} AND len(json_keys({as_json("key_json")})) > 0
), cells AS (
    SELECT table_name, seq, sensor AS column_name, kind, text, bool_or(in_key) OVER w AS in_key
    FROM (
        SELECT *, true AS in_key FROM {explode_fields("messages", "key_json")}
        UNION ALL SELECT *, false FROM {explode_fields("messages")}
    ) both_sides WINDOW w AS (PARTITION BY seq, sensor)
    QUALIFY row_number() OVER (w ORDER BY both_sides.in_key) = 1
), layouts AS (
    SELECT table_name, column_name, in_key AS is_key,
        CASE WHEN starts_with(column_name, 'timestamp') THEN 'timestamptz'
            WHEN kind = 'integer' THEN 'bigint' WHEN kind = 'number' THEN 'real'
            WHEN kind = 'boolean' THEN 'bool' ELSE 'text' END AS sql_type
    FROM cells QUALIFY seq = min(seq) OVER (PARTITION BY table_name)
), placed AS (
    SELECT *, CASE
        WHEN sql_type IS NULL THEN 1
        WHEN kind <> 'null' AND sql_type <> 'text' AND sql_type || ' ' || kind NOT IN (
            'timestamptz integer', 'bigint integer', 'real integer', 'real number', 'bool boolean'
        ) THEN 2
        WHEN sql_type = 'timestamptz' AND abs(try_cast(text AS HUGEINT)) > {2**63 // 1000} THEN 2
        WHEN is_key AND coalesce(kind, 'null') = 'null' THEN 3 END AS fault
    FROM (SELECT seq, layouts.* FROM messages JOIN layouts USING (table_name))
    FULL JOIN cells USING (table_name, seq, column_name)
), refused AS (
    SELECT seq, table_name, ['unknown_field', 'wrong_type', 'null_key'][fault] AS reason,
        column_name AS field_name
    FROM placed WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY fault, column_name) = 1
), accepted AS (
    SELECT table_name, seq, seq = min(seq) OVER (PARTITION BY table_name, primary_key) AS is_stored
    FROM (
        SELECT table_name, seq, list(text ORDER BY column_name) AS primary_key
        FROM placed ANTI JOIN refused USING (seq) WHERE is_key GROUP BY ALL
    )
), stored_cells AS (
    SELECT * FROM placed JOIN accepted USING (table_name, seq) WHERE is_stored AND kind <> 'null'
)"""

TOPIC_ARCHIVE = f"""{_ARCHIVE_CTES}
SELECT table_name, count(*) FILTER (item = 'column')::INT AS column_count,
    count(*) FILTER (item = 'stored') AS stored_rows,
    count(*) FILTER (item = 'duplicate') AS duplicate_rows,
    count(*) FILTER (item = 'refused') AS refused_rows,
    count(*) FILTER (item = 'cell') AS filled_cells
FROM (
    SELECT table_name, 'column' AS item FROM layouts
    UNION ALL SELECT table_name, if(is_stored, 'stored', 'duplicate') FROM accepted
    UNION ALL SELECT table_name, 'refused' FROM refused
    UNION ALL SELECT table_name, 'cell' FROM stored_cells
) GROUP BY ALL
"""

ARCHIVE_BACKFILL = f"""{_ARCHIVE_CTES}
SELECT table_name, seq, column_name,
    if(sql_type = 'timestamptz', text, NULL)::BIGINT AS time_ms,
    if(sql_type = 'bigint', text, NULL)::BIGINT AS whole,
    if(sql_type = 'real', text, NULL)::FLOAT AS fractional,
    if(sql_type = 'bool', text, NULL)::BOOLEAN AS flag,
    if(sql_type = 'text', text, NULL) AS text_value
FROM stored_cells
"""

ARCHIVE_LAYOUTS = f"""{_ARCHIVE_CTES}
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name ORDER BY is_key DESC, column_name)::INT AS ordinal,
    sql_type, is_key
FROM layouts
"""

ARCHIVE_REJECTS = f"{_ARCHIVE_CTES} SELECT * FROM refused"

DEDUPE_FIRST = f"""
SELECT plant_id, event_ms, seq, {", ".join(CONTROLLER_SENSORS)}
FROM {first_per_key("controller_records")}
"""


def _key_conflicts_sql(source: str) -> str:
    sensors = sorted(SOURCE_SENSORS[source])
    conflict_checks = {
        name: f"r.{name} IS DISTINCT FROM kept.{name}" for name in sensors
    }
    conflicting_sensors = ", ".join(
        f"if(bool_or({check}), '{name}', NULL)"
        for name, check in conflict_checks.items()
    )
    return f"""
SELECT '{source}' AS source, plant_id, event_ms, count(*) AS records,
    count(DISTINCT ({", ".join(f"r.{name}" for name in sensors)})) AS variants,
    min(kept.seq) AS kept_seq, count(*) FILTER ({" OR ".join(conflict_checks.values())}) AS lost_records,
    concat_ws(',', {conflicting_sensors}) AS sensors
FROM {source}_records r JOIN {first_per_key(f"{source}_records")} kept USING (plant_id, event_ms)
GROUP BY plant_id, event_ms HAVING lost_records > 0
"""


KEY_CONFLICTS = "UNION ALL".join(map(_key_conflicts_sql, SOURCE_SENSORS))

_FLOW_FRAMES = "device_frames JOIN plants ON mqtt_topic = 'prod/' || system_name || '/cellar/flows'"
_FRAME_READINGS = ", ".join(
    f"(numbers[{i + 2}] / 100)::FLOAT" for i in range(len(FLOW_SENSORS))
)

FRAMES_TO_ARCHIVE = f"""
SELECT * EXCLUDE (seq) FROM (
    SELECT seq, plant_id, event_ms, {", ".join(FLOW_SENSORS)}, 'stored' AS origin FROM flow_records
    UNION ALL
    SELECT seq, plant_id, numbers[1] * 1000, {_FRAME_READINGS}, 'frame'
    FROM {tokenize_frames(_FLOW_FRAMES, "7")} WHERE reason IS NULL
) QUALIFY row_number() OVER (PARTITION BY plant_id, event_ms ORDER BY origin = 'frame', seq) = 1
"""

HOURLY_ROLLUP_UPSERT = f"""
SELECT plant_id, {floor_to("event_ms", 3_600_000)} AS hour_ms, sensor, count(*) AS n,
    min(x::DOUBLE) AS minimum, max(x::DOUBLE) AS maximum, avg(x::DOUBLE) AS mean,
    count(DISTINCT epoch_ms(arrived_at) // 86400000)::INT AS loads
FROM (UNPIVOT {first_per_key("flow_records")} ON {", ".join(FLOW_SENSORS)} INTO NAME sensor VALUE x)
WHERE isfinite(x) GROUP BY ALL
"""


def _daily_compaction_sql(source: str) -> str:
    non_null_count = " + ".join(f"count({name})" for name in SOURCE_SENSORS[source])
    abs_sum = " + ".join(
        f"if(isfinite({name}), abs({name})::DOUBLE, 0)"
        for name in SOURCE_FLOATS[source]
    )
    return f"""
SELECT '{source}' AS source, day_ms, day_ms + 3 * 86400000 <= max(now_ms) AS closed,
    count(*) AS records, count(DISTINCT plant_id) AS plants, min(event_ms) AS first_ms,
    max(event_ms) AS last_ms, {non_null_count} AS filled_cells, sum({abs_sum}) AS magnitude_sum,
    count(DISTINCT epoch_us(arrived_at) // 3600000000) AS files_before,
    if(closed, least(files_before, (records + 499999) // 500000), files_before) AS files_after
FROM (
    SELECT *, {floor_to("event_ms", 86_400_000)} AS day_ms,
        epoch_us(max(arrived_at) OVER ()) // 1000 AS now_ms
    FROM {source}_records
    QUALIFY row_number() OVER (PARTITION BY plant_id, event_ms ORDER BY arrived_at, seq) = 1
) GROUP BY day_ms
"""


# Assumes one file per load and day, which holds as long as each load fits in a single task.
ARCHIVE_COMPACTION = "UNION ALL".join(map(_daily_compaction_sql, SOURCE_SENSORS))
