"""DuckDB SQL equivalents of the queries in :mod:`heliolake.plans.ingest`."""

from heliolake.functions.topics import RECORD_TOPICS
from heliolake.plans.shared_sql import (
    VALID_MESSAGES,
    as_json,
    explode_fields,
    is_object,
    json_kind,
    valid_messages,
    tokenize_frames,
)
from heliolake.sensors import CONTROLLER_FLOATS, MESSAGE_FIELDS

_VALUE_SCHEMAS = f"""(
    SELECT subject[:-7] AS topic, {as_json("schema_json")} AS layout
    FROM schema_versions WHERE ends_with(subject, '-value')
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY version_no DESC, schema_id) = 1
        AND json_type(layout, '$.fields') = 'ARRAY'
)"""

_FRAMES_WITH_SCHEMAS = f"""(
    SELECT seq, topic, payload, layout ->> '$.fields[*].name' AS names
    FROM device_frames JOIN {_VALUE_SCHEMAS} ON topic = replace(mqtt_topic, '/', '.')
    WHERE starts_with(topic, 'prod.')
)"""

FRAME_BRIDGE = f"""
SELECT seq, topic, numbers[1] * 1000 AS event_ms, unnest(names) AS sensor,
    (unnest(numbers[2:]) / 100)::FLOAT AS reading
FROM {tokenize_frames(_FRAMES_WITH_SCHEMAS, "len(names) + 1")} WHERE reason IS NULL
"""

REJECTED_FRAMES = f"""
SELECT seq, topic, payload, reason, if(reason = 'not_integer', bad_token, NULL)::INT AS bad_token
FROM {tokenize_frames(_FRAMES_WITH_SCHEMAS, "len(names) + 1")} WHERE reason IS NOT NULL
"""

_FLOAT_FIELDS = [name.upper() for name in CONTROLLER_FLOATS]
_FLOAT_COLUMNS = ", ".join(
    f"max(reading) FILTER (sensor = '{name}') AS {name.lower()}"
    for name in _FLOAT_FIELDS
)
_CONTROLLER_MESSAGES = valid_messages(
    r"regexp_full_match(topic, 'prod\.[^.]*\.controller')"
)

DECODE_CONTROLLER_MESSAGES = f"""
SELECT seq, system_name, event_ms, {_FLOAT_COLUMNS},
    max(text = 'true') FILTER (sensor = 'CCH_1' AND kind = 'boolean') AS cch_1,
    count(*) FILTER (
        sensor IN {_FLOAT_FIELDS} AND kind NOT IN ('null', 'integer', 'number')
        OR sensor = 'CCH_1' AND kind NOT IN ('null', 'boolean')
    )::INT AS mistyped_fields,
    count(*) FILTER (sensor NOT IN {_FLOAT_FIELDS} AND sensor <> 'CCH_1')::INT AS unknown_fields
FROM (
    SELECT *, if(kind IN ('integer', 'number'), try_cast(text AS FLOAT), NULL) AS reading
    FROM {explode_fields(_CONTROLLER_MESSAGES)}
) GROUP BY seq, system_name, event_ms
"""


def _records(source: str, topic: str) -> str:
    accepted_kinds = {"float": ["integer", "number"], "boolean": ["boolean"]}
    columns = ", ".join(
        f"max(if(sensor = '{name}' AND kind IN {accepted_kinds[avro_type]}, text, NULL))::{avro_type}"
        f" AS {name.lower()}"
        for name, avro_type in MESSAGE_FIELDS[source].items()
    )
    return f"""
SELECT '{source}' AS source, seq, plant_id, event_ms, {columns}
FROM {explode_fields(VALID_MESSAGES)} JOIN plants USING (system_name)
WHERE topic = 'prod.' || system_name || '.{topic}' GROUP BY ALL
"""


LOG_TO_RECORDS = "UNION ALL BY NAME".join(
    _records(*source_topic) for source_topic in RECORD_TOPICS.items()
)

MESSAGE_VALIDATION = f"""
SELECT seq, topic,
    coalesce(fault, CASE WHEN len(string_split(topic, '.')) < 3 THEN 'short_topic'
        WHEN len(json_keys(k)) = 0 THEN 'empty_key' ELSE 'ok' END) AS archive_verdict,
    coalesce(fault, CASE WHEN len(json_keys(v)) = 0 THEN 'empty_value'
        WHEN {json_kind("(k -> '$.timestamp')")} <> 'integer' THEN 'no_timestamp'
        ELSE 'ok' END) AS live_verdict
FROM (
    SELECT DISTINCT seq, topic, {as_json("key_json")} AS k, {as_json("value_json")} AS v,
        CASE WHEN NOT starts_with(topic, 'prod.') THEN 'unsubscribed'
            WHEN NOT {is_object("key_json")} THEN 'bad_key'
            WHEN NOT {is_object("value_json")} THEN 'bad_value' END AS fault
    FROM topic_log
)
"""

TOPIC_REPLAY = r"""
SELECT seq, topic, row_number() OVER (PARTITION BY topic ORDER BY seq) - 1 AS topic_offset,
    key_json, value_json
FROM (SELECT DISTINCT * FROM topic_log)
WHERE regexp_full_match(topic, 'prod\.[^.]*\.(controller|roof\.solar_radiation|cellar\.flows)')
QUALIFY arrived_at >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
"""

TOPIC_PATTERN_SCAN = """
SELECT subscription, topic, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
    coalesce(sum(strlen(value_json)), 0)::BIGINT AS value_bytes
FROM (
    SELECT 'prefix' AS subscription, * FROM topic_log WHERE starts_with(topic, 'prod.')
    UNION SELECT 'pattern', * FROM topic_log WHERE regexp_matches(topic, 'solar_(radiation|mixing)')
) GROUP BY ALL
"""

TOPIC_ROUTES = """
SELECT topic, parts[1] AS env, parts[2] AS system_name,
    if(len(parts) > 2, array_to_string(parts[3:], '.'), NULL) AS source,
    array_to_string(parts, '/') AS mqtt_topic,
    system_name || '.public.' || replace(source, '.', '__') AS table_name,
    if(ends_with(topic, '_rolling_median'), NULL, topic || '_rolling_median') AS median_topic,
    messages
FROM (
    SELECT topic, string_split(topic, '.') AS parts, count(DISTINCT seq) AS messages
    FROM topic_log GROUP BY topic
)
"""


def _latest_schemas_sql(role: str) -> str:
    topic_expr = (
        f"regexp_replace(regexp_replace(subject, '-{role}$', ''), '_{role}$', '')"
    )
    return f"""(
    SELECT {topic_expr} AS topic,
        schema_id AS {role}_schema_id, version_no AS {role}_version, schema_json AS {role}_schema
    FROM schema_versions WHERE ends_with(subject, '-{role}')
    QUALIFY row_number() OVER (PARTITION BY {topic_expr} ORDER BY version_no DESC, schema_id) = 1
)"""


SCHEMA_OVERVIEW = f"""
SELECT topic, row_number() OVER (ORDER BY topic) AS list_rank,
    key_version, key_schema, value_version, value_schema
FROM {_latest_schemas_sql("key")} FULL JOIN {_latest_schemas_sql("value")} USING (topic)
"""

ATTACH_SCHEMAS = f"""
SELECT DISTINCT seq, topic, key_schema_id, key_version, value_schema_id, value_version
FROM topic_log LEFT JOIN {_latest_schemas_sql("key")} USING (topic) LEFT JOIN {_latest_schemas_sql("value")} USING (topic)
"""

SCHEMA_DRIFT = f"""
WITH checked AS (
    SELECT DISTINCT seq, topic, value_json, layout
    FROM topic_log JOIN {_VALUE_SCHEMAS} USING (topic) WHERE {is_object("value_json")}
), declared AS (
    SELECT seq, topic, field ->> 'name' AS sensor,
        if(json_type(field, '$.type') = 'ARRAY', field ->> '$.type[*]', [field ->> 'type']) AS types
    FROM (SELECT seq, topic, unnest(layout -> '$.fields[*]') AS field FROM checked)
), compared AS (
    SELECT seq, topic, sensor, CASE
        WHEN types IS NULL THEN 'undeclared'
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'null' THEN if('null' IN types, NULL, 'null')
        WHEN kind IN ('integer', 'number') AND list_has_any(types, ['float', 'double']) THEN NULL
        WHEN kind = 'integer' AND list_has_any(types, ['int', 'long']) THEN NULL
        WHEN kind NOT IN types THEN 'wrong_type' END AS problem
    FROM declared FULL JOIN {explode_fields("checked")} USING (seq, topic, sensor)
)
SELECT topic, sensor AS field_name, problem, count(*) AS messages,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM compared WHERE problem IS NOT NULL GROUP BY ALL
"""
