"""DuckDB SQL fragments shared by multiple queries."""

from heliolake.sensors import MODEL_SERIES


def is_object(text: str) -> str:
    """Build a predicate that checks whether the text is a JSON object."""
    return f"coalesce(json_type({as_json(text)}) = 'OBJECT', false)"


def as_json(text: str) -> str:
    """Build an expression that casts the text to JSON, returning null if it is malformed."""
    return f"try_cast({text} AS JSON)"


def json_kind(value: str) -> str:
    """Build an expression that maps a JSON value's type to the type name heliolake uses."""
    return f"""CASE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') AND try_cast({value} AS BIGINT) IS NOT NULL
            THEN 'integer'
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type({value}) = 'BOOLEAN' THEN 'boolean'
        WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        WHEN json_type({value}) IN ('ARRAY', 'OBJECT') THEN 'nested'
        ELSE 'null' END"""


def explode_fields(messages: str, column: str = "value_json") -> str:
    """Explode messages into one row per JSON field, with ``sensor``, ``kind`` and the value as ``text``."""
    return f"""(
    SELECT m.*, f.key AS sensor, {json_kind("f.value")} AS kind, f.value ->> '$' AS text
    FROM {messages} m, json_each({as_json("m." + column)}) f
)"""


def valid_messages(condition: str = "starts_with(topic, 'prod.')") -> str:
    """Select the distinct messages with an integer timestamp and a non-empty JSON object value."""
    timestamp_expr = f"({as_json('key_json')} -> '$.timestamp')"
    return f"""(
    SELECT DISTINCT *, try_cast({timestamp_expr} AS BIGINT) AS event_ms, split_part(topic, '.', 2) AS system_name
    FROM topic_log
    WHERE {condition} AND {json_kind(timestamp_expr)} = 'integer'
        AND {is_object("value_json")} AND len(json_keys({as_json("value_json")})) > 0
)"""


def first_per_key(table: str) -> str:
    """Deduplicate the table by plant and event time, keeping the record with the lowest ``seq``."""
    return f"""(
    SELECT * FROM {table} QUALIFY seq = min(seq) OVER (PARTITION BY plant_id, event_ms)
)"""


def floor_to(value: str, step: int) -> str:
    """Build an expression that rounds an integer down to a multiple of ``step``."""
    return f"({value} - ({value} % {step} + {step}) % {step})"


def local_time(epoch_ms: str) -> str:
    """Convert epoch milliseconds to local time using the ``time_zone`` column, defaulting to UTC."""
    return (
        f"timezone(coalesce(time_zone, 'UTC'), timezone('UTC', epoch_ms({epoch_ms})))"
    )


VALID_MESSAGES = valid_messages()

RECORDS = """(
    SELECT 'controller' AS source, 0 AS source_rank, * FROM controller_records
    UNION ALL BY NAME SELECT 'radiation' AS source, 1 AS source_rank, * FROM radiation_records
    UNION ALL BY NAME SELECT 'flow' AS source, 2 AS source_rank, * FROM flow_records
)"""

# Records with their per-plant arrival order and watermark (the maximum event time of earlier arrivals).
ARRIVALS = f"""(
    SELECT *, row_number() OVER w AS arrival,
        max(event_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_ms
    FROM {RECORDS} WINDOW w AS (PARTITION BY plant_id ORDER BY arrived_at, source_rank, seq)
)"""


def explode_series(packed_windows: str, keys: str) -> str:
    """Explode packed windows into one row per ``series``, with all values in ``items`` and finite ones in ``x``."""
    return f"""(
    SELECT *, list_filter(items, lambda v: isfinite(v)) AS x, len(x) AS n FROM (
        SELECT {keys}, unnest({list(MODEL_SERIES)}) AS series,
            unnest([{", ".join(f'"{name}"' for name in MODEL_SERIES)}]) AS items
        FROM {packed_windows}
    )
)"""


def tokenize_frames(frames: str, token_count: str) -> str:
    """Split frame payloads into the required ``tokens``; ``bad_token`` is the index of the first invalid one."""
    return rf"""(
    SELECT *, string_split(payload, ';')[1:{token_count}] AS tokens,
        list_position(
            [regexp_full_match(t, '[\s\v]*[+-]?[0-9]{{1,15}}[\s\v]*') FOR t IN tokens], false
        ) - 1 AS bad_token,
        [try_cast(regexp_extract(t, '-?[0-9]+') AS BIGINT) FOR t IN tokens] AS numbers,
        CASE WHEN payload IS NULL THEN 'no_payload' WHEN len(tokens) < {token_count} THEN 'too_short'
            WHEN bad_token IS NOT NULL THEN 'not_integer' END AS reason
    FROM {frames}
)"""
