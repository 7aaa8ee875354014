"""Avro serialisation of packed windows: begin and end timestamps in the key, reading arrays in the value."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from heliolake.functions import avro
from heliolake.functions.text import literal
from heliolake.operators import wire
from heliolake.operators.columns import derive, derive_once
from heliolake.sensors import MODEL_SERIES

_KEY_FIELDS = {"timestamp_begin": "begin_ms", "timestamp_end": "end_ms"}


@dataclass(frozen=True)
class WindowTopic:
    """The topic between packer and scorer, with its key and value schema ids (eight hex digits each)."""

    name: str = "features.windows"
    key_schema_id: str = "70000001"
    value_schema_id: str = "70000002"

    def __post_init__(self):
        ids = {self.key_schema_id, self.value_schema_id}
        if len(ids) < 2 or not all(
            re.fullmatch("[0-9a-f]{8}", schema_id) for schema_id in ids
        ):
            raise ValueError(
                "the schema ids must differ, and be eight lower-case hex digits each"
            )

    def schema_versions(self) -> list[tuple[str, str, int, str]]:
        """Return the key and value schemas as schema registry rows."""

        def build_row(
            role: str, schema_id: str, fields: dict[str, object]
        ) -> tuple[str, str, int, str]:
            avro_fields = [
                {"name": name, "type": avro_type} for name, avro_type in fields.items()
            ]
            schema = {"type": "record", "name": f"window_{role}", "fields": avro_fields}
            return schema_id, f"{self.name}-{role}", 1, json.dumps(schema)

        double_array_type = {"type": "array", "items": "double"}
        return [
            build_row("key", self.key_schema_id, dict.fromkeys(_KEY_FIELDS, "long")),
            build_row(
                "value",
                self.value_schema_id,
                dict.fromkeys(MODEL_SERIES, double_array_type),
            ),
        ]

    def encode(self, validated: DataFrame) -> DataFrame:
        """Encode the windows that passed :func:`validate_windows` as messages."""
        key = concat(*map(avro.encode_long, _KEY_FIELDS.values()))
        value = avro.encode_lists(*MODEL_SERIES)
        return validated.where("reason IS NULL").select(
            "seq",
            "plant_id",
            lit(self.name).alias("topic"),
            wire.prepend_header(literal(self.key_schema_id), key).alias("key_bytes"),
            wire.prepend_header(literal(self.value_schema_id), value).alias(
                "value_bytes"
            ),
            "arrived_at",
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add each message's decoded timestamps and arrays, or the ``reason`` decoding failed."""
        decoded = messages.withColumns(
            {
                "_key": avro.decode(wire.strip_header("key_bytes"), lit("long,long")),
                "_value": avro.decode_lists(
                    wire.strip_header("value_bytes"), len(MODEL_SERIES)
                ),
            }
        )
        error_clauses = "".join(
            wire.decode_error_clauses(
                role,
                f"{wire.schema_id_sql(f'{role}_bytes')} = '{schema_id}'",
                f"_{role}",
            )
            for role, schema_id in (
                ("key", self.key_schema_id),
                ("value", self.value_schema_id),
            )
        )
        return decoded.selectExpr(
            *messages.columns,
            *(
                f"_key[{index}].whole AS {name}"
                for index, name in enumerate(_KEY_FIELDS.values())
            ),
            *(
                f"_value.list_{index} AS {name}"
                for index, name in enumerate(MODEL_SERIES)
            ),
            f"CASE {error_clauses} END AS reason",
        )


def validate_windows(packed: DataFrame) -> DataFrame:
    """Drop null readings, then add a rejection ``reason`` for windows that cannot be published."""
    # array_contains is much cheaper than array_compact, and returns false only for arrays without nulls.
    compact_exprs = {
        f"_{name}": f"if(NOT array_contains({name}, double('nan')), {name}, array_compact({name}))"
        for name in MODEL_SERIES
    }
    compacted = derive_once(packed, **compact_exprs).drop(*MODEL_SERIES)
    sizes_sql = ", ".join(f"coalesce(array_size({name}), 0)" for name in MODEL_SERIES)
    return derive(
        compacted.withColumnsRenamed(
            dict(zip(compact_exprs, MODEL_SERIES, strict=True))
        ),
        reason=f"""CASE WHEN begin_ms IS NULL OR end_ms IS NULL THEN 'no_time'
            WHEN least({sizes_sql}) = 0 THEN 'empty_list' END""",
    )
