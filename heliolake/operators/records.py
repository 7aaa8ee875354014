"""Operators that union, unpivot and deduplicate decoded sensor records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heliolake.functions.numbers import float_to_decimal_double
from heliolake.functions.text import literal
from heliolake.functions.times import ARRIVAL_MS
from heliolake.operators.columns import aggregate, explode_rows_sql
from heliolake.operators.ordered import Timeline
from heliolake.sensors import MODEL_SENSORS, PLANT_KEY

RECORD_KEY = (*PLANT_KEY, "event_ms")
RECORD_ID = ("source", "seq", *RECORD_KEY)
LAG_MS = f"{ARRIVAL_MS} - event_ms"

# Orderings for a deduplicated stream, a raw stream and merged streams. Unique keys limit a block to
# one row per millisecond; the other orderings need ``fitted_to`` to split oversized blocks.
KEY_ORDER = Timeline.by_time(PLANT_KEY, ["event_ms"])
EVENT_ORDER = KEY_ORDER.then_by("seq")
MERGED_EVENT_ORDER = KEY_ORDER.then_by("source_rank", "seq")
MERGED_ARRIVAL_ORDER = Timeline.by_time(
    PLANT_KEY, ["arrived_at", "source_rank", "seq"], ARRIVAL_MS
)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union record streams, adding ``source`` and ``source_rank`` (its position in the mapping)."""
    return union_all(
        [
            records_df.selectExpr(
                f"{literal(source)} AS source", f"{rank} AS source_rank", "*"
            )
            for rank, (source, records_df) in enumerate(streams.items())
        ]
    )


def select_sensors(
    records_df: DataFrame, sensors: Mapping[str, str] = MODEL_SENSORS
) -> DataFrame:
    """Unpivot the selected float columns into one ``sensor`` and ``reading`` row per non-null value.

    ``sensors`` maps output names to columns; columns missing from the input are skipped.
    """
    available_sensors = {
        name: column for name, column in sensors.items() if column in records_df.columns
    }
    unpivot_sql = explode_rows_sql(
        {"sensor": literal(name), "raw": raw_column}
        for name, raw_column in available_sensors.items()
    )
    return (
        records_df.selectExpr("seq", *RECORD_KEY, unpivot_sql)
        .where("raw IS NOT NULL")
        .selectExpr(
            "sensor", "seq", *RECORD_KEY, f"{float_to_decimal_double('raw')} AS reading"
        )
    )


def deduplicate_records(
    records_df: DataFrame, keys: Sequence[str] = RECORD_KEY, order: str = "seq"
) -> DataFrame:
    """Keep the record with the lowest ``order`` per key. Duplicates are combined before the shuffle."""
    value_columns = (column for column in records_df.columns if column not in keys)
    return aggregate(
        records_df,
        keys,
        **{column: f"min_by({column}, {order})" for column in value_columns},
    )


def find_conflicting_keys(records_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Report keys with conflicting values, and how many differing records deduplication would drop."""
    duplicate_keys_df = aggregate(records_df, RECORD_KEY, copies="count(*)").where(
        "copies > 1"
    )
    variants_df = aggregate(
        records_df.join(duplicate_keys_df, list(RECORD_KEY), "left_semi"),
        (*RECORD_KEY, *sensors),
        copies="count(*)",
        first_seq="min(seq)",
    )
    conflict_exprs = (
        f"if(count({name}) IN (0, count(*)) AND min({name}) <=> max({name}), null, '{name}')"
        for name in sorted(sensors)
    )
    return aggregate(
        variants_df,
        RECORD_KEY,
        records="sum(copies)",
        variants="count(*)",
        kept_seq="min(first_seq)",
        lost_records="sum(copies) - min_by(copies, first_seq)",
        sensors=f"concat_ws(',', {', '.join(conflict_exprs)})",
    ).where("variants > 1")
