"""Rolling medians over the records or messages of a series.

A buffer of ``window_size`` rows is emitted only after an older row has been evicted, so the first row of
a series is never used. Each result takes the timestamp of the buffer's middle row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliolake.functions import json_values
from heliolake.functions.text import let
from heliolake.operators.columns import derive, derive_once
from heliolake.operators.ordered import Timeline, with_lagged_values

DEFAULT_WINDOW_SIZE = 5

# Field type bitmasks. Their bitwise AND across a buffer determines the type of the median.
_NUMBER, _INTEGER, _FLAG = 0b001, 0b011, 0b100
_VALUE_COLUMNS = ("_sorts", "_numbers", "_wholes")


def compute_record_medians(
    records: DataFrame,
    timeline: Timeline,
    sensors: Sequence[str],
    window_size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Replace float columns with their rolling median. Nulls and NaNs propagate, with null taking precedence."""
    buffers_df = _build_full_buffers(records, timeline, sensors, window_size)
    sorted_exprs, median_exprs = {}, {}
    for name in sensors:
        values = _buffer_values_sql(name, window_size)
        # An array with non-nullable elements is sorted as primitive floats, with NaN last.
        coalesced_sql = ", ".join(f"coalesce({value}, 0F)" for value in values)
        has_null = " OR ".join(f"{value} IS NULL" for value in values)
        sorted_exprs[name] = f"if({has_null}, null, sort_array(array({coalesced_sql})))"
        median_sql = f"float((double({name}[{(window_size - 1) // 2}]) + {name}[{window_size // 2}]) / 2)"
        median_exprs[name] = (
            f"if(isnan({name}[{window_size - 1}]), float('nan'), {median_sql})"
        )
    return derive(derive(buffers_df, **sorted_exprs), **median_exprs).select(
        records.columns
    )


def compute_message_medians(
    messages: DataFrame, timeline: Timeline, window_size: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Replace the ``fields`` of parsed messages with ``medians``, one per field of the oldest buffered message.

    Each median is a struct with the field name in ``sensor``. If all values are numeric, ``number`` is
    set, as is ``whole`` (truncated toward zero) if the oldest value is an integer. If all values are
    boolean, ``flag`` is the majority value, with ties resolving to true. All other struct fields are null.
    """
    passthrough_columns = [column for column in messages.columns if column != "fields"]
    buffers_df = _align_buffered_fields(
        _build_full_buffers(
            _fields_to_arrays(messages),
            timeline,
            ("_names", *_VALUE_COLUMNS),
            window_size,
        ),
        window_size,
    )

    def build_element_exprs(prefix: str) -> list[str]:
        return [f"{prefix}_{index}[i]" for index in range(window_size)]

    def build_median_sql(prefix: str, mean_template: str) -> str:
        sorted_sql = f"sort_array(array({', '.join(build_element_exprs(prefix))}))"
        if window_size % 2:
            return f"{sorted_sql}[{window_size // 2}]"
        lower = f"ordered[{window_size // 2 - 1}]"
        upper = f"ordered[{window_size // 2}]"
        return let("ordered", sorted_sql, mean_template.format(lower, upper))

    summarised_df = derive_once(
        buffers_df,
        _common=f"transform(_sorts_0, (sort, i) -> {' & '.join(build_element_exprs('_sorts'))})",
        _middle=f"transform(_sorts_0, (sort, i) -> {build_median_sql('_numbers', '{} / 2 + {} / 2')})",
    )
    median_sql = f"""struct(
        _sensors[i] AS sensor,
        if(common IN ({_NUMBER}, {_INTEGER}), _middle[i], null) AS number,
        CASE WHEN common = {_INTEGER} THEN {build_median_sql('_wholes', '(cast({} AS decimal(20)) + {}) div 2')}
            WHEN common = {_NUMBER} AND _sorts_0[i] = {_INTEGER} THEN try_cast(_middle[i] AS bigint)
            END AS whole,
        if(common = {_FLAG}, _middle[i] > 0, null) AS flag)"""
    medians_df = derive_once(
        summarised_df, medians=f"transform(_common, (common, i) -> {median_sql})"
    )
    return medians_df.select(*passthrough_columns, "medians")


def _fields_to_arrays(messages: DataFrame) -> DataFrame:
    """Convert ``fields`` to parallel arrays of names, type masks and values. Booleans are cast to 0 and 1."""
    type_map_sql = (
        f"map('number', {_NUMBER}, 'integer', {_INTEGER}, 'boolean', {_FLAG})"
    )
    type_mask_sql = f"coalesce({type_map_sql}[{json_values.kind('value')}], 0)"
    number_sql = json_values.as_double("value")
    zip_template = "zip_with(map_values(fields), _sorts, (value, sort) -> {})"
    return derive_once(
        derive_once(
            messages, _sorts=f"transform(map_values(fields), value -> {type_mask_sql})"
        ),
        _names="map_keys(fields)",
        _numbers=zip_template.format(
            f"CASE WHEN sort = {_FLAG} THEN double(value) WHEN sort > 0 THEN {number_sql} END"
        ),
        _wholes=zip_template.format(f"if(sort = {_INTEGER}, bigint(value), null)"),
    ).drop("fields")


def _align_buffered_fields(buffers_df: DataFrame, window_size: int) -> DataFrame:
    """Align each buffered message's arrays with ``_sensors``, the field names of the oldest message.

    Messages in a topic almost always have the same fields, in which case reordering is skipped.
    """
    names = _buffer_values_sql("_names", window_size)
    aligned_exprs = {"_sensors": names[0]}
    for column in _VALUE_COLUMNS:
        for index, (row_names, values) in enumerate(
            zip(names, _buffer_values_sql(column, window_size))
        ):
            reordered_sql = f"transform({names[0]}, name -> get({values}, int(array_position({row_names}, name)) - 1))"
            aligned_exprs[f"{column}_{index}"] = (
                f"if(_alike_{index}, {values}, {reordered_sql})"
            )
    same_fields_flags = {
        f"_alike_{index}": f"{row_names} = {names[0]}"
        for index, row_names in enumerate(names)
    }
    return derive_once(derive(buffers_df, **same_fields_flags), **aligned_exprs)


def _buffer_values_sql(column: str, window_size: int) -> list[str]:
    """Return the SQL for a column's value in each row of a buffer, oldest first."""
    return [
        *(f"_row_{lag}.{column}" for lag in range(window_size - 1, 0, -1)),
        f"_row.{column}",
    ]


def _build_full_buffers(
    df: DataFrame, timeline: Timeline, columns: Sequence[str], window_size: int
) -> DataFrame:
    if window_size < 1:
        raise ValueError(f"a median needs a width of at least 1, not {window_size}")
    packed_df = derive(df, _row=f"struct(event_ms, {', '.join(columns)})")
    full_buffers_df = with_lagged_values(
        packed_df, timeline, "_row", window_size
    ).where(f"_row_{window_size} IS NOT NULL")
    return derive(
        full_buffers_df,
        event_ms=_buffer_values_sql("event_ms", window_size)[window_size // 2],
    )
