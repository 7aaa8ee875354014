"""Sensor time series: as-of alignment, watermarks, late data, reporting gaps and chiller activity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heliolake.functions.numbers import finite_or_null, is_finite
from heliolake.functions.text import literal
from heliolake.functions.times import MINUTE_MS
from heliolake.operators.columns import aggregate, derive, explode_rows_sql
from heliolake.operators.ordered import (
    Reach,
    Scan,
    Timeline,
    highest,
    nearest,
    with_running_aggregates,
    sessionize,
    total,
    window,
    with_latest,
    with_lagged_values,
)
from heliolake.operators.records import (
    KEY_ORDER,
    LAG_MS,
    MERGED_ARRIVAL_ORDER,
    RECORD_KEY,
    union_all,
)
from heliolake.operators.windows import Sliding
from heliolake.sensors import PLANT_KEY
from heliolake.session import checkpoint_to_storage

# A stream with no records for longer than this (half a model window) counts as interrupted.
MAX_GAP_MS = 5 * MINUTE_MS


def latest_record_scan(source: str, columns: Sequence[str]) -> Scan:
    """Return a scan for a source's latest record as a struct, preserving null fields."""
    return nearest(
        f"if(source = {literal(source)}, struct({', '.join(columns)}), null)"
    )


def align_as_of(
    merged_df: DataFrame, timeline: Timeline, sensors: Mapping[str, Sequence[str]]
) -> DataFrame:
    """As-of join each record to the latest record from each source, with no staleness limit.

    ``sensors`` maps each source to the float columns to forward-fill. They are 0 before the source's
    first record. A null in the latest record is preserved rather than replaced by an older value.
    """
    latest_specs = {
        f"_last_{source}": (f"source = {literal(source)}", columns)
        for source, columns in sensors.items()
    }
    fill_exprs = {
        column: f"if(_last_{source} IS NULL, 0F, _last_{source}.{column})"
        for source, columns in sensors.items()
        for column in columns
    }
    return derive(
        with_latest(merged_df, timeline.fitted_to(merged_df), **latest_specs),
        **fill_exprs,
    ).drop(*latest_specs)


def with_watermarks(merged_df: DataFrame) -> DataFrame:
    """Add the watermark ``mark_ms``: the maximum event time among the plant's earlier arrivals."""
    return with_running_aggregates(
        merged_df,
        MERGED_ARRIVAL_ORDER.fitted_to(merged_df),
        mark_ms=highest("event_ms", Reach.BEFORE),
    )


def find_watermark_advances(merged_df: DataFrame) -> DataFrame:
    """Return the records that advance their plant's watermark, with their delivery lag."""
    watermarked_df = derive(
        with_watermarks(merged_df),
        previous_mark_ms="greatest(mark_ms, 0L)",
        lag_ms=LAG_MS,
    )
    return watermarked_df.where("event_ms > previous_mark_ms").drop("mark_ms")


def out_of_order(merged_df: DataFrame, window_spec: Sliding = Sliding()) -> DataFrame:
    """Return the records that arrived behind the watermark, with the number of windows each missed."""
    first_open_sql = (
        f"least({window_spec.first('mark_ms')}, {window_spec.last('event_ms')} + 1)"
    )
    missed_windows_sql = f"int({first_open_sql} - {window_spec.first('event_ms')})"
    return derive(
        with_watermarks(merged_df).where("event_ms < mark_ms"),
        missed_windows=missed_windows_sql,
    )


def find_reporting_gaps(
    merged_df: DataFrame, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Find each source's reporting gaps and count the plant's records from other sources in each gap.

    A source has no records inside its own gap, so the count is the difference between the plant's
    running record counts at the two endpoints. This avoids a range join.
    """
    sessions_df = sessionize(
        merged_df, ("source", *PLANT_KEY), "event_ms", max_gap_ms, {}
    )
    gaps_df = sessions_df.selectExpr(
        "source",
        *PLANT_KEY,
        f"lag(end_ms) OVER ({window(('source', *PLANT_KEY), ['start_ms'])}) AS from_ms",
        "start_ms AS to_ms",
    ).where("from_ms IS NOT NULL")
    endpoints_sql = explode_rows_sql(
        [{"event_ms": "from_ms", "side": "1"}, {"event_ms": "to_ms", "side": "-1"}]
    )
    counts_df = aggregate(merged_df, RECORD_KEY, records="count(*)")
    running_counts_df = with_running_aggregates(
        union_all(
            [
                checkpoint_to_storage(gaps_df).selectExpr("*", endpoints_sql),
                derive(counts_df, side="0"),
            ]
        ),
        KEY_ORDER.then_by("side"),
        seen=total("records"),
    )
    return aggregate(
        running_counts_df.where("side <> 0"),
        ("source", *PLANT_KEY, "from_ms", "to_ms"),
        other_records="sum(-side * seen)",
    )


def find_request_changes(
    controller_df: DataFrame, flag_column: str = "cch_1"
) -> DataFrame:
    """Find a request flag's on/off transitions. Record keys must be unique; null counts as off."""
    flagged_df = controller_df.selectExpr(
        *RECORD_KEY, "seq", f"coalesce({flag_column}, false) AS _on"
    )
    transitions_df = with_lagged_values(flagged_df, KEY_ORDER, "_on", 1).where(
        "_on <> coalesce(_on_1, false)"
    )
    return with_lagged_values(transitions_df, KEY_ORDER, "event_ms", 1).selectExpr(
        *PLANT_KEY,
        "event_ms",
        "seq",
        "if(_on, 'on', 'off') AS edge",
        "event_ms - event_ms_1 AS since_ms",
    )


def summarise_request_runs(
    controller_df: DataFrame, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Summarise each continuous run of the chiller request. Record keys must be unique."""
    with_last_off_df = with_running_aggregates(
        controller_df, KEY_ORDER, last_off_ms=highest("if(cch_1, null, event_ms)")
    )
    cold_reading_sql = (
        f"if({is_finite('tsc0')}, struct(event_ms, double(tsc0) AS reading), null)"
    )
    measures = {
        "records": ("sum", "1L"),
        "hot_total": ("sum", finite_or_null("tsh0")),
        "hot_count": ("sum", f"bigint({is_finite('tsh0')})"),
        "first_cold": ("min", cold_reading_sql),
        "last_cold": ("max", cold_reading_sql),
    }
    runs_df = sessionize(
        with_last_off_df.where("cch_1"),
        (*PLANT_KEY, "last_off_ms"),
        "event_ms",
        max_gap_ms,
        measures,
    )
    return runs_df.selectExpr(
        *PLANT_KEY,
        "start_ms",
        "end_ms",
        "records",
        "try_divide(hot_total, hot_count) AS mean_hot",
        "last_cold.reading - first_cold.reading AS cold_change",
    )
