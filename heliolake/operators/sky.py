"""Day/night and cloud detection from pyranometer readings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from heliolake.functions.times import MINUTE_MS
from heliolake.operators import hold_off
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.ordered import (
    Timeline,
    nearest,
    with_running_aggregates,
    window,
)
from heliolake.operators.records import EVENT_ORDER, RECORD_KEY
from heliolake.sensors import PLANT_KEY

NO_SUNSHINE = "NOT coalesce(sunshine_presence, false)"


@dataclass(frozen=True)
class NightRule:
    """Treats radiation at or below ``threshold`` W/m^2 as night. ``hold_ms`` debounces dawn and dusk."""

    threshold: float = 5.0
    hold_ms: int = MINUTE_MS

    @property
    def is_dark(self) -> str:
        """SQL predicate for whether a single reading is at or below the threshold; null if missing."""
        return f"nanvl(total_radiation, null) <= {self.threshold!r}D"


def with_sky_state(radiation_df: DataFrame, rule: NightRule = NightRule()) -> DataFrame:
    """Add ``night`` and ``cloudy`` as of each record. ``cloudy`` starts true and is not updated at night."""
    timeline = EVENT_ORDER.fitted_to(radiation_df)
    daytime_cloud_scan = nearest(f"if(night, null, {NO_SUNSHINE})")
    sky_state_df = with_running_aggregates(
        _with_night(radiation_df, timeline, rule), timeline, cloudy=daytime_cloud_scan
    )
    return derive(sky_state_df, cloudy="coalesce(cloudy, true)").drop("switch_count")


def summarise_day_night_periods(
    radiation_df: DataFrame, rule: NightRule = NightRule()
) -> DataFrame:
    """Aggregate each plant's records into numbered day and night periods."""
    periods_df = aggregate(
        _with_night(radiation_df, EVENT_ORDER.fitted_to(radiation_df), rule),
        (*PLANT_KEY, "switch_count", "night"),
        start_ms="min(event_ms)",
        end_ms="max(event_ms)",
        records="count(*)",
    )
    period_number_sql = f"bigint(row_number() OVER ({window(PLANT_KEY, ['switch_count'])})) AS period_no"
    return periods_df.selectExpr(
        *PLANT_KEY, period_number_sql, "night", "start_ms", "end_ms", "records"
    )


def _with_night(
    radiation_df: DataFrame, timeline: Timeline, rule: NightRule
) -> DataFrame:
    readings_df = radiation_df.select("seq", *RECORD_KEY, "total_radiation")
    changes_df = hold_off.find_state_changes(
        readings_df, timeline, rule.is_dark, "event_ms", rule.hold_ms
    )
    return hold_off.with_flag(radiation_df, changes_df, timeline, "night")
