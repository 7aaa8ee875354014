"""Streaming jobs that monitor each plant's condition. They read merged record streams in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from heliolake.operators import energy, hold_off, series
from heliolake.operators.columns import derive
from heliolake.operators.ordered import Timeline, find_flag_changes
from heliolake.operators.records import MERGED_ARRIVAL_ORDER, RECORD_ID, union_all
from heliolake.operators.sky import NO_SUNSHINE, NightRule
from heliolake.operators.views import get_latest_by_key
from heliolake.sensors import PLANT_KEY
from heliolake.session import checkpoint_to_storage
from heliolake.sources.outputs import AppendTable
from heliolake.streaming.job import StreamJob, union_with_state

_FLAG_KEY = (*PLANT_KEY, "flag")


class PowerMonitor(StreamJob):
    """Appends solar yield and heating or cooling load to ``metrics`` for every plant record."""

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        schema = (
            "source string, seq bigint, plant_id bigint, event_ms bigint,"
            " solar_active boolean, solar_kw double, hvac_mode string, hvac_kw double"
        )
        self.metrics = AppendTable(spark, self.folder / "metrics", schema)
        self._last_records = self._state("last_records")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sensors = (name for names in energy.POWER_SENSORS.values() for name in names)
        return stream_df.select(*RECORD_ID, "source_rank", "arrived_at", *sensors)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = union_with_state(batch_df, self._last_records, batch_id)
        aligned_df = series.align_as_of(
            records_df, MERGED_ARRIVAL_ORDER, energy.POWER_SENSORS
        )
        latest_df = get_latest_by_key(
            records_df, (*PLANT_KEY, "source"), "struct(arrived_at, seq)"
        )
        self._together(
            lambda: self.metrics.append(
                energy.with_power_metrics(aligned_df.where("NOT carried")), batch_id
            ),
            # Drop the arrival time so that state rows sort before all future records.
            lambda: self._last_records.replace(
                latest_df.drop("carried", "arrived_at"), batch_id
            ),
        )


class StateMonitor(StreamJob):
    """Appends every change of a plant's ``night``, ``cloudy`` and ``fan`` flags to ``changes``.

    The state holds each flag's latest change. The hold-off (debounce) at dawn and dusk uses arrival time.
    """

    def __init__(self, spark: SparkSession, target: str, rule: NightRule = NightRule()):
        super().__init__(spark, target)
        self.rule = rule
        schema = (
            "plant_id bigint, flag string, seq bigint, event_ms bigint, new_state boolean,"
            " arrived_at timestamp"
        )
        self.changes = AppendTable(spark, self.folder / "changes", schema)
        self._last_changes = self._state("last_changes")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("source IN ('radiation', 'controller')").selectExpr(
            *PLANT_KEY,
            "if(source = 'radiation', 'night', 'fan') AS flag",
            "seq",
            "event_ms",
            f"if(source = 'radiation', {self.rule.is_dark}, coalesce(cch_1, false)) AS new_state",
            "arrived_at",
            f"{NO_SUNSHINE} AS overcast",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = union_with_state(batch_df, self._last_changes, batch_id)
        changes_df = self._changes(
            candidates_df, Timeline.by_quantiles(batch_df, _FLAG_KEY, ["seq"])
        )
        self.changes.append(changes_df.where("NOT carried"), batch_id)
        combined_df = union_with_state(
            self.changes.read_batch(batch_id), self._last_changes, batch_id
        )
        self._last_changes.replace(
            get_latest_by_key(combined_df.drop("carried"), _FLAG_KEY), batch_id
        )

    def _changes(self, candidates_df: DataFrame, timeline: Timeline) -> DataFrame:
        """Detect flag changes, night first as clouds are only detected by day. Cloudy and fan have no hold-off."""
        sky_df = candidates_df.where("flag = 'night'")
        time_expr = "unix_micros(arrived_at)"
        hold_us = self.rule.hold_ms * 1000
        night_df = hold_off.find_state_changes(
            sky_df, timeline, "new_state", time_expr, hold_us, resumed="carried"
        )
        daytime_df = hold_off.with_flag(
            sky_df.where("NOT carried"), night_df, timeline, "night"
        ).where("NOT night")
        cloudy_df = checkpoint_to_storage(
            derive(daytime_df, flag="'cloudy'", new_state="overcast").select(
                candidates_df.columns
            )
        )
        other_flags_df = candidates_df.where("flag <> 'night'").unionByName(cloudy_df)
        return union_all(
            [
                night_df,
                find_flag_changes(
                    other_flags_df, timeline, "new_state", initial="flag = 'cloudy'"
                ),
            ]
        )
