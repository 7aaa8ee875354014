"""Archive tables for flow meter records and their hourly statistics."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions import times
from heliolake.functions.numbers import floor_to
from heliolake.operators import frames, statistics
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.records import RECORD_KEY, deduplicate_records
from heliolake.sensors import FLOW_SENSORS, PLANT_KEY
from heliolake.session import run_concurrently
from heliolake.sizing import repartition_if_needed
from heliolake.sources.files import Folder
from heliolake.sources.outputs import KeyedTable, VersionedTable, scratch_table
from heliolake.sources.partitions import BY_ARRIVAL_DAY, PartitionSpec

_HOUR_KEY = [*PLANT_KEY, "hour_ms"]


class FlowArchive:
    """Insert-only archive of flow records, keyed by plant and event time and tagged with ``origin``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        folder = Folder(spark, path)
        sensors_ddl = ", ".join(f"{name} float" for name in FLOW_SENSORS)
        schema = f"plant_id bigint, event_ms bigint, {sensors_ddl}, origin string"
        by_day = PartitionSpec.by_day("event_ms")
        self.records = KeyedTable(
            spark, folder / "records", schema, RECORD_KEY, "event_ms", by_day
        )
        self.quarantine = KeyedTable(
            spark,
            folder / "quarantine",
            frames.REJECTED_SCHEMA,
            ["seq"],
            "arrived_at",
            BY_ARRIVAL_DAY,
        )

    def add_records(self, flow_df: DataFrame, origin: str = "stored") -> None:
        """Insert the first record for each key that is not already in the archive."""
        selected_df = flow_df.select("seq", *RECORD_KEY, *FLOW_SENSORS)
        self.records.insert_new_only(
            derive(deduplicate_records(selected_df), origin=f"'{origin}'")
        )

    def add_frames(self, device_frames: DataFrame, plants: DataFrame) -> None:
        """Parse flow meter frames, insert new records and quarantine invalid frames."""
        parsed_df = frames.ingest_flow_frames(
            repartition_if_needed(device_frames, "seq"), plants
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.add_records(frames.filter_accepted(parsed_df), "frame"),
                lambda: self.quarantine.insert_new_only(
                    frames.filter_rejected(parsed_df).distinct()
                ),
            ],
        )


class HourlyRollup:
    """Statistics per plant, hour and sensor, updated incrementally from daily loads.

    A load contains the records that arrived on one UTC day. Each affected hour is recomputed from
    all loads so far, so late and duplicate records give the same result as a full recomputation.
    """

    def __init__(
        self, spark: SparkSession, path: str, sensors: Sequence[str] = FLOW_SENSORS
    ):
        self.sensors = sensors
        schema = (
            "plant_id bigint, hour_ms bigint, sensor string,"
            " n bigint, minimum double, maximum double, mean double, loads int"
        )
        self.table = VersionedTable(
            spark, path, schema, PartitionSpec.by_day("hour_ms")
        )

    def apply_loads(self, records: DataFrame, until: date | None = None) -> None:
        """Apply pending loads in date order, up to and including ``until``.

        The load date is used as the table version, so each load is applied only once.
        Only apply loads for days that have ended.
        """
        history_df = derive(
            records,
            load=times.partition_date(times.ARRIVAL_MS),
            hour_ms=floor_to("event_ms", times.HOUR_MS),
        )
        pending_df = (
            history_df.where(f"arrived_at < {_end_of_day(until)}")
            if until
            else history_df
        )
        if (latest_version := self.table.latest_version()) > 0:
            # Both predicates are pushed down to the scan, so a daily run skips older files.
            pending_df = pending_df.where(
                f"arrived_at >= {_end_of_day(date.fromordinal(latest_version))}"
            )
            event_dates = pending_df.selectExpr(
                f"collect_set({times.partition_date('event_ms')})"
            ).first()[0]
            history_df = history_df.where(
                times.in_partition_dates("event_ms", event_dates)
            )
        with scratch_table(self._hours_after(pending_df, history_df)) as changes:
            load_partitions_df = aggregate(
                changes, ["as_of"], folders=f"collect_set({self.table.split.folder})"
            )
            for load_date, partitions in sorted(load_partitions_df.collect()):
                hourly_df = changes.where(f"as_of = DATE'{load_date}'")
                self.table.upsert(
                    hourly_df, _upsert_hours, load_date.toordinal(), partitions
                )

    def _hours_after(self, pending_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Compute statistics for the affected hours as of each pending load, in a single query."""
        affected_hours_df = pending_df.selectExpr(
            *_HOUR_KEY, "load AS as_of"
        ).distinct()
        cumulative_df = history_df.join(affected_hours_df, _HOUR_KEY).where(
            "load <= as_of"
        )
        return statistics.aggregate_by_sensor(
            deduplicate_records(cumulative_df, (*RECORD_KEY, "as_of")),
            (*_HOUR_KEY, "as_of"),
            self.sensors,
            minimum="min({x})",
            maximum="max({x})",
            mean="avg({x})",
            loads="size(collect_set(if({x} IS NULL, null, load)))",
        ).sortWithinPartitions("as_of")


def _end_of_day(day: date) -> str:
    return times.timestamp_literal(datetime.combine(day + timedelta(days=1), time()))


def _upsert_hours(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.join(changes, _HOUR_KEY, "left_anti").unionByName(
        changes.drop("as_of")
    )
