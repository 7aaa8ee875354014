"""Archive a record stream in hourly loads and compact closed daily partitions."""

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions.numbers import finite_or_null, floor_to
from heliolake.functions.times import ARRIVAL_MS, DAY_MS, HOUR_MS
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.records import RECORD_KEY, deduplicate_records
from heliolake.sensors import SOURCE_FLOATS, SOURCE_SENSORS
from heliolake.sources.outputs import KeyedTable, appending
from heliolake.sources.partitions import DEFAULT_ROWS_PER_FILE, PartitionSpec
from heliolake.sources.tables import SCHEMAS

# Records arrive up to about a day late, so a partition is not expected to change this long after its day ends.
CLOSING_AGE_MS = 48 * HOUR_MS

_BY_DAY = PartitionSpec("day_ms", floor_to("event_ms", DAY_MS))


class RecordArchive(KeyedTable):
    """Stores the first record to arrive per plant and event time in ``<source>/<day>/<arrival hour>``."""

    def __init__(self, spark: SparkSession, path: str, source: str):
        schema = SCHEMAS[f"{source}_records"]
        super().__init__(
            spark, f"{path}/{source}", schema, RECORD_KEY, "event_ms", _BY_DAY
        )
        self.source = source

    def load(self, records: DataFrame) -> None:
        """Idempotently load one or more hours of records. Each file covers one event day and arrival hour."""
        self.insert_new_only(
            deduplicate_records(records, order="struct(arrived_at, seq)")
        )

    def compact_until(
        self, cutoff_ms: int, rows_per_file: int = DEFAULT_ROWS_PER_FILE
    ) -> list[str]:
        """Compact daily partitions that end at or before ``cutoff_ms`` and return those rewritten."""
        partitions = self.partitions.names()
        closed_partitions = [
            name
            for name in partitions
            if int(name.partition("=")[2]) + DAY_MS <= cutoff_ms
        ]
        return self.partitions.compact(
            closed_partitions, self.schema, self.time_column, rows_per_file
        )

    def daily_summary(self) -> DataFrame:
        """Return daily record statistics and file counts for the archive as of this call."""
        non_null_count_expr = " + ".join(
            f"count({name})" for name in SOURCE_SENSORS[self.source]
        )
        magnitude_expr = " + ".join(
            f"coalesce(abs({finite_or_null(name)}), 0D)"
            for name in SOURCE_FLOATS[self.source]
        )
        return aggregate(
            derive(self.read(), day_ms=_BY_DAY.value, file="input_file_name()"),
            ["day_ms"],
            records="count(*)",
            plants="count(DISTINCT plant_id)",
            first_ms="min(event_ms)",
            last_ms="max(event_ms)",
            filled_cells=non_null_count_expr,
            magnitude_sum=f"sum({magnitude_expr})",
            files="count(DISTINCT file)",
        )

    def _add(self, rows: DataFrame) -> None:
        partition_exprs = {
            "day_ms": _BY_DAY.value,
            "load_ms": floor_to(ARRIVAL_MS, HOUR_MS),
        }
        rebalanced_df = derive(rows, **partition_exprs).hint(
            "rebalance", *partition_exprs
        )
        appending(rebalanced_df).partitionBy(*partition_exprs).parquet(self.folder.path)
