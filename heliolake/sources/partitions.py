"""Table partitioning and compaction of the small files produced by appends.

Compaction never deletes existing files. It renames a hidden directory into the partition, containing the
new files and a manifest of the files they replace. The commit is therefore atomic, appends can run
concurrently, and readers unaware of compaction still see each row exactly once in the original files.
"""

import json
import math
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, input_file_name, regexp_extract, struct
from pyspark.sql.types import StructType

from heliolake.functions.times import ARRIVAL_MS, partition_date, partition_hour
from heliolake.session import create_small_dataframe
from heliolake.sources.files import Folder, escape_glob

DEFAULT_ROWS_PER_FILE = 500_000

_MERGED, _REPLACED = "_merged-", "_replaced.json"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition layout of ``<column>=<value>`` directories, where ``value`` is a SQL expression."""

    column: str
    value: str

    @classmethod
    def by_day(cls, time_ms: str) -> Self:
        """Partition by UTC day."""
        return cls("day", partition_date(time_ms))

    @classmethod
    def by_hour(cls, time_ms: str) -> Self:
        """Partition by UTC hour."""
        return cls("hour", partition_hour(time_ms))

    def and_bucket(self, key: str, num_buckets: int) -> Self:
        """Subdivide each partition into hash buckets on ``key``."""
        return PartitionSpec(
            f"{self.column}_bucket",
            f"concat({self.value}, '_', pmod(xxhash64({key}), {num_buckets}))",
        )

    @property
    def folder(self) -> str:
        """The SQL expression for a row's partition directory name."""
        return f"concat('{self.column}=', {self.value})"

    def folders_of(self, df: DataFrame) -> list[str]:
        """List the distinct partition directory names for the rows in ``df``."""
        return sorted(row[0] for row in df.selectExpr(self.folder).distinct().collect())

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, so small partitions get one file and large ones many tasks."""
        return df.withColumn(self.column, expr(self.value)).hint(
            "rebalance", self.column
        )


# For auxiliary tables, such as quarantines, where hourly partitions would hold only a few rows each.
BY_ARRIVAL_DAY = PartitionSpec.by_day(ARRIVAL_MS)


class Partitions:
    """The Parquet partition directories under a path that match a glob pattern, such as ``day=*``."""

    def __init__(self, spark: SparkSession, path: str, pattern: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.pattern = pattern

    def names(self) -> list[str]:
        """List all partitions."""
        return self.folder.find(self.pattern)

    def current(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the active directories and files for the given partitions, or for all by default."""
        if partitions is not None and not partitions:
            return []
        pattern = self.pattern if partitions is None else f"{{{','.join(partitions)}}}"
        compacted = self._merged(pattern)
        uncompacted = [
            name for name in self.folder.find(pattern) if name not in compacted
        ]
        return [
            *uncompacted,
            *(file for name in sorted(compacted) for file in self.files(name)),
        ]

    def files(self, partition: str) -> list[str]:
        """List a partition's files that have not been replaced by compaction."""
        return sorted(self._all_files(partition) - self._replaced(partition))

    def outdated(self) -> list[str]:
        """List the replaced files that still exist. :meth:`current` no longer references them."""
        compacted = self._merged(self.pattern)
        return sorted(
            file
            for name in compacted
            for file in self._all_files(name) & self._replaced(name)
        )

    def compact(
        self,
        partitions: Sequence[str],
        schema: StructType,
        sort_column: str,
        rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    ) -> list[str]:
        """Compact the given partitions that have more files than their row counts require, in one job.

        Each output file is sorted by ``sort_column``. Returns the partitions that were rewritten.
        """
        partition_files = {
            name: files for name in partitions if len(files := self.files(name)) > 1
        }
        if not partition_files:
            return []
        row_counts = (
            self._rows(partition_files, schema).groupBy("partition").count().collect()
        )
        target_counts = {
            name: math.ceil(row_count / rows_per_file) for name, row_count in row_counts
        }
        partition_files = {
            name: partition_files[name]
            for name in sorted(target_counts)
            if target_counts[name] < len(partition_files[name])
        }
        if not partition_files:
            return []

        staging_name = f"_staging-{uuid.uuid4().hex}"
        plan = [
            (name, index, target_counts[name])
            for index, name in enumerate(partition_files)
        ]
        plan_df = create_small_dataframe(
            self.spark, plan, "partition string, index int, files int"
        )
        joined_df = self._rows(partition_files, schema).join(plan_df, "partition")
        joined_df = joined_df.repartition("index", expr("pmod(xxhash64(row), files)"))
        sorted_df = joined_df.sortWithinPartitions("index", col("row")[sort_column])
        try:
            writer = sorted_df.select(
                "row.*", col("index").alias(staging_name)
            ).write.partitionBy(staging_name)
            writer.parquet(self.folder / staging_name)
            for name, index, _ in plan:
                staged_dir = f"{staging_name}/{staging_name}={index}"
                self.folder.write_bytes(
                    f"{staged_dir}/{_REPLACED}",
                    json.dumps(partition_files[name]).encode(),
                )
                self.folder.rename(staged_dir, f"{name}/{_MERGED}{uuid.uuid4().hex}")
        finally:
            self.folder.remove(staging_name)
        return list(partition_files)

    def _rows(
        self, partition_files: dict[str, list[str]], schema: StructType
    ) -> DataFrame:
        paths = [
            escape_glob(self.folder / file)
            for files in partition_files.values()
            for file in files
        ]
        partition = regexp_extract(
            input_file_name(), f".*/({self.pattern.replace('*', '[^/]*')})/", 1
        )
        df = self.spark.read.schema(schema).parquet(*paths)
        return df.select(struct("*").alias("row"), partition.alias("partition"))

    def _merged(self, pattern: str) -> set[str]:
        return {
            path.rpartition("/")[0]
            for path in self.folder.find(f"{pattern}/{_MERGED}*")
        }

    def _all_files(self, partition: str) -> set[str]:
        return set(self.folder.find(f"{partition}/{{part-*,*/part-*}}"))

    def _replaced(self, partition: str) -> set[str]:
        manifests = self.folder.find(f"{partition}/{_MERGED}*/{_REPLACED}")
        return {
            file
            for manifest in manifests
            for file in json.loads(self.folder.read_bytes(manifest))
        }
