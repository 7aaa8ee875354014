"""Parquet output tables with idempotent writes that are safe to retry after a failure.

Each table supports one writer at a time. Writes are committed by a directory rename, so the storage
must support atomic renames, as for Spark's streaming checkpoints. Files are never overwritten.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType, TimestampType

from heliolake.functions.times import time_range_predicate
from heliolake.operators.columns import aggregate, derive
from heliolake.session import cached, get_checkpoint_dir, create_small_dataframe
from heliolake.sizing import prefilter_by_keys
from heliolake.sources.files import Folder, escape_glob
from heliolake.sources.partitions import Partitions, PartitionSpec


def appending(rows: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer that ignores uncommitted files left by failed writes."""
    attempt_id = uuid.uuid4().int % 2**31
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


class _Table:
    """Base class for file-backed tables. If a schema is given, only its columns are written."""

    file_format = "parquet"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _declared(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        return (
            rows
            if self.schema is None
            else rows.select(*self.schema.names, *extra_columns)
        )

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(
            [escape_glob(self.folder / path) for path in paths], self.file_format
        )

    def _write_once(self, writer: DataFrameWriter, target_dir: str) -> bool:
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        writer.save(self.folder / staging_dir, self.file_format)
        if self.folder.has(target_dir):
            self.folder.remove(staging_dir)
            return False
        self.folder.rename(staging_dir, target_dir)
        return True


class AppendTable(_Table):
    """An append-only table written in batches. Writing an existing batch ID is a no-op."""

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Atomically append the rows as batch ``batch_id``."""
        writer = self._declared(rows, *partition_by).write.partitionBy(*partition_by)
        self._write_once(writer, f"batch={batch_id}")

    def next_number(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there are no batches."""
        return (
            max(
                (int(name.partition("=")[2]) for name in self.folder.find("batch=*")),
                default=-1,
            )
            + 1
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._load([""] if self.folder.has("") else [])

    def stream(self) -> DataFrame:
        """Stream existing and future batches. Requires a schema."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{escape_glob(self.folder.path)}/batch=*", self.file_format)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows of one batch."""
        return self._load([f"batch={batch_id}"])


class TextLog(AppendTable):
    """An append-only table of text files. Each batch must have a single string column."""

    file_format = "text"


class VersionedTable(_Table):
    """A table that commits each overwrite or upsert atomically as a new version.

    When partitioned by ``split``, a version stores only the changed partitions. Readers need only the path.

    An instance deletes only expired data that it wrote itself. Expired data from earlier runs is left in
    place and listed by :meth:`outdated`. Do not delete by age: an old version may hold the only copy of
    a partition.
    """

    VERSIONS_KEPT = 3

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_spec: PartitionSpec | None = None,
    ):
        super().__init__(spark, path, schema)
        self.split = partition_spec
        self._own_parts: set[str] = set()

    def latest_version(self) -> int:
        """Return the highest committed version, or -1 if there is none."""
        return max(map(self._version_of, self.folder.find("version-*")), default=-1)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version exists, considering only those below ``before`` if given."""
        return any(
            before is None or self._version_of(v) < before
            for v in self.folder.find("version-*")
        )

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before``, optionally limited to ``partitions``."""
        return self._load(self._current_parts(before, partitions))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``rows``.

        Writing an existing version is a no-op. ``version`` defaults to the next version.
        """
        if version is None:
            version = self.latest_version() + 1
        self.schema = self.schema or rows.schema
        rows = self._declared(rows)
        writer = (
            self.split.arranged(rows).write.partitionBy(self.split.column)
            if self.split
            else rows.write
        )
        version_dir = f"version-{version:012d}"
        if self._write_once(writer, version_dir):
            self._own_parts.update(self._parts(versions=version_dir))
            self._drop_own_outdated()

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace the stored rows with ``merge_fn(stored, changes)``.

        Pass ``partitions`` to avoid evaluating ``changes`` twice. It must include every affected partition.
        """
        self.schema = self.schema or changes.schema
        if self.exists(version):
            if self.split and partitions is None:
                partitions = self.split.folders_of(changes)
            changes = merge_fn(self.read(version, partitions), changes)
        self.replace(changes, version)

    def outdated(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the directories that no retained version needs, optionally limited to ``partitions``."""
        versions = [self._version_of(name) for name in self.folder.find("version-*")]
        oldest_retained = min(versions[-self.VERSIONS_KEPT :], default=0)
        retained_paths = set(self._current_parts(oldest_retained + 1, partitions))
        older_paths = (
            path
            for path in self._parts(partitions)
            if self._version_of(path) < oldest_retained
        )
        return [path for path in older_paths if path not in retained_paths]

    def _parts(
        self, partitions: Collection[str] | None = None, versions: str = "version-*"
    ) -> list[str]:
        if partitions is not None:
            return (
                self.folder.find(f"{versions}/{{{','.join(partitions)}}}")
                if partitions
                else []
            )
        partition_paths = self.folder.find(f"{versions}/*=*")
        return (
            partition_paths
            if partition_paths or self.split
            else self.folder.find(versions)
        )

    def _current_parts(
        self, before: int | None, partitions: Collection[str] | None
    ) -> list[str]:
        visible_paths = (
            p
            for p in self._parts(partitions)
            if before is None or self._version_of(p) < before
        )
        return list({path.partition("/")[2]: path for path in visible_paths}.values())

    def _drop_own_outdated(self) -> None:
        copy_counts = Counter(path.partition("/")[2] for path in self._own_parts)
        rewritten_partitions = (
            [name for name, count in copy_counts.items() if count > 1]
            if self.split
            else None
        )
        for path in self._own_parts.intersection(self.outdated(rewritten_partitions)):
            self._own_parts.remove(path)
            version_dir = path.partition("/")[0]
            in_use = any(other.startswith(version_dir) for other in self._own_parts)
            self.folder.remove(path if in_use else version_dir)

    @staticmethod
    def _version_of(path: str) -> int:
        return int(path.partition("/")[0].removeprefix("version-"))


class KeyedTable(_Table):
    """An insert-only table with unique keys, stored as plain Parquet and partitioned by hour by default.

    Rows with the same key must have the same ``time_column`` value (epoch ms or a timestamp). This lets
    an insert scan only the partitions and row groups that overlap the time ranges of the incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        time_column: str,
        partition_spec: PartitionSpec | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.time_column = time_column
        self._is_instant = self.schema[time_column].dataType == TimestampType()
        self._time_ms = (
            f"unix_millis({time_column})" if self._is_instant else time_column
        )
        self.split = partition_spec or PartitionSpec.by_hour(self._time_ms)
        self.partitions = Partitions(spark, path, f"{self.split.column}=*")

    def insert_new_only(self, rows: DataFrame) -> None:
        """Insert the rows whose keys are not already in the table. Input keys must be unique."""
        rows = self._declared(rows)
        if not self.folder.has(""):
            self._add(rows)
            return
        with cached(rows):
            existing_keys_df = prefilter_by_keys(
                self.read_around(rows).select(self.keys), rows, self.keys
            )
            self._add(
                rows.join(existing_keys_df, self.keys, "left_anti").select(rows.columns)
            )

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._load(self.partitions.current())

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows within the time range that ``rows`` covers in each partition."""
        with_partition_df = derive(rows, _folder=self.split.folder, _ms=self._time_ms)
        ranges = (
            aggregate(with_partition_df, ["_folder"], low="min(_ms)", high="max(_ms)")
            .dropna()
            .collect()
        )
        stored_df = self._load(
            self.partitions.current([partition for partition, _, _ in ranges])
        )
        return stored_df.where(
            " OR ".join(self._between(low, high) for _, low, high in ranges) or "false"
        )

    def _between(self, first_ms: int, last_ms: int) -> str:
        if self._is_instant:
            return time_range_predicate(self.time_column, first_ms, last_ms)
        return f"{self.time_column} BETWEEN {first_ms}L AND {last_ms}L"

    def _add(self, rows: DataFrame) -> None:
        appending(self.split.arranged(rows)).partitionBy(self.split.column).parquet(
            self.folder.path
        )


def overwrite_and_read(
    rows: DataFrame, path: str, schema: str | None = None
) -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``rows`` and read it back."""
    table = VersionedTable(rows.sparkSession, path, schema)
    table.replace(rows)
    return table.read()


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows as Parquet in the checkpoint directory for repeated filtered reads; delete on exit."""
    checkpoint_dir = Folder(rows.sparkSession, get_checkpoint_dir(rows.sparkSession))
    name = f"scratch-{uuid.uuid4().hex}"
    try:
        yield overwrite_and_read(rows, checkpoint_dir / name)
    finally:
        checkpoint_dir.remove(name)
