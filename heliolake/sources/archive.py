"""Message archive with one typed Parquet table per topic, deduplicated by primary key.

    catalog/   name, directory and columns of every table
    skipped/   rejected and duplicate messages, unchanged
    tables/layout=<id>/archive_table=<name>/archive_month=<date>/   the rows, each with its ``archive_seq``

There is one table per topic, but tables share a few layouts (schemas). Messages for all tables are validated
and deduplicated together; only the last step, writing typed columns, runs once per layout. A batch accesses
only the layouts, tables and monthly partitions that its messages belong to.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField, StructType

from heliolake.functions import times, topics
from heliolake.functions.text import literal
from heliolake.operators import layouts
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.messages import MESSAGE_ID, deduplicate_messages
from heliolake.operators.records import union_all
from heliolake.session import (
    cached,
    new_run_path,
    run_concurrently,
    create_small_dataframe,
)
from heliolake.sizing import (
    broadcast_if_small,
    prefilter_by_keys,
    repartition_if_needed,
)
from heliolake.sources.files import Folder, escape_glob
from heliolake.sources.outputs import KeyedTable, VersionedTable, appending
from heliolake.sources.partitions import (
    BY_ARRIVAL_DAY,
    DEFAULT_ROWS_PER_FILE,
    Partitions,
)

DUPLICATE_KEY_REASON = "duplicate_key"
SKIPPED_SCHEMA = (
    "seq bigint, topic string, table_name string, reason string, field_name string,"
    " key_json string, value_json string, arrived_at timestamp"
)

_CATALOG_SCHEMA = (
    f"table_name string, _table string, _layout string, columns {layouts.LAYOUT_TYPE}"
)
_ROW_KEY = ["_table", "key"]
_PARTITION_PATH_TEMPLATE = "archive_table=%s/archive_month=%s"
_LAYOUTS_PER_JOB = 8
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_INTERNAL_COLUMNS = {"_seq": "bigint", "_table": "string", "_month": "date"}
# Output column of :meth:`Archive.cells` for each SQL type.
_VALUE_COLUMN_BY_TYPE = {
    "timestamptz": "time_ms",
    "bigint": "whole",
    "real": "fractional",
    "bool": "flag",
    "text": "text_value",
}


@dataclass(frozen=True)
class _Layout:
    """A table schema. Column names come from messages, so SQL uses the aliases ``c0``, ``c1``, ... instead."""

    id: str
    columns: list[Row]

    @property
    def folder(self) -> str:
        return f"tables/layout={self.id}"

    @property
    def numbered(self) -> dict[str, Row]:
        return {f"c{index}": column for index, column in enumerate(self.columns)}

    @property
    def stored_names(self) -> list[str]:
        """Column names in the Parquet files, which must be unique ignoring case."""
        internal_names = [f"archive{name}" for name in _INTERNAL_COLUMNS]
        used_names, names = {"", *internal_names}, []
        for column in self.columns:
            name = column.column_name
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            names.append(name)
        return [*names, *internal_names]

    @property
    def schema(self) -> StructType:
        """Schema with the positionally aliased columns followed by the archive's internal columns."""
        types = {
            name: layouts.SPARK_TYPES[column.sql_type]
            for name, column in self.numbered.items()
        }
        return StructType.fromDDL(
            ", ".join(map(" ".join, (types | _INTERNAL_COLUMNS).items()))
        )

    @property
    def stored_schema(self) -> StructType:
        fields = zip(self.stored_names, self.schema, strict=True)
        return StructType([StructField(name, field.dataType) for name, field in fields])


class Archive:
    """A message archive stored under a directory. Writes are idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, prefix: str = topics.PRODUCTION_PREFIX
    ):
        self.spark = spark
        self.prefix = prefix
        self.folder = Folder(spark, path)
        self.catalog = VersionedTable(spark, self.folder / "catalog", _CATALOG_SCHEMA)
        self.skipped = KeyedTable(
            spark,
            self.folder / "skipped",
            SKIPPED_SCHEMA,
            MESSAGE_ID,
            "arrived_at",
            BY_ARRIVAL_DAY,
        )

    def store(self, log_df: DataFrame) -> None:
        """Archive a batch of log messages, creating tables for new topics."""
        self._create_tables(
            layouts.archivable(repartition_if_needed(log_df, *MESSAGE_ID), self.prefix)
        )
        messages_df = layouts.archivable(deduplicate_messages(log_df), self.prefix)
        routed_df = messages_df.join(self.catalog.read().drop("columns"), "table_name")
        validated_df = layouts.conform_to_tables(
            routed_df, broadcast_if_small(self._layout_columns()), "_layout"
        )
        conformed_df = layouts.with_cell_texts(validated_df)
        timestamped_df = derive(
            conformed_df,
            _ms="if(columns[0].sql_type = 'timestamptz', bigint(cells[0]), 0L)",
        )
        batch_df = derive(
            timestamped_df, _month=f"trunc({times.partition_date('_ms')}, 'month')"
        ).select(
            *self.skipped.schema.names,
            "cells",
            "key",
            "_layout",
            "_table",
            "_month",
            "_ms",
        )
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        try:
            with cached(batch_df):
                affected_layouts = self._touched(batch_df)
                classified_df = self._sorted_out(batch_df, affected_layouts)
                classified_df.write.partitionBy("_layout").parquet(
                    self.folder / staging_dir
                )
            self._deliver(
                staging_dir,
                classified_df.drop("_layout").schema,
                [layout for layout, _ in affected_layouts],
            )
        finally:
            self.folder.remove(staging_dir)

    def compact(self, before: date, rows_per_file: int = DEFAULT_ROWS_PER_FILE) -> int:
        """Compact each table's monthly partitions that end before a date, and return the number compacted."""

        def compact_layout(layout: _Layout) -> list[str]:
            partitions = self._partitions(layout)
            cutoff_month = str(before.replace(day=1))
            closed_partitions = [
                name
                for name in partitions.names()
                if name.rpartition("=")[2] < cutoff_month
            ]
            file_schema = layout.stored_schema[:-2]
            return partitions.compact(
                closed_partitions, file_schema, file_schema.names[0], rows_per_file
            )

        compactions = (partial(compact_layout, layout) for layout in self._layouts())
        return sum(map(len, run_concurrently(self.spark, compactions)))

    def outdated(self) -> list[str]:
        """List the files superseded by :meth:`compact`, relative to the archive root."""
        return [
            f"{layout.folder}/{file}"
            for layout in self._layouts()
            for file in self._partitions(layout).outdated()
        ]

    def table(self, name: str) -> DataFrame:
        """Return one table, with its data columns followed by ``archive_seq`` and ``archive_month``."""
        entry = self.catalog.read().where(f"table_name = {literal(name)}").first()
        if entry is None:
            raise KeyError(f"the archive has no table {name}")
        layout = _Layout(entry["_layout"], entry["columns"])
        df = self._read(layout, [_PARTITION_PATH_TEMPLATE % (entry["_table"], "*")])
        return df.toDF(*layout.stored_names).drop("archive_table")

    def cells(self) -> DataFrame:
        """Unpivot all tables to one row per non-null cell, with a separate value column for each type."""
        name_exprs = ", ".join(
            f"filter(columns, c -> c.sql_type = '{sql_type}').column_name"
            for sql_type in _VALUE_COLUMN_BY_TYPE
        )
        names_df = self._layout_columns().selectExpr(
            "_layout", f"concat({name_exprs}) AS names"
        )
        df = self._all_tables().join(self.catalog.read().drop("columns"), "_table")
        value_exprs, offset_expr = [], "pos"
        for name in _VALUE_COLUMN_BY_TYPE.values():
            value_exprs.append(f"get({name}, {offset_expr}) AS {name}")
            offset_expr += f" - size({name})"
        exploded_df = df.join(broadcast_if_small(names_df), "_layout").selectExpr(
            "*", "posexplode(names)"
        )
        return exploded_df.selectExpr(
            "table_name", "_seq AS seq", "col AS column_name", *value_exprs
        ).where(
            " OR ".join(
                f"{name} IS NOT NULL" for name in _VALUE_COLUMN_BY_TYPE.values()
            )
        )

    def summary(self) -> DataFrame:
        """Count each table's columns, stored rows, non-null cells, and duplicate and rejected messages."""
        cell_count_expr = " + ".join(
            f"sum(size(array_compact({name})))"
            for name in _VALUE_COLUMN_BY_TYPE.values()
        )
        stored_counts_df = self._all_tables(
            lambda df: aggregate(df, ["_table"], rows="count(*)", cells=cell_count_expr)
        )
        skipped_counts_df = aggregate(
            self.skipped.read(),
            ["table_name"],
            duplicates=f"count_if(reason = '{DUPLICATE_KEY_REASON}')",
            refused=f"count_if(reason <> '{DUPLICATE_KEY_REASON}')",
        )
        tables_df = (
            self.catalog.read()
            .join(stored_counts_df, "_table", "left")
            .join(skipped_counts_df, "table_name", "left")
        )
        return tables_df.selectExpr(
            "table_name",
            "size(columns) AS column_count",
            "coalesce(rows, 0L) AS stored_rows",
            "coalesce(duplicates, 0L) AS duplicate_rows",
            "coalesce(refused, 0L) AS refused_rows",
            "coalesce(cells, 0L) AS filled_cells",
        )

    def _create_tables(self, messages_df: DataFrame) -> None:
        unmatched_df = messages_df.join(
            self.catalog.read().select("table_name"), "table_name", "left_anti"
        )
        safe_name = "left(regexp_replace(table_name, '[^A-Za-z0-9._-]', '_'), 150)"
        new_tables_df = layouts.infer_table_layouts(unmatched_df).selectExpr(
            "table_name",
            f"if({safe_name} = table_name, table_name, concat({safe_name}, '~', sha1(table_name))) AS _table",
            "md5(to_json(columns)) AS _layout",
            "columns",
        )
        with cached(new_tables_df):
            if not self.catalog.exists() or new_tables_df.count():
                self.catalog.upsert(
                    new_tables_df,
                    lambda old, new: old.unionByName(new).hint("rebalance"),
                )

    def _touched(self, batch_df: DataFrame) -> list[tuple[_Layout, Row]]:
        """Return each layout that has valid messages in the batch, with their partitions and time range."""
        bounds_df = aggregate(
            batch_df.where("reason IS NULL"),
            ["_layout"],
            partitions=f"collect_set(format_string('{_PARTITION_PATH_TEMPLATE}', _table, string(_month)))",
            first_ms="min(_ms)",
            last_ms="max(_ms)",
        )
        layouts_df = bounds_df.join(self._layout_columns(), "_layout")
        return [
            (_Layout(row["_layout"], row["columns"]), row)
            for row in layouts_df.collect()
        ]

    def _sorted_out(
        self, batch_df: DataFrame, affected_layouts: list[tuple[_Layout, Row]]
    ) -> DataFrame:
        """Drop already archived messages, flag duplicate keys, and route rows to their layout or ``skipped``."""
        incoming_keys_df = batch_df.where("reason IS NULL").select(*_ROW_KEY, "seq")
        min_seq_df = aggregate(
            union_all(
                [
                    derive(incoming_keys_df, _seq="bigint(null)"),
                    *self._stored_keys(batch_df, affected_layouts),
                ]
            ),
            _ROW_KEY,
            first_seq="min(seq)",
            stored_seq="min(_seq)",
        )
        new_df = batch_df.join(min_seq_df, _ROW_KEY, "left").where(
            "NOT seq <=> stored_seq"
        )
        is_duplicate = "seq <> coalesce(stored_seq, first_seq)"
        flagged_df = derive(
            new_df, reason=f"if({is_duplicate}, '{DUPLICATE_KEY_REASON}', reason)"
        )
        payload_exprs = {
            name: f"if(reason IS NULL, null, {name})"
            for name in ("key_json", "value_json")
        }
        classified_df = derive(
            flagged_df,
            _layout="if(reason IS NULL, _layout, 'skipped')",
            **payload_exprs,
        )
        return classified_df.drop("key", "first_seq", "stored_seq", "_ms").hint(
            "rebalance", "_table", "_month"
        )

    def _stored_keys(
        self, batch_df: DataFrame, affected_layouts: list[tuple[_Layout, Row]]
    ) -> list[DataFrame]:
        def read_keys(layout: _Layout, bounds: Row) -> DataFrame:
            df = self._read(layout, bounds.partitions)
            if layout.columns[0].sql_type == "timestamptz":
                df = df.where(
                    times.time_range_predicate("c0", bounds.first_ms, bounds.last_ms)
                )
            key_exprs = (
                layouts.comparable(name, c.sql_type)
                for name, c in layout.numbered.items()
                if c.is_key
            )
            return df.selectExpr(
                "_table", f"array({', '.join(key_exprs)}) AS key", "_seq"
            )

        reads = [
            partial(read_keys, layout, bounds)
            for layout, bounds in affected_layouts
            if self.folder.has(layout.folder)
        ]
        return (
            [
                prefilter_by_keys(
                    union_all(run_concurrently(self.spark, reads)), batch_df, _ROW_KEY
                )
            ]
            if reads
            else []
        )

    def _deliver(
        self, staging_dir: str, schema: StructType, affected_layouts: list[_Layout]
    ) -> None:
        def read_staged(layout_id: str) -> DataFrame:
            path = self.folder / f"{staging_dir}/_layout={layout_id}"
            return self.spark.read.schema(schema).parquet(escape_glob(path))

        def write_rows(layout: _Layout) -> None:
            value_exprs = (
                layouts.typed(f"cells[{i}]", c.sql_type)
                for i, c in enumerate(layout.columns)
            )
            df = (
                read_staged(layout.id)
                .selectExpr(*value_exprs, "seq", "_table", "_month")
                .toDF(*layout.stored_names)
            )
            appending(df).partitionBy("archive_table", "archive_month").parquet(
                self.folder / layout.folder
            )

        def write_skipped() -> None:
            self.skipped.insert_new_only(read_staged("skipped"))

        writes = {
            layout.id: partial(write_rows, layout) for layout in affected_layouts
        } | {"skipped": write_skipped}
        partitions = self.folder.find(f"{staging_dir}/_layout=*")
        run_concurrently(
            self.spark,
            (writes[partition.rpartition("=")[2]] for partition in partitions),
        )

    def _layout_columns(self) -> DataFrame:
        """Return the distinct layouts. The catalog repeats them, so it is far larger in memory than on disk."""
        return self.catalog.read().select("_layout", "columns").distinct()

    def _layouts(self) -> list[_Layout]:
        return [_Layout(*row) for row in self._layout_columns().collect()]

    def _partitions(self, layout: _Layout) -> Partitions:
        return Partitions(
            self.spark,
            self.folder / layout.folder,
            _PARTITION_PATH_TEMPLATE % ("*", "*"),
        )

    def _read(
        self, layout: _Layout, partitions: Collection[str] | None = None
    ) -> DataFrame:
        base_path = self.folder / layout.folder
        aliased_schema = layout.schema
        paths = [
            escape_glob(f"{base_path}/{path}")
            for path in self._partitions(layout).current(partitions)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], aliased_schema)
        # Cap partition discovery parallelism; by default Spark runs one listing task per directory.
        conf = self.spark.conf
        cores = self.spark.sparkContext.defaultParallelism
        conf.set(_LISTING_TASKS_SETTING, conf.get(_LISTING_TASKS_SETTING, str(cores)))
        reader = self.spark.read.schema(layout.stored_schema).option(
            "basePath", base_path
        )
        return reader.parquet(*paths).toDF(*aliased_schema.names)

    def _all_tables(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Union all tables with one value array per type, applying ``transform`` to each group of whole tables.

        Every task of a union reports the metrics of all its branches. When there are many layouts, they are
        therefore read a few per job and written to one table in the checkpoint directory.
        """

        def read_layout(layout: _Layout) -> DataFrame:
            array_exprs = []
            for sql_type, alias in _VALUE_COLUMN_BY_TYPE.items():
                names = [
                    name
                    for name, column in layout.numbered.items()
                    if column.sql_type == sql_type
                ]
                if sql_type == "timestamptz":
                    names, sql_type = [
                        f"unix_millis({name})" for name in names
                    ], "bigint"
                spark_type = layouts.SPARK_TYPES[sql_type]
                array_exprs.append(
                    f"cast(array({', '.join(names)}) AS array<{spark_type}>) AS {alias}"
                )
            return self._read(layout).selectExpr("_table", "_seq", *array_exprs)

        reads = (
            partial(read_layout, layout)
            for layout in self._layouts() or [_Layout("none", [])]
        )
        groups = batched(run_concurrently(self.spark, reads), _LAYOUTS_PER_JOB)
        group_dfs = [transform(union_all(group)) for group in groups]
        if len(group_dfs) == 1:
            return group_dfs[0]
        path = new_run_path(self.spark, "archive_tables")
        run_concurrently(
            self.spark,
            (
                partial(df.write.parquet, f"{path}/{i}")
                for i, df in enumerate(group_dfs)
            ),
        )
        return self.spark.read.schema(group_dfs[0].schema).parquet(
            escape_glob(path), recursiveFileLookup=True
        )
