"""Tests for typed archive tables: storage layout, stored values and rejected messages."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from heliolake.sources.archive import Archive
from heliolake.sources.outputs import appending
from tests.building import log, ms, table, collect_tuples, values
from tests.comparing import assert_same_rows, get_physical_plan

TABLE = "plant.public.cellar__chiller"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    messages_df = log(
        spark,
        '{"z":1.5,"a":true,"n":3,"m":null}',
        '{"z":2,"m":2.50}',
        '{"m":1e3,"n":9223372036854775807}',
        '{"z":0.5, "\\u006d" : [1, {"m": "]"}] }',
        '{"timestamp":10,"z":9.0}',
        '{"n":1.0,"a":"yes"}',
        '{"Z":null}',
        '{"timestamp":null}',
        '{"timestamp":9223372036854775807}',
    )
    populated_archive = Archive(spark, str(tmp_path_factory.mktemp("archive")))
    for _ in range(2):
        populated_archive.store(messages_df)
    return populated_archive


def test_table_is_stored_as_typed_parquet(spark, archive):
    (table_dir,) = archive.folder.find(f"tables/*/archive_table={TABLE}")
    assert pq.read_table(archive.folder / table_dir).num_rows == 4
    assert spark.read.parquet(archive.folder / table_dir).dtypes[:5] == [
        ("timestamp", "timestamp"),
        ("a", "boolean"),
        ("m", "string"),
        ("n", "bigint"),
        ("z", "float"),
    ]


def test_store_deduplicates_rows_and_preserves_raw_text(archive):
    stored_df = archive.table(TABLE).selectExpr(
        "unix_millis(timestamp) AS ms", "m", "n", "z"
    )
    assert collect_tuples(stored_df, "*", by="ms") == [
        (10, None, 3, 1.5),
        (20, "2.50", None, 2.0),
        (30, "1e3", 2**63 - 1, None),
        (40, '[1, {"m": "]"}]', None, 0.5),
    ]


def test_skipped_messages_are_recorded_once_with_reason(archive):
    assert collect_tuples(archive.skipped.read(), "reason", "field_name") == [
        ("duplicate_key", None),
        ("wrong_type", "a"),
        ("unknown_field", "Z"),
        ("null_key", "timestamp"),
        ("wrong_type", "timestamp"),
    ]
    assert values(archive.skipped.read(), "value_json")[2] == '{"Z":null}'


def test_unknown_table_raises_key_error(archive):
    with pytest.raises(KeyError):
        archive.table("plant.public.other")


def test_composite_keys_are_compared_by_typed_value(spark, tmp_path):
    keys = [
        '{"site":"a","level":1.5}',
        '{"level":2,"site":"a"}',
        '{"site":"a","level":15e-1}',
        '{"site":"b","level":2.0}',
    ]
    messages_df = table(
        spark,
        "topic_log",
        [dict(topic="prod.p.s", key_json=key, value_json="{}") for key in keys],
    )
    archive = Archive(spark, str(tmp_path))
    archive.store(messages_df.where("seq <= 2"))
    archive.store(messages_df)
    assert values(archive.table("p.public.s"), "archive_seq", by="archive_seq") == [
        1,
        2,
        4,
    ]


def test_retry_recovers_from_failure_between_table_writes(spark, tmp_path, monkeypatch):
    messages_df = log(spark, '{"a":1}', '{"a":2}', topic="prod.p.first").union(
        log(spark, '{"b":1.5}', topic="prod.p.second")
    )

    def fail_on_second_table(df):
        if "b" in df.columns:
            raise ConnectionError("staged failure")
        return appending(df)

    archive = Archive(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("heliolake.sources.archive.appending", fail_on_second_table)
        archive.store(messages_df)
    assert values(archive.summary(), "stored_rows", by="table_name") == [2, 0]
    archive.store(messages_df)
    assert collect_tuples(
        archive.summary(), "stored_rows", "duplicate_rows", by="table_name"
    ) == [(2, 0), (1, 0)]


def make_topic_log(spark, topic: str, *timestamps_ms: int):
    rows = [
        dict(seq=t, topic=topic, key_json=f'{{"timestamp":{t}}}', value_json='{"a":1}')
        for t in timestamps_ms
    ]
    return table(spark, "topic_log", rows)


def test_preserves_raw_text_of_deeply_nested_values_and_subsequent_fields(
    spark, tmp_path
):
    nested_json = '[{"k,":' * 30 + '{"b": 2.50,\n "a": 1e3, "}": "\\"]"}' + "}]" * 30
    archive = Archive(spark, str(tmp_path))
    archive.store(
        log(
            spark,
            '{"deep":"","flat":""}',
            f' {{"flat":0,"deep": {nested_json} ,"flat":2.50}}\n',
        )
    )
    assert collect_tuples(archive.table(TABLE), "deep", "flat", by="archive_seq")[
        1
    ] == (nested_json, "2.50")


def test_stores_boundary_timestamps_and_rejects_out_of_range_values(spark, tmp_path):
    max_ms = 2**63 // 1000
    archive = Archive(spark, str(tmp_path))
    for _ in range(2):
        archive.store(
            make_topic_log(spark, "prod.p.s", -max_ms - 1, -max_ms, max_ms, max_ms + 1)
        )
    assert values(archive.cells().where("time_ms IS NOT NULL"), "time_ms") == [
        -max_ms,
        max_ms,
    ]
    assert values(archive.skipped.read(), "reason") == ["wrong_type"] * 2


def test_batch_prunes_unrelated_partitions_and_does_not_rewrite_catalog(
    spark, tmp_path
):
    march_ms = ms("2024-03-01")
    archive = Archive(spark, str(tmp_path))
    other_topics_df = make_topic_log(spark, "prod.p.twin", march_ms).union(
        log(spark, '{"b":1.5}')
    )
    archive.store(
        make_topic_log(spark, "prod.p.own", 5, march_ms).union(other_topics_df)
    )
    # Corrupt the files in all other partitions so that any attempt to read them fails.
    for file in tmp_path.glob("tables/*/*/*/*.parquet"):
        if "p.public.own/archive_month=2024" not in str(file):
            file.write_text("not Parquet")
    archive.store(make_topic_log(spark, "prod.p.own", march_ms, march_ms + 1))
    (month_dir,) = tmp_path.glob("tables/*/*=p.public.own/*=2024-03-01")
    assert sorted(pq.read_table(month_dir)["archive_seq"].to_pylist()) == [
        march_ms,
        march_ms + 1,
    ]
    assert archive.catalog.latest_version() == 0


def test_compaction_preserves_cells_and_deduplication_keys(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for offset_ms in range(3):
        archive.store(
            make_topic_log(spark, "prod.p.s", offset_ms, ms("2024-03-31") + offset_ms)
        )
    expected = archive.cells().toArrow()
    assert [archive.compact(before=date(2024, 3, 31)) for _ in range(2)] == [1, 0]
    assert len(archive.table("p.public.s").inputFiles()) == 1 + 3
    assert len(archive.outdated()) == 3
    for relative_path in archive.outdated():
        (tmp_path / relative_path).unlink()
    archive.store(make_topic_log(spark, "prod.p.s", 0, 1, 2))
    assert_same_rows(archive.cells(), expected)


@pytest.fixture(scope="module")
def varied_archive(spark, tmp_path_factory):
    """Return an archive with ten distinct schemas, the last of which is shared by 91 tables."""
    rows = [
        dict(
            topic=f"prod.p.s{i}",
            key_json='{"timestamp":5}',
            value_json=f'{{"f{min(i, 9)}":{i}}}',
        )
        for i in range(100)
    ]
    populated_archive = Archive(spark, str(tmp_path_factory.mktemp("varied")))
    populated_archive.store(table(spark, "topic_log", rows))
    return populated_archive


def test_summary_avoids_single_plan_over_all_schemas(varied_archive):
    summary_df = varied_archive.summary()
    assert get_physical_plan(summary_df).count("archive_table#") == 0
    assert (
        collect_tuples(summary_df, "stored_rows", "filled_cells", by="table_name")
        == [(1, 2)] * 100
    )


def test_cells_query_has_bounded_task_count_and_plan_size(spark, varied_archive):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "cells")
    cells_df = varied_archive.cells()
    sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("cells"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= sc.defaultParallelism + 8
    assert get_physical_plan(cells_df).count("archive_seq:bigint") <= 8
    actual = collect_tuples(
        cells_df.where("whole IS NOT NULL"), "table_name", "column_name", "whole"
    )
    assert actual == [(f"p.public.s{i}", f"f{min(i, 9)}", i) for i in range(100)]
