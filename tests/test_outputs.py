"""Output tables stay consistent across retries and crashes, and preserve files from other runs."""

import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest

from heliolake import cli
from heliolake.functions.times import DAY_MS, HOUR_MS
from heliolake.session import new_run_path, run_concurrently, create_small_dataframe
from heliolake.sources import logs
from heliolake.sources.files import MAX_FILE_BYTES_SETTING, Folder
from heliolake.sources.flow_archive import FlowArchive, HourlyRollup
from heliolake.sources.outputs import (
    AppendTable,
    KeyedTable,
    VersionedTable,
    overwrite_and_read,
)
from heliolake.sources.partitions import PartitionSpec
from heliolake.sources.tables import SCHEMAS, read_table
from heliolake.streaming.windowing import WindowStatistics
from tests.building import at, table, collect_tuples, values
from tests.comparing import assert_same_rows, get_physical_plan

SCHEMA = "seq bigint, text string"


def rows(spark, *pairs):
    return create_small_dataframe(spark, list(pairs), SCHEMA)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    output = AppendTable(spark, str(tmp_path / "odd [name]"), SCHEMA)
    assert output.read().count() == 0
    for batch_id, text in ((0, "first"), (0, "again"), (1, "second")):
        output.append(rows(spark, (batch_id, text)), batch_id)
    assert values(output.read(), "text") == ["first", "second"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    overwrite_and_read(rows(spark, (1, "kept")), str(tmp_path))
    failing_df = spark.range(4).selectExpr(
        "id AS seq", "string(raise_error('staged failure')) AS text"
    )
    with pytest.raises(Exception, match="staged failure"):
        overwrite_and_read(failing_df, str(tmp_path))
    assert values(VersionedTable(spark, str(tmp_path)).read(), "text") == ["kept"]


def test_replace_deletes_only_own_outdated_versions(spark, tmp_path):
    overwrite_and_read(rows(spark, (0, "earlier run")), str(tmp_path))
    output = VersionedTable(spark, str(tmp_path))
    for seq in range(1, 7):
        output.replace(rows(spark, (seq, "this run")))
    assert values(output.read(), "seq") == [6]
    assert values(output.read(before=6), "seq") == [5]
    assert sorted(int(path.name[-3:]) for path in tmp_path.glob("version-*")) == [
        0,
        4,
        5,
        6,
    ]
    assert output.outdated() == ["version-000000000000"]


def test_upsert_rewrites_only_affected_day_partitions(spark, tmp_path):
    output = VersionedTable(spark, str(tmp_path), SCHEMA, PartitionSpec.by_day("seq"))
    output.replace(rows(spark, (5, "old day"), (DAY_MS, "new day")))
    for step in range(1, 6):
        output.upsert(
            rows(spark, (DAY_MS + step, "added")),
            lambda existing_df, updates_df: existing_df.union(updates_df),
        )
    assert values(output.read(), "text") == ["old day", "new day", *["added"] * 5]
    assert len(list(tmp_path.glob("version-*/day=1970-01-01"))) == 1
    assert (
        len(list(tmp_path.glob("version-*/day=1970-01-02")))
        == VersionedTable.VERSIONS_KEPT
    )


def test_keyed_table_keeps_first_row_and_ignores_uncommitted_files(spark, tmp_path):
    output = KeyedTable(spark, str(tmp_path), SCHEMA, ["seq"], "seq")
    output.insert_new_only(rows(spark, (1, "first"), (-(2**62), "broken clock")))
    uncommitted_dir = (
        tmp_path / "_temporary/0/task_202401010000_0001_m_000000/hour=1970-01-01T00"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        rows(spark, (2, "second")).toArrow(),
        uncommitted_dir / f"part-{uuid.uuid4()}.parquet",
    )
    output.insert_new_only(
        rows(spark, (1, "changed"), (2, "second"), (2**62, "broken clock"))
    )
    assert values(output.read(), "text") == [
        "broken clock",
        "first",
        "second",
        "broken clock",
    ]


@pytest.mark.parametrize("time_column", ["event_ms", "arrived_at"])
def test_insert_prunes_hour_partitions_and_pushes_down_time_filter(
    spark, tmp_path, time_column
):
    def make_records(*times: int):
        return table(
            spark,
            "flow_records",
            [dict(seq=t, event_ms=t, arrived_at=at(t)) for t in times],
        )

    output = KeyedTable(
        spark, str(tmp_path), SCHEMAS["flow_records"], ["seq"], time_column
    )
    output.insert_new_only(make_records(*range(0, 6 * HOUR_MS, HOUR_MS // 4)))
    scanned_df = output.read_around(
        make_records(HOUR_MS, 4 * HOUR_MS + 1, 4 * HOUR_MS + HOUR_MS // 4, DAY_MS)
    )
    assert values(scanned_df, "seq") == [HOUR_MS, 4 * HOUR_MS + HOUR_MS // 4]
    assert len(scanned_df.inputFiles()) == 2
    assert (
        f"GreaterThanOrEqual({time_column},"
        in get_physical_plan(scanned_df).partition("PushedFilters")[2]
    )


def test_late_record_rewrites_only_its_hour_and_plant_bucket(spark, tmp_path):
    def make_records(plant_ids: range, hours: range):
        rows = [
            dict(plant_id=p, event_ms=h * HOUR_MS + 900_000, fvfs_sop=1.0)
            for p in plant_ids
            for h in hours
        ]
        return table(spark, "flow_records", rows)

    job = WindowStatistics(spark, str(tmp_path), ["fvfs_sop"])
    job.process(make_records(range(40), range(3)), 0)
    job.process(make_records(range(1), range(1, 2)), 1)
    (rewritten_partition,) = tmp_path.glob("statistics/version-*1/*=1970-01-01T01_*")
    assert list(rewritten_partition.parent.glob("*=*")) == [rewritten_partition]
    assert pq.read_table(rewritten_partition).num_rows <= 40 * 30 / 4
    assert dict(job.table.read().groupBy("n").count().collect()) == {1: 119 * 30, 2: 30}


def test_model_file_size_limit_is_configurable(spark, tmp_path):
    Folder(spark, str(tmp_path)).write_bytes("model", b"12345")
    limited_session = spark.newSession()
    limited_session.conf.set(MAX_FILE_BYTES_SETTING, "4")
    with pytest.raises(ValueError, match=MAX_FILE_BYTES_SETTING):
        Folder(limited_session, str(tmp_path)).read_bytes("model")


def test_read_topics_prunes_log_files(spark, tmp_path):
    log = logs.TopicLog(spark, str(tmp_path))
    log.publish(
        table(
            spark, "topic_log", [{"topic": f"prod.größe{i % 20}.x"} for i in range(40)]
        ),
        0,
    )
    topic_df = log.read_topics(["prod.größe3.x"])
    assert values(topic_df, "seq") == [4, 24]
    assert len(topic_df.inputFiles()) < len(log.read().inputFiles())


def test_kafka_records_round_trip_through_ordered_log(spark, tmp_path):
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    kafka_rows = [
        (
            "t",
            partition,
            10 ** (partition % 15) + step,
            None,
            b"%d" % step,
            at(10**12 + step // 2),
        )
        for tick in range(2)
        for partition in range(200)
        for step in (2 * tick, 2 * tick + 1)
    ]
    counter = VersionedTable(spark, str(tmp_path))
    first_df, second_df, retried_df = (
        logs.numbered(
            logs.from_kafka(create_small_dataframe(spark, batch_rows[::-1], schema)),
            counter,
            batch_id,
        )
        for batch_id, batch_rows in (
            (0, kafka_rows[:501]),
            (1, kafka_rows[501:]),
            (1, kafka_rows[501:]),
        )
    )
    log_df = first_df.union(second_df)
    assert collect_tuples(log_df, "value_json") == [
        (row[4].decode(),) for row in kafka_rows
    ]
    assert len(set(values(log_df, "seq"))) == len(kafka_rows)
    assert_same_rows(retried_df, second_df)
    assert sorted(logs.to_kafka(log_df).collect()) == sorted(
        (row[0], row[3], row[4]) for row in kafka_rows
    )


def test_topics_and_start_options_are_passed_to_kafka_source(
    spark, tmp_path, monkeypatch
):
    def raise_with_options(session, options, binary):
        raise ConnectionError(options)

    def capture_kafka_options(*cli_args: str) -> dict[str, str]:
        with pytest.raises(ConnectionError) as exc_info:
            cli.main(
                [
                    "replay",
                    "--source",
                    "kafka://host",
                    "--target",
                    str(tmp_path),
                    *cli_args,
                ],
                spark,
            )
        return exc_info.value.args[0]

    monkeypatch.setattr(logs, "stream_kafka", raise_with_options)
    assert (
        capture_kafka_options().items()
        >= {"subscribePattern": r"prod\..*", "startingOffsets": "latest"}.items()
    )
    custom_options = capture_kafka_options(
        "--topics", "prod.a", "prod.b", "--start", "1970-01-02"
    )
    assert (custom_options["subscribe"], custom_options["startingTimestamp"]) == (
        "prod.a,prod.b",
        str(DAY_MS),
    )


def test_add_frames_is_idempotent(spark, odd_data_dir, tmp_path):
    frames_df, plants_df = (
        read_table(spark, odd_data_dir, name) for name in ("device_frames", "plants")
    )
    snapshots = []
    for _ in range(2):
        archive = FlowArchive(spark, str(tmp_path))
        archive.add_frames(frames_df, plants_df)
        snapshots.append(
            [archive.records.read().toArrow(), archive.quarantine.read().toArrow()]
        )
    for first_run, second_run in zip(*snapshots):
        assert_same_rows(first_run, second_run)


def test_incremental_and_repeated_loads_match_single_pass(
    spark, odd_data_dir, tmp_path
):
    flows_df = read_table(spark, odd_data_dir, "flow_records")
    for cutoff_date in (date(2024, 3, 30), date(2024, 3, 29), None, None):
        HourlyRollup(spark, str(tmp_path / "steps")).apply_loads(flows_df, cutoff_date)
    single_pass = HourlyRollup(spark, str(tmp_path / "once"))
    single_pass.apply_loads(flows_df)
    assert_same_rows(
        HourlyRollup(spark, str(tmp_path / "steps")).table.read(),
        single_pass.table.read(),
    )


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_run_path(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_run_path(spark, "job") != new_run_path(spark, "job")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
