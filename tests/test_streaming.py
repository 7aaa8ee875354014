"""Streaming results are independent of micro-batch boundaries, restarts, crashes and replays."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from heliolake.models.state_model import StateModel
from heliolake.operators import messages, views
from heliolake.operators.records import union_all, union_streams
from heliolake.plans import ingest_sql, inputs, views_sql, windows_sql
from heliolake.plans.ingest import MODEL_TOPICS, REPLAY_START
from heliolake.plans.views import SUBSCRIBER_JOINED_AT
from heliolake.sensors import FLOW_SENSORS
from heliolake.sources.files import Folder
from heliolake.sources.outputs import VersionedTable
from heliolake.sources.tables import SCHEMAS, read_table, stream_path, stream_table
from heliolake.streaming import (
    archiving,
    monitors,
    publishers,
    scoring,
    serving,
    windowing,
)
from heliolake.streaming.job import OUT_OF_ORDER, StreamJob, start
from tests.building import build_arrow_table, at, ms, collect_tuples, values
from tests.comparing import assert_same_rows, run_in_duckdb
from tests.concurrently import submit_cases

# Both cutoffs fall in the middle of an activity period, with windows open and buffers half full.
ARRIVAL_CUTOFFS = (at(ms("2024-03-31T01:01:10")), at(ms("2024-03-31T12:02:00")))
LOG_TABLES = ("topic_log",)
RECORD_TABLES = ("controller_records", "radiation_records", "flow_records")


@dataclass(frozen=True)
class Case:
    """A job under test, its source tables, its outputs, and extra arguments built from a table reader."""

    job_type: type[StreamJob]
    tables: tuple[str, ...]
    outputs: Callable[[StreamJob], list[DataFrame]]
    arguments: Callable[[Callable[[str], DataFrame]], tuple] = lambda read: ()

    def stream(self, spark, source_dir: Path) -> DataFrame:
        streams = {
            name.removesuffix("_records"): stream_table(spark, str(source_dir), name)
            for name in self.tables
        }
        return union_streams(streams) if len(streams) > 1 else streams.popitem()[1]


def make_output_reader(*names: str) -> Callable[[StreamJob], list[DataFrame]]:
    return lambda job: [getattr(job, name).read() for name in names]


def reading(*names: str) -> Callable:
    return lambda read: tuple(
        StateModel.latest(read(n)) if n == "state_models" else read(n) for n in names
    )


CASES = [
    Case(
        publishers.FrameBridge,
        ("device_frames",),
        make_output_reader("log", "quarantine"),
        reading("schema_versions"),
    ),
    Case(
        publishers.WirePublisher,
        LOG_TABLES,
        make_output_reader("log", "quarantine"),
        reading("schema_versions"),
    ),
    Case(
        publishers.WireTranscoder,
        ("wire_log",),
        make_output_reader("log", "quarantine"),
        reading("schema_versions"),
    ),
    Case(
        publishers.WindowPublisher,
        ("window_records",),
        make_output_reader("messages", "schemas", "unpublished"),
    ),
    Case(
        scoring.TopicScorer,
        ("window_messages",),
        make_output_reader("predictions", "undecodable"),
        reading("state_models"),
    ),
    Case(
        publishers.TiltedIrradianceFeed,
        RECORD_TABLES[1:2],
        make_output_reader("log", "results"),
        reading("plants"),
    ),
    Case(
        publishers.RollingMedianFeed,
        LOG_TABLES,
        lambda job: [union_all([job.log.read(), job.late.read()])],
    ),
    Case(
        publishers.TopicReplay,
        LOG_TABLES,
        lambda job: [union_all([job.log.read(), job.late.read()])],
        lambda read: (MODEL_TOPICS, REPLAY_START),
    ),
    Case(
        publishers.RecordDecoder,
        LOG_TABLES,
        lambda job: [union_all([table.read() for table in job.records.values()])],
        reading("plants"),
    ),
    Case(serving.LatestValueCache, LOG_TABLES, make_output_reader("table")),
    Case(serving.FreshnessMonitor, LOG_TABLES, make_output_reader("table")),
    Case(
        serving.SensorPanel,
        LOG_TABLES,
        make_output_reader("table"),
        reading("sensor_catalog"),
    ),
    Case(serving.EnvelopeFeed, LOG_TABLES, make_output_reader("feed")),
    Case(
        serving.SubscriberFeed,
        LOG_TABLES,
        make_output_reader("feed"),
        lambda read: (SUBSCRIBER_JOINED_AT,),
    ),
    Case(
        archiving.TopicArchiver,
        LOG_TABLES,
        lambda job: [job.archive.cells(), job.archive.skipped.read()],
    ),
    Case(
        archiving.RecordArchiver,
        RECORD_TABLES[:1],
        make_output_reader("table"),
        lambda read: (SCHEMAS[RECORD_TABLES[0]],),
    ),
    Case(monitors.PowerMonitor, RECORD_TABLES, make_output_reader("metrics")),
    Case(monitors.StateMonitor, RECORD_TABLES[:2], make_output_reader("changes")),
    Case(
        windowing.WindowStatistics,
        RECORD_TABLES[2:],
        make_output_reader("table"),
        lambda read: (FLOW_SENSORS,),
    ),
    Case(
        windowing.WindowPackingFeed,
        RECORD_TABLES,
        lambda job: [
            job.topic.read().drop("arrived_at"),
            job.counts.read().groupBy().sum(),
        ],
    ),
    Case(
        windowing.WindowFunctionFeed,
        RECORD_TABLES,
        make_output_reader("results"),
        lambda read: (
            lambda window: window.tail(1),
            "plant_id bigint, window_start_ms bigint, seq bigint",
        ),
    ),
    Case(
        scoring.Scorer,
        ("window_records",),
        make_output_reader("predictions", "reports", "skipped"),
        reading("state_models", "plants"),
    ),
    Case(
        scoring.MachineStateJob,
        RECORD_TABLES,
        make_output_reader("predictions"),
        reading("state_models"),
    ),
]


def deliver(source_dir: str, landing_dir: Path, table_name: str, part: int):
    """Write the rows for one of three arrival periods. For the topic log, also redeliver some older messages."""
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    period = sum(
        pc.greater(rows["arrived_at"], cutoff).to_numpy() for cutoff in ARRIVAL_CUTOFFS
    )
    batch_rows = rows.filter(period == part)
    if table_name == "topic_log":
        batch_rows = pa.concat_tables([batch_rows, rows.filter(period < part)[::3]])
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch_rows, table_dir / f"part-{part}.parquet")


def inject_crash(job: StreamJob) -> StreamJob:
    """Make the job fail after its writes but before Spark commits the batch to the checkpoint."""
    original_process = job.process

    def process_then_fail(batch_df: DataFrame, batch_id: int):
        original_process(batch_df, batch_id)
        raise ConnectionError("staged failure")

    job.process = process_then_fail
    return job


@pytest.fixture(scope="module")
def results(request, spark, odd_data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_case(case: Case) -> list[tuple[pa.Table, pa.Table]]:
        landing_dir = root / case.job_type.__name__
        landing_dir.mkdir()

        def make_job(target: str) -> StreamJob:
            arguments = case.arguments(
                lambda name: read_table(spark, odd_data_dir, name)
            )
            job = case.job_type(spark, str(landing_dir / target), *arguments)
            if isinstance(job, serving.SubscriberFeed):
                job.send_snapshot(read_table(spark, odd_data_dir, "topic_log"))
            return job

        for part in range(len(ARRIVAL_CUTOFFS) + 1):
            for name in case.tables:
                deliver(odd_data_dir, landing_dir, name, part)
            if part == 1:
                with pytest.raises(StreamingQueryException, match="staged failure"):
                    inject_crash(make_job("in_parts")).catch_up(
                        case.stream(spark, landing_dir)
                    )
            make_job("in_parts").catch_up(case.stream(spark, landing_dir))
        single_pass_job = make_job("at_once").catch_up(
            case.stream(spark, Path(odd_data_dir))
        )
        output_pairs = zip(
            case.outputs(make_job("in_parts")), case.outputs(single_pass_job)
        )
        return [
            (actual_df.toArrow(), expected_df.toArrow())
            for actual_df, expected_df in output_pairs
        ]

    yield from submit_cases(request, run_case)


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job_type.__name__)
def test_restarts_and_batch_retry_do_not_change_output(results, case):
    for incremental, single_pass in results[case].result():
        assert single_pass.num_rows > 0
        assert_same_rows(incremental, single_pass)


def test_buffering_restores_order_of_lagging_stream(spark, odd_data_dir, tmp_path):
    feed = windowing.WindowPackingFeed(spark, str(tmp_path / "feed"))
    lag_ms = (ARRIVAL_CUTOFFS[1] - ARRIVAL_CUTOFFS[0]) // timedelta(milliseconds=1)
    for name in RECORD_TABLES:
        deliver(odd_data_dir, tmp_path, name, 0)
    deliver(odd_data_dir, tmp_path, RECORD_TABLES[0], 1)
    feed.catch_up(inputs.read_merged_stream(spark, str(tmp_path)), hold_back_ms=lag_ms)
    initial_published_count = feed.topic.read().count()
    initial_buffered_count = feed.rows_held_back()
    for name in RECORD_TABLES:
        for part in (2,) if name == RECORD_TABLES[0] else (1, 2):
            deliver(odd_data_dir, tmp_path, name, part)
    feed.catch_up(inputs.read_merged_stream(spark, str(tmp_path)))
    expected = run_in_duckdb(windows_sql.WINDOW_PACKING_FEED, odd_data_dir)
    assert 0 < initial_published_count < expected.num_rows
    assert initial_buffered_count > feed.rows_held_back() == 0
    assert_same_rows(feed.topic.read().drop("seq", "arrived_at"), expected)


@pytest.mark.parametrize(
    ("job_type", "arguments", "unpublished"),
    [
        (publishers.TopicReplay, [messages.Subscription()], 0),
        (publishers.RollingMedianFeed, [], 5),
    ],
)
def test_messages_from_out_of_order_files_are_published_or_quarantined(
    spark, tmp_path, job_type, arguments, unpublished
):
    message = dict(topic="prod.p.s", key_json='{"timestamp":1}', value_json='{"a":1}')
    log = build_arrow_table("topic_log", [message] * 30)
    (tmp_path / "inbox").mkdir()
    job = job_type(spark, str(tmp_path / "target"), *arguments)
    for part, rows in enumerate([log[:10], log[20:], log[5:20], log[15:25]]):
        pq.write_table(rows, tmp_path / "inbox" / f"part-{part}.parquet")
        job.catch_up(stream_path(spark, str(tmp_path / "inbox"), "topic_log"))
    assert values(job.log.read(), "seq") == [
        *range(1 + unpublished, 11),
        *range(21, 31),
    ]
    assert collect_tuples(job.late.read(), "seq", "reason") == [
        (seq, OUT_OF_ORDER) for seq in range(11, 21)
    ]


def test_clock_skew_closes_no_windows_and_loses_no_records(spark, tmp_path):
    noon_ms = ms("2024-03-31T12:00")

    def make_record(seq: int, plant_id: int, event_ms: int) -> dict:
        arrived_at = at(noon_ms + 10_000 * seq)
        return dict(
            seq=seq,
            plant_id=plant_id,
            event_ms=event_ms,
            total_radiation=seq,
            arrived_at=arrived_at,
        )

    def make_job(name: str) -> windowing.WatermarkedStatistics:
        return windowing.WatermarkedStatistics(
            spark, str(tmp_path / name), ["total_radiation"]
        )

    def write_and_stream(name: str, part: int, rows: list[dict]) -> DataFrame:
        (tmp_path / name).mkdir(exist_ok=True)
        pq.write_table(
            build_arrow_table("radiation_records", rows),
            tmp_path / name / f"part-{part}.parquet",
        )
        return stream_path(spark, str(tmp_path / name), "radiation_records")

    valid_rows = [
        make_record(seq, seq % 3, noon_ms + 10_000 * seq) for seq in range(0, 300, 2)
    ]
    invalid_rows_by_part = [
        [make_record(51, 9, ms("2100-01-01"))],
        [],
        [make_record(251, 9, noon_ms)],
    ]
    for part, invalid_rows in enumerate(invalid_rows_by_part):
        stream_df = write_and_stream(
            "mixed", part, valid_rows[50 * part : 50 * part + 50] + invalid_rows
        )
        if part == 1:
            with pytest.raises(StreamingQueryException, match="staged failure"):
                inject_crash(make_job("in_parts")).catch_up(stream_df)
        incremental_job = make_job("in_parts").catch_up(stream_df)
    expected_df = (
        make_job("at_once")
        .catch_up(write_and_stream("healthy", 0, valid_rows))
        .statistics()
    )
    assert expected_df.count() > 400
    assert_same_rows(incremental_job.statistics(), expected_df)
    assert values(incremental_job.admitted.read(), "seq") == [
        row["seq"] for row in valid_rows
    ]
    assert collect_tuples(incremental_job.set_aside.read(), "seq", "reason") == [
        (51, "ahead"),
        (251, "late"),
    ]


def test_subscriber_feed_requires_initial_snapshot(spark, odd_data_dir, tmp_path):
    feed = serving.SubscriberFeed(spark, str(tmp_path), SUBSCRIBER_JOINED_AT)
    with pytest.raises(RuntimeError, match="snapshot"):
        feed.catch_up(stream_table(spark, odd_data_dir, "topic_log"))


def test_archiver_stops_without_committing_on_sink_failure(
    spark, odd_data_dir, tmp_path
):
    (tmp_path / "records").write_text("a file where the table should be")
    archiver = archiving.RecordArchiver(spark, str(tmp_path), SCHEMAS["flow_records"])
    with pytest.raises(StreamingQueryException):
        archiver.catch_up(stream_table(spark, odd_data_dir, "flow_records"))
    assert not list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))


def test_job_rejects_existing_output_without_checkpoint(spark, odd_data_dir, tmp_path):
    (tmp_path / "log" / "batch=0").mkdir(parents=True)
    feed = publishers.RollingMedianFeed(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="no checkpoint"):
        feed.catch_up(stream_table(spark, odd_data_dir, "topic_log"))


def test_long_running_job_retains_limited_state_versions(spark, odd_data_dir, tmp_path):
    log = pq.read_table(f"{odd_data_dir}/topic_log.parquet").sort_by("seq")
    (tmp_path / "inbox").mkdir()
    for part, offset in enumerate(range(0, len(log), 130)):
        part_path = tmp_path / "inbox" / f"part-{part}.parquet"
        pq.write_table(log[offset : offset + 130], part_path)
        os.utime(part_path, (1e9 + part, 1e9 + part))
    replay = publishers.TopicReplay(
        spark, str(tmp_path / "replay"), MODEL_TOPICS, REPLAY_START
    )
    replay.catch_up(
        stream_path(spark, str(tmp_path / "inbox"), "topic_log", files_per_batch=1)
    )
    expected = run_in_duckdb(ingest_sql.TOPIC_REPLAY, odd_data_dir)
    assert_same_rows(replay.log.read().select(expected.column_names), expected)
    assert len(replay.folder.find("log/batch=*")) == 6
    assert len(replay.folder.find("state/*/version-*")) == VersionedTable.VERSIONS_KEPT


def test_get_latest_messages_runs_as_stateful_aggregation(
    spark, odd_data_dir, tmp_path
):
    latest_df = views.get_latest_messages(
        messages.parse_message_timestamps(
            stream_table(spark, odd_data_dir, "topic_log")
        )
    )
    writer = (
        latest_df.writeStream.outputMode("complete")
        .format("memory")
        .queryName("latest_values")
    )
    start(writer, Folder(spark, str(tmp_path))).awaitTermination()
    assert_same_rows(
        spark.table("latest_values"),
        run_in_duckdb(views_sql.LATEST_VALUE_CACHE, odd_data_dir),
    )
