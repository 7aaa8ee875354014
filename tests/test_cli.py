"""Tests for running jobs from the CLI and chaining one job's output into the next."""

import pyarrow.parquet as pq
import pytest

from heliolake import cli
from heliolake.features.extraction import describe_series
from heliolake.plans import models_sql
from heliolake.sources.outputs import VersionedTable
from heliolake.sources.tables import read_path
from tests.comparing import assert_same_rows, run_in_duckdb
from tests.concurrently import submit_cases
from tests.test_foreign_models import write_model

REQUIRED_SETTINGS = {
    "subscriber-feed": ["--joined-at", "2024-03-31T12:00"],
    "hourly-rollup": ["--until", "2024-03-29"],
    "train": ["--revision", "4"],
    "query": ["--name", "topic_routes"],
}
# to-kafka needs a broker; score-topic needs an upstream job's output and is tested separately.
STANDALONE_JOBS = [
    name for name in cli.COMMANDS if name not in ("to-kafka", "score-topic")
]
# These jobs operate on data that a prerequisite job has written to the same target.
PREREQUISITE_COMMANDS = {
    "compact-archive": "archive-backfill",
    "compact-records": "load-records",
}


@pytest.fixture(scope="module")
def targets(request, spark, small_data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")
    job_args = REQUIRED_SETTINGS | {
        "score-with-files": ["--model-files", write_model(root, "json")]
    }

    def run_job(job: str):
        common_args = ["--data", small_data_dir, "--target", str(root / job)]
        if job in PREREQUISITE_COMMANDS:
            cli.main([PREREQUISITE_COMMANDS[job], *common_args], spark)
        cli.main([job, *common_args, *job_args.get(job, [])], spark)
        return root / job

    yield from submit_cases(request, run_job)


def test_frames_are_bridged_decoded_and_aggregated_hourly(
    spark, small_data_dir, tmp_path
):
    def run_job(job: str, **options):
        extra_args = (
            arg for name, value in options.items() for arg in (f"--{name}", str(value))
        )
        cli.main(
            [
                job,
                "--data",
                small_data_dir,
                "--target",
                str(tmp_path / job),
                *extra_args,
            ],
            spark,
        )
        return tmp_path / job

    bridge_dir = run_job("frame-bridge")
    decoded_dir = run_job("decode-records", source=bridge_dir / "log")
    rollup_dir = run_job(
        "hourly-rollup", flow=decoded_dir / "flow_records.parquet", until="2030-01-01"
    )
    messages_df = spark.read.parquet(str(bridge_dir / "log")).where(
        "endswith(topic, '.cellar.flows')"
    )
    hourly_df = (
        VersionedTable(spark, str(rollup_dir)).read().where("sensor = 'fvfs_sop'")
    )
    assert (
        hourly_df.groupBy().sum("n").first()[0]
        == messages_df.select("topic", "key_json").distinct().count()
        > 0
    )


def test_newly_trained_model_scores_packed_windows(spark, small_data_dir, tmp_path):
    data_args = ["--data", small_data_dir]
    cli.main(
        [
            "train",
            *data_args,
            "--target",
            f"{tmp_path}/models",
            "--revision",
            "1",
            "--components",
            "3",
        ],
        spark,
    )
    cli.main(
        [
            "pack-windows",
            *data_args,
            "--target",
            f"{tmp_path}/packed",
            "--slide-ms",
            "60000",
        ],
        spark,
    )
    input_args = [
        "--source",
        f"{tmp_path}/packed/windows",
        "--models",
        f"{tmp_path}/models",
    ]
    cli.main(
        ["score-windows", *data_args, *input_args, "--target", f"{tmp_path}/scored"],
        spark,
    )
    window_count = spark.read.parquet(f"{tmp_path}/packed/windows").count()
    assert spark.read.text(f"{tmp_path}/scored/reports").count() == window_count > 0


def test_windows_with_same_start_keep_unique_keys_from_packing_to_scoring(
    spark, odd_data_dir, tmp_path
):
    def run_job(job: str, *extra_args: str):
        cli.main(
            [job, "--data", odd_data_dir, "--target", f"{tmp_path}/{job}", *extra_args],
            spark,
        )

    topic_args = [
        "--window-topic",
        "made.up",
        "--key-schema-id",
        "0000000a",
        "--value-schema-id",
        "0000000b",
    ]
    run_job("pack-windows")
    run_job(
        "publish-windows", "--source", f"{tmp_path}/pack-windows/windows", *topic_args
    )
    run_job(
        "score-topic", "--source", f"{tmp_path}/publish-windows/messages", *topic_args
    )
    packed_df = read_path(spark, f"{tmp_path}/pack-windows/windows", "window_records")
    key_count, arrival_count = packed_df.selectExpr(
        "count(DISTINCT seq)", "count(arrived_at)"
    ).first()
    window_starts_df = spark.read.parquet(f"{tmp_path}/pack-windows/windows").select(
        "seq", "window_start_ms"
    )
    assert (
        packed_df.count()
        == key_count
        == arrival_count
        > window_starts_df.select("window_start_ms").distinct().count()
    )

    features_df = describe_series(packed_df, {"mean": "mean"}, ["seq"])
    assert features_df.select("seq", "series").distinct().count() == features_df.count()
    predictions_df = spark.read.parquet(f"{tmp_path}/score-topic/predictions").where(
        "reason IS NULL"
    )
    expected = run_in_duckdb(models_sql.MACHINE_STATE_END_TO_END, odd_data_dir)
    assert_same_rows(
        predictions_df.join(window_starts_df, "seq").select(expected.column_names),
        expected,
    )
