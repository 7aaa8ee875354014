"""Sliding windows: worked examples, non-default sizes, oversized tiles and user-defined functions."""

import random

import numpy as np
import pandas as pd
import pytest

from heliolake.features.from_records import extract_window_features
from heliolake.models import predictions
from heliolake.models.state_model import StateModel
from heliolake.operators import halves, measures, spikes, statistics, tiles, windows
from heliolake.operators.ordered import Timeline
from heliolake.operators.windows import Sliding
from heliolake.plans import inputs, windows_sql
from heliolake.plans import windows as window_plans
from heliolake.sensors import MODEL_SENSORS
from heliolake.session import create_small_dataframe
from heliolake.sizing import MAX_GROUP_ROWS_SETTING, fits_one_task
from heliolake.sources.tables import read_table
from tests.building import collect_tuples, values
from tests.comparing import assert_same_rows, run_in_duckdb, get_physical_plan
from tests.concurrently import submit_cases

SCHEMA = "seq bigint, plant_id bigint, event_ms bigint, a float, b float"
SENSORS = {"a": "a", "b": "b"}
FEW_SENSORS = ("psop", "tou", "total_radiation")
SCORED_FEATURES = [
    f"{series}__{calculator}"
    for series in ("glob_t1", "tou_t2")
    for calculator in (
        "mean",
        "median",
        "minimum",
        "maximum",
        "standard_deviation",
        "mean_change",
    )
]

SUMMARIES = {
    "bounds": halves.bounds,
    "packing": halves.pack_half_windows,
    "mean_shifts": halves.mean_shifts,
    "scoring": lambda windowed: extract_window_features(windowed, SCORED_FEATURES),
    "moments": lambda windowed: statistics.aggregate_by_window(
        windowed, FEW_SENSORS, measures.MOMENTS
    ),
    "deciles": lambda windowed: statistics.aggregate_by_window(
        windowed, FEW_SENSORS, measures.DECILES
    ),
    "matrix": lambda windowed: statistics.matrix(windowed, FEW_SENSORS),
}


def records(spark, *rows: tuple):
    return create_small_dataframe(
        spark, [(seq, 1, *row) for seq, row in enumerate(rows)], SCHEMA
    )


def test_record_without_model_sensors_still_shifts_split_point(spark):
    history_df = records(
        spark,
        (600_000, 1, None),
        (620_000, None, 10),
        (800_000, 2, None),
        (900_000, None, 20),
        (1_000_001, None, None),
    )
    packed_df = halves.filter_complete_windows(
        halves.pack_half_windows(windows.assign_event_time_windows(history_df), SENSORS)
    )
    actual = collect_tuples(
        packed_df,
        "window_start_ms",
        "end_ms",
        "a_t2",
        "b_t2",
        "a_t1",
        "b_t1",
        by="window_start_ms",
    )
    assert actual == [
        (start, 900_000 if start <= 400_000 else 1_000_001, [1], [10], [2], [20])
        for start in range(320_000, 600_001, 20_000)
    ]


def test_late_record_is_excluded_only_from_closed_window(spark):
    arrivals_df = records(
        spark, *((seconds * 1000, seconds, None) for seconds in (610, 650, 630, 1000))
    )
    watermarks_df = create_small_dataframe(
        spark,
        [(1, None, 1_000_000)],
        "plant_id bigint, previous_mark_ms bigint, mark_ms bigint",
    )
    timeline = Timeline.by_time(["plant_id"], ["seq"], block_ms=2)
    windowed = windows.assign_closed_windows(
        arrivals_df, watermarks_df, timeline, Sliding(60_000, 20_000)
    )
    window_values_df = tiles.apply_window(
        windowed,
        lambda window: pd.DataFrame(
            {"start": [window.window_start_ms[0] // 1000], "seen": [list(window.a)]}
        ),
        "start bigint, seen array<float>",
    )
    assert collect_tuples(window_values_df, "start", "seen", by="start") == [
        (560, [610]),
        (580, [610]),
        (600, [610, 650, 630]),
        (620, [650, 630]),
        (640, [650]),
    ]


@pytest.mark.parametrize(
    ("size", "slide", "keys"), [(70, 30, ["plant_id"]), (50, 50, []), (90, 1, [])]
)
def test_bounds_for_custom_window_sizes_match_reference_loop(spark, size, slide, keys):
    rng = random.Random(size)
    times = [rng.randint(-1000, 1000) for _ in range(120)]
    windowed = windows.assign_event_time_windows(
        records(spark, *((t, 0, 0) for t in times)), Sliding(size, slide), keys
    )
    expected = []
    for start in range(-1200 // slide * slide, 1001, slide):
        if window_times := [t for t in times if start <= t < start + size]:
            split_ms = (min(window_times) + max(window_times)) // 2
            expected.append(
                (
                    start,
                    split_ms,
                    len(window_times),
                    sum(t < split_ms for t in window_times),
                )
            )
    columns = ("window_start_ms", "split_ms", "records", "older_records")
    assert (
        collect_tuples(halves.bounds(windowed), *columns, by="window_start_ms")
        == expected
    )


def test_statistics_of_known_series(spark):
    windowed = windows.assign_event_time_windows(
        records(spark, *((0, a, 7) for a in (1, 2, 3, 4, 10))), Sliding(10, 10)
    )
    a, b = (
        statistics.aggregate_by_window(windowed, ["a", "b"], measures.MOMENTS)
        .orderBy("sensor")
        .collect()
    )
    assert (a.mean, a.stddev, a.skewness, a.kurtosis) == pytest.approx(
        (4, 3.535534, 1.697056, 3.152)
    )
    assert (b.mean, b.stddev, b.skewness, b.kurtosis) == (7, 0, None, None)
    deciles = statistics.aggregate_by_window(windowed, ["a"], measures.DECILES).first()[
        4:
    ]
    assert deciles == pytest.approx((1.4, 1.8, 2.2, 2.6, 3.0, 3.4, 3.8, 5.2, 7.6))


def test_window_function_may_return_none(spark):
    windowed = windows.assign_event_time_windows(
        records(spark, (0, 1, 1), (10, 5, 1), (11, 6, 1)), Sliding(10, 10)
    )
    actual_df = tiles.apply_window(
        windowed, lambda window: window if len(window) > 1 else None, "seq bigint"
    )
    assert values(actual_df, "seq") == [1, 2]


def test_window_function_handles_oversized_tiles_and_small_arrow_batches(
    spark, strained, odd_data_dir
):
    def detect_spikes(session):
        return spikes.find_spikes(
            inputs.read_windowed_history(session, odd_data_dir), FEW_SENSORS
        )

    skewed_windows = windows.assign_event_time_windows(
        records(strained, *[(0, 1, 1)] * 900), Sliding(10, 5)
    )
    sizes_df = tiles.apply_window(
        skewed_windows,
        lambda window: pd.DataFrame({"rows": [len(window)]}),
        "rows bigint",
    )
    assert sizes_df.collect() == [(900,), (900,)]
    assert "Join" not in get_physical_plan(detect_spikes(strained))
    assert_same_rows(detect_spikes(strained), detect_spikes(spark))


def test_fits_one_task_counts_highly_compressible_rows(spark, tmp_path):
    spark.range(3_000_000).selectExpr("1 AS plant_id", "0L AS event_ms").write.parquet(
        f"{tmp_path}/stuck"
    )
    assert not fits_one_task(spark.read.parquet(f"{tmp_path}/stuck"))


@pytest.mark.parametrize(("size", "slide"), [(10, 0), (10, 11)])
def test_window_spec_rejects_invalid_slide(size, slide):
    with pytest.raises(ValueError):
        Sliding(size, slide)


@pytest.fixture(scope="module")
def strained(spark):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "200")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.fixture(scope="module")
def both_ways(request, spark, strained, odd_data_dir):
    def run_case(case: str) -> list:
        results = [
            SUMMARIES[case](inputs.read_windowed_history(s, odd_data_dir))
            for s in (strained, spark)
        ]
        assert "LeftSemi" in get_physical_plan(results[0]), "no tile was crowded"
        return [result.toArrow() for result in results]

    yield from submit_cases(request, run_case)


@pytest.mark.parametrize("case", SUMMARIES)
def test_oversized_tiles_and_small_arrow_batches_do_not_change_results(both_ways, case):
    assert_same_rows(*both_ways[case].result())


def test_packing_oversized_tile_replicates_each_record_at_most_twice(strained):
    dense_windows = windows.assign_event_time_windows(
        records(strained, *((1000 * second, 1, 1) for second in range(3600)))
    )
    packed_df = halves.pack_half_windows(dense_windows, SENSORS)
    assert "LeftSemi" in get_physical_plan(
        packed_df
    ) and "sequence(_first" not in get_physical_plan(packed_df)
    assert (
        dense_windows.in_tiles(dense_windows.rows, window_lengths=1).count() <= 2 * 3600
    )
    assert packed_df.selectExpr("max(size(a_t1) + size(a_t2))").first()[0] == 600


def test_scoring_does_not_load_stuck_clock_windows_into_python(
    spark, strained, odd_data_dir, monkeypatch
):
    def score_windows(session):
        sensor_exprs = (
            f"float(id * {i + 3} % 41) AS {column}"
            for i, column in enumerate(MODEL_SENSORS.values())
        )
        event_time_expr = "if(id < 4900, 0L, id * 20) AS event_ms"
        skewed_df = session.range(5000).selectExpr(
            "id AS seq", "1L AS plant_id", event_time_expr, *sensor_exprs
        )
        return predictions.predict_windows(
            windows.assign_event_time_windows(skewed_df), model
        ).toArrow()

    def fail_if_called(*args, **kwargs):
        raise AssertionError("a crowded window reached Python")

    model = StateModel.latest(read_table(spark, odd_data_dir, "state_models"))
    expected = score_windows(spark)
    monkeypatch.setattr(halves, "_summaries", fail_if_called)
    assert expected.num_rows == 30
    assert_same_rows(score_windows(strained), expected)


def assert_near_rank(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
):
    n = len(sorted_values)
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        np.searchsorted(sorted_values, estimate, "left")
        <= (quantile + rank_error) * n + 1
    )
    assert (
        np.searchsorted(sorted_values, estimate, "right")
        >= (quantile - rank_error) * n - 1
    )


def test_daily_deciles_stay_within_rank_error(spark, data_dir):
    reference_rows = run_in_duckdb(
        windows_sql.SORTED_DAILY_READINGS, data_dir
    ).to_pylist()
    sorted_readings = {
        (row["day_ms"], row["sensor"]): row["ordered"] for row in reference_rows
    }
    actual = window_plans.daily_deciles_approx(spark, data_dir).collect()
    assert len(actual) == 9 * len(sorted_readings)
    for row in actual:
        assert row.n == len(sorted_readings[row.day_ms, row.sensor])
        assert_near_rank(
            row.estimate,
            sorted_readings[row.day_ms, row.sensor],
            row.decile / 10,
            0.002,
        )


def test_lag_quantiles_stay_within_rank_error(spark, data_dir):
    reference_rows = run_in_duckdb(windows_sql.SORTED_LAGS, data_dir).to_pylist()
    sorted_lags = {
        (row["source"], row["plant_id"]): row["ordered"] for row in reference_rows
    }
    actual = window_plans.lag_quantiles_approx(spark, data_dir).collect()
    assert len(actual) == len(sorted_lags)
    for row in actual:
        lags = sorted_lags[row.source, row.plant_id]
        assert (row.n, row.min_lag_ms, row.max_lag_ms) == (len(lags), lags[0], lags[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert_near_rank(estimate, lags, quantile, 0.001)
