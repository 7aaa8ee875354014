"""Block-wise running aggregates match a sequential loop over each full series."""

import random
from itertools import groupby

import pytest

from heliolake.operators import hold_off
from heliolake.operators.ordered import (
    Reach,
    Timeline,
    find_flag_changes,
    highest,
    lowest,
    nearest,
    with_global_row_number,
    with_running_aggregates,
    sessionize,
    total,
    with_clamped_running_sum,
    with_lagged_values,
)
from heliolake.session import create_small_dataframe
from tests.building import collect_tuples, values

SCHEMA = "key string, seq bigint, value bigint"


def random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    positions = sorted(rng.sample(range(-300, 1500), 400))
    keys = ("busy",) * 6 + ("a", "b", None, "rare")
    return [
        (rng.choice(keys), seq, rng.choice((None, None, rng.randint(-9, 9))))
        for seq in positions
    ]


def make_timeline(width: int, keys=("key",)) -> Timeline:
    return Timeline.by_time(keys, ["seq"], block_ms=width)


@pytest.mark.parametrize("width", [1, 37, 10**6])
def test_running_aggregates_match_reference_loop(spark, width):
    rows = random_rows(width)
    reference_aggs = {total: sum, highest: max, lowest: min, nearest: lambda xs: xs[-1]}
    scans = {
        f"{agg.__name__}_{frame.name}": (agg, frame)
        for agg in reference_aggs
        for frame in Reach
    }
    columns = {name: agg("value", frame) for name, (agg, frame) in scans.items()}
    actual = (
        with_running_aggregates(
            create_small_dataframe(spark, rows, SCHEMA), make_timeline(width), **columns
        )
        .orderBy("seq")
        .collect()
    )
    assert [tuple(row[:3]) for row in actual] == rows
    for row in actual:
        series = [
            (seq, value)
            for key, seq, value in rows
            if key == row.key and value is not None
        ]
        frame_values = {
            Reach.SO_FAR: [value for seq, value in series if seq <= row.seq],
            Reach.BEFORE: [value for seq, value in series if seq < row.seq],
            Reach.AFTER: [value for seq, value in reversed(series) if seq > row.seq],
        }
        for name, (agg, frame) in scans.items():
            assert row[name] == (
                reference_aggs[agg](frame_values[frame])
                if frame_values[frame]
                else None
            ), name


@pytest.mark.parametrize("width", [1, 37, 200])
def test_lagged_values_span_short_blocks(spark, width):
    rows = random_rows(width)
    lagged_df = with_lagged_values(
        create_small_dataframe(spark, rows, SCHEMA), make_timeline(width), "seq", 3
    )
    expected = []
    for key, seq, _ in rows:
        history = [
            other_seq
            for other_key, other_seq, _ in reversed(rows)
            if other_key == key and other_seq <= seq
        ]
        expected.append((*history, None, None, None)[:4])
    assert collect_tuples(lagged_df, "seq", "seq_1", "seq_2", "seq_3") == expected


@pytest.mark.parametrize("partitions", ["8", "64"])
def test_quantile_blocks_are_ordered_and_small_despite_skew(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    skewed_df = session.range(6000).selectExpr(
        "if(id < 5990, id, id * 1000000000000000) AS seq"
    )
    timeline = Timeline.by_quantiles(skewed_df, [], ["seq"])
    blocks = values(skewed_df.selectExpr("seq", f"{timeline.block} AS block"), "block")
    assert blocks == sorted(blocks)
    assert max(len(list(group)) for _, group in groupby(blocks)) < 6000 / 16


def test_flag_changes_start_from_initial_state(spark):
    flags_df = create_small_dataframe(
        spark, list(enumerate([False, True, True, False], 1)), "seq bigint, on boolean"
    )
    assert collect_tuples(
        find_flag_changes(flags_df, make_timeline(2, []), "on"), "seq", "on"
    ) == [(2, True), (4, False)]


def test_sessionize_splits_only_when_gap_is_exceeded(spark):
    times_df = create_small_dataframe(
        spark, [(t,) for t in (-10, 0, 0, 10, 21, 29, 50)], "t bigint"
    )
    sessions_df = sessionize(times_df, [], "t", 10, {"n": ("sum", "1")})
    assert collect_tuples(sessions_df, "start_ms", "end_ms", "n", by="start_ms") == [
        (-10, 10, 4),
        (21, 29, 2),
        (50, 50, 1),
    ]


def test_global_row_number_orders_by_code_point(spark):
    names = ["b", "a", "B", "é", "\U0001f600", "Ａ", "", *(f"t{i}" for i in range(200))]
    ranked_df = with_global_row_number(
        create_small_dataframe(spark, [(name,) for name in names], "name string"),
        ["name"],
        "rank",
    )
    assert collect_tuples(ranked_df, "rank", "name", by="rank") == list(
        enumerate(sorted(names), 1)
    )


@pytest.mark.parametrize("width", [3, 50, 10**6])
def test_hold_off_matches_reference_loop_with_non_monotonic_clock(spark, width):
    rng = random.Random(width)
    rows = []
    expected = []
    hold_duration = 10
    for key in map(str, range(60)):
        clock_steps = rng.choice(
            [(0, 1, 2), (1, 5, 10, 11), (0, 1, 3, 40), (-15, 1, 2, 4, 12)]
        )
        toggle_prob = rng.choice((0.03, 0.2, 0.9))
        desired = rng.random() < 0.5
        clock, flag, changed_at = 0, False, None
        for _ in range(rng.choice((1, 150))):
            desired = desired ^ (rng.random() < toggle_prob)
            clock = clock + rng.choice(clock_steps)
            seq = len(rows)
            requested = desired if rng.random() < 0.9 else None
            if (
                requested is not None
                and requested != flag
                and (changed_at is None or clock - changed_at > hold_duration)
            ):
                flag, changed_at = requested, clock
            rows.append((key, seq, clock, requested))
            expected.append(flag)
    requests_df = create_small_dataframe(
        spark, rows, "key string, seq bigint, clock bigint, wish boolean"
    )
    changes_df = hold_off.find_state_changes(
        requests_df, make_timeline(width), "wish", "clock", hold_duration
    )
    assert (
        values(
            hold_off.with_flag(requests_df, changes_df, make_timeline(width), "flag"),
            "flag",
        )
        == expected
    )


def test_clamped_running_sum_matches_reference_loop_for_any_block_size(spark):
    rng = random.Random(3)
    steps = [(seq % 2, seq, rng.choice([-3, -1, 1, 2])) for seq in range(400)]
    running_sums, expected = [0, 0], []
    for key, seq, step in steps:
        running_sums[key] = max(0, running_sums[key] + step)
        expected.append((key, seq, step, running_sums[key]))

    steps_df = create_small_dataframe(
        spark, steps + steps[::9], "key int, seq long, step long"
    )
    for block_expr in ("0L", "seq div 14", "seq"):
        actual_df = with_clamped_running_sum(
            steps_df, Timeline(("key",), ("seq",), block_expr), "level", "step"
        )
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
