"""Windowed sensor statistics, each with two equivalent implementations.

Regular tiles have only one or two readings per slide, so pre-aggregation saves nothing and tasks process
the raw readings. Dense tiles are pre-aggregated into panes before the shuffle, then merged into windows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from heliolake.functions.numbers import unbiased_kurtosis, unbiased_skewness
from heliolake.functions.vectors import vector
from heliolake.operators.columns import aggregate, derive
from heliolake.operators.tiles import Members
from heliolake.operators.windows import Windowed

PERCENTS = tuple(range(10, 100, 10))
DECILE_SHARES = vector(percent / 100 for percent in PERCENTS)


@dataclass(frozen=True)
class Measures:
    """Statistics that are computed together.

    ``over_tile`` returns one array per name, with NaN where a statistic is undefined. ``from_panes`` takes one
    row per ``sensor`` and finite reading ``x``, and returns at least ``n`` and the named columns per window.
    """

    names: tuple[str, ...]
    over_tile: Callable[[np.ndarray, Members], list[np.ndarray]]
    from_panes: Callable[[Windowed], DataFrame]


def means(readings: np.ndarray, members: Members) -> np.ndarray:
    """Return the mean of each window's readings."""
    return members.reduce(np.add, readings[members.rows]) / members.counts


def _moments_over_tile(
    readings: np.ndarray, members: Members, shape: bool
) -> list[np.ndarray]:
    values = readings.astype(np.float64)[members.rows]
    n = members.counts.astype(np.float64)
    minimum = members.reduce(np.minimum, values)
    maximum = members.reduce(np.maximum, values)
    mean = np.where(minimum == maximum, minimum, members.reduce(np.add, values) / n)
    values -= members.repeat(mean)
    squares = values * values
    variance = members.reduce(np.add, squares) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        columns = [minimum, maximum, mean, np.sqrt(variance * n / (n - 1))]
        if shape:
            g1 = members.reduce(np.add, squares * values) / n / variance**1.5
            g2 = members.reduce(np.add, squares * squares) / n / variance**2 - 3
            kurtosis = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
            columns.append(np.where(n < 3, np.nan, g1 * np.sqrt(n * (n - 1)) / (n - 2)))
            columns.append(np.where(n < 4, np.nan, kurtosis))
    return columns


def _moments_from_panes(readings: Windowed) -> DataFrame:
    panes_df = aggregate(
        readings.rows,
        (*readings.pane_id, "sensor"),
        k="count(*)",
        low="min(x)",
        high="max(x)",
        centre="avg(x)",
        m2="var_pop(x)",
        m3="coalesce(skewness(x) * pow(var_pop(x), 1.5D), 0D)",
        m4="coalesce((kurtosis(x) + 3) * pow(var_pop(x), 2), 0D)",
    )
    group_keys = (*readings.window_id, "sensor")
    over_group = f"OVER (PARTITION BY {', '.join(group_keys)})"
    # Use the binomial theorem to recentre each pane's moments on the window mean; d is the offset between means.
    merged_df = aggregate(
        derive(
            readings.in_windows(panes_df),
            d=f"centre - sum(k * centre) {over_group} / sum(k) {over_group}",
        ),
        group_keys,
        n="sum(k)",
        minimum="min(low)",
        maximum="max(high)",
        mean="sum(k * centre) / sum(k)",
        second="if(min(low) = max(high), 0D, sum(k * (m2 + d * d)) / sum(k))",
        third="sum(k * (m3 + 3 * d * m2 + pow(d, 3))) / sum(k)",
        fourth="sum(k * (m4 + 4 * d * m3 + 6 * d * d * m2 + pow(d, 4))) / sum(k)",
    )
    return derive(
        merged_df,
        stddev="sqrt(try_divide(second * n, n - 1))",
        skewness=unbiased_skewness("try_divide(third, pow(second, 1.5D))", "n"),
        kurtosis=unbiased_kurtosis("try_divide(fourth, second * second) - 3", "n"),
    )


def percentiles(
    readings: np.ndarray, members: Members, percents: Sequence[int] = PERCENTS
) -> list[np.ndarray]:
    """Return each window's percentiles, interpolated linearly between its sorted readings."""
    # Encode each member's window and value rank as one integer key, so a single sort covers all windows.
    distinct, ranks = np.unique(readings.astype(np.float64), return_inverse=True)
    key_dtype = np.min_scalar_type(max(len(members.windows) * len(distinct), 2**16))
    offsets = (np.arange(len(members.windows)) * len(distinct)).astype(key_dtype)
    sorted_keys = np.sort(
        ranks.astype(key_dtype)[members.rows] + members.repeat(offsets)
    )
    columns = []
    for percent in percents:
        index, remainder = np.divmod((members.counts - 1) * percent, 100)
        lower = distinct[sorted_keys[members.starts + index] - offsets]
        upper = distinct[
            sorted_keys[members.starts + index + (remainder > 0)] - offsets
        ]
        columns.append(lower + (upper - lower) * (remainder / 100))
    return columns


def _deciles_from_panes(readings: Windowed) -> DataFrame:
    # Readings are quantised, so their cardinality stays low even in a dense pane.
    value_counts_df = aggregate(
        readings.rows, (*readings.pane_id, "sensor", "x"), k="count(*)"
    )
    deciles_sql = f"percentile(x, {DECILE_SHARES}, k)"
    return aggregate(
        readings.in_windows(value_counts_df),
        (*readings.window_id, "sensor"),
        n="sum(k)",
        **{
            f"percentile_{percent}": f"{deciles_sql}[{index}]"
            for index, percent in enumerate(PERCENTS)
        },
    )


RANGE_AND_SPREAD = Measures(
    ("minimum", "maximum", "mean", "stddev"),
    partial(_moments_over_tile, shape=False),
    _moments_from_panes,
)
MOMENTS = Measures(
    (*RANGE_AND_SPREAD.names, "skewness", "kurtosis"),
    partial(_moments_over_tile, shape=True),
    _moments_from_panes,
)
DECILES = Measures(
    tuple(f"percentile_{percent}" for percent in PERCENTS),
    percentiles,
    _deciles_from_panes,
)
