"""Skew-resistant running aggregates over ordered series.

A window partitioned only by plant or topic would process the largest series in a single task.
These operators split each series into consecutive blocks that are processed in parallel. Only one
summary row per block, or the few rows at its boundaries, go through a series-wide window.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame

from heliolake.functions.numbers import floor_div
from heliolake.functions.text import let
from heliolake.functions.times import MINUTE_MS, timestamp_literal
from heliolake.functions.vectors import vector
from heliolake.operators.columns import aggregate, derive, record
from heliolake.session import checkpoint_to_storage
from heliolake.sizing import fits_one_task, get_max_group_rows, get_shuffle_task_count

BLOCK_MS = 15 * MINUTE_MS
_QUANTILES = 32
_BLOCKS_PER_TASK = 4
# Enough to spread one series across a large cluster; more would only fragment low-volume series.
_MAX_BLOCKS = 8192
_SAMPLES_PER_BOUNDARY = 100
_MAX_BOUNDARIES = 20_000


@dataclass(frozen=True)
class Timeline:
    """Defines how rows are partitioned into ordered series.

    ``keys`` identify a series and ``order`` sorts it without ties. ``block`` is a SQL expression that
    is non-decreasing in that order. It only affects how the work is partitioned, never the result.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        order_by: Sequence[str],
        time_ms: str | None = None,
        block_ms: int = BLOCK_MS,
    ) -> "Timeline":
        """Split series into fixed-duration blocks on the timestamp that leads the sort order."""
        return cls(
            tuple(keys), tuple(order_by), floor_div(time_ms or order_by[0], block_ms)
        )

    @classmethod
    def by_quantiles(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Split on a sort column of unknown distribution, such as ``seq``, into roughly equal blocks.

        Each range between adjacent quantiles is subdivided into equal-width buckets. This scans the
        leading sort column of ``rows`` once.
        """
        probabilities = [i / _QUANTILES for i in range(_QUANTILES + 1)]
        quantiles = sorted(
            set(
                filter(
                    math.isfinite,
                    rows.approxQuantile(order_by[0], probabilities, 0.25 / _QUANTILES),
                )
            )
        )
        if len(quantiles) < 2:
            return cls(tuple(keys), tuple(order_by), "0L")
        value_sql = f"double({order_by[0]})"
        bounds_sql = vector(quantiles)
        range_index_sql = _bisect_right_sql(
            vector(quantiles[1:-1]), len(quantiles), value_sql
        )
        num_buckets = math.ceil(
            min(
                _BLOCKS_PER_TASK * get_shuffle_task_count(rows.sparkSession),
                _MAX_BLOCKS,
            )
            / _QUANTILES
        )
        block_sql = f"piece * {num_buckets} + width_bucket({value_sql}, {bounds_sql}[piece], {bounds_sql}[piece + 1], {num_buckets})"
        return cls(
            tuple(keys), tuple(order_by), let("piece", range_index_sql, block_sql)
        )

    def fitted_to(self, rows: DataFrame) -> "Timeline":
        """Split blocks that are oversized in ``rows``, for example due to a burst or a stuck clock.

        Boundaries are sampled from the full sort key, so they can also separate rows with the same
        timestamp. This scans the key and sort columns, unless the input fits in a single task.
        """
        if fits_one_task(rows):
            return self
        max_rows = get_max_group_rows(rows.sparkSession)
        stride = math.ceil(max_rows / _SAMPLES_PER_BOUNDARY)
        sample_df = rows.where(f"pmod(xxhash64({', '.join(self.order)}), {stride}) = 0")
        position_sql = f"row_number() OVER ({window((*self.keys, self.block), self.order)}) / {max_rows // stride}"
        candidates_df = derive(sample_df, _cut=position_sql).where("_cut = floor(_cut)")
        num_candidates = candidates_df.count()
        if not num_candidates:
            return self
        boundaries_df = candidates_df.where(
            f"_cut % {math.ceil(num_candidates / _MAX_BOUNDARIES)} = 0"
        ).select(*self.order)
        return replace(
            self, block=f"{self.block} + {_boundary_index_sql(boundaries_df)}"
        )

    def then_by(self, *columns: str) -> "Timeline":
        """Append tie-breaker columns to the sort order."""
        return replace(self, order=(*self.order, *columns))


class Reach(Enum):
    """The window frame of a scan, relative to the current row in its series."""

    SO_FAR = "the row and all before it"
    BEFORE = "all rows before it"
    AFTER = "all rows after it"


@dataclass(frozen=True)
class Scan:
    """A running aggregate over a SQL expression's non-null values; null if the frame has none."""

    function: str
    value: str
    reach: Reach


def total(value: str, reach: Reach = Reach.SO_FAR) -> Scan:
    """Return a scan for the running sum."""
    return Scan("sum", value, reach)


def highest(value: str, reach: Reach = Reach.SO_FAR) -> Scan:
    """Return a scan for the running maximum."""
    return Scan("max", value, reach)


def lowest(value: str, reach: Reach = Reach.SO_FAR) -> Scan:
    """Return a scan for the running minimum."""
    return Scan("min", value, reach)


def nearest(value: str, reach: Reach = Reach.SO_FAR) -> Scan:
    """Return a scan for the nearest non-null value in the frame."""
    return Scan("last", value, reach)


def with_running_aggregates(
    rows: DataFrame, timeline: Timeline, /, **scans: Scan
) -> DataFrame:
    """Add one column per scan. All scans share a single shuffle of the rows."""
    return with_running_aggregates_in_blocks(rows, timeline, **scans).drop("_block")


def with_running_aggregates_in_blocks(
    rows: DataFrame, timeline: Timeline, /, **scans: Scan
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but keep ``_block`` so windows over it avoid another shuffle.

    Each block is pre-aggregated before the shuffle. The summaries of the other blocks in the frame are
    combined into a seed row, which is added to the block and sorted first.
    """
    block_keys = (*timeline.keys, "_block")
    scan_inputs = {f"_{name}": scan for name, scan in scans.items()}
    rows = derive(
        rows,
        _block=timeline.block,
        **{name: s.value for name, s in scan_inputs.items()},
    )
    summaries_df = aggregate(
        rows,
        block_keys,
        **{
            name: _block_aggregate_sql(scan, name, timeline)
            for name, scan in scan_inputs.items()
        },
    )
    seeds_df = summaries_df.selectExpr(
        *block_keys,
        "true AS _seed",
        *(
            f"{_seed(scan, name, timeline)} AS {name}"
            for name, scan in scan_inputs.items()
        ),
    )
    seeded_df = rows.unionByName(seeds_df, allowMissingColumns=True)
    scan_exprs = {
        name: _block_scan_sql(scan, f"_{name}", timeline)
        for name, scan in scans.items()
    }
    return (
        derive(seeded_df, **scan_exprs)
        .where("_seed IS NULL")
        .drop("_seed", *scan_inputs)
    )


def with_latest(
    rows: DataFrame, timeline: Timeline, /, **kinds: tuple[str, Sequence[str]]
) -> DataFrame:
    """For each (condition, columns) pair, forward-fill a struct of those columns from the latest match.

    Unlike :func:`with_running_aggregates`, this evaluates its input once: blocks are aggregated after the
    shuffle, over whole rows, so both plan branches need the same columns and reuse one exchange. Keys
    must not be null, and the caller should drop unused columns first.
    """
    block_keys = [*timeline.keys, "_block"]
    order_sql = ", ".join(timeline.order)
    partitioned_df = _repartition_by_block(rows, timeline)
    preceding_window = _preceding_blocks_window(timeline)
    running_window = _block_running_window(timeline)
    row_struct_sql = f"struct({', '.join(rows.columns)})"
    last_row_exprs = {}
    seed_exprs = []
    in_block_exprs = {}
    for name, (condition, columns) in kinds.items():
        projection_sql = record({column: f"{name}.{column}" for column in columns})
        last_row_exprs[name] = (
            f"max_by({row_struct_sql}, if({condition}, struct({order_sql}), null))"
        )
        seed_exprs.append(
            f"last(if({name} IS NULL, null, {projection_sql}), true) OVER ({preceding_window}) AS _seed{name}"
        )
        in_block_exprs[name] = (
            f"last(if({condition}, struct({', '.join(columns)}), null), true) OVER ({running_window})"
        )
    seeded_df = derive(partitioned_df, **in_block_exprs).join(
        aggregate(partitioned_df, block_keys, **last_row_exprs).selectExpr(
            *block_keys, *seed_exprs
        ),
        block_keys,
    )
    return seeded_df.selectExpr(
        *rows.columns, *(f"coalesce({name}, _seed{name}) AS {name}" for name in kinds)
    )


def with_clamped_running_sum(
    rows: DataFrame, timeline: Timeline, output_column: str, delta: str
) -> DataFrame:
    """Add a running sum of ``delta``, clamped at a minimum of 0. Duplicate rows are dropped.

    Within a block, the clamped sum is the plain running sum plus the greater of the block's initial
    value and the negated minimum of that sum so far. Later blocks therefore only need each block's net
    change and minimum, and the rows are read and shuffled once. Keys and deltas must not be null.
    """
    block_keys = [*timeline.keys, "_block"]
    preceding_window = _preceding_blocks_window(timeline)
    running_window = _block_running_window(timeline)
    running_sums_df = derive(
        _repartition_by_block(rows, timeline).distinct(),
        _sum=f"sum({delta}) OVER ({running_window})",
    )
    summaries_df = aggregate(
        running_sums_df, block_keys, _net=f"sum({delta})", _low="min(_sum)"
    )
    initial_values_df = derive(
        summaries_df, _before=f"coalesce(sum(_net) OVER ({preceding_window}), 0)"
    ).selectExpr(
        *block_keys,
        f"_before - least(0, min(_before + _low) OVER ({preceding_window})) AS _opening",
    )
    running_min_df = derive(
        running_sums_df, _low=f"min(_sum) OVER ({running_window})"
    ).join(initial_values_df, block_keys)
    return running_min_df.selectExpr(
        *rows.columns, f"_sum + greatest(_opening, -_low) AS {output_column}"
    )


def with_lagged_values(
    rows: DataFrame, timeline: Timeline, column: str, num_lags: int
) -> DataFrame:
    """Add lags 1 to ``num_lags`` of a column within each series, named ``<column>_<k>``.

    Most lags are computed within a block. The first ``num_lags`` rows of each block use a second,
    small window over only the rows at block boundaries.
    """
    block_window = window((*timeline.keys, "_block"), timeline.order)
    flagged_df = derive(rows, _block=timeline.block).selectExpr(
        "*",
        f"lag(false, {num_lags}, true) OVER ({block_window}) AS _opens",
        f"lead(false, {num_lags}, true) OVER ({block_window}) AS _closes",
    )

    def with_lags(df: DataFrame, window_spec: str) -> DataFrame:
        lag_exprs = {
            f"{column}_{k}": f"lag({column}, {k}) OVER ({window_spec})"
            for k in range(1, num_lags + 1)
        }
        return derive(df, **lag_exprs)

    in_block_df = with_lags(flagged_df, block_window)
    boundary_df = with_lags(
        flagged_df.where("_opens OR _closes"), window(timeline.keys, timeline.order)
    )
    combined_df = in_block_df.where("NOT _opens").unionByName(
        boundary_df.where("_opens")
    )
    return combined_df.drop("_block", "_opens", "_closes")


def find_flag_changes(
    rows: DataFrame, timeline: Timeline, flag_column: str, initial: str = "false"
) -> DataFrame:
    """Keep rows whose flag differs from the previous row's. The first row is compared to ``initial``."""
    lagged_df = with_running_aggregates(
        rows, timeline, _was=nearest(flag_column, Reach.BEFORE)
    )
    return lagged_df.where(f"{flag_column} <> coalesce(_was, {initial})").drop("_was")


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    gap_ms: int,
    measures: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate rows into sessions in which consecutive rows are at most ``gap_ms`` apart.

    Each measure pairs ``sum``, ``min`` or ``max`` with the expression to aggregate. The result has
    the keys, ``start_ms``, ``end_ms`` and the measures. Rows in the same ``gap_ms`` bucket always
    share a session, so they are pre-aggregated and only the buckets are sorted.
    """
    measures = {"start_ms": ("min", time_ms), "end_ms": ("max", time_ms), **measures}
    buckets_df = aggregate(
        derive(rows, _interval=floor_div(time_ms, gap_ms)),
        (*keys, "_interval"),
        **{
            name: f"{function}({value})" for name, (function, value) in measures.items()
        },
    )
    series_window = window(keys, ["_interval"])
    flagged_df = derive(
        buckets_df, _opens=f"start_ms - lag(end_ms) OVER ({series_window}) > {gap_ms}"
    )
    sessionized_df = derive(
        flagged_df, _stretch=f"count_if(_opens) OVER ({series_window})"
    )
    merge_exprs = {
        name: f"{function}({name})" for name, (function, _) in measures.items()
    }
    return aggregate(sessionized_df, (*keys, "_stretch"), **merge_exprs).drop(
        "_stretch"
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number. The sort columns may be of any type."""
    partitioned_df = derive(
        rows.repartitionByRange(*order_by), _range="spark_partition_id()"
    )
    timeline = Timeline((), tuple(order_by), "_range")
    return with_running_aggregates(
        checkpoint_to_storage(partitioned_df), timeline, **{output_column: total("1L")}
    ).drop("_range")


def window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Return the SQL window specification for an ``OVER`` clause."""
    partition_sql = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_sql}ORDER BY {', '.join(order_by)}"


def _repartition_by_block(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Repartition by keys and a non-null ``_block``, so a join on it adds no null filter to just one branch."""
    with_block_df = derive(rows, _block=f"coalesce({timeline.block}, {-(2**63) + 1}L)")
    return with_block_df.repartition(*timeline.keys, "_block")


def _preceding_blocks_window(timeline: Timeline) -> str:
    return f"{window(timeline.keys, ['_block'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _block_running_window(timeline: Timeline) -> str:
    return (
        f"{window((*timeline.keys, '_block'), timeline.order)} ROWS UNBOUNDED PRECEDING"
    )


def _boundary_index_sql(boundaries_df: DataFrame) -> str:
    """Return SQL that counts the boundaries at or before a row's sort key."""
    struct_literals = [
        f"struct({', '.join(map(_to_sql_literal, row.values()))})"
        for row in boundaries_df.toArrow().to_pylist()
    ]
    sorted_array_sql = f"sort_array(cast(array({', '.join(struct_literals)}) AS array<{boundaries_df.schema.simpleString()}>))"
    return _bisect_right_sql(
        sorted_array_sql,
        len(struct_literals),
        f"struct({', '.join(boundaries_df.columns)})",
    )


def _bisect_right_sql(sorted_array_sql: str, length: int, value: str) -> str:
    """Return SQL that binary-searches a sorted array to count the elements <= ``value``."""
    steps_sql = ", ".join(
        str(2**power) for power in reversed(range(max(length.bit_length(), 1)))
    )
    can_advance_sql = f"get({sorted_array_sql}, passed + step - 1) <= {value}"
    return f"aggregate(array({steps_sql}), 0, (passed, step) -> if({can_advance_sql}, passed + step, passed))"


def _to_sql_literal(value: int | bool | datetime | None) -> str:
    return (
        timestamp_literal(value)
        if isinstance(value, datetime)
        else "null" if value is None else str(value)
    )


def _block_aggregate_sql(scan: Scan, column: str, timeline: Timeline) -> str:
    if scan.function != "last":
        return f"{scan.function}({column})"
    agg_function = "min_by" if scan.reach is Reach.AFTER else "max_by"
    order_sql = ", ".join(timeline.order)
    sort_key_sql = f"struct({order_sql})" if len(timeline.order) > 1 else order_sql
    return f"{agg_function}({column}, if({column} IS NULL, null, {sort_key_sql}))"


def _seed(scan: Scan, column: str, timeline: Timeline) -> str:
    return _running_aggregate_sql(
        scan,
        column,
        window(timeline.keys, _get_scan_order(scan, ["_block"])),
        "1 PRECEDING",
    )


def _block_scan_sql(scan: Scan, column: str, timeline: Timeline) -> str:
    order_by = ["_seed DESC", *_get_scan_order(scan, timeline.order)]
    frame_end = "CURRENT ROW" if scan.reach is Reach.SO_FAR else "1 PRECEDING"
    return _running_aggregate_sql(
        scan, column, window((*timeline.keys, "_block"), order_by), frame_end
    )


def _get_scan_order(scan: Scan, order_by: Sequence[str]) -> list[str]:
    return [
        f"{column} DESC" if scan.reach is Reach.AFTER else column for column in order_by
    ]


def _running_aggregate_sql(
    scan: Scan, column: str, window_spec: str, frame_end: str
) -> str:
    agg_sql = (
        f"last({column}, true)"
        if scan.function == "last"
        else f"{scan.function}({column})"
    )
    return f"{agg_sql} OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
