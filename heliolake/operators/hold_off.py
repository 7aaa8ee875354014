"""Debounce a boolean flag: track a target state, with a hold-off period after each change.

Whether a row changes the flag depends on when it last changed, so this is a sequential fold that
cannot be expressed as a window function. Running maxima still resolve almost every row: once the
opposite target is older than the hold-off period, the flag must equal the current target. Only rows
near rapid toggles remain. They form independent episodes, folded in parallel in constant memory.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from heliolake.operators.columns import derive
from heliolake.operators.ordered import (
    Reach,
    Timeline,
    highest,
    nearest,
    with_running_aggregates,
    with_running_aggregates_in_blocks,
    total,
    window,
)
from heliolake.operators.records import union_all
from heliolake.session import checkpoint_to_storage


def find_state_changes(
    df: DataFrame,
    timeline: Timeline,
    target_state: str,
    clock: str,
    hold: int,
    resumed: str = "false",
) -> DataFrame:
    """Return the rows that change the flag, with its new value as ``state``.

    The flag starts false. It takes a row's non-null ``target_state`` if it has never changed, or if
    ``clock`` has advanced by more than ``hold`` since the last change. The clock need not be monotonic.
    ``resumed`` marks a first row that replays the last change from a previous run.
    """
    targets_df = derive(df, state=target_state, _clock=clock, _resumed=resumed).where(
        "state IS NOT NULL"
    )
    candidates_df = _find_candidate_changes(targets_df, timeline, hold).select(
        *df.columns, "state", "_clock", "_sure"
    )
    episodes_df = with_running_aggregates(
        checkpoint_to_storage(candidates_df), timeline, _episode=total("bigint(_sure)")
    )
    episode_keys = (*timeline.keys, "_episode")
    sorted_df = episodes_df.repartition(*episode_keys).sortWithinPartitions(
        *episode_keys, *timeline.order
    )
    changes_df = sorted_df.mapInArrow(
        partial(_apply_hold_off, hold=hold), sorted_df.schema
    )
    return checkpoint_to_storage(changes_df.select(*df.columns, "state"))


def with_flag(
    df: DataFrame, changes_df: DataFrame, timeline: Timeline, flag_column: str
) -> DataFrame:
    """Add the flag value after each row and ``switch_count``, using the output of :func:`find_state_changes`."""
    markers_df = changes_df.selectExpr(
        *timeline.keys, *timeline.order, "state AS _state", "0 AS _step"
    )
    forward_filled_df = with_running_aggregates(
        union_all([derive(df, _step="1"), markers_df]),
        timeline.then_by("_step"),
        _flag=nearest("_state"),
        switch_count=total("1L - _step"),
    )
    flagged_df = derive(
        forward_filled_df.where("_step = 1"), **{flag_column: "coalesce(_flag, false)"}
    )
    return flagged_df.drop("_flag", "_state", "_step")


def _find_candidate_changes(
    targets_df: DataFrame, timeline: Timeline, hold: int
) -> DataFrame:
    """Return the rows that may change the flag. ``_sure`` marks those that do regardless of earlier changes."""
    history_df = with_running_aggregates_in_blocks(
        targets_df,
        timeline,
        _last_on=highest("if(state OR _resumed, _clock, null)", Reach.BEFORE),
        _last_off=highest("if(state, null, _clock)", Reach.BEFORE),
        _previous=nearest("struct(state, _clock)", Reach.BEFORE),
    )
    is_ambiguous = (
        f"_previous._clock - if(_previous.state, _last_off, _last_on) <= {hold}"
    )
    prior_state_df = derive(
        history_df, _known=f"if({is_ambiguous}, null, coalesce(_previous.state, false))"
    )
    may_change = "_resumed OR NOT _known <=> state"
    block_window = window((*timeline.keys, "_block"), timeline.order)
    over_preceding = (
        f"OVER ({block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    last_change_bound = f"""greatest(
        max(if({may_change}, _clock, null)) {over_preceding},
        first(greatest(_last_on, _last_off)) OVER ({block_window} ROWS UNBOUNDED PRECEDING))"""
    hold_expired = f"_known IS NOT NULL AND _clock - {last_change_bound} > {hold}"
    return derive(prior_state_df, _sure=f"_last_on IS NULL OR ({hold_expired})").where(
        may_change
    )


def _apply_hold_off(
    batches: Iterator[pa.RecordBatch], hold: int
) -> Iterator[pa.RecordBatch]:
    # Every episode starts with a guaranteed change, which resets both variables.
    state, changed_at = False, 0
    for batch in batches:
        change_indices = []
        columns = (batch[name].to_pylist() for name in ("_sure", "state", "_clock"))
        for index, (is_guaranteed, target_state, clock) in enumerate(zip(*columns)):
            if is_guaranteed or (target_state != state and clock - changed_at > hold):
                state, changed_at = target_state, clock
                change_indices.append(index)
        yield batch.take(pa.array(change_indices, pa.int32()))
