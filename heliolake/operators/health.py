"""Sensor health metrics: missing, out-of-range, dead and stuck readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliolake.functions.numbers import finite_or_null, floor_div, floor_to, is_finite
from heliolake.functions.text import literal, literal_list
from heliolake.functions.times import DAY_MS
from heliolake.operators.columns import aggregate, derive, explode_rows_sql
from heliolake.operators.ordered import BLOCK_MS, window
from heliolake.operators.series import MAX_GAP_MS
from heliolake.sensors import PLANT_KEY, PLAUSIBLE_TEMPERATURE_RANGE, TEMPERATURES

RECORDS_PER_TASK = 200_000

_SENSOR_DAY_KEYS = (*PLANT_KEY, "day_ms", "sensor")
_COUNT_COLUMNS = ("records", "null_values", "non_finite", "implausible")
# A run's state is its constant finite value, or NaN if it has none. NaN equals NaN in Spark.
_RUN_CONDITIONS = {"longest_dead_ms": "isnan({})", "longest_flat_ms": "NOT isnan({})"}


def compute_daily_health(
    records: DataFrame,
    sensors: Sequence[str],
    max_gap_ms: int = MAX_GAP_MS,
    tasks: int | None = None,
) -> DataFrame:
    """Count invalid readings and measure the longest dead and flat runs per plant, sensor and UTC day.

    Records must have unique keys. A run is a sequence of records at most ``max_gap_ms`` apart; it is dead
    if it has no finite value and flat if it has a constant one. Runs are detected within short blocks, and
    only block summaries are sorted per day, so a high-volume plant's day is spread across many tasks.
    ``tasks`` sets the number of partitions used to sort the records; by default Spark chooses.
    """
    over_day = f"OVER ({window(_SENSOR_DAY_KEYS, ['first_ms'])})"
    blocks_df = derive(
        _summarise_blocks(records, sensors, max_gap_ms, tasks),
        joins=f"lag(last_state) {over_day} = first_state AND first_ms - lag(last_ms) {over_day} <= {max_gap_ms}",
    )
    over_preceding = f"OVER ({window(_SENSOR_DAY_KEYS, ['first_ms'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    run_start_sql = (
        f"max(if(joins AND last_run_ms = first_ms, null, last_run_ms)) {over_preceding}"
    )
    return aggregate(
        derive(
            blocks_df, bridged_ms=f"if(joins, first_run_end_ms - {run_start_sql}, 0L)"
        ),
        _SENSOR_DAY_KEYS,
        **{name: f"sum({name})" for name in _COUNT_COLUMNS},
        **{
            name: f"max(greatest({name}, if({cond.format('first_state')}, bridged_ms, 0L)))"
            for name, cond in _RUN_CONDITIONS.items()
        },
    )


def _summarise_blocks(
    records: DataFrame, sensors: Sequence[str], max_gap_ms: int, tasks: int | None
) -> DataFrame:
    """Return the counts, the longest runs, and the first and last run per block and sensor."""
    block_keys = (*PLANT_KEY, "day_ms", "block")
    keyed_df = derive(
        records,
        day_ms=floor_to("event_ms", DAY_MS),
        block=floor_div("event_ms", BLOCK_MS),
    )
    partitioned_df = (
        keyed_df.repartition(tasks, *block_keys)
        if tasks
        else keyed_df.repartition(*block_keys)
    )
    over_block = f"OVER ({window(block_keys, ['event_ms'])})"
    states = [f"coalesce({finite_or_null(name)}, double('nan'))" for name in sensors]
    within_gap = f"event_ms - lag(event_ms) {over_block} <= {max_gap_ms}"
    same_run_flags = {
        f"_goes_on_{i}": f"lag({x}) {over_block} = {x} AND {within_gap}"
        for i, x in enumerate(states)
    }
    run_starts = {
        f"_run_{i}": f"max(if({flag}, null, event_ms)) {over_block}"
        for i, flag in enumerate(same_run_flags)
    }
    # Sort the wide records before unpivoting, so the per-sensor rows feed directly into the aggregation.
    sorted_df = derive(
        derive(partitioned_df, **same_run_flags),
        **run_starts,
        first_ms=f"min(event_ms) {over_block}",
    )
    unpivot_sql = explode_rows_sql(
        {"sensor": literal(name), "x": name, "state": state, "run_ms": run_start}
        for name, state, run_start in zip(sensors, states, run_starts, strict=True)
    )
    runs_df = sorted_df.selectExpr(*block_keys, "event_ms", "first_ms", unpivot_sql)
    min_temp, max_temp = PLAUSIBLE_TEMPERATURE_RANGE
    is_temperature = f"sensor IN ({literal_list(TEMPERATURES)}) AND {is_finite('x')}"
    return aggregate(
        runs_df,
        (*block_keys, "sensor", "first_ms"),
        records="count(*)",
        null_values="count_if(x IS NULL)",
        non_finite=f"count_if(NOT {is_finite('x')})",
        implausible=f"count_if({is_temperature} AND x NOT BETWEEN {min_temp} AND {max_temp})",
        **{
            name: f"max(if({cond.format('state')}, event_ms - run_ms, 0L))"
            for name, cond in _RUN_CONDITIONS.items()
        },
        first_state="min_by(state, event_ms)",
        first_run_end_ms="max(if(run_ms = first_ms, event_ms, null))",
        last_state="max_by(state, event_ms)",
        last_run_ms="max(run_ms)",
        last_ms="max(event_ms)",
    )
