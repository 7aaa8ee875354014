"""Detect outlier readings, such as fault codes, by their deviation from the sensor's window median."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from heliolake.operators import tiles
from heliolake.operators.windows import Windowed

SCHEMA = (
    "seq bigint, sensor string, plant_id bigint, window_start_ms bigint, event_ms bigint,"
    " reading double, window_median double"
)

_ID_COLUMNS = ("seq", "plant_id", "window_start_ms", "event_ms")


def find_spikes(
    windowed: Windowed, sensors: Sequence[str], limit: float = 25.0
) -> DataFrame:
    """Return each finite reading that deviates from its window's median by more than ``limit``."""
    detect_spikes = partial(in_window, sensors=sensors, limit=limit)
    return tiles.apply_window(windowed.carrying(*sensors), detect_spikes, SCHEMA)


def in_window(
    window: pd.DataFrame, sensors: Sequence[str], limit: float
) -> pd.DataFrame | None:
    """Return the spikes in a single window, or None if there are none."""
    readings = np.column_stack([window[name].to_numpy(np.float64) for name in sensors])
    finite_mask = np.isfinite(readings)
    readings[~finite_mask] = np.nan
    n = finite_mask.sum(axis=0)
    middle_values = np.take_along_axis(
        np.sort(readings, axis=0), np.stack([(n - 1) // 2, n // 2]), axis=0
    )
    medians = middle_values.mean(axis=0)
    row_indices, sensor_indices = np.nonzero(np.abs(readings - medians) > limit)
    if not len(row_indices):
        return None
    return pd.DataFrame(
        {
            **{name: window[name].to_numpy()[row_indices] for name in _ID_COLUMNS},
            "sensor": np.take(sensors, sensor_indices),
            "reading": readings[row_indices, sensor_indices],
            "window_median": medians[sensor_indices],
        }
    )
