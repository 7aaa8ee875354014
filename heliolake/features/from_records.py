"""Extract half-window features directly from raw records.

Packing copies every reading into thirty arrays. The common calculators avoid this by aggregating a
tile's readings in place, or their value counts for dense tiles. Any other feature falls back to
packed windows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from heliolake.features.extraction import (
    drop_undefined,
    extract_features,
    get_required_series,
)
from heliolake.operators import halves
from heliolake.operators.halves import MEAN, Summary
from heliolake.operators.measures import means, percentiles
from heliolake.operators.tiles import Members
from heliolake.operators.windows import Windowed


def extract_window_features(windowed: Windowed, names: Sequence[str]) -> DataFrame:
    """Return ``end_ms`` and the named features for each complete window with no undefined features."""
    required_series = get_required_series(names)
    specs = {name: name.partition("__")[::2] for name in names}
    if all(calculation in _DIRECT_AGGREGATES for _, calculation in specs.values()):
        summaries = {
            name: (series, _DIRECT_AGGREGATES[calculation])
            for name, (series, calculation) in specs.items()
        }
        return halves.summarise_halves(windowed, summaries)
    packed_df = halves.filter_complete_windows(
        halves.pack_half_windows(windowed, only=required_series)
    )
    return drop_undefined(
        extract_features(packed_df, names, [*windowed.window_id, "end_ms"])
    )


def _standard_deviation(readings: np.ndarray, half: Members) -> np.ndarray:
    centred = readings[half.rows] - half.repeat(means(readings, half))
    return np.sqrt(half.reduce(np.add, centred * centred) / half.counts)


def _mean_change(readings: np.ndarray, half: Members) -> np.ndarray:
    first = readings[half.rows[half.starts]]
    last = readings[half.rows[half.starts + half.counts - 1]]
    return (last - first) / np.where(half.counts > 1, half.counts - 1, np.nan)


_DIRECT_AGGREGATES = {
    "mean": MEAN,
    "median": Summary(
        lambda readings, half: percentiles(readings, half, [50])[0],
        "percentile(x, 0.5D, k)",
    ),
    "minimum": Summary(
        lambda readings, half: half.reduce(np.minimum, readings[half.rows]), "min(x)"
    ),
    "maximum": Summary(
        lambda readings, half: half.reduce(np.maximum, readings[half.rows]), "max(x)"
    ),
    "standard_deviation": Summary(
        _standard_deviation, "sqrt(try_divide(sum(k * pow(x - mean, 2)), sum(k)))"
    ),
    "mean_change": Summary(
        _mean_change, "try_divide(max_by(x, last) - min_by(x, first), sum(k) - 1)"
    ),
}
