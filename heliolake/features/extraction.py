"""Extract features by name, such as ``tsos_t1__c3__lag_2``.

A name is an array column, a calculator and its parameters, joined by double underscores. Features depend
on one row only, so they need no shuffle and run unchanged on streams.
"""

import inspect
import sys
from collections.abc import Collection, Mapping, Sequence
from itertools import product
from typing import get_args

from pyspark.sql import DataFrame

from heliolake.features.calculators import CALCULATORS, Count, Counts, Share
from heliolake.features.series import IntermediateExpressions, Series
from heliolake.functions.text import literal, quoted
from heliolake.operators.columns import derive_once, explode_rows_sql
from heliolake.operators.halves import unpivot_series
from heliolake.sensors import MODEL_SERIES
from heliolake.session import checkpoint_to_storage

# The features that the built-in models are trained on, sorted by name.
BASIC_FEATURES = tuple(
    sorted(
        f"{series}__{name}"
        for series in MODEL_SERIES
        for name in ("mean", "standard_deviation")
    )
)

# The parameter grid of each parameterised calculator in the full feature set.
FULL_SET_PARAMETERS = {
    "quantile": {"q": (0.1, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 0.9)},
    "mean_n_absolute_max": {"number_of_maxima": (7,)},
    "count_above": {"t": (50,)},
    "count_below": {"t": (0,)},
    "value_count": {"value": (0, 1)},
    "range_count": {"max": (60,), "min": (20,)},
    "ratio_beyond_r_sigma": {"r": (1, 2, 3)},
    "large_standard_deviation": {"r": (0.15, 0.25, 0.35, 0.45)},
    "symmetry_looking": {"r": (0.05, 0.1, 0.2)},
    "binned_entropy": {"max_bins": (10,)},
    "cid_ce": {"normalize": (False, True)},
    "change_quantiles": {
        "f_agg": ("mean", "var"),
        "isabs": (False, True),
        "qh": (0.8,),
        "ql": (0.2,),
    },
    "number_peaks": {"n": (1, 3, 5)},
    "number_crossing_m": {"m": (0, 50)},
    "index_mass_quantile": {"q": (0.25, 0.5, 0.75)},
    "energy_ratio_by_chunks": {"num_segments": (4,), "segment_focus": range(4)},
    "autocorrelation": {"lag": range(1, 6)},
    "c3": {"lag": (1, 2, 3)},
    "time_reversal_asymmetry_statistic": {"lag": (1, 2, 3)},
    "linear_trend": {"attr": ("slope", "intercept", "rvalue", "stderr", "pvalue")},
    "agg_linear_trend": {
        "attr": ("slope", "rvalue"),
        "chunk_len": (5,),
        "f_agg": ("min", "max", "mean", "var"),
    },
    "agg_autocorrelation": {"f_agg": ("mean", "median", "var"), "maxlag": (40,)},
    "partial_autocorrelation": {"lag": range(1, 6)},
    "ar_coefficient": {"coeff": range(5), "k": (4,)},
    "augmented_dickey_fuller": {"attr": ("teststat", "pvalue", "usedlag")},
    "friedrich_coefficients": {"coeff": range(4), "m": (3,), "r": (10,)},
    "max_langevin_fixed_point": {"m": (3,), "r": (10,)},
    "fft_coefficient": {"attr": ("real", "imag", "abs", "angle"), "coeff": range(5)},
    "fft_aggregated": {"aggtype": ("centroid", "variance", "skew", "kurtosis")},
    "spkt_welch_density": {"coeff": (2, 5, 8)},
    "cwt_coefficients": {"coeff": (0, 2, 4, 8), "w": (2, 5, 10)},
    "fourier_entropy": {"bins": (3, 10)},
    "lempel_ziv_complexity": {"bins": (3, 10, 100)},
    "number_cwt_peaks": {"n": (1,)},
    "number_peaks_above_noise": {"w": (2, 5)},
    "number_wavelet_peaks": {"w": (2, 5)},
    "approximate_entropy": {"m": (2,), "r": (0.2,)},
    "permutation_entropy": {"dimension": (3,), "tau": (1,)},
}

_NUMBER_RANGES = {
    int: (int, 0, 10**6),
    Count: (int, 1, 10**6),
    Share: (float, 0, 1),
    float: (float, -sys.float_info.max, sys.float_info.max),
}


def list_all_calculations() -> list[str]:
    """Return every calculator expanded over :data:`FULL_SET_PARAMETERS`, without a series prefix."""
    names = []
    for name in CALCULATORS:
        grid = FULL_SET_PARAMETERS.get(name, {})
        for values in product(*grid.values()):
            names.append(
                "__".join(
                    [name, *(f"{key}_{value}" for key, value in zip(grid, values))]
                )
            )
    return names


def get_required_series(
    names: Sequence[str], known_series: Collection[str] = MODEL_SERIES
) -> list[str]:
    """Return the series that the features need. Raise ``ValueError`` if a feature name is invalid."""
    _build_feature_expressions(names, known_series, IntermediateExpressions())
    return sorted({name.partition("__")[0] for name in names})


def extract_features(
    packed_df: DataFrame, names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, a double per feature, and an ``undefined`` array naming the null features."""
    intermediates = IntermediateExpressions()
    raw_exprs = _build_feature_expressions(names, packed_df.columns, intermediates)
    exprs = {name: f"nanvl(double({expr}), null)" for name, expr in raw_exprs.items()}
    features_df = derive_once(intermediates.add_to(packed_df), **exprs).selectExpr(
        *keep_cols, *map(quoted, exprs)
    )
    null_checks = ", ".join(
        f"if({quoted(name)} IS NULL, {literal(name)}, null)" for name in exprs
    )
    return derive_once(features_df, undefined=f"array_compact(array({null_checks}))")


def drop_undefined(features_df: DataFrame) -> DataFrame:
    """Keep the rows of :func:`extract_features` in which every feature is defined."""
    return features_df.where("size(undefined) = 0").drop("undefined")


def extract_complete_features(
    packed_df: DataFrame, names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Extract features, drop windows with any undefined, and checkpoint for reuse across training passes."""
    return checkpoint_to_storage(
        drop_undefined(extract_features(packed_df, names, keep_cols))
    )


def describe_series(
    packed_df: DataFrame, calculations: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return a row per window and series with at least one finite value, and a column per calculation.

    ``calculations`` maps column names to feature names without the series prefix, such as ``c3__lag_1``.
    """
    intermediates = IntermediateExpressions()
    x = Series("readings", intermediates)
    columns = [
        f"{_apply_calculator(x, spec)} AS {quoted(name)}"
        for name, spec in calculations.items()
    ]
    series_df = intermediates.add_to(unpivot_series(packed_df, keep_cols))
    return series_df.where(f"{x.n} > 0").selectExpr(*keep_cols, "series", *columns)


def fourier_coefficients(
    packed_df: DataFrame, count: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return a row per window, series and leading coefficient ``k``, up to half the series length."""
    components = {"real_part": "real", "imaginary_part": "imag", "magnitude": "abs"}
    calculations = {
        f"{attr}_{k}": f"fft_coefficient__attr_{attr}__coeff_{k}"
        for k in range(count)
        for attr in components.values()
    }
    explode_expr = explode_rows_sql(
        {"k": str(k), **{name: f"{attr}_{k}" for name, attr in components.items()}}
        for k in range(count)
    )
    wide_df = describe_series(packed_df, calculations, keep_cols)
    return wide_df.selectExpr(*keep_cols, "series", explode_expr).where(
        "real_part IS NOT NULL"
    )


def wavelet_responses(
    packed_df: DataFrame, widths: Sequence[int], count: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the peak count and leading coefficients per window, series and Ricker wavelet ``width``."""
    calculations = {
        f"peaks_{w}": f"number_peaks_above_noise__w_{w}" for w in widths
    } | {
        f"coeff_{i}_{w}": f"cwt_coefficients__coeff_{i}__w_{w}"
        for w in widths
        for i in range(count)
    }
    explode_expr = explode_rows_sql(
        {"width": str(w), "peaks": f"int(peaks_{w})"}
        | {f"coeff_{i}": f"coeff_{i}_{w}" for i in range(count)}
        for w in widths
    )
    return describe_series(packed_df, calculations, keep_cols).selectExpr(
        *keep_cols, "series", explode_expr
    )


def _build_feature_expressions(
    names: Sequence[str],
    known_series: Collection[str],
    intermediates: IntermediateExpressions,
) -> dict[str, str]:
    exprs = {}
    for name in names:
        column, _, calculation = name.partition("__")
        if column not in known_series:
            raise ValueError(f"feature {name!r} names no known list")
        x = Series(column, intermediates)
        exprs[name] = x.needs(1, _apply_calculator(x, calculation))
    return exprs


def _apply_calculator(x: Series, calculation: str) -> str:
    name, *arg_specs = calculation.split("__")
    if name not in CALCULATORS:
        raise ValueError(f"unknown feature calculator {name!r}")
    expected = dict(list(inspect.signature(CALCULATORS[name]).parameters.items())[1:])
    args = dict(spec.rpartition("_")[::2] for spec in arg_specs)
    required = {
        key
        for key, parameter in expected.items()
        if parameter.default is parameter.empty
    }
    if not required <= args.keys() <= expected.keys() or len(args) != len(arg_specs):
        raise ValueError(
            f"{calculation!r} takes {list(expected)} once each, and needs {sorted(required)}"
        )
    return CALCULATORS[name](
        x, **{key: _read(text, expected[key].annotation) for key, text in args.items()}
    )


def _read(text: str, annotation: type) -> object:
    if annotation is Counts:
        return tuple(_read(part, Count) for part in text.strip("(), ").split(","))
    if annotation in _NUMBER_RANGES:
        number_type, low, high = _NUMBER_RANGES[annotation]
        if not low <= number_type(text) <= high:
            raise ValueError(f"{text} is not between {low} and {high}")
        return number_type(text)
    choices = {str(choice): choice for choice in get_args(annotation) or (False, True)}
    if text.strip('"') not in choices:
        raise ValueError(f"{text} is none of {list(choices)}")
    return choices[text.strip('"')]
