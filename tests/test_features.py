"""Test each feature calculator against a single-series reference implementation of its textbook definition."""

import math
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from heliolake.features import extraction
from heliolake.features.calculators import CALCULATORS
from heliolake.features.from_records import extract_window_features
from heliolake.models import predictions
from heliolake.models.state_model import StateModel
from heliolake.operators import halves
from heliolake.plans import inputs
from tests.building import table, collect_tuples, values
from tests.comparing import assert_same_rows

EPSILON = 1e-9
NODES, WEIGHTS = np.polynomial.legendre.leggauss(80)


def entropy(labels) -> float | None:
    probabilities = [n / len(labels) for n in Counter(labels).values()]
    return -sum(p * math.log(p) for p in probabilities) if probabilities else None


def average(terms) -> float | None:
    return np.mean(terms) if len(terms) else None


def repeated(x) -> list:
    return [v for v in x if list(x).count(v) > 1]


def longest_run(flags) -> int:
    return max((len(list(run)) for flag, run in groupby(flags) if flag), default=0)


def autocorrelation(x, lag):
    if np.ptp(x) and lag < len(x):
        return (
            np.mean(
                [
                    (x[i] - x.mean()) * (x[i + lag] - x.mean())
                    for i in range(len(x) - lag)
                ]
            )
            / x.var()
        )


def fit_least_squares(columns, target):
    """Return the coefficients, residual sum of squares and inverse normal matrix, or None if rank-deficient."""
    design = np.column_stack([np.ones(len(target)), *columns])
    if np.linalg.matrix_rank(design) == design.shape[1]:
        pinv = np.linalg.pinv(design)
        return (
            pinv @ target,
            ((target - design @ pinv @ target) ** 2).sum(),
            pinv @ pinv.T,
        )


def correlation_p_value(r, n):
    """Compute the two-sided p-value by integrating the null density of r, substituting r = cos(angle)."""

    def integrate_tail(angle):
        return angle * WEIGHTS @ np.sin(angle * (NODES + 1) / 2) ** (n - 3)

    return integrate_tail(math.acos(abs(r))) / integrate_tail(math.pi / 2)


def linear_trend(x, attr):
    if len(x) < 2:
        return None
    if attr == "pvalue":
        return (
            correlation_p_value(linear_trend(x, "rvalue"), len(x))
            if len(x) > 2 and np.ptp(x)
            else None
        )
    (intercept, slope), rss, normal_inv = fit_least_squares(
        [np.arange(len(x))], np.asarray(x)
    )
    return {
        "slope": slope,
        "intercept": intercept,
        "rvalue": np.corrcoef(np.arange(len(x)), x)[0, 1] if np.ptp(x) else None,
        "stderr": (
            math.sqrt(rss / (len(x) - 2) * normal_inv[1, 1]) if len(x) > 2 else None
        ),
    }[attr]


def change_quantiles(x, ql, qh, isabs, f_agg):
    in_range = (x >= np.quantile(x, ql)) & (x <= np.quantile(x, qh))
    diffs = np.diff(x)[in_range[1:] & in_range[:-1]]
    return (
        getattr(np, f_agg)(abs(diffs) if isabs == "True" else diffs)
        if len(diffs)
        else 0
    )


def agg_autocorrelation(x, f_agg, maxlag):
    if np.ptp(x):
        return getattr(np, f_agg)(
            [autocorrelation(x, lag) for lag in range(1, min(maxlag + 1, len(x)))]
        )


def partial_autocorrelation(x, lag):
    if np.ptp(x) and lag < len(x) // 2:
        matrix = [
            [autocorrelation(x, abs(i - j)) for i in range(lag)] for j in range(lag)
        ]
        return np.linalg.solve(matrix, [autocorrelation(x, i + 1) for i in range(lag)])[
            -1
        ]


def ar_coefficient(x, coeff, k):
    if len(x) >= 2 * k + 2 and (
        fit := fit_least_squares([x[k - lag : -lag] for lag in range(1, k + 1)], x[k:])
    ):
        return fit[0][coeff]


def augmented_dickey_fuller(x, attr):
    diffs = np.diff(x)
    max_lags = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)

    def fit(lags, offset):
        return fit_least_squares(
            [x[offset:-1], *(diffs[offset - k : -k] for k in range(1, lags + 1))],
            diffs[offset:],
        )

    fits = {
        lags: result
        for lags in range(max_lags + 1)
        if (result := fit(lags, max_lags)) and result[1] >= 1e-12
    }
    if not fits:
        return None
    aic = {
        k: (len(diffs) - max_lags) * math.log(result[1]) + 2 * k
        for k, result in fits.items()
    }
    lags = min(k for k in aic if aic[k] <= min(aic.values()) + EPSILON)
    weights, rss, normal_inv = fit(lags, lags)
    statistic = weights[1] / math.sqrt(
        rss / (len(diffs) - 2 * lags - 2) * normal_inv[1, 1]
    )
    return {
        "teststat": statistic,
        "usedlag": lags,
        "pvalue": pytest.approx(0.5, abs=0.5),
    }[attr]


def drift_polynomial(x, m, r):
    if len(x) > r:
        pairs = sorted(zip(x, np.diff(x)), key=lambda pair: pair[0])
        bin_means = [
            np.mean(pairs[k * len(pairs) // r : (k + 1) * len(pairs) // r], axis=0)
            for k in range(r)
        ]
        if len({value for value, _ in bin_means}) > m:
            return list(np.polyfit(*zip(*bin_means), m))


def fourier_term(x, k):
    return x @ np.exp(-2j * np.pi * np.arange(len(x)) * k / len(x))


def fft_coefficient(x, coeff, attr):
    if coeff <= len(x) // 2:
        term = fourier_term(x, coeff)
        angle = (
            np.angle(term, deg=True)
            if abs(term.imag) > EPSILON
            else pytest.approx(0, abs=180)
        )
        return {"real": term.real, "imag": term.imag, "abs": abs(term), "angle": angle}[
            attr
        ]


def fft_aggregated(x, aggtype):
    if x.any():
        k = np.arange(len(x) // 2 + 1)
        weights = [abs(fourier_term(x, i)) for i in k]
        centroid = np.average(k, weights=weights)
        m2, m3, m4 = (
            np.average((k - centroid) ** p, weights=weights) for p in (2, 3, 4)
        )
        shape_stats = (
            {"skew": m3 / m2**1.5, "kurtosis": m4 / m2**2} if m2 >= 0.5 else {}
        )
        return {"centroid": centroid, "variance": m2, **shape_stats}.get(aggtype)


def spkt_welch_density(x, coeff):
    n = min(len(x), 256)
    if coeff <= n // 2:
        hann = np.hanning(n + 1)[:-1]
        segments = [
            x[start : start + n] for start in range(0, len(x) - n + 1, n - n // 2)
        ]
        power = np.mean(
            [
                abs(fourier_term((segment - segment.mean()) * hann, coeff)) ** 2
                for segment in segments
            ]
        )
        return power / (hann**2).sum() * (1 if 2 * coeff in (0, n) else 2)


def bin_positions(values, bins):
    low, high = min(values), max(values)
    return [
        0 if high - low <= EPSILON * abs(high) else bins * (v - low) / (high - low)
        for v in values
    ]


def fourier_entropy(x, bins):
    n = min(len(x), 256)
    if any(
        np.ptp(x[start : start + n]) for start in range(0, len(x) - n + 1, n - n // 2)
    ):
        densities = [spkt_welch_density(x, k) for k in range(n // 2 + 1)]
        return entropy(
            [
                min(bins - 1, int(position + EPSILON))
                for position in bin_positions(densities, bins)
            ]
        )


def lempel_ziv_complexity(x, bins):
    seen, phrase = set(), ()
    for position in bin_positions(x, bins):
        phrase += (max(1, math.ceil(position - EPSILON)),)
        if phrase not in seen:
            seen.add(phrase)
            phrase = ()
    return len(seen) / len(x)


def benford_correlation(x):
    leading_digits = Counter(np.format_float_scientific(abs(v))[0] for v in x)
    counts = [leading_digits[digit] for digit in "123456789"]
    return (
        np.corrcoef(counts, np.log10(1 + 1 / np.arange(1, 10)))[0, 1]
        if np.ptp(counts)
        else None
    )


def number_peaks_above_noise(x, w):
    cwt = ricker_response(x, w)
    span = math.ceil(len(x) / 20)
    return sum(
        abs(cwt[i])
        >= abs(np.percentile(cwt[max(0, i - span // 2) : i + math.ceil(span / 2)], 10))
        - EPSILON
        for i in range(1, len(x) - 1)
        if cwt[i] > max(cwt[i - 1], cwt[i + 1]) + EPSILON
    )


def ricker_response(x, w):
    t = np.arange(min(10 * w, len(x))) - (min(10 * w, len(x)) - 1) / 2
    wavelet = (
        2
        / (3 * w) ** 0.5
        / np.pi**0.25
        * (1 - (t / w) ** 2)
        * np.exp(-t * t / 2 / w / w)
    )
    return np.convolve(x, wavelet, "same")


def number_peaks(x, n):
    return sum(
        all(x[i] > x[j] for j in range(i - n, i + n + 1) if j != i)
        for i in range(n, len(x) - n)
    )


def match_counts(x, m, r):
    windows = np.array([x[i : i + m] for i in range(len(x) - m + 1)])
    return np.array(
        [
            (abs(windows - window).max(axis=1) <= r * x.std() + EPSILON).sum()
            for window in windows
        ]
    )


def approximate_entropy(x, m, r):
    if len(x) > m:
        counts_m, counts_m1 = (match_counts(x, length, r) for length in (m, m + 1))
        return abs(
            np.log(counts_m / len(counts_m)).mean()
            - np.log(counts_m1 / len(counts_m1)).mean()
        )


def sample_entropy(x):
    if len(x) > 2 and (triple_matches := (match_counts(x, 3, 0.2) - 1).sum()):
        return -math.log(triple_matches / (match_counts(x, 2, 0.2) - 1).sum())


def index_mass_quantile(x, q):
    if x.any():
        return next(
            i + 1
            for i in range(len(x))
            if abs(x[: i + 1]).sum() / abs(x).sum() >= q - EPSILON
        ) / len(x)


def lagged_triples(x, lag):
    return [(x[i], x[i + lag], x[i + 2 * lag]) for i in range(len(x) - 2 * lag)]


REFERENCE_CALCULATORS = {
    "length": len,
    "sum_values": np.sum,
    "mean": np.mean,
    "median": np.median,
    "quantile": np.quantile,
    "minimum": np.min,
    "maximum": np.max,
    "absolute_maximum": lambda x: abs(x).max(),
    "mean_n_absolute_max": lambda x, number_of_maxima: (
        np.sort(abs(x))[-number_of_maxima:].mean()
        if len(x) > number_of_maxima
        else None
    ),
    "count_above": lambda x, t: np.mean(x >= t),
    "count_below": lambda x, t: np.mean(x <= t),
    "friedrich_coefficients": lambda x, coeff, m, r: (fit := drift_polynomial(x, m, r))
    and fit[coeff],
    "max_langevin_fixed_point": lambda x, m, r: (p := drift_polynomial(x, m, r))
    and max(np.roots(p).real),
    "variance": np.var,
    "standard_deviation": np.std,
    "variation_coefficient": lambda x: x.std() / x.mean() if x.mean() else None,
    "skewness": lambda x: pd.Series(x).skew() if len(x) > 2 else None,
    "kurtosis": lambda x: pd.Series(x).kurt() if len(x) > 3 else None,
    "abs_energy": lambda x: x @ x,
    "root_mean_square": lambda x: np.sqrt(np.mean(x * x)),
    "count_above_mean": lambda x: (x > x.mean() + EPSILON).sum(),
    "count_below_mean": lambda x: (x < x.mean() - EPSILON).sum(),
    "value_count": lambda x, value: (x == value).sum(),
    "range_count": lambda x, min, max: ((min <= x) & (x < max)).sum(),
    "ratio_beyond_r_sigma": lambda x, r: np.mean(
        abs(x - x.mean()) > r * x.std() + EPSILON
    ),
    "has_duplicate": lambda x: bool(repeated(x)),
    "has_duplicate_max": lambda x: x.max() in repeated(x),
    "has_duplicate_min": lambda x: x.min() in repeated(x),
    "ratio_value_number_to_time_series_length": lambda x: len(set(x)) / len(x),
    "percentage_of_reoccurring_datapoints_to_all_datapoints": lambda x: len(repeated(x))
    / len(x),
    "percentage_of_reoccurring_values_to_all_values": lambda x: len(set(repeated(x)))
    / len(set(x)),
    "sum_of_reoccurring_data_points": lambda x: sum(repeated(x)),
    "sum_of_reoccurring_values": lambda x: sum(set(repeated(x))),
    "large_standard_deviation": lambda x, r: x.std() > r * np.ptp(x) + EPSILON,
    "variance_larger_than_standard_deviation": lambda x: x.var() > x.std(),
    "symmetry_looking": lambda x, r: abs(x.mean() - np.median(x)) < r * np.ptp(x),
    "binned_entropy": lambda x, max_bins: entropy(
        [
            min(
                int(max_bins * (v - x.min()) / (np.ptp(x) or 1) + EPSILON), max_bins - 1
            )
            for v in x
        ]
    ),
    "absolute_sum_of_changes": lambda x: abs(np.diff(x)).sum(),
    "mean_abs_change": lambda x: average(abs(np.diff(x))),
    "mean_change": lambda x: average(np.diff(x)),
    "mean_second_derivative_central": lambda x: average(np.diff(x, 2) / 2),
    "cid_ce": lambda x, normalize: np.linalg.norm(np.diff(x))
    / (normalize == "True" and x.std() or 1),
    "first_location_of_maximum": lambda x: x.argmax() / len(x),
    "last_location_of_maximum": lambda x: 1 - x[::-1].argmax() / len(x),
    "first_location_of_minimum": lambda x: x.argmin() / len(x),
    "last_location_of_minimum": lambda x: 1 - x[::-1].argmin() / len(x),
    "longest_strike_above_mean": lambda x: longest_run(x > x.mean() + EPSILON),
    "longest_strike_below_mean": lambda x: longest_run(x < x.mean() - EPSILON),
    "number_crossing_m": lambda x, m: np.diff(x > m).sum(),
    "energy_ratio_by_chunks": lambda x, num_segments, segment_focus: (
        np.array_split(x * x, num_segments)[segment_focus].sum() / (x @ x)
        if x.any()
        else None
    ),
    "c3": lambda x, lag: average([a * b * c for a, b, c in lagged_triples(x, lag)]),
    "time_reversal_asymmetry_statistic": lambda x, lag: average(
        [c * c * b - b * a * a for a, b, c in lagged_triples(x, lag)]
    ),
    "agg_linear_trend": lambda x, attr, chunk_len, f_agg: linear_trend(
        [getattr(x[i : i + chunk_len], f_agg)() for i in range(0, len(x), chunk_len)],
        attr,
    ),
    "cwt_coefficients": lambda x, coeff, w: (
        ricker_response(x, w)[coeff] if coeff < len(x) else None
    ),
    "number_wavelet_peaks": lambda x, w: number_peaks(
        np.maximum(ricker_response(x, w), 0).round(8), 1
    ),
    "number_cwt_peaks": lambda x, n: number_peaks_above_noise(x, n),
    "permutation_entropy": lambda x, dimension, tau: entropy(
        [
            tuple(np.argsort(x[i::tau][:dimension], kind="stable"))
            for i in range(len(x) - (dimension - 1) * tau)
        ]
    ),
} | {
    function.__name__: function
    for function in (
        change_quantiles,
        number_peaks,
        index_mass_quantile,
        autocorrelation,
        linear_trend,
        agg_autocorrelation,
        partial_autocorrelation,
        ar_coefficient,
        augmented_dickey_fuller,
        fft_coefficient,
        fft_aggregated,
        spkt_welch_density,
        approximate_entropy,
        sample_entropy,
        fourier_entropy,
        lempel_ziv_complexity,
        benford_correlation,
        number_peaks_above_noise,
    )
}


def sample_lists() -> list[list[float | None]]:
    rng = random.Random(3)
    random_walks = [
        list(np.cumsum([rng.gauss(0, 2) for _ in range(n)]) + 50)
        for n in (3, 4, 5, 10, 10, 23, 60, 400)
    ]
    discrete_series = [[float(rng.randint(0, 4)) for _ in range(n)] for n in (17, 40)]
    edge_cases = [
        [7.5],
        [1.0, 2.0],
        [0.0, -0.0, 0.0],
        [20.0] * 12,
        [1.0, None, 2.0, math.nan, 3.5, math.inf, 4.0, 10.0],
    ]
    return random_walks + discrete_series + edge_cases


def parse_parameter(text: str) -> float | str:
    return text if text[0].isalpha() else float(text) if "." in text else int(text)


@pytest.fixture(scope="module")
def described(spark):
    windows_df = table(
        spark, "window_records", [{"tou_t1": readings} for readings in sample_lists()]
    )
    calculations = {name: name for name in extraction.list_all_calculations()}
    return (
        extraction.describe_series(windows_df, calculations, ["seq"])
        .toArrow()
        .sort_by("seq")
        .to_pylist()
    )


@pytest.mark.parametrize("calculator", CALCULATORS)
def test_calculator_matches_reference_implementation(described, calculator):
    names = [
        name
        for name in extraction.list_all_calculations()
        if name.partition("__")[0] == calculator
    ]
    for readings, row in zip(sample_lists(), described, strict=True):
        x = np.array([v for v in readings if v is not None and math.isfinite(v)])
        for name in names:
            params = (param.rpartition("_") for param in name.split("__")[1:])
            expected = REFERENCE_CALCULATORS[calculator](
                x, **{key: parse_parameter(text) for key, _, text in params}
            )
            if isinstance(expected, float):
                expected = pytest.approx(expected, rel=1e-7, abs=1e-7)
            assert row[name] == expected, f"{name} of {len(x)} values"


def test_model_accepts_third_party_feature_names(spark):
    x = np.array(sample_lists()[6])
    expected = {
        "cwt_coefficients__coeff_0__w_2__widths_(2, 5, 10, 20)": ricker_response(x, 2)[
            0
        ],
        "number_cwt_peaks__n_1": number_peaks_above_noise(x, 1),
        'linear_trend__attr_"pvalue"': linear_trend(x, "pvalue"),
        'agg_linear_trend__attr_"slope"__chunk_len_10__f_agg_"var"': linear_trend(
            x.reshape(-1, 10).var(axis=1), "slope"
        ),
        'augmented_dickey_fuller__attr_"teststat"__autolag_"AIC"': augmented_dickey_fuller(
            x, "teststat"
        ),
        "fourier_entropy__bins_5": fourier_entropy(x, 5),
        "lempel_ziv_complexity__bins_2": lempel_ziv_complexity(x, 2),
        "benford_correlation": benford_correlation(x),
    }
    names = [f"tou_t1__{name}" for name in expected]
    loadings = list(map(float, range(1, len(expected) + 1)))
    model = StateModel(
        1, names, [0.0] * len(names), [1.0] * len(names), [loadings], [1.0], 0.0
    )
    scored_df = predictions.predict(
        table(spark, "window_records", [dict(end_ms=0, tou_t1=list(x))]), model, []
    )
    assert scored_df.first().score == pytest.approx(
        np.dot(loadings, list(expected.values())), rel=1e-9
    )


def test_adf_distinguishes_white_noise_from_random_walk(spark):
    noise = np.random.default_rng(1).normal(size=(200, 120))
    windows_df = table(
        spark,
        "window_records",
        [{"tou_t1": list(row), "tou_t2": list(row.cumsum())} for row in noise],
    )
    adf_df = extraction.describe_series(
        windows_df, {"p": "augmented_dickey_fuller__attr_pvalue"}, ["seq"]
    )
    rejection_rates = dict(
        adf_df.selectExpr("series", "int(p < 0.05) AS rejected")
        .groupBy("series")
        .avg()
        .collect()
    )
    assert rejection_rates["tou_t1"] > 0.9
    assert 0.02 < rejection_rates["tou_t2"] < 0.12


def test_window_features_match_with_and_without_array_aggregation(spark, odd_data_dir):
    calculators = (
        "mean",
        "median",
        "minimum",
        "maximum",
        "standard_deviation",
        "mean_change",
    )
    names = [
        f"{series}__{name}" for series in ("glob_t1", "tou_t2") for name in calculators
    ]
    windowed = inputs.read_windowed_history(spark, odd_data_dir)
    array_based_df = extract_window_features(windowed, [*names, "tou_t2__length"]).drop(
        "tou_t2__length"
    )
    assert_same_rows(extract_window_features(windowed, names), array_based_df)


def test_undefined_features_are_reported_by_name(spark):
    windows_df = table(
        spark,
        "window_records",
        [{"tou_t1": [1.0]}, {"tou_t1": [1.0, 3.0], "tou_t2": [2.0]}],
    )
    names = ['tou_t1__linear_trend__attr_"slope"', "tou_t2__length"]
    features_df = extraction.extract_features(windows_df, names, ["seq"])
    assert values(features_df, "undefined") == [names, []]
    assert collect_tuples(extraction.drop_undefined(features_df), "*") == [
        (2, 2.0, 1.0)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "tou_t3__mean",
        "tou_t1",
        "tou_t1__mode",
        "tou_t1__c3",
        "tou_t1__mean__lag_1",
        "tou_t1__c3__lag_x",
        "tou_t1__c3__lag_-1",
        "tou_t1__quantile__q_2",
        "tou_t1__linear_trend__attr_angle",
        "tou_t1__binned_entropy__max_bins_0",
        "tou_t1__cwt_coefficients__coeff_0__w_3__widths_(2, 5)",
        "tou_t1__number_cwt_peaks__n_5",
        'tou_t1__augmented_dickey_fuller__attr_"pvalue"__autolag_"BIC"',
    ],
)
def test_invalid_feature_name_is_rejected(name):
    with pytest.raises(ValueError):
        extraction.get_required_series([name])


def test_report_formats_numeric_edge_cases(spark):
    numbers = [
        12.5,
        0.0,
        0.001,
        0.0005,
        9999999.0,
        1e7,
        2e23,
        -1e23,
        math.nan,
        -math.inf,
        None,
    ]
    windows_df = table(
        spark,
        "window_records",
        [dict(begin_ms=1, end_ms=2, psop_t1=[], fvfs_sop_t1=numbers)],
    )
    (lines,) = values(halves.with_report(windows_df), "lines")
    assert lines[:3] == ["begin 1 end 2", "psop_t1: []", "psos_t1: null"]
    assert lines[10] == (
        "FVFS_SOP_t1: [12.5, 0.0, 0.001, 5.0E-4, 9999999.0, 1.0E7, 2.0E23, -1.0E23,"
        " NaN, -Infinity, null]"
    )
