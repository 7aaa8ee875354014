"""NumPy solvers for features that need a transform, regression or search unavailable in Spark SQL.

A solver takes a matrix whose rows are series of equal length, and returns a row of results for each,
with NaN for undefined results.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WELCH_SEGMENT = 256

_TOLERANCE = 1e-9
# A regression with a smaller residual sum of squares is an exact fit, and has no noise to test against.
_EXACT_FIT_TOLERANCE = 1e-12

# Response surface of the Dickey-Fuller statistic for a regression with a constant (MacKinnon,
# Journal of Business and Economic Statistics 12(2), 1994): its range, the threshold between the two
# polynomials, and their coefficients in ascending order of degree.
_TAU_RANGE = (-18.83, 2.74)
_TAU_THRESHOLD = -1.61
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)


def as_udf(
    solver: Callable[..., np.ndarray], **parameters: float
) -> Callable[[str], Column]:
    """Wrap a solver as an Arrow UDF that maps an array of finite values to an array of results."""

    def solve(arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        values = arrays.flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        groups = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            with np.errstate(all="ignore"):
                groups.append(
                    (
                        rows,
                        solver(
                            values[starts[rows, None] + np.arange(length)], **parameters
                        ),
                    )
                )
        width = max((group_results.shape[1] for _, group_results in groups), default=0)
        results = np.full((len(arrays), width), np.nan)
        for rows, group_results in groups:
            results[rows, : group_results.shape[1]] = group_results
        flat_results = pa.array(results.ravel(), mask=~np.isfinite(results.ravel()))
        return pa.ListArray.from_arrays(
            np.arange(len(arrays) + 1, dtype=np.int32) * width, flat_results
        )

    return arrow_udf(solve, "array<double>")


def fourier(x: np.ndarray, count: int) -> np.ndarray:
    """Return the interleaved real and imaginary parts of the leading Fourier coefficients."""
    return np.ascontiguousarray(np.fft.rfft(x)[:, :count]).view(np.float64)


def spectrum_shape(x: np.ndarray) -> np.ndarray:
    """Return the centroid, variance, skewness and kurtosis of the magnitude spectrum."""
    magnitudes = np.abs(np.fft.rfft(x))
    weights = magnitudes / magnitudes.sum(axis=1, keepdims=True)
    k = np.arange(magnitudes.shape[1])
    centroid = weights @ k
    variance, m3, m4 = (
        (weights * (k - centroid[:, None]) ** p).sum(axis=1) for p in (2, 3, 4)
    )
    # Skewness and kurtosis are undefined for a spectrum narrower than one bin.
    masked_variance = np.where(variance < 0.5, np.nan, variance)
    return np.column_stack(
        [centroid, variance, m3 / masked_variance**1.5, m4 / masked_variance**2]
    )


def welch_density(x: np.ndarray, count: int) -> np.ndarray:
    """Return the one-sided power spectral density, averaged over Hann-windowed segments with 50% overlap."""
    length = min(x.shape[1], WELCH_SEGMENT)
    segments = sliding_window_view(x, length, axis=1)[:, :: length - length // 2]
    hann = np.sin(np.pi * np.arange(length) / length) ** 2
    spectra = np.fft.rfft((segments - segments.mean(axis=2, keepdims=True)) * hann)
    density = (np.abs(spectra) ** 2).mean(axis=1) / (hann @ hann)
    density[:, 1 : (length + 1) // 2] *= 2
    return density[:, :count]


def ricker_transform(x: np.ndarray, width: int, count: int) -> np.ndarray:
    """Return the wavelet response's positive peak count, count of peaks with SNR >= 1, and leading values."""
    n = x.shape[1]
    taps = min(10 * width, n)
    squared = ((np.arange(taps) - (taps - 1) / 2) / width) ** 2
    wavelet = (
        2 / (np.sqrt(3 * width) * np.pi**0.25) * (1 - squared) * np.exp(-squared / 2)
    )
    padded = np.pad(x, ((0, 0), (taps // 2, (taps - 1) // 2)))
    response = sliding_window_view(padded, taps, axis=1) @ wavelet
    interior = response[:, 1:-1]
    peaks = interior > np.maximum(response[:, :-2], response[:, 2:]) + _TOLERANCE
    num_above_noise = np.zeros(len(x))
    window_size = math.ceil(n / 20)
    for i in np.flatnonzero(peaks.any(axis=0)) + 1:
        window = np.sort(
            response[:, max(0, i - window_size // 2) : i + (window_size + 1) // 2]
        )
        lower, tenths = divmod(window.shape[1] - 1, 10)
        noise_floor = (
            window[:, lower]
            + (window[:, lower + (tenths > 0)] - window[:, lower]) * tenths / 10
        )
        num_above_noise += peaks[:, i - 1] & (
            np.abs(response[:, i]) >= np.abs(noise_floor) - _TOLERANCE
        )
    return np.column_stack(
        [
            (peaks & (interior > _TOLERANCE)).sum(axis=1),
            num_above_noise,
            response[:, :count],
        ]
    )


def autocorrelation_summary(x: np.ndarray, max_lag: int) -> np.ndarray:
    """Return the mean, median and variance of the autocorrelations from lag 1 up to ``max_lag``."""
    acf = _autocorrelations(x, min(max_lag + 1, x.shape[1]))[:, 1:]
    if not acf.size:
        return _empty_result(x)
    return np.column_stack([acf.mean(axis=1), np.median(acf, axis=1), acf.var(axis=1)])


def partial_autocorrelations(x: np.ndarray, count: int) -> np.ndarray:
    """Return partial autocorrelations from lag 0 to below half the series length, using Durbin-Levinson."""
    acf = _autocorrelations(x, min(count, x.shape[1] // 2))
    pacf, coeffs = acf.copy(), _empty_result(x)
    for lag in range(1, acf.shape[1]):
        prev_acf = acf[:, 1:lag]
        error_variance = 1 - (coeffs * prev_acf).sum(axis=1)
        pacf[:, lag] = (
            acf[:, lag] - (coeffs * prev_acf[:, ::-1]).sum(axis=1)
        ) / error_variance
        coeffs = np.column_stack(
            [coeffs - pacf[:, [lag]] * coeffs[:, ::-1], pacf[:, lag]]
        )
    return pacf


def autoregression(x: np.ndarray, order: int) -> np.ndarray:
    """Return the intercept and lag coefficients of an autoregressive model fitted by least squares."""
    if x.shape[1] < 2 * order + 2:
        return _empty_result(x)
    mean = x.mean(axis=1, keepdims=True)
    lag_matrix = sliding_window_view(x - mean, order + 1, axis=1)[:, :, ::-1]
    coeffs = _least_squares(lag_matrix[:, :, 1:], lag_matrix[:, :, 0])
    coeffs[:, 0] += mean[:, 0] * (1 - coeffs[:, 1:].sum(axis=1))
    return coeffs


def drift(x: np.ndarray, order: int, levels: int) -> np.ndarray:
    """Fit mean change as a polynomial in the value; return its largest fixed point, then its coefficients.

    Values are grouped into ``levels`` equal-frequency bins (Friedrich et al., Physics Letters A 271, 2000).
    """
    if not order + 1 < levels < x.shape[1]:
        return _empty_result(x)
    sort_order = np.argsort(x[:, :-1], axis=1, kind="stable")
    edges = np.arange(levels + 1) * sort_order.shape[1] // levels
    mean_value, mean_diff = (
        np.add.reduceat(
            np.take_along_axis(terms, sort_order, axis=1), edges[:-1], axis=1
        )
        / np.diff(edges)
        for terms in (x[:, :-1], np.diff(x))
    )
    polynomial = _least_squares(
        mean_value[:, :, None] ** np.arange(1, order + 1), mean_diff
    )[:, ::-1]
    companion = np.tile(np.eye(order, k=-1), (len(x), 1, 1))
    companion[:, 0] = -polynomial[:, 1:] / polynomial[:, :1]
    solvable = np.isfinite(companion).all(axis=(1, 2))
    fixed_point = np.full(len(x), np.nan)
    fixed_point[solvable] = np.linalg.eigvals(companion[solvable]).real.max(axis=1)
    return np.column_stack([fixed_point, polynomial])


def unit_root_test(x: np.ndarray) -> np.ndarray:
    """Return the augmented Dickey-Fuller statistic, its p-value, and the number of lags selected by AIC."""
    n = x.shape[1]
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if max_lag < 0:
        return _empty_result(x)
    x = x - x.mean(axis=1, keepdims=True)

    def build_regression_terms(
        series: np.ndarray, lags: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        diffs = sliding_window_view(np.diff(series), lags + 1, axis=1)[:, :, ::-1]
        return series[:, lags:-1, None], diffs[:, :, 1:], diffs[:, :, 0]

    level, lagged_diffs, target = build_regression_terms(x, max_lag)
    r = _qr_r_factor(np.concatenate([level, lagged_diffs], axis=2), target)
    rss = np.cumsum(r[:, :1:-1, -1] ** 2, axis=1)[:, ::-1]
    diagonal_cumsum = np.cumsum(np.diagonal(r, axis1=1, axis2=2), axis=1)[:, 1:-1]
    aic = target.shape[1] * np.log(rss) + 2 * np.arange(max_lag + 1)
    aic[np.isnan(diagonal_cumsum) | (rss < _EXACT_FIT_TOLERANCE)] = np.inf
    best_lags = (aic <= aic.min(axis=1, keepdims=True) + _TOLERANCE).argmax(axis=1)
    statistic = np.empty(len(x))
    for lags in np.unique(best_lags):
        level, lagged_diffs, target = build_regression_terms(x[best_lags == lags], lags)
        r = _qr_r_factor(np.concatenate([lagged_diffs, level], axis=2), target)
        residual_std = np.abs(r[:, -1, -1]) / math.sqrt(target.shape[1] - lags - 2)
        statistic[best_lags == lags] = (
            np.sign(r[:, -2, -2]) * r[:, -2, -1] / residual_std
        )
    statistic[np.isinf(aic).all(axis=1)] = np.nan
    tau = np.clip(statistic, *_TAU_RANGE)
    z = np.where(
        tau <= _TAU_THRESHOLD,
        np.polyval(_SMALL_P_COEFFICIENTS[::-1], tau),
        np.polyval(_LARGE_P_COEFFICIENTS[::-1], tau),
    )
    p_value = np.vectorize(math.erfc)(-z / math.sqrt(2)) / 2
    return np.column_stack(
        [statistic, p_value, np.where(np.isnan(statistic), np.nan, best_lags)]
    )


def entropies(x: np.ndarray, length: int, tolerance: float) -> np.ndarray:
    """Return approximate and sample entropy, using subsequences of ``length`` and ``length + 1`` values.

    The series is compared with itself one lag at a time, so memory usage stays linear.
    """
    n = x.shape[1]
    if n <= length:
        return _empty_result(x)
    threshold = tolerance * x.std(axis=1) + _TOLERANCE
    values = np.ascontiguousarray(x.T)
    short_counts, long_counts = (
        np.ones((n - m + 1, len(x)), np.int32) for m in (length, length + 1)
    )
    for lag in range(1, n - length + 1):
        is_match = np.abs(values[lag:] - values[:-lag]) <= threshold
        for _ in range(length - 1):
            is_match = is_match[1:] & is_match[:-1]
        for counts, matches in (
            (short_counts, is_match),
            (long_counts, is_match[1:] & is_match[:-1]),
        ):
            counts[lag:] += matches
            counts[:-lag] += matches
    phi = [
        np.log(counts / len(counts)).mean(axis=0)
        for counts in (short_counts, long_counts)
    ]
    pairs = [
        counts.sum(axis=0, dtype=np.int64) - len(counts)
        for counts in (short_counts, long_counts)
    ]
    return np.column_stack([np.abs(phi[0] - phi[1]), np.log(pairs[0] / pairs[1])])


def _empty_result(x: np.ndarray) -> np.ndarray:
    return np.empty((len(x), 0))


def _autocorrelations(x: np.ndarray, count: int) -> np.ndarray:
    n = x.shape[1]
    power = np.abs(np.fft.rfft(x - x.mean(axis=1, keepdims=True), 2 * n)) ** 2
    covariances = np.fft.irfft(power)[:, :count] / (n - np.arange(count))
    return covariances / np.where(np.ptp(x, axis=1) > 0, x.var(axis=1), np.nan)[:, None]


def _least_squares(regressors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the intercept and regression coefficients, or NaN if the solution is not unique."""
    r = _qr_r_factor(regressors, target)
    coeffs = np.zeros((len(r), r.shape[2] - 1))
    for j in reversed(range(coeffs.shape[1])):
        coeffs[:, j] = (r[:, j, -1] - (r[:, j, :-1] * coeffs).sum(axis=1)) / r[:, j, j]
    return np.where(np.isnan(coeffs[:, :1]), np.nan, coeffs)


def _qr_r_factor(regressors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return R of the QR factorisation of (1, regressors, target); a collinear regressor's diagonal is NaN."""
    design = np.concatenate(
        [np.ones_like(target)[:, :, None], regressors, target[:, :, None]], axis=2
    )
    r = np.linalg.qr(design, mode="r")
    j = np.arange(design.shape[2] - 1)
    is_collinear = np.abs(r[:, j, j]) <= _TOLERANCE * np.maximum(
        np.linalg.norm(r[:, :, :-1], axis=1), 1
    )
    r[:, j, j] = np.where(is_collinear, np.nan, r[:, j, j])
    return r
