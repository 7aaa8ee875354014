"""Registry of feature calculators. Each builds a SQL expression from a series and its parameters.

Names follow Christ et al., Neurocomputing 307, 2018. A feature is null when the series is too
short to compute it. All calculators may assume that the series is non-empty.
"""

import math
from collections.abc import Callable
from typing import Literal, NewType

from heliolake.features import solvers
from heliolake.features.series import Series
from heliolake.functions.numbers import (
    format_double_array,
    unbiased_kurtosis,
    unbiased_skewness,
)
from heliolake.functions.text import let, literal
from heliolake.functions.vectors import dot, vector

CALCULATORS: dict[str, Callable[..., str]] = {}

# Parameter types supported in addition to float, bool, Literal and non-negative int.
Count = NewType("Count", int)
Share = NewType("Share", float)
Counts = NewType("Counts", tuple)

# Absorbs floating-point rounding error in comparisons with a computed mean or bin edge.
_TOLERANCE = "1e-9D"


def calculator(function: Callable[..., str]) -> Callable[..., str]:
    """Register a calculator by name. Its type annotations determine how its parameters are parsed."""
    CALCULATORS[function.__name__] = function
    return function


# Distribution


@calculator
def length(x: Series) -> str:
    return x.n


@calculator
def sum_values(x: Series) -> str:
    return x.sum("v")


@calculator
def mean(x: Series) -> str:
    return x.mean


@calculator
def median(x: Series) -> str:
    return x.quantile(0.5)


@calculator
def quantile(x: Series, q: Share) -> str:
    return x.quantile(q)


@calculator
def minimum(x: Series) -> str:
    return x.minimum


@calculator
def maximum(x: Series) -> str:
    return x.maximum


@calculator
def absolute_maximum(x: Series) -> str:
    return f"greatest(abs({x.minimum}), abs({x.maximum}))"


@calculator
def mean_n_absolute_max(x: Series, number_of_maxima: Count) -> str:
    """Mean of the ``number_of_maxima`` largest absolute values."""
    largest = f"slice(sort_array(transform({x.values}, v -> abs(v)), false), 1, {number_of_maxima})"
    return x.needs(number_of_maxima + 1, f"{x.sum('v', largest)} / {number_of_maxima}")


@calculator
def variance(x: Series) -> str:
    """Population variance. ``standard_deviation`` also uses the population formula."""
    return x.variance


@calculator
def standard_deviation(x: Series) -> str:
    return f"sqrt({x.variance})"


@calculator
def variation_coefficient(x: Series) -> str:
    """Standard deviation divided by the mean."""
    return f"try_divide(sqrt({x.variance}), {x.mean})"


@calculator
def skewness(x: Series) -> str:
    """Bias-corrected skewness; 0 for a constant series, so windows with an idle pump remain usable."""
    corrected = unbiased_skewness(
        f"try_divide({x.moment(3)}, pow({x.variance}, 1.5D))", x.n
    )
    return x.needs(3, f"if({x.is_constant}, 0D, {corrected})")


@calculator
def kurtosis(x: Series) -> str:
    """Bias-corrected excess kurtosis; 0 for a constant series."""
    corrected = unbiased_kurtosis(
        f"try_divide({x.moment(4)}, pow({x.variance}, 2)) - 3", x.n
    )
    return x.needs(4, f"if({x.is_constant}, 0D, {corrected})")


@calculator
def abs_energy(x: Series) -> str:
    """Sum of squared values."""
    return x.shared(x.sum("v * v"))


@calculator
def root_mean_square(x: Series) -> str:
    return f"sqrt({abs_energy(x)} / {x.n})"


# Counts, duplicates and histograms


@calculator
def count_above_mean(x: Series) -> str:
    return x.count(_above_mean(x))


@calculator
def count_below_mean(x: Series) -> str:
    return x.count(_below_mean(x))


@calculator
def count_above(x: Series, t: float) -> str:
    """Fraction of values at or above ``t``."""
    return f"{x.count(f'v >= {t!r}D')} / {x.n}"


@calculator
def count_below(x: Series, t: float) -> str:
    """Fraction of values at or below ``t``."""
    return f"{x.count(f'v <= {t!r}D')} / {x.n}"


@calculator
def value_count(x: Series, value: float) -> str:
    return _count_occurrences(x, f"{value!r}D")


@calculator
def range_count(x: Series, min: float, max: float) -> str:
    """Number of values in the half-open interval ``[min, max)``."""
    return x.count(f"v >= {min!r}D AND v < {max!r}D")


@calculator
def ratio_beyond_r_sigma(x: Series, r: float) -> str:
    """Fraction of values more than ``r`` standard deviations from the mean."""
    is_outlier = f"abs(v - {x.mean}) > {r!r}D * sqrt({x.variance}) + {_TOLERANCE}"
    return f"{x.count(is_outlier)} / {x.n}"


@calculator
def has_duplicate(x: Series) -> str:
    return f"size({_distinct(x)}) < {x.n}"


@calculator
def has_duplicate_max(x: Series) -> str:
    return f"{_count_occurrences(x, x.maximum)} > 1"


@calculator
def has_duplicate_min(x: Series) -> str:
    return f"{_count_occurrences(x, x.minimum)} > 1"


@calculator
def ratio_value_number_to_time_series_length(x: Series) -> str:
    return f"size({_distinct(x)}) / {x.n}"


@calculator
def percentage_of_reoccurring_datapoints_to_all_datapoints(x: Series) -> str:
    return f"size({_reoccurring_values(x)}) / {x.n}"


@calculator
def percentage_of_reoccurring_values_to_all_values(x: Series) -> str:
    return f"size(array_distinct({_reoccurring_values(x)})) / size({_distinct(x)})"


@calculator
def sum_of_reoccurring_data_points(x: Series) -> str:
    return x.sum("v", _reoccurring_values(x))


@calculator
def sum_of_reoccurring_values(x: Series) -> str:
    return x.sum("v", f"array_distinct({_reoccurring_values(x)})")


@calculator
def large_standard_deviation(x: Series, r: float) -> str:
    """Whether the standard deviation exceeds ``r`` times the range."""
    return f"sqrt({x.variance}) > {r!r}D * {x.extent} + {_TOLERANCE}"


@calculator
def variance_larger_than_standard_deviation(x: Series) -> str:
    return f"{x.variance} > 1"


@calculator
def symmetry_looking(x: Series, r: float) -> str:
    """Whether the mean and median differ by less than ``r`` times the range."""
    return f"abs({x.mean} - {x.quantile(0.5)}) < {r!r}D * {x.extent}"


@calculator
def binned_entropy(x: Series, max_bins: Count) -> str:
    """Entropy of a histogram with equal-width bins from the minimum to the maximum."""
    bin_index = f"least(int({max_bins} * (v - {x.minimum}) / {x.extent} + {_TOLERANCE}), {max_bins - 1})"
    bins = x.shared(
        f"if({x.is_constant}, array(0), transform({x.values}, v -> {bin_index}))"
    )
    return _entropy(x, bins)


@calculator
def benford_correlation(x: Series) -> str:
    """Correlation between the leading-digit distribution and Benford's law."""
    leading_digits = x.shared(
        f"regexp_extract_all({format_double_array(x.values)}, {literal(r'[\[ ]-?[0.]*([1-9])')}, 1)"
    )
    digit_count = (
        f"size({leading_digits}) - size(array_remove({leading_digits}, string(digit)))"
    )
    observed = x.shared(
        f"transform(sequence(1, 9), digit -> 9D * ({digit_count}) - size({leading_digits}))"
    )
    expected = [math.log10(1 + 1 / digit) - 1 / 9 for digit in range(1, 10)]
    norm_product = f"sqrt({x.sum('v * v', observed)}) * {math.hypot(*expected)!r}D"
    return f"try_divide({dot(observed, vector(expected))}, {norm_product})"


# Changes, locations, runs and peaks


@calculator
def absolute_sum_of_changes(x: Series) -> str:
    return x.shared(x.sum("abs(v)", x.steps))


@calculator
def mean_abs_change(x: Series) -> str:
    return x.needs(2, f"{absolute_sum_of_changes(x)} / ({x.n} - 1)")


@calculator
def mean_change(x: Series) -> str:
    return x.needs(2, f"(element_at({x.values}, -1) - {x.values}[0]) / ({x.n} - 1)")


@calculator
def mean_second_derivative_central(x: Series) -> str:
    """Half the mean second difference."""
    return x.needs(3, f"(element_at({x.steps}, -1) - {x.steps}[0]) / (2 * ({x.n} - 2))")


@calculator
def cid_ce(x: Series, normalize: bool) -> str:
    """Euclidean norm of the first differences, optionally normalized by the standard deviation."""
    diff_norm = f"sqrt({x.shared(x.sum('v * v', x.steps))})"
    return (
        f"if({x.is_constant}, 0D, try_divide({diff_norm}, sqrt({x.variance})))"
        if normalize
        else diff_norm
    )


@calculator
def change_quantiles(
    x: Series, ql: Share, qh: Share, isabs: bool, f_agg: Literal["mean", "var"]
) -> str:
    """Mean or variance of the first differences with both endpoints between two quantiles; 0 if there are none."""
    low, high = (x.shared(x.quantile(q)) for q in (ql, qh))
    in_range = " AND ".join(
        f"{x.at(k)} >= {low} AND {x.at(k)} <= {high}" for k in (0, 1)
    )
    diffs = x.shared(f"filter({x.steps}, (v, i) -> {in_range})")
    diff = "abs(v)" if isabs else "v"
    count = f"greatest(size({diffs}), 1)"
    mean_diff = x.shared(f"{x.sum(diff, diffs)} / {count}")
    return (
        mean_diff
        if f_agg == "mean"
        else f"{x.sum(f'pow({diff} - {mean_diff}, 2)', diffs)} / {count}"
    )


@calculator
def first_location_of_maximum(x: Series) -> str:
    """Relative position of the first maximum. First locations use index / length, last ones (index + 1) / length."""
    return _first_location(x, x.maximum)


@calculator
def last_location_of_maximum(x: Series) -> str:
    return _last_location(x, x.maximum)


@calculator
def first_location_of_minimum(x: Series) -> str:
    return _first_location(x, x.minimum)


@calculator
def last_location_of_minimum(x: Series) -> str:
    return _last_location(x, x.minimum)


@calculator
def longest_strike_above_mean(x: Series) -> str:
    """Length of the longest run ("strike") of consecutive values above the mean."""
    return _longest_run(x, _above_mean(x))


@calculator
def longest_strike_below_mean(x: Series) -> str:
    return _longest_run(x, _below_mean(x))


@calculator
def number_peaks(x: Series, n: Count) -> str:
    """Number of values strictly greater than their ``n`` neighbours on each side, all of which must exist."""
    offsets = (sign * distance for distance in range(1, n + 1) for sign in (-1, 1))
    is_peak = " AND ".join(f"v > get({x.values}, i + {offset})" for offset in offsets)
    return f"size(filter({x.values}, (v, i) -> coalesce({is_peak}, false)))"


@calculator
def number_crossing_m(x: Series, m: float) -> str:
    """Number of times the series crosses the threshold ``m``."""
    is_crossing = f"i > 0 AND (v > {m!r}D) <> ({x.at(-1)} > {m!r}D)"
    return f"size(filter({x.values}, (v, i) -> {is_crossing}))"


@calculator
def index_mass_quantile(x: Series, q: Share) -> str:
    """Relative position at which the cumulative sum of absolute values reaches fraction ``q`` of the total."""
    total_mass = x.shared(x.sum("abs(v)"))
    prefix_length = f"""aggregate({x.values}, named_struct('mass', 0D, 'taken', 0), (so_far, v) ->
        if(so_far.taken > 0 AND so_far.mass / {total_mass} >= {q!r}D - {_TOLERANCE}, so_far,
            named_struct('mass', so_far.mass + abs(v), 'taken', so_far.taken + 1))).taken"""
    return f"if({total_mass} = 0, null, {prefix_length} / {x.n})"


@calculator
def energy_ratio_by_chunks(x: Series, num_segments: Count, segment_focus: int) -> str:
    """Fraction of the total energy in one of ``num_segments`` near-equal segments; longer segments come first."""
    start, end = (
        f"int({k} * ({x.n} div {num_segments}) + least({k}, {x.n} % {num_segments}))"
        for k in (segment_focus, segment_focus + 1)
    )
    segment = f"slice({x.values}, {start} + 1, {end} - {start})"
    return f"try_divide({x.sum('v * v', segment)}, {abs_energy(x)})"


# Correlation and trend


@calculator
def autocorrelation(x: Series, lag: int) -> str:
    """Autocovariance at ``lag`` divided by the variance."""
    covariance = x.lagged_mean(
        _times(*(x.shifted(offset, lag, x.centred) for offset in (0, lag))), lag
    )
    return f"if({x.is_constant}, null, try_divide({covariance}, {x.variance}))"


@calculator
def c3(x: Series, lag: int) -> str:
    """Mean product of three values spaced ``lag`` apart, a measure of non-linearity."""
    current, lead_1, lead_2 = (x.shifted(step * lag, 2 * lag) for step in range(3))
    return x.lagged_mean(_times(_times(current, lead_1), lead_2), 2 * lag)


@calculator
def time_reversal_asymmetry_statistic(x: Series, lag: int) -> str:
    """Mean of c²b - ba² for values a, b, c spaced ``lag`` apart."""
    current, lead_1, lead_2 = (x.shifted(step * lag, 2 * lag) for step in range(3))
    return x.lagged_mean(
        _times(f"zip_with({lead_2}, {current}, (a, b) -> a * a - b * b)", lead_1),
        2 * lag,
    )


TrendAttribute = Literal["slope", "intercept", "rvalue", "stderr", "pvalue"]


@calculator
def linear_trend(x: Series, attr: TrendAttribute) -> str:
    """Statistic ``attr`` of a least-squares linear regression of the values on their index."""
    index_mean = f"(({x.n} - 1) / 2D)"
    index_variance = f"((pow({x.n}, 2) - 1) / 12)"
    covariance = x.shared(x.lagged_mean(f"transform({x.centred}, (v, i) -> v * i)", 0))
    slope = f"({covariance} / {index_variance})"
    correlation = f"try_divide({covariance}, sqrt({index_variance} * {x.variance}))"
    if attr == "pvalue":
        # Use the residuals directly: computing 1 - r^2 loses precision for a near-perfect fit.
        squared_residuals = f"transform({x.centred}, (v, i) -> pow(v - {slope} * (i - {index_mean}), 2))"
        residual_ratio = x.shared(
            x.needs(
                3, f"try_divide({x.lagged_mean(squared_residuals, 0)}, {x.variance})"
            )
        )
        return x.needs(
            3,
            f"if({x.is_constant}, null, {_correlation_p_value(correlation, residual_ratio, f'({x.n} - 2)')})",
        )
    residual_variance = f"greatest({x.variance} - {slope} * {covariance}, 0D)"
    return x.needs(
        2,
        {
            "slope": slope,
            "intercept": f"{x.mean} - {slope} * {index_mean}",
            "rvalue": f"if({x.is_constant}, null, {correlation})",
            "stderr": x.needs(
                3, f"sqrt({residual_variance} / {index_variance} / ({x.n} - 2))"
            ),
        }[attr],
    )


@calculator
def agg_linear_trend(
    x: Series,
    attr: TrendAttribute,
    chunk_len: Count,
    f_agg: Literal["min", "max", "mean", "var"],
) -> str:
    """Linear trend of the series after aggregating consecutive chunks of ``chunk_len`` values."""
    chunk = f"slice({x.values}, start, {chunk_len})"
    chunk_mean = f"{x.sum('v', chunk)} / size({chunk})"
    chunk_variance = let(
        "centre", chunk_mean, f"{x.sum('pow(v - centre, 2)', chunk)} / size({chunk})"
    )
    agg_expr = {"mean": chunk_mean, "var": chunk_variance}.get(
        f_agg, f"array_{f_agg}({chunk})"
    )
    chunk_aggregates = x.needs(
        1, f"transform(sequence(1, {x.n}, {chunk_len}), start -> {agg_expr})"
    )
    return linear_trend(x.derived(chunk_aggregates), attr)


@calculator
def agg_autocorrelation(
    x: Series, f_agg: Literal["mean", "median", "var"], maxlag: int
) -> str:
    """Aggregate of the autocorrelations from lag 1 to ``maxlag``."""
    index = ("mean", "median", "var").index(f_agg)
    return x.solved(solvers.autocorrelation_summary, index, max_lag=maxlag)


@calculator
def partial_autocorrelation(x: Series, lag: int) -> str:
    return x.solved(
        solvers.partial_autocorrelations, lag, count=_padded_result_count(lag)
    )


@calculator
def ar_coefficient(x: Series, coeff: int, k: Count) -> str:
    """Intercept (``coeff=0``) or lag coefficient of an autoregressive model of order ``k``."""
    return x.solved(solvers.autoregression, coeff, order=k)


@calculator
def augmented_dickey_fuller(
    x: Series,
    attr: Literal["teststat", "pvalue", "usedlag"],
    autolag: Literal["AIC"] = "AIC",
) -> str:
    """Augmented Dickey-Fuller unit-root test. A small p-value indicates a mean-reverting series."""
    return x.solved(
        solvers.unit_root_test, ("teststat", "pvalue", "usedlag").index(attr)
    )


@calculator
def friedrich_coefficients(x: Series, coeff: int, m: Count, r: Count) -> str:
    """Coefficient of the order-``m`` drift polynomial fitted over ``r`` bins, indexed highest power first."""
    return x.solved(solvers.drift, coeff + 1, order=m, levels=r)


@calculator
def max_langevin_fixed_point(x: Series, m: Count, r: Count) -> str:
    """Largest real part among the roots of the drift polynomial."""
    return x.solved(solvers.drift, 0, order=m, levels=r)


# Spectra, wavelets and complexity


@calculator
def fft_coefficient(
    x: Series, coeff: int, attr: Literal["real", "imag", "abs", "angle"]
) -> str:
    """Fourier coefficient without scaling, padding or mean removal. The angle is in degrees."""
    real, imaginary = (
        x.solved(solvers.fourier, 2 * coeff + part, count=_padded_result_count(coeff))
        for part in (0, 1)
    )
    return {
        "real": real,
        "imag": imaginary,
        "abs": f"sqrt({real} * {real} + {imaginary} * {imaginary})",
        "angle": f"degrees(atan2({imaginary}, {real}))",
    }[attr]


@calculator
def fft_aggregated(
    x: Series, aggtype: Literal["centroid", "variance", "skew", "kurtosis"]
) -> str:
    """Centroid, variance, skew or kurtosis of the magnitude spectrum."""
    return x.solved(
        solvers.spectrum_shape,
        ("centroid", "variance", "skew", "kurtosis").index(aggtype),
    )


@calculator
def spkt_welch_density(x: Series, coeff: int) -> str:
    """Welch's estimate of the power spectral density in one frequency bin."""
    return x.solved(solvers.welch_density, coeff, count=_padded_result_count(coeff))


@calculator
def fourier_entropy(x: Series, bins: Count) -> str:
    """Binned entropy of the Welch power spectral density; null if every segment is constant."""
    step = solvers.WELCH_SEGMENT // 2
    densities = f"array_compact({x.all_solved(solvers.welch_density, count=step + 1)})"
    bin_labels = _bin_values(
        densities, bins, f"least({bins - 1}, floor({{}} + {_TOLERANCE}))"
    )
    covered_values = f"slice({x.values}, 1, {x.n} - if({x.n} > {solvers.WELCH_SEGMENT}, {x.n} % {step}, 0))"
    entropy = let("labels", bin_labels, _entropy(x, "labels"))
    return f"if(array_min({covered_values}) = array_max({covered_values}), null, {entropy})"


@calculator
def lempel_ziv_complexity(x: Series, bins: Count) -> str:
    """Phrase count divided by series length, after parsing the binned series into the shortest unseen phrases."""
    symbols = _bin_values(x.values, bins, f"greatest(1, ceil({{}} - {_TOLERANCE}))")
    phrase = "concat(cut.open, symbol, ' ')"
    phrases = f"""aggregate({symbols}, struct(cast(array() AS array<string>) AS seen, '' AS open),
        (cut, symbol) -> if(array_contains(cut.seen, {phrase}), struct(cut.seen AS seen, {phrase} AS open),
            struct(array_append(cut.seen, {phrase}) AS seen, '' AS open))).seen"""
    return x.needs(1, f"size({phrases}) / {x.n}")


@calculator
def cwt_coefficients(x: Series, coeff: int, w: Count, widths: Counts = ()) -> str:
    """Ricker wavelet response at index ``coeff`` for width ``w``, which must be in ``widths`` if given."""
    if widths and w not in widths:
        raise ValueError(f"the width {w} is not among {widths}")
    return x.solved(
        solvers.ricker_transform, coeff + 2, width=w, count=_padded_result_count(coeff)
    )


@calculator
def number_cwt_peaks(x: Series, n: Literal[1]) -> str:
    """Number of peaks at the smallest wavelet width. Ridge tracking across multiple widths is not supported."""
    return number_peaks_above_noise(x, n)


@calculator
def number_peaks_above_noise(x: Series, w: Count) -> str:
    """Number of local maxima in the Ricker wavelet response that reach the local noise floor (10th percentile)."""
    return x.solved(solvers.ricker_transform, 1, width=w, count=_padded_result_count(0))


@calculator
def number_wavelet_peaks(x: Series, w: Count) -> str:
    """Number of positive local maxima in the Ricker wavelet response for width ``w``."""
    return x.solved(solvers.ricker_transform, 0, width=w, count=_padded_result_count(0))


@calculator
def approximate_entropy(x: Series, m: Count, r: float) -> str:
    """Approximate entropy. Length-``m`` subsequences match within a Chebyshev distance of ``r`` standard deviations."""
    return x.solved(solvers.entropies, 0, length=m, tolerance=r)


@calculator
def sample_entropy(x: Series) -> str:
    """Sample entropy with ``m=2`` and ``r=0.2``. Unlike approximate entropy, it excludes self-matches."""
    return x.solved(solvers.entropies, 1, length=2, tolerance=0.2)


@calculator
def permutation_entropy(x: Series, dimension: int, tau: Count) -> str:
    """Entropy of the ordinal patterns of ``dimension`` values spaced ``tau`` apart."""
    if not 2 <= dimension <= 8:
        raise ValueError("the dimension must be between 2 and 8")
    offset_pairs = [(a * tau, b * tau) for b in range(dimension) for a in range(b)]
    pattern = " + ".join(
        f"if({x.at(a)} > {x.at(b)}, {2**bit}, 0)"
        for bit, (a, b) in enumerate(offset_pairs)
    )
    span = (dimension - 1) * tau
    patterns = x.needs(
        span + 1, f"transform(sequence(0, {x.n} - {span + 1}), i -> {pattern})"
    )
    return _entropy(x, x.shared(patterns))


def _padded_result_count(index: int) -> int:
    # Round the count up to a multiple of 16 so neighbouring coefficients share one solver call.
    return (index // 16 + 1) * 16


def _times(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a * b)"


def _bin_values(values: str, bins: int, label_template: str) -> str:
    """Min-max scale values to ``[0, bins]`` (0 if nearly constant), then apply ``label_template`` to each."""
    scaled_value = f"if(high - low <= {_TOLERANCE} * abs(high), 0D, {bins} * (each - low) / (high - low))"
    labels = f"transform(unscaled, each -> {label_template.format(scaled_value)})"
    labels_with_bounds = let(
        "low", "array_min(unscaled)", let("high", "array_max(unscaled)", labels)
    )
    return let("unscaled", values, labels_with_bounds)


def _correlation_p_value(correlation: str, residual_ratio: str, dof: str) -> str:
    """Two-sided p-value of a correlation, using the finite series in Abramowitz and Stegun, 26.7.3-4."""
    parity = f"{dof} % 2"
    sine = f"abs({correlation})"
    cosine = f"sqrt({residual_ratio})"
    recurrence = (
        f"1 + total * {residual_ratio} * (2 * k + {parity} - 1) / (2 * k + {parity})"
    )
    series_sum = f"if({dof} = 1, 0D, aggregate(sequence({dof} div 2, 1L), 0D, (total, k) -> {recurrence}))"
    odd_dof_probability = (
        f"2 / pi() * (atan2({sine}, {cosine}) + {sine} * {cosine} * {series_sum})"
    )
    return f"abs(1 - if({parity} = 1, {odd_dof_probability}, {sine} * {series_sum}))"


def _above_mean(x: Series) -> str:
    return f"v - {x.mean} > {_TOLERANCE}"


def _below_mean(x: Series) -> str:
    return f"{x.mean} - v > {_TOLERANCE}"


def _count_occurrences(x: Series, value: str) -> str:
    return f"({x.n} - size(array_remove({x.values}, {value})))"


def _normalize_negative_zero(x: Series) -> str:
    return x.shared(f"transform({x.values}, v -> v + 0D)")


def _distinct(x: Series) -> str:
    return f"array_distinct({_normalize_negative_zero(x)})"


def _reoccurring_values(x: Series) -> str:
    sorted_values = x.shared(f"sort_array({_normalize_negative_zero(x)})")
    is_duplicate = (
        f"v <=> get({sorted_values}, i - 1) OR v <=> get({sorted_values}, i + 1)"
    )
    return x.shared(f"filter({sorted_values}, (v, i) -> {is_duplicate})")


def _entropy(x: Series, labels: str) -> str:
    probability = f"(1 - size(array_remove({labels}, label)) / size({labels}))"
    return x.sum(
        "v * ln(1 / v)", f"transform(array_distinct({labels}), label -> {probability})"
    )


def _first_location(x: Series, value: str) -> str:
    return f"(array_position({x.values}, {value}) - 1) / {x.n}"


def _last_location(x: Series, value: str) -> str:
    return f"({x.n} + 1 - array_position(reverse({x.values}), {value})) / {x.n}"


def _longest_run(x: Series, condition: str) -> str:
    # Collect the indexes that fail the condition, plus a sentinel at each end; the largest gap is the longest run.
    break_indexes = (
        f"array_remove(transform({x.values}, (v, i) -> if({condition}, -1, i)), -1)"
    )
    boundaries = x.shared(f"concat(array(-1), {break_indexes}, array({x.n}))")
    return f"array_max(transform({boundaries}, (position, i) -> get({boundaries}, i + 1) - position)) - 1"
