"""DuckDB reference queries for :mod:`heliolake.plans.features`."""

from heliolake.plans.shared_sql import explode_series
from heliolake.sensors import MODEL_SERIES

_SERIES_LISTS = explode_series("window_records", "seq, plant_id, begin_ms, end_ms")

# One row per finite value v, with its index i, lag/lead values and per-series summary statistics.
_SERIES_POINTS = f"""(
    SELECT *, avg(v) OVER s AS m, min(v) OVER s AS low, max(v) OVER s AS high,
        stddev_pop(v) OVER s AS sigma, lag(v) OVER o AS v0,
        lead(v) OVER o AS v1, lead(v, 2) OVER o AS v2, lead(v, 3) OVER o AS v3, lead(v, 4) OVER o AS v4
    FROM (SELECT seq, plant_id, series, n, unnest(x) AS v, unnest(range(n)) AS i FROM {_SERIES_LISTS})
    WINDOW s AS (PARTITION BY seq, series), o AS (PARTITION BY seq, series ORDER BY i)
)"""

MELT_SERIES = f"""
SELECT seq, plant_id, series, unnest(range(len(kept)))::INT AS pos, unnest(kept) AS reading
FROM (SELECT *, [v FOR v IN items IF NOT isnan(v)] AS kept FROM {_SERIES_LISTS})
"""

# Only valid for magnitudes in [0.001, 1e7), because DuckDB formats scientific notation differently.
WINDOW_REPORT_LINES = f"""
SELECT seq, line_no, report FROM (
    SELECT seq, begin_ms, end_ms, 0 AS line_no, 'begin ' || begin_ms || ' end ' || end_ms AS report
    FROM window_records
    UNION ALL
    SELECT seq, begin_ms, end_ms, list_position({list(MODEL_SERIES)}, series),
        if(starts_with(series, 'fvfs'), upper(series[:-4]) || series[-3:], series) || ': '
        || replace(replace(lower(coalesce(items::VARCHAR, 'null')), 'nan', 'NaN'), 'inf', 'Infinity')
    FROM {_SERIES_LISTS}
) WHERE begin_ms IS NOT NULL AND end_ms IS NOT NULL
"""

NAMED_FEATURES = f"""
SELECT * FROM (
    SELECT seq, plant_id,
        sum(v * v) FILTER (series = 'fvfs_sop_t1') AS fvfs_sop_t1__abs_energy,
        median(v) FILTER (series = 'fvfs_sos_t2') AS fvfs_sos_t2__median,
        sum(is_peak::DOUBLE) FILTER (series = 'glob_t1') AS glob_t1__number_peaks__n_3,
        var_pop(v) FILTER (series = 'glob_t2') AS glob_t2__variance,
        avg(abs(v1 - v)) FILTER (series = 'psop_t1') AS psop_t1__mean_abs_change,
        avg(v) FILTER (series = 'tou_t2') AS tou_t2__mean,
        max(v) FILTER (series = 'tsh0_t1') AS tsh0_t1__maximum,
        avg(v * v2 * v4) FILTER (series = 'tsos_t1') AS tsos_t1__c3__lag_2
    FROM (
        SELECT *, count(*) OVER around = 6 AND v > max(v) OVER around AS is_peak FROM {_SERIES_POINTS}
        WINDOW around AS (
            PARTITION BY seq, series ORDER BY i
            ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
        )
    ) GROUP BY ALL
) WHERE COLUMNS(*) IS NOT NULL
"""

DISTRIBUTION_FEATURES = f"""
SELECT seq, series, n::INT AS length, sum(v) AS sum_values, avg(v) AS mean, median(v) AS median,
    low AS minimum, high AS maximum, var_pop(v) AS variance, stddev_pop(v) AS standard_deviation,
    CASE WHEN n < 3 THEN NULL WHEN low = high THEN 0
        ELSE avg((v - m) ** 3) / var_pop(v) ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
    CASE WHEN n < 4 THEN NULL WHEN low = high THEN 0
        ELSE ((n + 1) * (avg((v - m) ** 4) / var_pop(v) ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
        END AS kurtosis,
    sum(v * v) AS abs_energy,
    quantile_cont(v, 0.1) AS quantile_10, quantile_cont(v, 0.9) AS quantile_90
FROM {_SERIES_POINTS} GROUP BY seq, series, n, low, high
"""

COUNT_FEATURES = f"""
SELECT seq, series, count(*) FILTER (v > m + 1e-9)::INT AS count_above_mean,
    count(*) FILTER (v < m - 1e-9)::INT AS count_below_mean,
    count(*) FILTER (v = 0)::INT AS zero_count,
    count(*) FILTER (v >= 20 AND v < 60)::INT AS range_count,
    count(DISTINCT v) < count(*) AS has_duplicate,
    count(*) FILTER (v = high) > 1 AS has_duplicate_max,
    count(*) FILTER (v = low) > 1 AS has_duplicate_min,
    bool_or(sigma > 0.25 * (high - low) + 1e-9) AS large_standard_deviation,
    -avg(ln(in_bin / n)) AS binned_entropy
FROM (
    SELECT *, if(low = high, 0, least(floor(10 * (v - low) / (high - low) + 1e-9), 9)) AS bin,
        count(*) OVER (PARTITION BY seq, series, bin) AS in_bin
    FROM {_SERIES_POINTS}
) GROUP BY ALL
"""

SHAPE_FEATURES = f"""
SELECT seq, series, coalesce(sum(abs(v1 - v)), 0) AS absolute_sum_of_changes,
    avg(abs(v1 - v)) AS mean_abs_change, avg(v1 - v) AS mean_change,
    min(i / n) FILTER (v = high) AS first_location_of_maximum,
    max((i + 1) / n) FILTER (v = high) AS last_location_of_maximum,
    min(i / n) FILTER (v = low) AS first_location_of_minimum,
    max((i + 1) / n) FILTER (v = low) AS last_location_of_minimum,
    max(i - last_not_above)::INT AS longest_strike_above_mean,
    max(i - last_not_below)::INT AS longest_strike_below_mean,
    count(*) FILTER (v > v0 AND v > v1)::INT AS number_peaks,
    min((i + 1) / n) FILTER (mass_share >= 0.5 - 1e-9) AS index_mass_median
FROM (
    SELECT *, max(if(v > m + 1e-9, -1, i)) OVER o AS last_not_above,
        max(if(v < m - 1e-9, -1, i)) OVER o AS last_not_below,
        sum(abs(v)) OVER o / nullif(sum(abs(v)) OVER (PARTITION BY seq, series), 0) AS mass_share
    FROM {_SERIES_POINTS} WINDOW o AS (PARTITION BY seq, series ORDER BY i)
) GROUP BY ALL
"""

TREND_FEATURES = f"""
SELECT seq, series,
    avg((v - m) * (v1 - m)) FILTER (low < high) / var_pop(v) AS autocorrelation_1,
    avg((v - m) * (v3 - m)) FILTER (low < high) / var_pop(v) AS autocorrelation_3,
    avg(v * v1 * v2) AS c3, avg(v2 * v2 * v1 - v1 * v * v) AS time_reversal_asymmetry,
    regr_slope(v, i) FILTER (n > 1) AS slope, regr_intercept(v, i) FILTER (n > 1) AS intercept,
    corr(v, i) FILTER (low < high) AS rvalue
FROM {_SERIES_POINTS} GROUP BY ALL
"""

SPECTRAL_FEATURES = f"""
SELECT seq, series, k::INT AS k, sum(v * cos(2 * pi() * i * k / n)) AS real_part,
    -sum(v * sin(2 * pi() * i * k / n)) AS imaginary_part,
    sqrt(real_part ** 2 + imaginary_part ** 2) AS magnitude
FROM (SELECT *, unnest(range(least(4, n // 2) + 1)) AS k FROM {_SERIES_POINTS}) GROUP BY seq, series, k
"""

ENTROPY_FEATURES = f"""
WITH points AS {_SERIES_POINTS}, matches AS (
    SELECT seq, series, a.n, a.i, count(*) AS of_two,
        nullif(count(*) FILTER (abs(a.v2 - b.v2) <= 0.2 * a.sigma + 1e-9), 0) AS of_three
    FROM points a JOIN points b USING (seq, series)
    WHERE a.n >= 3
        AND abs(a.v - b.v) <= 0.2 * a.sigma + 1e-9 AND abs(a.v1 - b.v1) <= 0.2 * a.sigma + 1e-9
    GROUP BY ALL
)
SELECT seq, series,
    abs(avg(ln(of_two / (n - 1))) - avg(ln(of_three / (n - 2)))) AS approximate_entropy,
    -ln(nullif(sum(of_three - 1), 0) / sum(of_two - 1)) AS sample_entropy
FROM (SELECT DISTINCT seq, series FROM points) LEFT JOIN matches USING (seq, series) GROUP BY ALL
"""
