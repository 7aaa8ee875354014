"""DuckDB SQL equivalents of the queries in :mod:`heliolake.plans.models`, where expressible in SQL."""

from heliolake.plans.shared_sql import explode_series, local_time
from heliolake.plans.windows_sql import HALF_WINDOW_BACKFILL, WINDOW_PACKING_FEED

_LATEST_MODEL = "(SELECT * FROM state_models QUALIFY revision = max(revision) OVER ())"
_PREDICTION_COLUMNS = (
    "end_ms AS from_ms, end_ms + 300000 AS to_ms, score,"
    " if(score > 0, 'kritisch', 'unkritisch') AS verdict"
)


def _scores_sql(packed_windows: str, keys: str, models: str = _LATEST_MODEL) -> str:
    return f"""
WITH terms AS (
    SELECT revision, bias, weight, unnest(feature_names) AS name, unnest(centers) AS center,
        unnest(spreads) AS spread, unnest(loadings) AS loading
    FROM (SELECT *, unnest(components) AS loadings, unnest(weights) AS weight FROM {models})
), contributions AS (
    SELECT {keys}, revision, bias, weight * loading * (CASE split_part(name, '__', 2)
        WHEN 'mean' THEN list_avg(x) WHEN 'median' THEN list_median(x)
        WHEN 'minimum' THEN list_min(x) WHEN 'maximum' THEN list_max(x)
        WHEN 'standard_deviation' THEN list_stddev_pop(x)
        WHEN 'mean_change' THEN (x[-1] - x[1]) / nullif(n - 1, 0) END - center) / spread AS part
    FROM {explode_series(packed_windows, keys)} JOIN terms ON series = split_part(name, '__', 1)
), scores AS (
    SELECT {keys}, revision,
        if(count(part) = count(*) AND end_ms IS NOT NULL, bias + sum(part), NULL) AS score
    FROM contributions GROUP BY {keys}, revision, bias
)"""


def _window_predictions_sql(windows_query: str) -> str:
    return f"""{_scores_sql(f"({windows_query})", "plant_id, window_start_ms, end_ms")}
SELECT plant_id, window_start_ms, {_PREDICTION_COLUMNS} FROM scores WHERE score IS NOT NULL
"""


MACHINE_STATE_SCORER = f"""{_scores_sql("window_records", "seq, plant_id, end_ms")}
SELECT seq, plant_id, {_PREDICTION_COLUMNS},
    'Prediction for interval ' || strftime({local_time("from_ms")}, '%H:%M:%S')
        || ' to ' || strftime({local_time("to_ms")}, '%H:%M:%S') || ' : ' || verdict AS report
FROM scores LEFT JOIN plants USING (plant_id) WHERE score IS NOT NULL
"""

MACHINE_STATE_END_TO_END = _window_predictions_sql(WINDOW_PACKING_FEED)

MACHINE_STATE_BACKFILL = _window_predictions_sql(HALF_WINDOW_BACKFILL)

CRITICAL_PERIODS = f"""{_scores_sql("window_records", "seq, plant_id, end_ms")}, alarms AS (
    SELECT *, lag(end_ms) OVER (PARTITION BY plant_id ORDER BY end_ms) + 300000 >= end_ms AS goes_on
    FROM scores WHERE score > 0
)
SELECT plant_id, from_ms, max(end_ms) + 300000 AS to_ms, count(*) AS predictions,
    max(score) AS peak_score
FROM (
    SELECT *, max(if(goes_on, NULL, end_ms)) OVER (PARTITION BY plant_id ORDER BY end_ms) AS from_ms
    FROM alarms
) GROUP BY ALL
"""

MODEL_BACKTEST = f"""{_scores_sql("window_records", "seq, plant_id, end_ms, critical", "state_models")}
SELECT revision, plant_id, count(*) FILTER (score > 0 AND critical) AS true_positives,
    count(*) FILTER (score > 0 AND NOT critical) AS false_positives,
    count(*) FILTER (score <= 0 AND NOT critical) AS true_negatives,
    count(*) FILTER (score <= 0 AND critical) AS false_negatives,
    count(*) - count(score) AS skipped
FROM scores WHERE critical IS NOT NULL GROUP BY ALL
"""

# Mean and standard deviation per series, for windows where every series has at least one finite value.
BASIC_FEATURE_VALUES = f"""
SELECT seq, plant_id, end_ms, critical,
    series || unnest(['__mean', '__standard_deviation']) AS feature,
    unnest([list_avg(x), list_stddev_pop(x)]) AS raw
FROM (
    SELECT * FROM {explode_series("window_records", "seq, plant_id, end_ms, critical")}
    QUALIFY count(*) FILTER (n > 0) OVER (PARTITION BY seq) = 22
)
"""

STANDARDIZE_FEATURES = f"""
SELECT seq, feature, raw,
    (raw - avg(raw) OVER f) / if(stddev_pop(raw) OVER f < 1e-9, 1, stddev_pop(raw) OVER f) AS z
FROM ({BASIC_FEATURE_VALUES}) WINDOW f AS (PARTITION BY feature)
"""

FEATURE_RELEVANCE = f"""
SELECT feature, count(*) FILTER (critical) AS positives, count(*) - positives AS negatives,
    (sum(mid_rank) FILTER (critical) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc,
    if(min(v) < max(v) AND auc IS NOT NULL, corr(v, critical::INT), NULL) AS correlation
FROM (
    SELECT *, round(raw, 9) AS v, (rank() OVER o + count(*) OVER o) / 2 AS mid_rank
    FROM ({BASIC_FEATURE_VALUES}) WHERE critical IS NOT NULL
    WINDOW o AS (PARTITION BY feature ORDER BY round(raw, 9))
) GROUP BY feature
"""
