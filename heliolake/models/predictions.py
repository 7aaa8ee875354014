"""Machine-state predictions, and the reports, alert periods and confusion counts derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliolake.features.extraction import extract_features
from heliolake.features.from_records import extract_window_features
from heliolake.functions import times
from heliolake.functions.text import literal_list, quoted
from heliolake.functions.vectors import dot
from heliolake.models.state_model import StateModel
from heliolake.operators import sites
from heliolake.operators.columns import aggregate, derive, derive_once
from heliolake.operators.ordered import sessionize
from heliolake.operators.windows import Windowed
from heliolake.sensors import PLANT_KEY
from heliolake.sizing import get_shuffle_task_count

SCHEMA = "from_ms bigint, to_ms bigint, score double, verdict string"
_COLUMNS = ("from_ms", "to_ms", "score", "verdict")
HORIZON_MS = 5 * times.MINUTE_MS

# Verdict labels shown to plant operators.
CRITICAL, UNCRITICAL = "kritisch", "unkritisch"


def with_verdict(windows_df: DataFrame, critical_condition: str) -> DataFrame:
    """Add the verdict and the time range it covers, starting at the window's last reading."""
    return derive(
        windows_df,
        from_ms="end_ms",
        to_ms=f"end_ms + {HORIZON_MS}",
        verdict=f"CASE {critical_condition} WHEN true THEN '{CRITICAL}' WHEN false THEN '{UNCRITICAL}' END",
    )


def predict(
    packed_df: DataFrame, model: StateModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Score packed windows. Windows that cannot be scored are retained with a ``reason``."""
    features_df = extract_features(
        packed_df, model.feature_names, [*keep_cols, "end_ms"]
    )
    reason_sql = """CASE WHEN end_ms IS NULL THEN 'no end time'
        WHEN size(undefined) > 0 THEN concat('undefined: ', array_join(undefined, ', ')) END"""
    scored_df = with_verdict(
        derive(features_df, score=model.score, reason=reason_sql), "score > 0"
    )
    return scored_df.select(*keep_cols, *_COLUMNS, "reason")


def predict_windows(windowed: Windowed, model: StateModel) -> DataFrame:
    """Return a prediction for each window of raw records that can be scored."""
    scored_df = derive(
        extract_window_features(windowed, model.feature_names), score=model.score
    )
    return with_verdict(scored_df, "score > 0").select(*windowed.window_id, *_COLUMNS)


def with_report(predictions_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Add ``report``, the prediction formatted as a line of text in the plant's local time."""
    with_zone_df = sites.with_time_zone(predictions_df, plants_df)
    local_time_df = derive(
        with_zone_df,
        **{
            f"_{bound}": times.to_local_ms(f"{bound}_ms", "time_zone")
            for bound in ("from", "to")
        },
    )
    start_sql = times.format_time("_from")
    end_sql = times.format_time("_to")
    report_sql = f"concat('Prediction for interval ', {start_sql}, ' to ', {end_sql}, ' : ', verdict)"
    return local_time_df.selectExpr(*predictions_df.columns, f"{report_sql} AS report")


def merge_alert_periods(predictions_df: DataFrame) -> DataFrame:
    """Merge each plant's critical predictions with overlapping or adjacent time ranges."""
    critical_df = predictions_df.where("reason IS NULL AND score > 0")
    aggregations = {"predictions": ("sum", "1L"), "peak_score": ("max", "score")}
    return sessionize(
        critical_df, PLANT_KEY, "from_ms", HORIZON_MS, aggregations
    ).selectExpr(
        *PLANT_KEY,
        "start_ms AS from_ms",
        f"end_ms + {HORIZON_MS} AS to_ms",
        *aggregations,
    )


def compute_confusion_counts(labelled_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix against the ``critical`` label, per model revision and plant.

    Features are computed once. Windows are salted by ``lane`` and the model rows are replicated to each
    salt value for the join, so neither the query plan nor driver memory grows with the number of revisions.
    """
    feature_names = StateModel.features_of_all(models_df)
    num_buckets = get_shuffle_task_count(labelled_df.sparkSession)
    valid_df = labelled_df.where("critical IS NOT NULL")
    salted_windows_df = derive(
        extract_features(
            valid_df, feature_names, ["seq", *PLANT_KEY, "end_ms", "critical"]
        ),
        x=f"array({', '.join(map(quoted, feature_names))})",
        lane=f"pmod(hash(seq), {num_buckets})",
    )
    coefficient_sql = (
        f"{dot('weights', 'transform(components, loadings -> loadings[i])')} / spread"
    )
    replicated_models_df = derive_once(
        models_df,
        places=f"transform(feature_names, name -> int(array_position(array({literal_list(feature_names)}), name)) - 1)",
        slopes=f"transform(spreads, (spread, i) -> {coefficient_sql})",
    ).selectExpr("*", f"explode(sequence(0, {num_buckets - 1})) AS lane")
    score_sql = f"bias + {dot('slopes', 'zip_with(places, centers, (place, center) -> x[place] - center)')}"
    return aggregate(
        derive_once(
            salted_windows_df.join(replicated_models_df, "lane"),
            alarm=f"if(end_ms IS NULL, null, {score_sql} > 0)",
        ),
        ("revision", *PLANT_KEY),
        true_positives="count_if(alarm AND critical)",
        false_positives="count_if(alarm AND NOT critical)",
        true_negatives="count_if(NOT alarm AND NOT critical)",
        false_negatives="count_if(NOT alarm AND critical)",
        skipped="count_if(alarm IS NULL)",
    )
