"""Queries for machine state inference, model training and model evaluation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from heliolake.features.extraction import BASIC_FEATURES, extract_complete_features
from heliolake.functions import times
from heliolake.functions.numbers import floor_to
from heliolake.functions.text import literal_list, quoted
from heliolake.models import evaluation, predictions
from heliolake.models.modes import Modes
from heliolake.models.projection import Projection
from heliolake.models.scaling import Scaler
from heliolake.models.state_model import StateModel
from heliolake.models.training import Logistic, train_state_model
from heliolake.operators.columns import derive
from heliolake.plans.inputs import (
    PACKED_ID,
    read_merged_stream,
    read_packed_windows,
    read_windowed_history,
)
from heliolake.sensors import MODEL_SENSORS, NEWER
from heliolake.session import new_run_path, create_small_dataframe
from heliolake.sources.outputs import overwrite_and_read
from heliolake.sources.tables import read_path, read_table, stream_table
from heliolake.streaming.publishers import WindowPublisher
from heliolake.streaming.scoring import MachineStateJob, Scorer, TopicScorer

TRAINING_CUTOFF = datetime(2024, 4, 2)
MODE_FEATURES = tuple(f"{sensor}_{NEWER}__mean" for sensor in MODEL_SENSORS)


def machine_state_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of packed windows with the latest model, and return the predictions."""
    plants_df = read_table(spark, data_dir, "plants")
    scorer = Scorer(
        spark,
        new_run_path(spark, "machine_state_scorer"),
        _load_latest_model(spark, data_dir),
        plants_df,
    )
    return scorer.catch_up(
        stream_table(spark, data_dir, "window_records")
    ).predictions.read()


def window_topic_scoring(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish packed windows to a binary topic, score the messages, and join each to its prediction."""
    model = _load_latest_model(spark, data_dir)
    target = target or new_run_path(spark, "window_topic_scoring")
    publisher = WindowPublisher(spark, f"{target}/topic")
    topic = publisher.catch_up(stream_table(spark, data_dir, "window_records")).messages
    scored_df = (
        TopicScorer(spark, f"{target}/scorer", model)
        .catch_up(topic.stream())
        .predictions.read()
    )
    published_df = topic.read().selectExpr(
        *PACKED_ID,
        "lower(hex(key_bytes)) AS key_hex",
        "sha2(value_bytes, 256) AS value_sha256",
    )
    return published_df.join(scored_df.drop("reason"), list(PACKED_ID))


def machine_state_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the machine state from the three record streams in a single streaming job."""
    job = MachineStateJob(
        spark, new_run_path(spark, "machine_state"), _load_latest_model(spark, data_dir)
    )
    return job.catch_up(read_merged_stream(spark, data_dir)).predictions.read()


def machine_state_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score the full history, including late records, and overwrite the target table."""
    scored_df = predictions.predict_windows(
        read_windowed_history(spark, data_dir), _load_latest_model(spark, data_dir)
    )
    return overwrite_and_read(
        scored_df, target or new_run_path(spark, "machine_state_backfill")
    )


def critical_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each plant's overlapping critical predictions into alert periods."""
    scored_df = predictions.predict(
        read_packed_windows(spark, data_dir),
        _load_latest_model(spark, data_dir),
        PACKED_ID,
    )
    return predictions.merge_alert_periods(scored_df)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts against operator labels for each model revision and plant."""
    models_df = read_table(spark, data_dir, "state_models")
    return predictions.compute_confusion_counts(
        read_packed_windows(spark, data_dir), models_df
    )


def standardize_features(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save a scaler, and return the raw value and z-score for each window and feature."""
    features_df = _load_basic_features(spark, data_dir, ["seq"])
    scaler = Scaler.fit(features_df, BASIC_FEATURES)
    scaler.save(spark, target or new_run_path(spark, "scaler"))
    feature_arrays_df = derive(
        features_df,
        feature=f"array({literal_list(scaler.names)})",
        raw=f"array({', '.join(map(quoted, scaler.names))})",
    )
    scaled_df = scaler.transform(feature_arrays_df, ["seq", "feature", "raw"])
    return scaled_df.selectExpr("seq", "inline(arrays_zip(feature, raw, z))")


def pca_fit(
    spark: SparkSession, data_dir: str, n_components: int = 5, target: str | None = None
) -> DataFrame:
    """Fit and save a PCA model of the window features, and return its loadings."""
    projection = Projection.fit(
        _load_basic_features(spark, data_dir, []), BASIC_FEATURES, n_components
    )
    projection.save(spark, target or new_run_path(spark, "projection"))
    return projection.loadings(spark)


def pca_scores(spark: SparkSession, data_dir: str, n_components: int = 5) -> DataFrame:
    """Fit a PCA model, and return each window's component scores and reconstruction residual."""
    features_df = _load_basic_features(spark, data_dir, PACKED_ID)
    projection = Projection.fit(features_df, BASIC_FEATURES, n_components)
    if not projection.components:
        scores_ddl = ", ".join(f"pca_{index} double" for index in range(n_components))
        return create_small_dataframe(
            spark, [], f"seq bigint, plant_id bigint, {scores_ddl}, residual double"
        )
    return projection.transform(features_df, PACKED_ID)


def feature_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates critical from non-critical windows."""
    labelled_df = _load_basic_features(
        spark, data_dir, ["critical"], "critical IS NOT NULL"
    )
    return evaluation.compute_feature_relevance(labelled_df, BASIC_FEATURES)


def state_logistic_fit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save a regularised logistic regression for the critical state, and return its coefficients."""
    labelled_df = _load_basic_features(
        spark, data_dir, ["critical"], "critical IS NOT NULL"
    )
    model = Logistic.fit(labelled_df, BASIC_FEATURES)
    rows = []
    if model:
        model.save(spark, target or new_run_path(spark, "logistic"))
        terms = [
            *zip(model.scaler.names, model.coefficients),
            ("intercept", model.intercept),
        ]
        rows = [(term, coefficient, model.scaler.rows) for term, coefficient in terms]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, training_rows bigint"
    )


def train_state_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    n_components: int = 10,
    target: str | None = None,
    revision: int = 1,
) -> DataFrame:
    """Train on labelled windows before the cutoff, add the model to a model table, and score later windows."""
    output_columns = [*PACKED_ID, "critical"]
    features_df = _load_basic_features(spark, data_dir, [*output_columns, "end_ms"])
    before_cutoff = f"end_ms < unix_millis({times.timestamp_literal(cutoff)})"
    train_df = features_df.where(f"{before_cutoff} AND critical IS NOT NULL")
    trained_model = train_state_model(train_df, BASIC_FEATURES, n_components, revision)
    if trained_model:
        target = target or new_run_path(spark, "state_models")
        trained_model.save(spark, target)
        model = StateModel.latest(
            read_path(spark, target, "state_models").where(f"revision = {revision}")
        )
        scored_df = derive(
            features_df.where(f"NOT {before_cutoff}"),
            probability=f"1 / (1 + exp(-{model.score}))",
        )
    else:
        scored_df = derive(features_df.where("false"), probability="double(null)")
    return scored_df.selectExpr(
        *output_columns, "probability", "probability > 0.5 AS predicted"
    )


def state_model_cross_validation(
    spark: SparkSession, data_dir: str, component_counts: Sequence[int] = (2, 5, 10)
) -> DataFrame:
    """Cross-validate the number of principal components, holding out one UTC day per fold."""
    has_label_and_time = "critical IS NOT NULL AND end_ms IS NOT NULL"
    labelled_df = _load_basic_features(
        spark, data_dir, ["critical", "end_ms"], has_label_and_time
    )
    folds_df = derive(labelled_df, fold=floor_to("end_ms", times.DAY_MS)).drop("end_ms")
    auc_df = evaluation.cross_validate(folds_df, BASIC_FEATURES, component_counts)
    return auc_df.withColumnRenamed("fold", "day_ms")


def operating_modes(
    spark: SparkSession, data_dir: str, n_clusters: int = 6, target: str | None = None
) -> DataFrame:
    """Cluster windows into operating modes by the sensor means of their newer half, and save the model."""
    features_df = extract_complete_features(
        read_packed_windows(spark, data_dir), MODE_FEATURES, PACKED_ID
    )
    modes = Modes.fit(features_df, MODE_FEATURES, n_clusters, PACKED_ID)
    modes.save(spark, target or new_run_path(spark, "modes"))
    return modes.transform(features_df, PACKED_ID)


def _load_basic_features(
    spark: SparkSession,
    data_dir: str,
    keep_columns: Sequence[str],
    condition: str = "true",
) -> DataFrame:
    return extract_complete_features(
        read_packed_windows(spark, data_dir).where(condition),
        BASIC_FEATURES,
        keep_columns,
    )


def _load_latest_model(spark: SparkSession, data_dir: str) -> StateModel:
    return StateModel.latest(read_table(spark, data_dir, "state_models"))
