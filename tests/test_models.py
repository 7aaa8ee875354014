"""Compare fitted models with NumPy references on the same features, or evaluate them on held-out windows."""

import math
from dataclasses import asdict

import numpy as np
import pandas as pd
import pytest

from heliolake.features.extraction import BASIC_FEATURES
from heliolake.models import predictions
from heliolake.models.modes import Modes
from heliolake.models.projection import Projection
from heliolake.models.scaling import Scaler
from heliolake.models.state_model import StateModel
from heliolake.models.training import Logistic, train_state_model
from heliolake.plans import models, models_sql
from heliolake.session import create_small_dataframe
from tests.building import ms, table, collect_tuples, values
from tests.comparing import run_in_duckdb

FEATURE_NAMES = list(BASIC_FEATURES)
MODEL = StateModel(
    1,
    ["tou_t1__mean", "tou_t1__mean_change"],
    [20.0, 0.0],
    [2.0, 1.0],
    [[1.0, 0.0]],
    [1.0],
    0.0,
)


@pytest.fixture(scope="module", params=["data_dir", "odd_data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def windows(folder) -> pd.DataFrame:
    long_pdf = run_in_duckdb(models_sql.BASIC_FEATURE_VALUES, folder).to_pandas()
    metadata_pdf = long_pdf.drop_duplicates("seq").set_index("seq")[
        ["end_ms", "critical"]
    ]
    return long_pdf.pivot(index="seq", columns="feature", values="raw").join(
        metadata_pdf
    )


def z_scores(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, columns=FEATURE_NAMES
) -> np.ndarray:
    stddevs = train_pdf[columns].std(ddof=0)
    return (
        (pdf[columns] - train_pdf[columns].mean()) / stddevs.where(stddevs >= 1e-9, 1)
    ).to_numpy()


def principal_axes_by_svd(z: np.ndarray, n_components: int) -> np.ndarray:
    return np.array(
        [
            axis * np.sign(max(axis, key=abs))
            for axis in np.linalg.svd(z, full_matrices=False)[2][:n_components]
        ]
    )


def pairwise_auc(scores: np.ndarray, critical: pd.Series) -> float | None:
    labels = critical.to_numpy(bool)
    concordance = np.sign(scores[labels][:, None] - scores[~labels])
    return (concordance.mean() + 1) / 2 if concordance.size else None


def test_pca_components_and_scores_match_svd(spark, folder, windows):
    z = z_scores(windows, windows)
    axes = principal_axes_by_svd(z, 5)
    pca_pdf = (
        models.pca_fit(spark, folder).toPandas().sort_values(["component", "feature"])
    )
    assert pca_pdf.loading.to_numpy() == pytest.approx(axes.ravel(), abs=1e-8)
    variances = (z @ axes.T).var(axis=0, ddof=1)
    assert pca_pdf.explained_variance.unique() == pytest.approx(variances)
    assert pca_pdf.explained_ratio.unique() == pytest.approx(
        variances / z.var(axis=0, ddof=1).sum()
    )
    scores_pdf = (
        models.pca_scores(spark, folder).toPandas().set_index("seq").sort_index()
    )
    assert scores_pdf.filter(like="pca_").to_numpy() == pytest.approx(
        z @ axes.T, abs=1e-7
    )
    assert scores_pdf.residual.to_numpy() == pytest.approx(
        ((z - z @ axes.T @ axes) ** 2).sum(axis=1)
    )


def test_logistic_fit_matches_newton_solver(spark, folder, windows):
    labelled_pdf = windows.dropna(subset="critical")
    design = np.column_stack(
        [z_scores(labelled_pdf, labelled_pdf), np.ones(len(labelled_pdf))]
    )
    ridge = np.diag([0.01] * len(FEATURE_NAMES) + [0])
    weights = np.zeros(len(FEATURE_NAMES) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (p - labelled_pdf.critical.to_numpy(float)) / len(p)
            + ridge @ weights
        )
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design / len(p) + ridge, gradient
        )
    result_pdf = (
        models.state_logistic_fit(spark, folder)
        .toPandas()
        .set_index("term")
        .loc[[*FEATURE_NAMES, "intercept"]]
    )
    assert result_pdf.coefficient.to_numpy() == pytest.approx(weights, abs=0.003)
    assert set(result_pdf.training_rows) == {len(labelled_pdf)}


def test_classifier_is_reproducible_and_meets_holdout_auc_threshold(
    spark, folder, windows
):
    first_pdf, second_pdf = (
        models.train_state_classifier(spark, folder).toPandas().sort_values("seq")
        for _ in range(2)
    )
    assert list(first_pdf.seq) == list(
        windows.index[windows.end_ms >= ms("2024-04-02")]
    )
    assert list(first_pdf.probability) == pytest.approx(
        list(second_pdf.probability), abs=1e-9
    )
    assert list(first_pdf.predicted) == list(first_pdf.probability > 0.5)
    labelled_pdf = first_pdf.dropna(subset="critical")
    assert (
        pairwise_auc(labelled_pdf.probability.to_numpy(), labelled_pdf.critical) >= 0.85
    )


def test_cross_validation_matches_leave_one_day_out_reference(spark, folder, windows):
    labelled_pdf = windows.dropna(subset=["critical", "end_ms"])
    days = labelled_pdf.end_ms // 86_400_000 * 86_400_000
    cv_results = models.state_model_cross_validation(spark, folder).collect()
    assert len(cv_results) == 3 * days.nunique()
    for row in cv_results:
        train_pdf, test_pdf = (
            labelled_pdf[days != row.day_ms],
            labelled_pdf[days == row.day_ms],
        )
        axes = principal_axes_by_svd(z_scores(train_pdf, train_pdf), row.components)
        neg, pos = (
            z_scores(class_pdf, train_pdf) @ axes.T
            for _, class_pdf in train_pdf.groupby("critical")
        )
        pooled_cov = np.cov(
            np.vstack([neg - neg.mean(axis=0), pos - pos.mean(axis=0)]).T
        )
        scores = (
            z_scores(test_pdf, train_pdf)
            @ axes.T
            @ np.linalg.solve(pooled_cov, pos.mean(axis=0) - neg.mean(axis=0))
        )
        assert (row.train_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        assert row.auc == pytest.approx(
            pairwise_auc(scores, test_pdf.critical), abs=1e-3
        )
    assert (
        np.mean(
            [
                row.auc
                for row in cv_results
                if row.components == 10 and row.auc is not None
            ]
        )
        >= 0.85
    )


def test_operating_mode_clusters_are_compact_and_reproducible(spark, data_dir):
    means_sql = ", ".join(
        f"list_avg([v FOR v IN {name[:-6]} IF isfinite(v)]) AS {name}"
        for name in models.MODE_FEATURES
    )
    valid_pdf = (
        run_in_duckdb(
            f"SELECT seq, {means_sql} FROM window_records ORDER BY seq", data_dir
        )
        .to_pandas()
        .dropna()
    )
    z = z_scores(valid_pdf, valid_pdf, list(models.MODE_FEATURES))
    first_pdf, second_pdf = (
        models.operating_modes(spark, data_dir).toPandas().sort_values("seq")
        for _ in range(2)
    )
    assert list(first_pdf.seq) == list(valid_pdf.seq)
    assert list(first_pdf.mode_no) == list(second_pdf.mode_no)
    assert set(first_pdf.mode_no) == set(range(6))
    distances = np.column_stack(
        [
            ((z - z[first_pdf.mode_no == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(6)
        ]
    )
    assert list(first_pdf.squared_distance) == pytest.approx(
        distances[np.arange(len(z)), first_pdf.mode_no]
    )
    assert np.mean(distances.argmin(axis=1) == first_pdf.mode_no) >= 0.98
    assert first_pdf.squared_distance.sum() <= 0.4 * (z**2).sum()


def test_rare_points_form_separate_clusters(spark, tmp_path):
    points = [0.0] * 300 + [1000.0] * 300 + [0.001, 0.002, 0.003, 1000.001]
    features_df = create_small_dataframe(
        spark, list(enumerate(points)), "seq bigint, x double"
    )
    Modes.fit(features_df, ["x"], 6, ["seq"]).save(spark, str(tmp_path))
    clustered_df = Modes.load(spark, str(tmp_path)).transform(features_df, ["seq"])
    assert set(values(clustered_df, "mode_no")) == set(range(6))


def test_saved_projection_ignores_column_order_and_rejects_feature_mismatch(
    spark, tmp_path
):
    features_df = create_small_dataframe(
        spark,
        [(2.0, 1.0, 5.0), (4.0, 2.0, 5.0), (6.0, 3.0, 5.0)],
        "b double, a double, c double",
    )
    Projection.fit(features_df, ["b", "a", "c"], 1).save(spark, str(tmp_path))
    projection = Projection.load(spark, str(tmp_path))
    assert projection.scaler == Scaler.fit(features_df, ["a", "b", "c"])
    assert projection.scaler.spreads[2] == 1
    scores = values(
        projection.transform(features_df.select("c", "a", "b")), "pca_0", by="pca_0"
    )
    assert scores == pytest.approx([-math.sqrt(3), 0, math.sqrt(3)])
    for mismatched_df in (features_df.drop("a"), features_df.selectExpr("*", "a AS d")):
        with pytest.raises(ValueError, match="differ"):
            projection.transform(mismatched_df)
    with pytest.raises(FileExistsError):
        projection.save(spark, str(tmp_path))


def test_fit_requires_both_classes_and_handles_constant_features(spark):
    labelled_df = create_small_dataframe(
        spark,
        [(1.0, True), (1.0, False), (1.0, False)],
        "tou_t1__mean double, critical boolean",
    )
    assert Logistic.fit(labelled_df.where("NOT critical"), ["tou_t1__mean"]) is None
    assert Logistic.fit(labelled_df, ["tou_t1__mean"]).intercept == pytest.approx(
        -math.log(2)
    )
    assert train_state_model(labelled_df, ["tou_t1__mean"], 1).bias == pytest.approx(
        -math.log(2)
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"feature_names": ["tou_t1__mean", "tou_t1__mode"]},
        {"feature_names": ["tou_t1__mean", "wind_t1__mean"]},
        {"centers": [0.0]},
        {"components": [[1.0]]},
        {"weights": [1.0, 2.0]},
        {"spreads": [1.0, 0.0]},
        {"spreads": [1.0, math.nan]},
        {"centers": [None, 0.0]},
    ],
    ids=str,
)
def test_invalid_model_is_rejected(fault):
    with pytest.raises(ValueError):
        StateModel(**asdict(MODEL) | fault)


def test_predictions_include_local_time_report_or_skip_reason(spark):
    noon_ms = ms("2024-04-01T12:00")
    windows_df = table(
        spark,
        "window_records",
        [
            dict(end_ms=noon_ms, tou_t1=[21.0, 23.0]),
            dict(end_ms=noon_ms, tou_t1=[20.0, 20.0], plant_id=2),
            dict(end_ms=noon_ms, tou_t1=[30.0]),
            dict(tou_t1=[30.0, 31.0]),
        ],
    )
    plants_df = table(spark, "plants", [dict(time_zone="Asia/Kolkata")])
    result_df = predictions.with_report(
        predictions.predict(windows_df, MODEL, ["seq", "plant_id"]), plants_df
    )
    assert collect_tuples(
        result_df.selectExpr("seq", "coalesce(reason, report) AS text"), "text"
    ) == [
        ("Prediction for interval 17:30:00 to 17:35:00 : kritisch",),
        ("Prediction for interval 12:00:00 to 12:05:00 : unkritisch",),
        ("undefined: tou_t1__mean_change",),
        ("no end time",),
    ]
