"""Metrics for how well features and models separate critical from non-critical windows."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from heliolake.functions.text import literal, quoted
from heliolake.functions.vectors import dot
from heliolake.models import moments
from heliolake.models.moments import Moments
from heliolake.models.scaling import Scaler
from heliolake.operators.columns import aggregate, explode_rows_sql
from heliolake.operators.ordered import Timeline, with_running_aggregates, total
from heliolake.session import checkpoint_to_storage

_FOLD_SCHEMA = "fold bigint, train_rows bigint, test_rows bigint, components int, weights array<double>"
# Z-score variances below this threshold are floating-point cancellation error.
_NOISE_VARIANCE = 1e-12
_SHRINKAGE = 1e-6


def compute_roc_auc(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the class counts and ``auc``, the exact area under the ROC curve of ``score``, per key.

    Each positive counts the negatives with a lower score, plus half of the tied ones. A cumulative
    sum computes this without a pairwise join.
    """
    score_counts_df = checkpoint_to_storage(
        aggregate(
            scored_df,
            (*keys, "score"),
            yes="count_if(critical)",
            no="count_if(NOT critical)",
        )
    )
    cumulative_df = with_running_aggregates(
        score_counts_df,
        Timeline.by_quantiles(score_counts_df, keys, ["score"]),
        reached=total("no"),
    )
    return aggregate(
        cumulative_df,
        keys,
        positives="sum(yes)",
        negatives="sum(no)",
        auc="try_divide(sum(yes * (reached - no / 2)), double(sum(yes)) * sum(no))",
    )


def compute_feature_relevance(
    labelled_df: DataFrame, feature_names: Sequence[str], decimals: int = 9
) -> DataFrame:
    """Compute ``auc`` and ``correlation`` per feature, rounding so that numerical noise does not break ties."""
    unpivot_sql = explode_rows_sql(
        {"feature": literal(name), "raw": quoted(name)} for name in feature_names
    )
    scored_df = labelled_df.selectExpr("critical", unpivot_sql).selectExpr(
        "critical", "feature", f"rint(raw * 1e{decimals}D) / 1e{decimals}D AS score"
    )
    stddev_product_sql = "stddev_pop(score) * stddev_pop(double(critical))"
    correlations_df = aggregate(
        scored_df,
        ["feature"],
        correlation=f"try_divide(covar_pop(score, double(critical)), {stddev_product_sql})",
    )
    return compute_roc_auc(scored_df, ["feature"]).join(correlations_df, "feature")


def cross_validate(
    labelled_df: DataFrame,
    feature_names: Sequence[str],
    component_counts: Sequence[int],
) -> DataFrame:
    """Hold out each ``fold`` in turn, and return its ``auc`` per number of principal components.

    The classifier is a linear discriminant. Like the scaler and PCA, it needs only per-class moments.
    The training moments are the totals minus those of the held-out fold, so a single pass over the
    data trains all models. The initial global scaling is only for numerical stability; each model
    rescales using its own training rows.
    """
    scaled_df = Scaler.fit(labelled_df, feature_names).transform(
        labelled_df, ["fold", "critical"]
    )
    fold_moments_df = checkpoint_to_storage(
        moments.compute_moments_by_group(scaled_df, ["fold", "critical"])
    )
    class_moment_rows = moments.merge_partial_moments(
        fold_moments_df, ["critical"]
    ).collect()
    totals = {row.critical: Moments.of(row.products) for row in class_moment_rows}
    fit_fold = partial(_fit_fold, totals=totals, counts=tuple(component_counts))
    models_df = checkpoint_to_storage(
        fold_moments_df.groupBy("fold").applyInPandas(
            lambda held_out: fit_fold(held_out), _FOLD_SCHEMA
        )
    )
    scored_df = scaled_df.join(
        models_df.where("weights IS NOT NULL"), "fold"
    ).selectExpr("fold", "components", "critical", f"{dot('z', 'weights')} AS score")
    model_keys = ["components", "fold"]
    return models_df.join(
        compute_roc_auc(scored_df, model_keys), model_keys, "left"
    ).select(*model_keys, "train_rows", "test_rows", "auc")


def _fit_fold(
    held_out: pd.DataFrame, totals: dict[bool, Moments], counts: Sequence[int]
) -> pd.DataFrame:
    test_products = {
        row.critical: Moments.of(row.products).products for row in held_out.itertuples()
    }
    class_moments = {
        label: Moments(overall.products - test_products.get(label, 0))
        for label, overall in totals.items()
    }
    train_moments = Moments(sum(stats.products for stats in class_moments.values()))
    has_both_classes = sum(stats.rows > 0 for stats in class_moments.values()) == 2
    return pd.DataFrame(
        {
            "fold": held_out["fold"].iloc[0],
            "train_rows": train_moments.rows,
            "test_rows": Moments(sum(test_products.values())).rows,
            "components": counts,
            "weights": [
                (
                    _fit_linear_discriminant(train_moments, class_moments, count)
                    if has_both_classes
                    else None
                )
                for count in counts
            ],
        }
    )


def _fit_linear_discriminant(
    train_moments: Moments, class_moments: dict[bool, Moments], num_components: int
) -> np.ndarray:
    variances = train_moments.scatter.diagonal() / train_moments.rows
    scales = np.sqrt(np.where(variances > _NOISE_VARIANCE, variances, 1.0))
    _, axes = moments.compute_principal_axes(
        train_moments.scatter / np.outer(scales, scales), num_components
    )
    projection = axes / scales
    pooled_covariance = (
        projection
        @ (class_moments[True].scatter + class_moments[False].scatter)
        @ projection.T
        / train_moments.rows
    )
    mean_diff = projection @ (class_moments[True].mean - class_moments[False].mean)
    return (
        np.linalg.solve(pooled_covariance + _SHRINKAGE * np.eye(len(axes)), mean_diff)
        @ projection
    )
