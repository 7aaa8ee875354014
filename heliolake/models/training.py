"""MLlib training of classifiers that predict the ``critical`` label from features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from heliolake.functions.text import quoted
from heliolake.functions.vectors import vector
from heliolake.models.projection import Projection
from heliolake.models.scaling import MIN_DEVIATION, Saved, Scaler
from heliolake.models.state_model import StateModel
from heliolake.session import checkpoint_to_storage
from heliolake.sizing import get_fit_task_count

RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class Logistic(Saved):
    """A logistic regression model on z-scores, with one coefficient per scaler feature."""

    scaler: Scaler
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        feature_names: Sequence[str],
        penalty: float = RIDGE_PENALTY,
    ) -> "Logistic | None":
        """Minimise the mean logistic loss plus ``penalty / 2`` times the squared L2 norm of the coefficients.

        Return ``None`` unless both classes are present.
        """
        if not has_both_classes(labelled_df):
            return None
        scaler = Scaler.fit(labelled_df, feature_names)
        # MLlib rescales by the sample standard deviation, which would inflate the penalty by n / (n - 1).
        adjusted_penalty = penalty * (scaler.rows - 1) / scaler.rows
        scaled_df = scaler.transform(
            labelled_df.select("critical", *map(quoted, feature_names)), ["critical"]
        )
        return cls(
            scaler,
            *_fit_ridge_logistic(
                scaled_df, scaler.rows, "z", scaler.varying, adjusted_penalty
            ),
        )


def train_state_model(
    labelled_df: DataFrame,
    feature_names: Sequence[str],
    num_components: int,
    revision: int = 1,
) -> StateModel | None:
    """Fit a scaler, PCA and logistic regression, and return them as a :class:`StateModel` for scoring.

    The model's score is the log-odds of a critical state. Return ``None`` unless both classes are present.
    """
    if not has_both_classes(labelled_df):
        return None
    projection = Projection.fit(labelled_df, feature_names, num_components)
    scaler = projection.scaler
    component_mask = [variance > MIN_DEVIATION for variance in projection.variances]
    projected_df = projection.project(
        labelled_df.select("critical", *map(quoted, feature_names)), ["critical"]
    )
    weights, bias = _fit_ridge_logistic(
        projected_df, scaler.rows, "scores", component_mask, RIDGE_PENALTY
    )
    return StateModel(
        revision,
        scaler.names,
        scaler.centers,
        scaler.spreads,
        projection.components,
        weights,
        bias,
    )


def has_both_classes(labelled_df: DataFrame) -> bool:
    """Return whether the data contains both critical and non-critical rows."""
    return bool(labelled_df.selectExpr("min(critical) < max(critical)").first()[0])


def _fit_ridge_logistic(
    labelled_df: DataFrame,
    num_rows: int,
    features_col: str,
    feature_mask: Sequence[bool],
    penalty: float,
) -> tuple[list[float], float]:
    """Return the weights and intercept of a logistic regression with an L2 penalty on the standardised weights.

    Features excluded by the mask are zeroed and so get zero weight. An extra zero is appended so that
    MLlib never receives an empty feature vector.
    """
    masked_features = expr(
        f"zip_with({features_col}, {vector([*feature_mask, False])}, (v, use) -> if(use = 1, v, 0D))"
    )
    train_df = labelled_df.select(
        expr("double(critical) AS label"),
        array_to_vector(masked_features).alias("features"),
    )
    estimator = LogisticRegression(regParam=penalty, maxIter=500, tol=1e-7)
    model = estimator.fit(
        checkpoint_to_storage(train_df).coalesce(get_fit_task_count(num_rows))
    )
    return model.coefficients.toArray().tolist()[:-1], model.intercept
