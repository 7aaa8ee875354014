"""Principal component analysis (PCA) of standardised features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions.vectors import dot, matrix
from heliolake.models import moments
from heliolake.models.scaling import Saved, Scaler
from heliolake.operators.columns import derive_once
from heliolake.session import create_small_dataframe


@dataclass(frozen=True)
class Projection(Saved):
    """A scaler and the top principal components of its z-scores, with per-component and total variance."""

    scaler: Scaler
    components: list[list[float]]
    variances: list[float]
    total_variance: float

    @classmethod
    def fit(
        cls, features_df: DataFrame, feature_names: Sequence[str], num_components: int
    ) -> "Projection":
        """Fit the scaler and PCA in two passes over the data.

        The result has no components if all features are constant or there are at most ``num_components`` rows.
        """
        scaler = Scaler.fit(features_df, feature_names)
        if scaler.rows <= num_components or not any(scaler.varying):
            return cls(scaler, [], [], 0.0)
        non_feature_cols = [
            column for column in features_df.columns if column not in feature_names
        ]
        total_moments = moments.Moments.of(
            moments.compute_moments_by_group(
                scaler.transform(features_df, non_feature_cols)
            )
            .first()
            .products
        )
        covariance = total_moments.scatter / (total_moments.rows - 1)
        variances, axes = moments.compute_principal_axes(covariance, num_components)
        return cls(scaler, axes.tolist(), variances.tolist(), float(covariance.trace()))

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and the component's explained variance."""
        rows = [
            (index, name, loading, variance, variance / self.total_variance)
            for index, (axis, variance) in enumerate(
                zip(self.components, self.variances)
            )
            for name, loading in zip(self.scaler.names, axis)
        ]
        variance_ddl = "explained_variance double, explained_ratio double"
        return create_small_dataframe(
            spark,
            rows,
            f"component int, feature string, loading double, {variance_ddl}",
        )

    def project(
        self, features_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols`` and the array columns ``z`` (z-scores) and ``scores`` (component scores)."""
        scores_sql = f"transform({matrix(self.components)}, axis -> {dot('z', 'axis')})"
        return derive_once(
            self.scaler.transform(features_df, keep_cols), scores=scores_sql
        )

    def transform(
        self, features_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols``, the scores ``pca_<i>``, and the squared reconstruction error ``residual``."""
        return self.project(features_df, keep_cols).selectExpr(
            *keep_cols,
            *(
                f"scores[{index}] AS pca_{index}"
                for index in range(len(self.components))
            ),
            f"{dot('z', 'z')} - {dot('scores', 'scores')} AS residual",
        )
