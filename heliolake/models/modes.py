"""Operating mode detection by k-means clustering of standardised window features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from heliolake.functions.vectors import matrix, squared_distance
from heliolake.models.scaling import Saved, Scaler
from heliolake.operators.columns import aggregate, derive
from heliolake.sizing import get_fit_task_count

_SEED = 1
_MAX_ITERATIONS = 50
# k-means|| initialisation step counts to try. A few steps suffice unless distinct points are very rare.
_INIT_STEPS = (2, 20)


@dataclass(frozen=True)
class Modes(Saved):
    """Assigns each row to the nearest centroid in ``anchors``. ``centres`` holds the mean of each mode's rows."""

    scaler: Scaler
    anchors: list[list[float]]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        feature_names: Sequence[str],
        num_clusters: int,
        id_cols: Sequence[str],
    ) -> "Modes":
        """Fit k-means. Rows are first partitioned and sorted by ID to make the result reproducible."""
        scaler = Scaler.fit(features_df, feature_names)
        if not scaler.rows:
            return cls(scaler, [], [])
        scaled_df = scaler.transform(features_df, id_cols)
        partitioned_df = scaled_df.repartition(
            get_fit_task_count(scaler.rows), *id_cols
        ).sortWithinPartitions(*id_cols)
        vectors_df = partitioned_df.select(array_to_vector("z").alias("features"))
        for init_steps in _INIT_STEPS:
            estimator = KMeans(
                k=num_clusters,
                seed=_SEED,
                initSteps=init_steps,
                maxIter=_MAX_ITERATIONS,
                tol=1e-2,
            )
            centroids = sorted(
                centroid.tolist()
                for centroid in estimator.fit(vectors_df).clusterCenters()
            )
            if len(centroids) == num_clusters:
                break
        means_sql = f"array({', '.join(f'avg(z[{index}])' for index in range(len(feature_names)))})"
        assigned_df = derive(scaled_df, mode_no=_nearest_centroid_sql(centroids))
        cluster_means = dict(
            aggregate(assigned_df, ["mode_no"], centre=means_sql).collect()
        )
        return cls(
            scaler,
            centroids,
            [
                cluster_means.get(mode, centroid)
                for mode, centroid in enumerate(centroids)
            ],
        )

    def transform(self, features_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, the assigned ``mode_no`` and the ``squared_distance`` to that mode's mean."""
        assigned_df = derive(
            self.scaler.transform(features_df, keep_cols),
            mode_no=_nearest_centroid_sql(self.anchors),
        )
        distance_sql = squared_distance("z", f"get({matrix(self.centres)}, mode_no)")
        return assigned_df.selectExpr(
            *keep_cols, "mode_no", f"{distance_sql} AS squared_distance"
        )


def _nearest_centroid_sql(centroids: Sequence[Sequence[float]]) -> str:
    distance_lambda_sql = f"(anchor, i) -> struct({squared_distance('z', 'anchor')} AS distance, i AS mode_no)"
    return f"array_min(transform({matrix(centroids)}, {distance_lambda_sql})).mode_no"
