"""The machine-state model: named features, a scaler, a projection and a linear classifier."""

import math
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from heliolake.features.extraction import get_required_series
from heliolake.functions.numbers import is_finite
from heliolake.functions.text import quoted
from heliolake.functions.vectors import weighted_sum
from heliolake.session import create_small_dataframe
from heliolake.sources.outputs import appending
from heliolake.sources.tables import SCHEMAS

# StateModel's validation as a SQL predicate, for validating an entire model table at once.
_VALID_ROW_CONDITION = f"""size(feature_names) > 0 AND size(array_compact(feature_names)) = size(feature_names)
    AND size(weights) = size(components) AND array_min(spreads) > 0
    AND forall(concat(array(centers, spreads), components), row -> size(row) = size(feature_names))
    AND forall(concat(array(bias), weights, centers, spreads, flatten(components)), x -> {is_finite("x")})"""


@dataclass(frozen=True)
class StateModel:
    """One row of a model table. Validated on construction, so a job fails before it reads any data."""

    revision: int
    feature_names: list[str]
    centers: list[float]
    spreads: list[float]
    components: list[list[float]]
    weights: list[float]
    bias: float

    def __post_init__(self):
        error_prefix = f"model revision {self.revision}"
        if not self.feature_names or None in self.feature_names:
            raise ValueError(f"{error_prefix} lacks feature names")
        get_required_series(self.feature_names)
        per_feature_params = [self.centers, self.spreads, *self.components]
        if any(
            len(values or ()) != len(self.feature_names)
            for values in per_feature_params
        ):
            raise ValueError(
                f"{error_prefix} needs one center, spread and loading per feature"
            )
        if len(self.weights) != len(self.components):
            raise ValueError(f"{error_prefix} needs one weight per component")
        all_params = [
            self.bias,
            *self.weights,
            *(value for values in per_feature_params for value in values),
        ]
        if not all(value is not None and math.isfinite(value) for value in all_params):
            raise ValueError(f"{error_prefix} has a number that is not finite")
        if min(self.spreads) <= 0:
            raise ValueError(f"{error_prefix} has a spread that is not positive")

    @classmethod
    def latest(cls, models_df: DataFrame) -> "StateModel":
        """Load the highest revision from a model table."""
        row = models_df.orderBy("revision", ascending=False).first()
        if row is None:
            raise ValueError("the model table is empty")
        return cls(**row.asDict())

    @classmethod
    def features_of_all(cls, models_df: DataFrame) -> list[str]:
        """Validate all revisions without collecting the model table, and return their distinct feature names."""
        if invalid_row := models_df.where(
            f"({_VALID_ROW_CONDITION}) IS NOT TRUE"
        ).first():
            cls(**invalid_row.asDict())
        feature_names = sorted(
            row[0]
            for row in models_df.selectExpr("explode(feature_names)")
            .distinct()
            .collect()
        )
        if not feature_names:
            raise ValueError("the model table is empty")
        get_required_series(feature_names)
        return feature_names

    def save(self, spark: SparkSession, path: str) -> None:
        """Append this revision to the model table at ``path``."""
        appending(
            create_small_dataframe(spark, [astuple(self)], SCHEMAS["state_models"])
        ).parquet(path)

    @property
    def series(self) -> list[str]:
        """The series that the model requires from a packed window."""
        return get_required_series(self.feature_names)

    @property
    def score(self) -> str:
        """The SQL expression for the score, given one column per feature. A positive score means critical.

        All three stages are linear, so they collapse into one weight per feature.
        """
        loadings = np.reshape(self.components, (len(self.weights), len(self.spreads)))
        centred_exprs = [
            f"({quoted(name)} - {mean!r}D)"
            for name, mean in zip(self.feature_names, self.centers)
        ]
        return f"({self.bias!r}D + {weighted_sum(self.weights @ loadings / self.spreads, centred_exprs)})"
