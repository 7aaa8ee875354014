"""Z-score standardisation of feature columns, and JSON persistence for small models."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from heliolake.functions.text import quoted
from heliolake.functions.vectors import vector
from heliolake.operators.columns import aggregate, derive_once
from heliolake.sources.files import Folder

MIN_DEVIATION = 1e-9


class Saved:
    """Saves and loads a dataclass as JSON, including a nested ``scaler`` field if present."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, which must not already contain a model of the same class."""
        Folder(spark, path).write_bytes(
            self._file_name(), json.dumps(asdict(self)).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        fields = json.loads(Folder(spark, path).read_bytes(cls._file_name()))
        if "scaler" in fields:
            fields["scaler"] = Scaler(**fields["scaler"])
        return cls(**fields)

    @classmethod
    def _file_name(cls) -> str:
        return f"{cls.__name__.lower()}.json"


@dataclass(frozen=True)
class Scaler(Saved):
    """Mean and population standard deviation of each feature, sorted by name and fitted on ``rows`` rows."""

    names: list[str]
    centers: list[float]
    deviations: list[float]
    rows: int

    @classmethod
    def fit(cls, features_df: DataFrame, feature_names: Sequence[str]) -> "Scaler":
        """Compute the mean and standard deviation of each feature in a single pass."""
        feature_names = sorted(feature_names)
        exploded_df = features_df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, feature_names))}))"
        )
        stats_df = aggregate(
            exploded_df,
            ["pos"],
            center="avg(col)",
            deviation="stddev_pop(col)",
            n="count(*)",
        )
        stats_rows = sorted(stats_df.collect()) or [(0, 0.0, 0.0, 0)] * len(
            feature_names
        )
        _, means, stddevs, counts = map(list, zip(*stats_rows))
        return cls(feature_names, means, stddevs, counts[0])

    @property
    def varying(self) -> list[bool]:
        """A boolean mask of the non-constant features."""
        return [stddev >= MIN_DEVIATION for stddev in self.deviations]

    @property
    def spreads(self) -> list[float]:
        """The divisor for each feature: its standard deviation, or 1 if it is constant."""
        return [
            stddev if is_varying else 1.0
            for stddev, is_varying in zip(self.deviations, self.varying)
        ]

    def transform(
        self, features_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols`` and the z-score array ``z``, in the order of :attr:`names`.

        The remaining input columns must exactly match the fitted features, in any order.
        """
        mismatched_cols = (
            set(features_df.columns)
            .difference(keep_cols)
            .symmetric_difference(self.names)
        )
        if mismatched_cols:
            raise ValueError(
                f"these features differ from the fitted ones: {sorted(mismatched_cols)}"
            )
        features_sql = f"array({', '.join(map(quoted, self.names))})"
        z_scores_sql = f"transform({features_sql}, (v, i) -> (v - {vector(self.centers)}[i]) / {vector(self.spreads)}[i])"
        return derive_once(features_df, z=z_scores_sql).select(*keep_cols, "z")
