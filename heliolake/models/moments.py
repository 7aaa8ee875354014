"""Sufficient statistics for linear models: counts, sums and cross products of feature vectors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heliolake.operators.columns import aggregate


@dataclass(frozen=True)
class Moments:
    """The sum of the outer products of (1, z). Sums can be added or subtracted to merge or exclude rows."""

    products: np.ndarray

    @classmethod
    def of(cls, flat_products: Sequence[float]) -> "Moments":
        """Build an instance from a flattened ``products`` array from :func:`compute_moments_by_group`."""
        dim = round(len(flat_products) ** 0.5)
        return cls(np.reshape(flat_products, (dim, dim)))

    @property
    def rows(self) -> int:
        return round(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.products[0, 1:] / self.rows

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: the population covariance multiplied by the row count."""
        return self.products[1:, 1:] - self.rows * np.outer(self.mean, self.mean)


def compute_moments_by_group(
    scaled_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``products`` per key from the array column ``z``, which should be scaled to preserve precision.

    Each task pre-aggregates its rows into one matrix per group before the shuffle.
    """
    vectors_df = scaled_df.select(*keys, "z")
    schema = StructType(
        [*vectors_df.schema[:-1], *StructType.fromDDL("products array<double>")]
    )
    return merge_partial_moments(
        vectors_df.mapInArrow(
            partial(_compute_partition_products, keys=list(keys)), schema
        ),
        keys,
    )


def merge_partial_moments(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``products`` arrays element-wise per key."""
    element_sums_df = aggregate(
        partials_df.selectExpr(*keys, "posexplode(products)"),
        (*keys, "pos"),
        total="sum(col)",
    )
    merged_df = aggregate(
        element_sums_df,
        keys,
        products="sort_array(collect_list(struct(pos, total))).total",
    )
    return merged_df.where("size(products) > 0")


def compute_principal_axes(
    covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues and their unit eigenvectors, each with its largest-magnitude loading positive."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1][:num_components]
    dominant_loadings = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return np.maximum(eigenvalues[::-1][:num_components], 0), axes * np.sign(
        dominant_loadings
    )


def _compute_partition_products(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    product_sums, key_arrays = {}, {}
    for batch in filter(len, batches):
        z = batch["z"].flatten().to_numpy().reshape(len(batch), -1)
        design_matrix = np.column_stack([np.ones(len(z)), z])
        indices_by_group = (
            batch.select(keys).to_pandas().groupby(keys).indices
            if keys
            else {(): range(len(z))}
        )
        for group, row_indices in indices_by_group.items():
            group_matrix = design_matrix[row_indices]
            product_sums[group] = (
                product_sums.get(group, 0) + group_matrix.T @ group_matrix
            )
            key_arrays[group] = [batch[key].take([row_indices[0]]) for key in keys]
    for group, products in product_sums.items():
        yield pa.record_batch(
            [*key_arrays[group], pa.array([products.ravel()])], [*keys, "products"]
        )
