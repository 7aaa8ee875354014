"""SQL expression builders for arithmetic on double arrays, with model parameters inlined as literals."""

import math
from collections.abc import Iterable, Sequence


def vector(values: Iterable[float]) -> str:
    """Build an array literal of doubles."""
    literals = (
        f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
        for value in values
    )
    return f"array({', '.join(literals)})"


def matrix(rows: Iterable[Iterable[float]]) -> str:
    """Build an ``array<array<double>>`` literal, which may be empty."""
    return f"cast(array({', '.join(map(vector, rows))}) AS array<array<double>>)"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two arrays."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"


def squared_distance(left: str, right: str) -> str:
    """Compute the squared Euclidean distance between two arrays."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a - b), 0D, (total, d) -> total + d * d)"


def weighted_sum(weights: Sequence[float], terms: Sequence[str]) -> str:
    """Build a weighted sum of scalar expressions as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return f"{float(weights[0])!r}D * {terms[0]}"
    mid = len(terms) // 2
    return f"({weighted_sum(weights[:mid], terms[:mid])} + {weighted_sum(weights[mid:], terms[mid:])})"
