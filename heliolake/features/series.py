"""Time series expressions over an array column, with intermediate results shared between features."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from heliolake.features import solvers
from heliolake.functions.numbers import is_finite
from heliolake.functions.text import quoted
from heliolake.operators.columns import derive_once


class IntermediateExpressions:
    """Registry of common subexpressions, so that each is computed once and only if a feature needs it."""

    def __init__(self):
        self._names: dict[object, str] = {}
        self._layers: list[dict[str, str]] = []
        self._solved: dict[str, Column] = {}

    def column_for(self, expression: str) -> str:
        """Register a SQL expression and return the name of the column that will hold it."""
        if expression not in self._names:
            dependencies = (
                i
                for i, layer in enumerate(self._layers)
                if any(n in expression for n in layer)
            )
            depth = max(dependencies, default=-1) + 1
            if depth == len(self._layers):
                self._layers.append({})
            self._layers[depth][self._new_name(expression)] = expression
        return self._names[expression]

    def column_for_solver(
        self, solver: Callable, values: str, **parameters: float
    ) -> str:
        """Register a solver call and return the name of the column that will hold its result array."""
        key = (solver, values, *parameters.items())
        if key not in self._names:
            self._solved[self._new_name(key)] = solvers.as_udf(solver, **parameters)(
                values
            )
        return self._names[key]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add all registered intermediate columns to the DataFrame."""
        for layer in self._layers:
            df = derive_once(df, **layer)
        return df.withColumns(self._solved) if self._solved else df

    def _new_name(self, key: object) -> str:
        return self._names.setdefault(key, f"_shared_{len(self._names)}_")


class Series:
    """SQL expression builder over the finite values of an array column, in their original order."""

    def __init__(self, column: str, intermediates: IntermediateExpressions):
        self._intermediates = intermediates
        self.values = self.shared(_finite_values(quoted(column)))
        self.n = f"array_size({self.values})"

    def shared(self, expression: str) -> str:
        """Compute an expression once per row, however often it is used."""
        return self._intermediates.column_for(expression)

    def derived(self, array: str) -> "Series":
        """Wrap an array expression derived from this series in a new ``Series``."""
        return Series(self.shared(array), self._intermediates)

    def solved(self, solver: Callable, index: int, **parameters: float) -> str:
        """Return the result at ``index`` of a function in :mod:`heliolake.features.solvers`."""
        return f"get({self.all_solved(solver, **parameters)}, {index})"

    def all_solved(self, solver: Callable, **parameters: float) -> str:
        """Return a solver's full result array, padded with nulls."""
        return self._intermediates.column_for_solver(solver, self.values, **parameters)

    def needs(self, min_length: int, expression: str) -> str:
        """Return the expression, or null if the series is shorter than ``min_length``."""
        return f"if({self.n} >= {min_length}, {expression}, null)"

    def sum(self, term: str, array: str | None = None) -> str:
        """Sum ``term`` over each element ``v`` of the series, or of ``array`` if given."""
        return f"aggregate({array or self.values}, 0D, (total, v) -> total + {term})"

    def count(self, condition: str) -> str:
        """Count the values ``v`` that meet a condition."""
        return f"aggregate({self.values}, 0, (total, v) -> if({condition}, total + 1, total))"

    def lagged_mean(self, terms: str, max_lag: int) -> str:
        """Return the mean of an array built from :meth:`shifted` slices, or null if they are empty."""
        return self.needs(
            max_lag + 1, f"{self.sum('v', terms)} / ({self.n} - {max_lag})"
        )

    def shifted(self, offset: int, max_lag: int, array: str | None = None) -> str:
        """Return the slice of ``n - max_lag`` values starting at the zero-based ``offset``."""
        return f"slice({array or self.values}, {offset + 1}, {self.n} - {max_lag})"

    def at(self, offset: int = 0) -> str:
        """Return the value at index ``i + offset``."""
        return f"{self.values}[i + {offset}]" if offset else f"{self.values}[i]"

    def moment(self, order: int) -> str:
        """Return the population central moment of the given order."""
        return self.shared(
            self.needs(1, f"{self.sum(f'pow(v - {self.mean}, {order}D)')} / {self.n}")
        )

    def quantile(self, q: float) -> str:
        """Return quantile ``q``, interpolated linearly between sorted values."""
        index = f"({self.n} - 1) * {q!r}D"
        lower, upper = (
            f"{self.sorted}[int({round_fn}({index}))]" for round_fn in ("floor", "ceil")
        )
        return self.needs(
            1, f"{lower} + ({upper} - {lower}) * ({index} - floor({index}))"
        )

    @property
    def mean(self) -> str:
        return self.shared(self.needs(1, f"{self.sum('v')} / {self.n}"))

    @property
    def variance(self) -> str:
        return self.moment(2)

    @property
    def minimum(self) -> str:
        return self.shared(f"array_min({self.values})")

    @property
    def maximum(self) -> str:
        return self.shared(f"array_max({self.values})")

    @property
    def extent(self) -> str:
        return f"({self.maximum} - {self.minimum})"

    @property
    def is_constant(self) -> str:
        return f"{self.minimum} = {self.maximum}"

    @property
    def sorted(self) -> str:
        return self.shared(f"sort_array({self.values})")

    @property
    def centred(self) -> str:
        return self.shared(f"transform({self.values}, v -> v - {self.mean})")

    @property
    def steps(self) -> str:
        """The first differences of the series."""
        next_values = f"slice({self.values}, 2, {self.n})"
        return self.shared(f"transform({next_values}, (v, i) -> v - {self.at()})")


def _finite_values(array: str) -> str:
    # array_contains is far cheaper than a lambda. It returns null instead of false if the array holds a null.
    has_non_finite = " OR ".join(
        f"array_contains({array}, double('{value}'))"
        for value in ("nan", "inf", "-inf")
    )
    return (
        f"if(NOT ({has_non_finite}), {array}, filter({array}, v -> {is_finite('v')}))"
    )
