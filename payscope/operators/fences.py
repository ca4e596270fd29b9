"""Outlier fences with inclusive bounds [P05 - 1.5 * D, P95 + 1.5 * D], where D = P95 - P05.

Bounds are rounded to six decimal places so that floating-point error cannot exclude a value that
lies exactly on a bound. A fence without finite bounds rejects all values.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from payscope.functions.numbers import is_finite
from payscope.operators.group_percentiles import with_group_percentiles
from payscope.operators.percentiles import column_percentiles
from payscope.operators.skew import HotKeys

FENCE_PERCENTILES = {"p05": 0.05, "p95": 0.95}
FENCE_MULTIPLIER = 1.5
BOUND_DECIMALS = 6


@dataclass(frozen=True)
class Fence:
    """Outlier bounds for an entire column. All fields are None if there are no finite bounds."""

    p05: float | None = None
    p95: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @classmethod
    def around(
        cls, p05: float | None, p95: float | None, rounded: bool = True
    ) -> "Fence":
        """Build a fence from the 5th and 95th percentiles."""
        if p05 is None or p95 is None:
            return cls()
        bounds = _unrounded_bounds(p05, p95)
        if not all(map(math.isfinite, bounds)):
            return cls()
        return cls(
            p05, p95, *[round(b, BOUND_DECIMALS) if rounded else b for b in bounds]
        )

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Fence":
        """Build a fence from the exact percentiles of a numeric column."""
        return cls.around(
            *column_percentiles(df, column, list(FENCE_PERCENTILES.values()))
        )

    @property
    def exists(self) -> bool:
        """Whether the fence has finite bounds."""
        return self.lower_bound is not None

    def keeps(self, value: Column) -> Column:
        """Return whether the value is within the bounds."""
        return (
            value.between(self.lower_bound, self.upper_bound)
            if self.exists
            else lit(False)
        )

    def as_columns(self) -> dict[str, Column]:
        """Return the percentiles and bounds as literal double columns."""
        return {name: lit(value).cast("double") for name, value in vars(self).items()}


def fence_bounds(p05: Column, p95: Column) -> dict[str, Column]:
    """Compute `lower_bound` and `upper_bound` from percentiles; null unless both are finite."""
    lower, upper = _unrounded_bounds(p05, p95)
    both_finite = is_finite(lower) & is_finite(upper)
    return {
        "lower_bound": when(both_finite, F.round(lower, BOUND_DECIMALS)),
        "upper_bound": when(both_finite, F.round(upper, BOUND_DECIMALS)),
    }


def with_group_fence(
    df: DataFrame,
    group_keys: Sequence[str],
    column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add per-group `n_values`, `lower_bound` and `upper_bound`, and a per-row `in_fence` flag."""
    in_bounds = col(column).between(col("lower_bound"), col("upper_bound"))
    return (
        with_group_percentiles(df, group_keys, column, FENCE_PERCENTILES, hot_keys)
        .withColumns(fence_bounds(col("p05"), col("p95")))
        .withColumn("in_fence", in_bounds.eqNullSafe(True))
        .drop(*FENCE_PERCENTILES)
    )


def _unrounded_bounds(p05, p95):
    """Compute the unrounded bounds from either scalars or Column expressions."""
    margin = FENCE_MULTIPLIER * (p95 - p05)
    return p05 - margin, p95 + margin
