"""Exact percentiles of a whole column, interpolated linearly at position (n - 1) * p.

Spark's `percentile` merges all distinct values in one task. This module refines a histogram
instead: each pass computes the count, min and max of ordered bins, and the bin containing a
target rank is split in the next pass, until the value at that rank is known.
Two or three passes are enough for pay data, and each shuffles only a bounded number of counts.

Nulls are ignored and infinities are included. Values must not be NaN.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    signum,
    when,
)

# First-pass bins are 0.8% wide, so at most 182,000 of them cover the full range of doubles.
_BINS_PER_LOG_UNIT = 128
_LOG_UPPER_BOUND = 710.0
_BINS_PER_SPLIT = 8192


class _Bin(NamedTuple):
    """A histogram bin of `n_inside` values in [`low`, `high`], with `n_below` values below it."""

    low: float
    high: float
    n_below: int
    n_inside: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this bin, or None if the bin must be split first."""
        if rank == self.n_below or self.low == self.high:
            return self.low
        return self.high if rank == self.n_below + self.n_inside - 1 else None


def column_percentiles(
    df: DataFrame, column: str, fractions: Sequence[float]
) -> list[float | None]:
    """Compute percentiles of a numeric column. Each is None if there are no non-null values."""
    values_df = df.select(col(column).cast("double").alias("value"))
    bins = _split_bins(values_df, [_Bin(-math.inf, math.inf, 0, 0)])
    n_values = sum(bin_.n_inside for bin_ in bins)
    if not n_values:
        return [None] * len(fractions)
    positions = [(n_values - 1) * fraction for fraction in fractions]
    ranks = {*map(math.floor, positions), *map(math.ceil, positions)}
    value_by_rank = _values_at_ranks(values_df, bins, ranks)

    def interpolate(position: float) -> float:
        low = value_by_rank[math.floor(position)]
        high = value_by_rank[math.ceil(position)]
        return low if low == high else low + (high - low) * (position % 1)

    return [interpolate(position) for position in positions]


def _values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], ranks: set[int]
) -> dict[int, float]:
    value_by_rank = {}
    while True:
        bins_to_split = set()
        for rank in ranks - value_by_rank.keys():
            bin_ = next(bin_ for bin_ in bins if rank < bin_.n_below + bin_.n_inside)
            if bin_.value_at(rank) is None:
                bins_to_split.add(bin_)
            else:
                value_by_rank[rank] = bin_.value_at(rank)
        if not bins_to_split:
            return value_by_rank
        bins = _split_bins(values_df, sorted(bins_to_split))


def _split_bins(values_df: DataFrame, parents: Sequence[_Bin]) -> list[_Bin]:
    """Split the sorted parent bins in one pass and return their non-empty sub-bins in order."""
    value = col("value")
    conditions = [value.between(parent.low, parent.high) for parent in parents]
    parent_index = coalesce(
        *[when(in_bin, index) for index, in_bin in enumerate(conditions)]
    )
    sub_index = coalesce(
        *[
            when(in_bin, _sub_bin_index(value, p))
            for p, in_bin in zip(parents, conditions)
        ]
    )
    bin_stats = (
        values_df.filter(parent_index.isNotNull())
        .groupBy(parent_index, sub_index)
        .agg(F.min(value), F.max(value), count("*"))
        .collect()
    )
    n_below = [parent.n_below for parent in parents]
    sub_bins = []
    for index, _, low, high, n_inside in sorted(bin_stats):
        sub_bins.append(_Bin(low, high, n_below[index], n_inside))
        n_below[index] += n_inside
    return sub_bins


def _sub_bin_index(value: Column, parent: _Bin) -> Column:
    """Return the value's sub-bin index. The parent's min and max never share a sub-bin.

    The initial unbounded bin is split on a log scale, with a separate sub-bin for each infinity.
    All other bins are split into equal-width sub-bins.
    """
    if math.isinf(parent.low):
        magnitude = least(log1p(F.abs(value)), lit(_LOG_UPPER_BOUND))
        return (signum(value) * magnitude * _BINS_PER_LOG_UNIT).cast("bigint")
    return floor((value - parent.low) / (parent.high - parent.low) * _BINS_PER_SPLIT)
