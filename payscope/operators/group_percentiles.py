"""Exact per-group percentiles, interpolated linearly at position (n - 1) * p.

A regular group is sorted in a single task. A hot group is first aggregated to a count per
distinct value, and its percentiles are derived from the cumulative count. `with_window_scans`
distributes that count across tasks if there are too many distinct values for one task.

Nulls are ignored and infinities are included. Values must not be NaN.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    sort_array,
    try_divide,
    when,
)

from payscope.operators.frames import null_safe_join
from payscope.operators.ordered import running_sum, group_aggregate, with_window_scans
from payscope.operators.skew import HotKeys, find_hot_keys
from payscope.sources.scratch import materialize


def group_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group with its keys, `n_values`, `mean` and a column per percentile.

    Pass `hot` to skip hot key detection; it may have been computed on a subset of `keys`.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    regular_df, hot_df = hot.split(df)
    sorted_values = col("in_order")
    n_values = col("n_values")
    regular_result_df = (
        regular_df.groupBy(*keys)
        .agg(
            count(column).alias("n_values"),
            avg(column).alias("mean"),
            sort_array(collect_list(column)).alias("in_order"),
        )
        .withColumns(
            {
                k: sorted_percentile(sorted_values, n_values, p)
                for k, p in fractions.items()
            }
        )
        .drop("in_order")
    )
    if not hot:
        return regular_result_df
    counts_df = value_counts(hot_df, keys, column)
    return regular_result_df.unionByName(
        percentiles_from_counts(counts_df, keys, fractions)
    )


def with_group_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the group's `n_values` and percentiles to each row."""
    hot = find_hot_keys(df, keys) if hot is None else hot
    regular_df, hot_df = hot.split(df)
    group_window = Window.partitionBy(*keys)
    regular_result_df = (
        regular_df.withColumns(
            {
                "n_values": count(column).over(group_window),
                "_found": F.percentile(column, list(fractions.values())).over(
                    group_window
                ),
            }
        )
        .withColumns({name: col("_found")[i] for i, name in enumerate(fractions)})
        .drop("_found")
    )
    if not hot:
        return regular_result_df
    stats_df = percentiles_from_counts(
        value_counts(hot_df, keys, column), keys, fractions
    )
    return regular_result_df.unionByName(
        null_safe_join(hot_df, materialize(stats_df.drop("mean")), keys, "left")
    )


def sorted_percentile(
    sorted_values: Column, n_values: Column, fraction: float, start: Column | int = 0
) -> Column:
    """Compute a percentile over `n_values` elements of a sorted array, from index `start`."""
    position = (n_values - 1) * fraction
    low = get(sorted_values, (start + floor(position)).cast("int"))
    high = get(sorted_values, (start + ceil(position)).cast("int"))
    return when(n_values > 0, _interpolate(low, high, position))


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Materialize the row count `n` for each group and distinct `value` of the column."""
    counts_df = df.groupBy(*keys, col(column).alias("value")).agg(count("*").alias("n"))
    return materialize(counts_df)


def find_high_cardinality_groups(counts_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find groups in `value_counts` output with too many distinct values for one task."""
    return find_hot_keys(counts_df, keys, max_share=1)


def percentiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the same result as `group_percentiles` from the output of `value_counts`."""
    hot = find_high_cardinality_groups(counts_df, keys) if hot is None else hot
    value = col("value")
    n = when(value.isNotNull(), col("n")).otherwise(0)
    scans = {"n_through": running_sum(n), "n_all": group_aggregate(F.sum, n)}

    def percentile(fraction: float) -> Column:
        position = (col("n_all") - 1) * fraction
        low = F.min(when(col("n_through") > floor(position), value))
        high = F.min(when(col("n_through") > ceil(position), value))
        return _interpolate(low, high, F.max(position))

    return (
        with_window_scans(counts_df, keys, ["value"], scans, hot)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            try_divide(F.sum(value * n), F.sum(n)).alias("mean"),
            *[percentile(fraction).alias(name) for name, fraction in fractions.items()],
        )
    )


def _interpolate(low: Column, high: Column, position: Column) -> Column:
    return when(low == high, low).otherwise(low + (high - low) * (position % 1))
