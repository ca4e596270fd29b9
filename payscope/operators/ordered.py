"""Window functions and row numbers over groups that may be too large for one task.

A hot group is range-partitioned into ordered slices. The window function is evaluated on each
slice independently, then combined with a value carried over from the other slices. Carry values
are computed from a table with one summary row per slice.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from payscope.operators.frames import null_safe_join, alias_columns, record
from payscope.operators.skew import (
    HotKeys,
    find_hot_keys,
    max_group_rows,
    shuffle_partitions,
)
from payscope.sources.scratch import materialize

_SLICES_PER_TASK = 4
_MIN_SLICES = 16
_RANGE_BITS = 13

# `monotonically_increasing_id` stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be evaluated per slice and then merged.

    within:    evaluates the function over an ordered window of rows.
    summary:   aggregates a slice, given its sort key as a struct.
    carry:     computes a slice's carry value from the summaries, over an ordered window of slices.
    correct:   combines the slice-local value and the carry value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    correct: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(_preceding_frame(window)),
        correct=lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def running_max(value: Column) -> WindowScan:
    """Build a scan for the cumulative maximum of a value, including the current row."""
    return WindowScan(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda slice_max, window: F.max(slice_max).over(_preceding_frame(window)),
        correct=greatest,
    )


def group_aggregate(aggregate: Callable[[Column], Column], value: Column) -> WindowScan:
    """Build a scan that applies `F.sum`, `F.min` or `F.max` over the entire group."""
    return WindowScan(
        within=lambda window: aggregate(value).over(_unbounded_frame(window)),
        summary=lambda _: aggregate(value),
        carry=lambda partial, window: aggregate(partial).over(_unbounded_frame(window)),
        correct=lambda _, carry: carry,
    )


def first_value(value: Column) -> WindowScan:
    """Build a scan for the value in the group's first row."""
    return WindowScan(
        within=lambda window: F.first(value).over(_cumulative_frame(window)),
        summary=lambda order: F.min(record(order=order, value=value))["value"],
        carry=lambda first, window: F.first(first).over(_cumulative_frame(window)),
        correct=lambda _, carry: carry,
    )


def next_value(value: Column) -> WindowScan:
    """Build a scan for the `lead` of a non-null value. The group's last row gets null."""
    return WindowScan(
        within=lambda window: lead(value).over(window),
        summary=lambda order: F.min(record(order=order, value=value))["value"],
        carry=lambda first, window: lead(first).over(window),
        correct=coalesce,
    )


def with_window_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys`, or over all rows if `keys` is empty.

    `order` must be unique within a group, because tied rows cannot be split across slices.
    Pass `hot` to avoid a pass over `df` when the hot keys are available from a cheaper source.
    """
    if not keys:
        return _scan_slices(df.repartitionByRange(*order), keys, order, scans)
    spark = df.sparkSession
    n_tasks = shuffle_partitions(spark)
    hot = (find_hot_keys(df, keys) if hot is None else hot).above_fair_share(n_tasks)
    regular_df, hot_df = hot.split(df)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    regular_result_df = regular_df.withColumns(
        {name: scan.within(group_window) for name, scan in scans.items()}
    )
    if not hot:
        return regular_result_df
    n_required_tasks = math.ceil(sum(hot.sizes.values()) / max_group_rows(spark))
    n_slices = max(_MIN_SLICES, min(n_required_tasks, n_tasks) * _SLICES_PER_TASK)
    sliced_df = hot_df.repartitionByRange(n_slices, *keys, *order)
    return regular_result_df.unionByName(_scan_slices(sliced_df, keys, order, scans))


def _scan_slices(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices before reading them twice.
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = ["_slice", *keys]
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    summary_df = sliced_df.groupBy(*slice_keys).agg(
        *alias_columns(
            {name: scan.summary(struct(*order)) for name, scan in scans.items()}
        )
    )
    carry_cols = {
        f"_carried_{name}": scan.carry(col(name), carry_window)
        for name, scan in scans.items()
    }
    result_cols = {
        name: scan.correct(scan.within(slice_window), col(f"_carried_{name}"))
        for name, scan in scans.items()
    }
    joined_df = null_safe_join(
        sliced_df,
        summary_df.select(*slice_keys, *alias_columns(carry_cols)),
        slice_keys,
        "inner",
    )
    return joined_df.withColumns(result_cols).drop("_slice", *carry_cols)


def with_row_numbers(
    df: DataFrame, order: Sequence[str | Column], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order, using one distributed sort."""
    row_offset = monotonically_increasing_id() % 2**_ROW_OFFSET_BITS
    sliced_df = materialize(
        df.orderBy(*order).withColumns(
            {"_slice": spark_partition_id(), "_place": row_offset}
        )
    )
    n_preceding = F.sum("count").over(_preceding_frame(Window.orderBy("_slice")))
    offsets_df = (
        sliced_df.groupBy("_slice")
        .count()
        .select("_slice", (coalesce(n_preceding, lit(0)) + first).alias("_start"))
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    return sliced_df.join(broadcast(offsets_df), "_slice").select(
        (col("_start") + col("_place")).alias(output_col), *df.columns
    )


def with_sequential_ids(
    df: DataFrame, key: str, output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive IDs ordered by a unique bigint key, without materializing the input.

    Fixed-width key ranges are deterministic and each holds a bounded number of rows, so one pass
    can count the rows per range and a second can number the rows within each range.
    """
    bucketed_df = df.withColumn("_range", shiftright(key, _RANGE_BITS))
    counts_df = materialize(bucketed_df.groupBy("_range").agg(count("*").alias("_n")))
    totals_df = with_window_scans(
        counts_df, [], ["_range"], {"_through": running_sum(col("_n"))}
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(key))
    sequential_id = col("_through") - col("_n") + local_row_number + (first - 1)
    return bucketed_df.join(totals_df, "_range").select(
        sequential_id.alias(output_col), *df.columns
    )
