"""Iterative outlier removal per job title, repeated until no more rows are dropped.

Large outliers widen the fence and mask smaller ones. A non-skewed title converges within a single
task, using a sorted array of its salaries. Hot titles need one distributed pass per iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    get,
    lit,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from payscope.functions.numbers import is_finite
from payscope.loads.cleaning import clean_columns, find_hot_groups, drop_missing_titles
from payscope.operators.fences import FENCE_PERCENTILES, fence_bounds
from payscope.operators.frames import null_safe_join, record, union_all
from payscope.operators.group_percentiles import (
    percentiles_from_counts,
    sorted_percentile,
    value_counts,
    find_high_cardinality_groups,
)
from payscope.sources.scratch import materialize_with_metrics

_KEYS = ["job_title"]
_BOUNDS = ["lower_bound", "upper_bound"]


def iterate_fences(raw: DataFrame) -> DataFrame:
    """Remove outliers for each cleaned title until its fence converges.

    Return the number of rounds that dropped rows, the count and mean of the remaining salaries,
    and the final bounds.
    """
    df = clean_columns(drop_missing_titles(raw), "job_title", "salary_in_usd")
    df = df.filter(is_finite(col("salary_in_usd")))
    hot_keys = find_hot_groups(raw, _KEYS)
    regular_df, hot_df = hot_keys.split(df)
    regular_fences = _iterate_on_sorted_arrays(regular_df)
    return (
        regular_fences.unionByName(_iterate_in_passes(hot_df))
        if hot_keys
        else regular_fences
    )


def _iterate_on_sorted_arrays(df: DataFrame) -> DataFrame:
    final_state = col("final")
    initial_state = _build_fence_state(
        record(start=0, n=size("in_order")), n_rounds=lit(0)
    )
    total = aggregate(
        _slice_salaries(final_state), lit(0.0), lambda acc, salary: acc + salary
    )
    return (
        df.groupBy(*_KEYS)
        .agg(sort_array(collect_list("salary_in_usd")).alias("in_order"))
        # Every iteration before convergence drops a salary, so one iteration per salary is enough.
        .withColumn("final", aggregate("in_order", initial_state, _drop_outliers))
        .select(
            *_KEYS,
            size("in_order").cast("bigint").alias("n_start"),
            "final.n_rounds",
            final_state["n"].cast("bigint").alias("n_kept"),
            try_divide(total, final_state["n"]).alias("avg_usd"),
            *[f"final.{name}" for name in _BOUNDS],
        )
    )


def _slice_salaries(index_range: Column) -> Column:
    return F.slice("in_order", index_range["start"] + 1, index_range["n"])


def _build_fence_state(index_range: Column, n_rounds: Column) -> Column:
    """Build a title's state: the index range of its remaining sorted salaries, and their fence.

    Spark copies the state on every iteration, so it must not contain the salaries themselves.
    """
    start, n = index_range["start"], index_range["n"]
    percentiles = [
        sorted_percentile(col("in_order"), n, p, start)
        for p in FENCE_PERCENTILES.values()
    ]
    fields = {"start": start, "n": n, "n_rounds": n_rounds}
    return _bind_once(
        array(*percentiles),
        lambda pcts: record(**fields, **fence_bounds(pcts[0], pcts[1])),
    )


def _drop_outliers(state: Column, _: Column) -> Column:
    """Apply the current fence and return the next state, unchanged if there are no outliers."""

    def is_in_bounds(salary: Column) -> Column:
        return salary.between(state["lower_bound"], state["upper_bound"])

    start = state["start"]
    n = state["n"]
    remaining = _slice_salaries(state)
    all_in_bounds = is_in_bounds(get("in_order", start)) & is_in_bounds(
        get("in_order", start + n - 1)
    )
    n_below = size(F.filter(remaining, lambda salary: salary < state["lower_bound"]))
    inlier_range = record(
        start=start + n_below, n=size(F.filter(remaining, is_in_bounds))
    )
    next_state = _bind_once(
        inlier_range,
        lambda index_range: _build_fence_state(index_range, state["n_rounds"] + 1),
    )
    return when((n == 0) | all_in_bounds, state).otherwise(next_state)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often `func` uses it."""
    return transform(array(value), func)[0]


def _iterate_in_passes(df: DataFrame) -> DataFrame:
    """Remove outliers in distributed passes, reprocessing only titles that have not converged."""
    counts = remaining = value_counts(df, _KEYS, "salary_in_usd")
    high_cardinality_groups = find_high_cardinality_groups(counts, _KEYS)
    lower = col("lower_bound")
    upper = col("upper_bound")
    is_stable = col("stable")
    min_value = col("least")
    max_value = col("greatest")
    value = col("value")
    percentiles = {"least": 0.0, **FENCE_PERCENTILES, "greatest": 1.0}
    passes, n_unstable = [], None
    while n_unstable != 0:
        fences, metrics = materialize_with_metrics(
            percentiles_from_counts(
                remaining, _KEYS, percentiles, high_cardinality_groups
            )
            .withColumns(fence_bounds(col("p05"), col("p95")))
            .withColumn(
                "stable", ((min_value >= lower) & (max_value <= upper)).eqNullSafe(True)
            ),
            n_unstable=count_if(~is_stable),
        )
        passes.append(fences)
        n_unstable = metrics["n_unstable"]
        remaining = (
            null_safe_join(counts, fences.filter(~is_stable), _KEYS, "inner")
            .filter(value.between(min_value, max_value) & value.between(lower, upper))
            .select(*counts.columns)
        )
    # A title whose salaries were all dropped has no pass marked `stable`.
    return (
        union_all(*passes)
        .groupBy(*_KEYS)
        .agg(
            F.max("n_values").alias("n_start"),
            count_if(~is_stable).cast("int").alias("n_rounds"),
            F.max(when(is_stable, col("n_values")).otherwise(0)).alias("n_kept"),
            F.max(when(is_stable, col("mean"))).alias("avg_usd"),
            *[F.max(when(is_stable, col(name))).alias(name) for name in _BOUNDS],
        )
    )
