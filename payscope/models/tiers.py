"""Cluster job titles into pay tiers by median pay.

This is one-dimensional k-means, where dynamic programming finds the optimal boundaries (Wang and
Song, 2011), whereas Lloyd's algorithm may converge to a poor local optimum. Spark aggregates the
titles into a few hundred histogram bins, and boundaries are chosen from the bin edges. Coarse bins
are split until the result is provably close to the optimal clustering of the individual titles.
"""

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, var_pop, when

from payscope.operators.frames import record
from payscope.operators.group_percentiles import group_percentiles
from payscope.sources.scratch import materialize_with_metrics

_INITIAL_BINS = 512
_BINS_SPLIT_PER_PASS = 16
_BINS_PER_SPLIT = 32

# The median of four-decimal amounts has at most five decimals. Rounding removes floating-point
# error so that equal medians compare equal.
_MEDIAN_DECIMALS = 5


def cluster_titles(
    salaries_df: DataFrame, n_tiers: int = 5, slack: float = 1.05
) -> DataFrame:
    """Return each title's median pay, 1-based `tier` and tier centroid (the mean of its medians).

    The within-cluster sum of squared errors (SSE) is at most `slack` times the optimum.
    """
    salary_eur = col("salary_in_eur")
    median = col("median_eur")
    valid_df = salaries_df.filter(col("job_title").isNotNull() & (salary_eur > 0))
    medians_df = group_percentiles(
        valid_df.select("job_title", salary_eur.cast("double")),
        ["job_title"],
        "salary_in_eur",
        {"p50": 0.5},
    ).select(
        "job_title",
        col("n_values").alias("n_rows"),
        F.round("p50", _MEDIAN_DECIMALS).alias("median_eur"),
    )
    titles_df, bounds = materialize_with_metrics(
        medians_df, low=F.min(median), high=F.max(median)
    )
    tiers = (
        []
        if bounds["low"] is None
        else _find_tiers(titles_df, **bounds, n_tiers=n_tiers, slack=slack)
    )
    tier_cases = [
        when(median <= bins[-1].high, record(tier=tier_no, tier_centre=_centroid(bins)))
        for tier_no, bins in enumerate(tiers, start=1)
    ]
    tier = coalesce(
        *tier_cases, lit(None).cast("struct<tier: int, tier_centre: double>")
    )
    return titles_df.withColumn("chosen", tier).select(*titles_df.columns, "chosen.*")


def _find_tiers(
    titles_df: DataFrame, low: float, high: float, n_tiers: int, slack: float
) -> list[list[Row]]:
    """Return the histogram bins assigned to each tier."""
    edges = set(np.linspace(low, high, _INITIAL_BINS).tolist())
    while True:
        bins = _compute_histogram(titles_df, edges)
        starts, cost = find_optimal_segments(
            [b.mean for b in bins], [b.n for b in bins], n_tiers
        )
        # Replacing each title's median with its bin mean changes sqrt(cost) of any clustering by
        # at most sqrt(within_bin_sse), which gives a lower bound on the optimal cost.
        within_bin_sse = sum(bin_stats.scatter for bin_stats in bins)
        cost_lower_bound = max(0.0, math.sqrt(cost) - math.sqrt(within_bin_sse)) ** 2
        if cost + within_bin_sse <= slack * cost_lower_bound or not within_bin_sse:
            return [
                bins[start:end] for start, end in zip(starts, [*starts[1:], len(bins)])
            ]
        for bin_stats in sorted(bins, key=lambda b: b.scatter)[-_BINS_SPLIT_PER_PASS:]:
            edges.update(
                np.linspace(bin_stats.low, bin_stats.high, _BINS_PER_SPLIT).tolist()
            )


def _compute_histogram(titles_df: DataFrame, edges: set[float]) -> list[Row]:
    median = col("median_eur")
    splits = [-math.inf, *sorted(edges), math.inf]
    sse = when(F.min(median) < F.max(median), var_pop(median) * count("*")).otherwise(
        0.0
    )
    bins_df = (
        Bucketizer(splits=splits, inputCol="median_eur", outputCol="cell")
        .transform(titles_df)
        .groupBy("cell")
        .agg(
            count("*").alias("n"),
            avg(median).alias("mean"),
            F.min(median).alias("low"),
            F.max(median).alias("high"),
            sse.alias("scatter"),
        )
    )
    return sorted(bins_df.collect())


def find_optimal_segments(
    points: list[float], weights: list[int], n_segments: int
) -> tuple[list[int], float]:
    """Segment sorted, weighted points to minimize SSE, returning the start indices and the SSE."""
    x = np.array(points)
    w = np.array(weights, dtype=float)
    n = len(points)
    segment_cost = np.full((n + 1, n + 1), np.inf)
    for start in range(n):
        offset, weight = x[start:] - x[start], w[start:]
        sums = np.cumsum(weight * offset)
        sum_squares = np.cumsum(weight * offset**2)
        segment_cost[start, start + 1 :] = np.maximum(
            sum_squares - sums**2 / np.cumsum(weight), 0
        )
    min_cost, backpointers = segment_cost[0], []
    for _ in range(min(n_segments, n) - 1):
        candidate_costs = min_cost[:, None] + segment_cost
        backpointers.append(candidate_costs.argmin(axis=0))
        min_cost = candidate_costs.min(axis=0)
    boundaries = [n]
    for backpointer in reversed(backpointers):
        boundaries.insert(0, int(backpointer[boundaries[0]]))
    return [0, *boundaries[:-1]], float(min_cost[n])


def _centroid(bins: list[Row]) -> float:
    """Return the bins' weighted mean, clamped to their range to guard against rounding error."""
    mean = sum(b.n * b.mean for b in bins) / sum(b.n for b in bins)
    return min(max(mean, bins[0].low), bins[-1].high)
