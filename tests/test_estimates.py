"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter

from pyspark.sql.functions import col, length, when

from payscope.analyses.sketches import frequent_titles
from payscope.plans import estimates
from payscope.schemas import SOURCE_FIELDS
from tests import by_hand
from tests.helpers import group_by_key, read_input_rows


def is_near_rank(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> bool:
    n = len(sorted_values)
    min_rank = max(1, math.floor((quantile - rank_error) * n))
    max_rank = min(n, math.ceil((quantile + rank_error) * n) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_outlier_bounds_are_within_tolerance(spark, data_dir):
    parsed = [
        by_hand.number(row["salary_in_usd"])
        for row in read_input_rows(data_dir, "salary_rows")
    ]
    salaries = sorted(usd for usd in parsed if usd is not None)
    (bounds,) = estimates.approx_outlier_fence(spark, data_dir).collect()
    n_salaries, p05, p95, low, high, n_inliers = bounds
    assert is_near_rank(p05, salaries, 0.05, 0.001) and is_near_rank(
        p95, salaries, 0.95, 0.001
    )
    assert (low, high) == (p05 - 1.5 * (p95 - p05), p95 + 1.5 * (p95 - p05))
    assert (n_salaries, n_inliers) == (
        len(salaries),
        sum(low <= usd <= high for usd in salaries),
    )


def test_approx_title_percentiles_are_within_tolerance(spark, data_dir):
    stored = [
        r
        for r in read_input_rows(data_dir, "stored_salaries")
        if r["salary_in_eur"] is not None
    ]
    salaries = group_by_key(
        (row["job_title"], float(row["salary_in_eur"])) for row in stored
    )
    actual = estimates.approx_title_percentiles(spark, data_dir).collect()
    assert {row.job_title: row.n_rows for row in actual} == {
        t: len(v) for t, v in salaries.items()
    }
    for title, _, *percentiles in actual:
        for estimate, quantile in zip(percentiles, (0.1, 0.5, 0.9)):
            assert is_near_rank(estimate, sorted(salaries[title]), quantile, 0.005)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, warehouse):
    values_by_column_day = group_by_key(
        ((name, day), by_hand.null_if_missing(row[name]))
        for row in read_input_rows(data_dir, "salary_rows")
        for name in SOURCE_FIELDS
        for day in (row["received_at"].date(), None)
    )
    actual = estimates.approx_distinct_values(spark, data_dir, warehouse).collect()
    assert len(actual) == len(values_by_column_day)
    for name, day, n_values, estimate in actual:
        values = [
            value for value in values_by_column_day[name, day] if value is not None
        ]
        assert n_values == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))
    assert warehouse.read("value_sketches").filter(length("sketch") > 2**15).isEmpty()


def test_approx_frequent_titles_are_within_tolerance(spark, data_dir):
    raw_rows = read_input_rows(data_dir, "salary_rows")
    counts = Counter(by_hand.cleaned(row["job_title"]) for row in raw_rows)
    del counts[None]
    n = counts.total()
    actual = estimates.approx_frequent_titles(spark, data_dir).collect()
    assert {title for title in counts if counts[title] >= 0.01 * n} <= {
        row[0] for row in actual
    }
    for title, estimate, n_with_title in actual:
        assert counts[title] >= 0.005 * n and abs(estimate - counts[title]) <= 0.002 * n
        assert n_with_title == n


def test_finds_frequent_title_when_cardinality_exceeds_sketch_capacity(spark):
    title = when(col("id") % 100 == 0, "Common").otherwise(col("id").cast("string"))
    raw_df = spark.range(300_000).select(title.alias("job_title"))
    ((actual_title, estimate, _),) = frequent_titles(raw_df).collect()
    assert actual_title == "common" and abs(estimate - 3000) <= 600
