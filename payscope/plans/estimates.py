"""Approximate aggregation jobs that accept a bounded error to reduce compute cost."""

from pyspark.sql import DataFrame, SparkSession

from payscope.analyses import sketches
from payscope.sources.inputs import read_input
from payscope.sources.warehouse import Warehouse


def approx_outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier bounds in a single pass using approximate percentiles."""
    return sketches.estimate_outlier_bounds(read_input(spark, data_dir, "salary_rows"))


def approx_distinct_values(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save `value_sketches` and use them to estimate daily and total distinct counts per column."""
    daily_sketches_df = sketches.daily_value_sketches(
        read_input(spark, data_dir, "salary_rows")
    )
    saved_df = (warehouse or Warehouse.trial(spark)).replace(
        "value_sketches", daily_sketches_df
    )
    return sketches.estimate_distinct_counts(saved_df)


def approx_title_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of pay per job title."""
    return sketches.estimate_title_percentiles(
        read_input(spark, data_dir, "stored_salaries")
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the most frequent job titles without counting every rare title."""
    return sketches.frequent_titles(read_input(spark, data_dir, "salary_rows"))
