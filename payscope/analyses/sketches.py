"""Approximate statistics with bounded error, computed from bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from payscope.functions.instants import utc_day
from payscope.loads.cleaning import clean_columns, missing_as_null, drop_missing_titles
from payscope.operators.fences import FENCE_PERCENTILES, Fence
from payscope.operators.frames import alias_columns, record, union_all
from payscope.schemas import SOURCE_FIELDS

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256

_PAY_PERCENTILES = {"p10_eur": 0.1, "p50_eur": 0.5, "p90_eur": 0.9}


def estimate_outlier_bounds(
    raw_df: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Return one row of USD pay outlier bounds from approximate percentiles, with exact counts."""
    salary_usd = col("salary_in_usd")
    pay_df = clean_columns(raw_df, "salary_in_usd")
    quantiles = pay_df.approxQuantile(
        "salary_in_usd", list(FENCE_PERCENTILES.values()), relative_error
    )
    bounds = Fence.around(*quantiles, rounded=False) if quantiles else Fence()
    return pay_df.agg(
        count(salary_usd).alias("n_numbers"),
        *alias_columns(bounds.as_columns()),
        count_if(bounds.keeps(salary_usd)).alias("n_kept"),
    )


def estimate_title_percentiles(
    salaries: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Return the salary count and approximate 10th, 50th and 90th percentiles per title."""
    salary_eur = col("salary_in_eur")
    probabilities = list(_PAY_PERCENTILES.values())
    quantiles = percentile_approx(
        salary_eur.cast("double"), probabilities, math.ceil(1 / relative_error)
    )
    percentile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(_PAY_PERCENTILES)
    ]
    non_null_df = salaries.filter(salary_eur.isNotNull())
    return non_null_df.groupBy("job_title").agg(
        count("*").alias("n_rows"), *percentile_cols
    )


def frequent_titles(raw_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate counts for all cleaned titles that make up at least `min_share` of titled rows.

    A frequent-items sketch tracking k titles has an error below 3.5 / k of the row count. Here
    that is a tenth of `min_share`, so no title with a share below 0.65 * `min_share` is reported.
    """
    max_items_tracked = math.ceil(35 / min_share)
    partial_sketches_df = (
        clean_columns(drop_missing_titles(raw_df), "job_title")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(job_title, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("n").alias("n_titled"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_titles = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    candidates_df = merged_df.select(
        inline(top_titles).alias("job_title", "approx_rows"), "n_titled"
    )
    return candidates_df.filter(
        col("approx_rows") >= 0.75 * min_share * col("n_titled")
    )


def daily_value_sketches(raw_df: DataFrame) -> DataFrame:
    """Return the non-missing count and HLL sketch for each source field and UTC ingestion day."""
    field_sketches = [
        record(
            column_name=name,
            n_values=count(name),
            sketch=hll_sketch_agg(name, _HLL_LOG_REGISTERS),
        )
        for name in SOURCE_FIELDS
    ]
    return (
        missing_as_null(raw_df)
        .groupBy(utc_day(col("received_at")).alias("received_day"))
        .agg(array(*field_sketches).alias("fields"))
        .select("received_day", inline("fields"))
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per field and day from sketches, plus totals with a null day."""
    overall_df = sketches_df.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"), hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_distinct")
    return union_all(sketches_df, overall_df).select(
        "column_name", "received_day", "n_values", estimate
    )
