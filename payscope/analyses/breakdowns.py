"""Pay broken down by title, segment, employer, year and pay band."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping_id,
    lag,
    row_number,
    try_divide,
    when,
)

from payscope.analyses.overview import mean_pay
from payscope.functions.money import to_cents
from payscope.functions.numbers import floor_divide
from payscope.operators.group_percentiles import group_percentiles
from payscope.operators.skew import HotKeys

SEGMENT = ("experience_level", "work_setting")
CUBE_DIMENSIONS = (
    "job_category",
    "company_location",
    "company_size",
    "employment_type",
)

_QUARTILES = {
    "min_eur": 0.0,
    "p25_eur": 0.25,
    "median_eur": 0.5,
    "p75_eur": 0.75,
    "max_eur": 1.0,
}


def pay_quartiles_by_title(
    salaries: DataFrame, hot_titles: HotKeys | None = None
) -> DataFrame:
    """Return the count, mean, range and exact quartiles of EUR pay for each title."""
    pay_df = salaries.select("job_title", col("salary_in_eur").cast("double"))
    quartiles_df = group_percentiles(
        pay_df, ["job_title"], "salary_in_eur", _QUARTILES, hot_titles
    )
    return quartiles_df.withColumnsRenamed({"n_values": "n_rows", "mean": "avg_eur"})


def top_paid_titles_per_segment(
    salaries: DataFrame, top: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return the highest-paid titles with at least `min_rows` rows per level and work setting.

    Spark applies the limit in each task before the final shuffle, so no task has to process all
    the titles in a segment.
    """
    rank_window = Window.partitionBy(*SEGMENT).orderBy(desc("avg_eur"), "job_title")
    return (
        salaries.filter(col("job_title").isNotNull() & col("salary_in_eur").isNotNull())
        .groupBy(*SEGMENT, "job_title")
        .agg(count("*").alias("n_rows"), mean_pay(salaries).alias("avg_eur"))
        .filter(col("n_rows") >= min_rows)
        .withColumn(
            "avg_eur", when(col("n_rows") >= min_rows, to_cents(col("avg_eur")))
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .select(*SEGMENT, "place", "job_title", "n_rows", "avg_eur")
    )


def cube(salaries: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Return the row count and mean pay for every subset of the dimensions.

    `rolled_up` is a bitmask of the rolled-up dimensions, with the first as the highest bit.
    Rows are pre-aggregated at the finest grain, so the cube only expands those aggregates.
    """
    preaggregated_df = salaries.groupBy(*dimensions).agg(
        count("*").alias("n"),
        count("salary_in_eur").alias("n_paid"),
        F.sum("salary_in_eur").cast("double").alias("total"),
    )
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("n").alias("n_rows"),
            try_divide(F.sum("total"), F.sum("n_paid")).alias("avg_eur"),
        )
        .select("rolled_up", *dimensions, "n_rows", "avg_eur")
    )


def yearly_trend(salaries: DataFrame) -> DataFrame:
    """Return count, mean pay, remote share and year-over-year pay ratio per category and year."""
    year = col("work_year")
    avg_eur = col("avg_eur")
    yearly_df = (
        salaries.filter(year.isNotNull())
        .groupBy("job_category", year)
        .agg(
            count("*").alias("n_rows"),
            avg("salary_in_eur").alias("avg_eur"),
            (count_if(col("work_setting") == "Remote") / count("*")).alias(
                "remote_share"
            ),
        )
    )
    category_window = Window.partitionBy("job_category").orderBy(year)
    prev_avg_eur = lag(avg_eur).over(category_window)
    is_comparable = (lag(year).over(category_window) + 1 == year) & (prev_avg_eur > 0)
    return yearly_df.withColumn(
        "pay_ratio", when(is_comparable, avg_eur / prev_avg_eur)
    )


def histogram(salaries: DataFrame, band_width: int = 10_000) -> DataFrame:
    """Return the row count, share and cumulative share of each non-empty pay band per level."""
    band_start = (
        floor_divide(floor("salary_in_eur").cast("bigint"), band_width) * band_width
    )
    bands_df = (
        salaries.filter(col("salary_in_eur").isNotNull())
        .groupBy("experience_level", band_start.alias("band_start"))
        .agg(count("*").alias("n_rows"))
    )
    level_window = Window.partitionBy("experience_level")
    level_total = F.sum("n_rows").over(level_window)
    return bands_df.withColumns(
        {
            "band_share": col("n_rows") / level_total,
            "cumulative_share": F.sum("n_rows").over(level_window.orderBy("band_start"))
            / level_total,
        }
    )
