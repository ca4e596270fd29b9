"""Like-for-like pay comparisons between levels, between work modes and against the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from payscope.functions.labels import level_rank
from payscope.functions.numbers import is_finite
from payscope.functions.text import cleaned
from payscope.loads.cleaning import clean_columns, drop_missing_titles
from payscope.operators.frames import null_safe_join, record, union_all
from payscope.operators.group_percentiles import group_percentiles
from payscope.operators.ordered import running_sum, group_aggregate, with_window_scans
from payscope.schemas import LEVELS, WORK_SETTINGS
from payscope.session import run_concurrently
from payscope.sources.scratch import materialize


def level_pay_premiums(salaries: DataFrame) -> DataFrame:
    """Return the median pay ratio between adjacent levels per title, where both have rows."""
    level = col("experience_level")
    valid_df = _filter_valid_salaries(salaries).filter(level.isin(*LEVELS))
    group_keys = ["job_title", "experience_level"]
    medians_df = group_percentiles(
        valid_df, group_keys, "salary_in_eur", {"median": 0.5}
    )
    title_window = Window.partitionBy("job_title").orderBy(level_rank(level))
    return (
        medians_df.withColumn(
            "next", lead(struct(level, "n_values", "median")).over(title_window)
        )
        .filter(level_rank(col("next.experience_level")) == level_rank(level) + 1)
        .filter(col("next").isNotNull())
        .select(
            "job_title",
            level.alias("from_level"),
            col("next.experience_level").alias("to_level"),
            col("n_values").alias("n_from"),
            col("next.n_values").alias("n_to"),
            col("median").alias("median_from"),
            col("next.median").alias("median_to"),
            (col("next.median") / col("median")).alias("pay_ratio"),
        )
    )


def work_mode_pay_gaps(salaries: DataFrame) -> DataFrame:
    """Compare remote and hybrid pay with in-person pay for each level.

    `like_for_like_ratio` compares each row with the in-person mean for the same title and level;
    `plain_ratio` ignores titles. Conditional aggregation puts all work settings of a title in one
    row, which avoids joining salaries to their benchmark.
    """
    baseline_setting, *compared_settings = WORK_SETTINGS

    def aggregate_setting(setting: str) -> Column:
        salary_eur = when(col("work_setting") == setting, col("salary_in_eur"))
        return record(
            work_setting=setting, n=count(salary_eur), total=F.sum(salary_eur)
        )

    title_totals_df = (
        _filter_valid_salaries(salaries)
        .groupBy("job_title", "experience_level")
        .agg(
            aggregate_setting(baseline_setting).alias("base"),
            array(*map(aggregate_setting, compared_settings)).alias("compared"),
        )
        .select("experience_level", "base", inline("compared"))
    )
    n, total, base_n, base_total = map(col, ("n", "total", "base.n", "base.total"))
    n_matched = F.sum(when(base_n > 0, n).otherwise(0))
    avg_eur = try_divide(F.sum(when(base_n > 0, total)), n_matched)
    benchmark = try_divide(F.sum(n * try_divide(base_total, base_n)), n_matched)
    unadjusted_mean = try_divide(F.sum(total), F.sum(n))
    return (
        title_totals_df.groupBy("experience_level", "work_setting")
        .agg(
            F.sum(n).alias("n_rows"),
            n_matched.alias("n_matched"),
            avg_eur.alias("avg_eur"),
            benchmark.alias("benchmark_eur"),
            (avg_eur / benchmark).alias("like_for_like_ratio"),
            (unadjusted_mean / try_divide(F.sum(base_total), F.sum(base_n))).alias(
                "plain_ratio"
            ),
        )
        .filter(col("n_rows") > 0)
    )


def market_percentile_ranks(raw_df: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return each submission's percentile rank among stored salaries, by title and overall.

    The rank is the fraction of stored salaries that are lower, plus half the fraction that are
    equal. A running count over distinct amounts avoids joining each submission to its peers.
    """
    salary_usd = col("salary_in_usd")
    join_keys = ["job_title", "salary_in_usd"]
    submissions_df = clean_columns(
        drop_missing_titles(raw_df), "row_id", *join_keys
    ).filter(is_finite(salary_usd))
    market_df = salaries.filter(salary_usd.isNotNull()).select(
        cleaned(col("job_title")).alias("job_title"),
        salary_usd.cast("double"),
        lit(1).alias("n"),
    )
    combined_df = union_all(submissions_df, market_df)
    title_counts_df = materialize(
        combined_df.groupBy(*join_keys).agg(count("n").alias("n"))
    )
    overall_counts_df = title_counts_df.groupBy(salary_usd).agg(F.sum("n").alias("n"))
    title_ranks_df, overall_ranks_df = run_concurrently(
        raw_df.sparkSession,
        lambda: _with_percentile_rank(title_counts_df, ["job_title"], "title_position"),
        lambda: _with_percentile_rank(overall_counts_df, [], "market_position").drop(
            "n_peers"
        ),
    )
    ranks_df = null_safe_join(
        title_ranks_df, overall_ranks_df, ["salary_in_usd"], "inner"
    )
    return null_safe_join(submissions_df, ranks_df, join_keys, "inner").select(
        "row_id", "n_peers", "title_position", "market_position"
    )


def _with_percentile_rank(
    counts_df: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    """Compute each amount's percentile rank within its group from the stored salary counts `n`."""
    n = col("n")
    scans = {"n_through": running_sum(n), "n_peers": group_aggregate(F.sum, n)}
    percentile_rank = try_divide(col("n_through") - n / 2, "n_peers")
    cumulative_df = with_window_scans(counts_df, group_keys, ["salary_in_usd"], scans)
    return cumulative_df.select(
        *group_keys, "salary_in_usd", "n_peers", percentile_rank.alias(output_col)
    )


def _filter_valid_salaries(salaries: DataFrame) -> DataFrame:
    """Keep rows with a title, a level and a positive salary, and cast the salary to double."""
    salary_eur = col("salary_in_eur")
    has_title_and_level = (
        col("job_title").isNotNull() & col("experience_level").isNotNull()
    )
    return salaries.filter(has_title_and_level & (salary_eur > 0)).withColumn(
        "salary_in_eur", salary_eur.cast("double")
    )
