"""Pay analysis and reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from payscope.analyses import breakdowns, comparisons, overview, reports
from payscope.loads.cleaning import find_hot_groups, prepare_main_load
from payscope.sources.inputs import read_input
from payscope.sources.scratch import materialize
from payscope.sources.warehouse import Warehouse


def top_paid_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten job titles with the highest mean pay in euros."""
    return overview.best_paid_titles(read_input(spark, data_dir, "stored_salaries"))


def pay_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, range and spread of pay per experience level, ordered by seniority."""
    return overview.experience_statistics(
        read_input(spark, data_dir, "stored_salaries")
    )


def pay_by_work_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay per work mode, with means by level and each mode's share of all posts."""
    return overview.work_mode_statistics(read_input(spark, data_dir, "stored_salaries"))


def average_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank experience levels by mean pay in whole euros."""
    return overview.rank_levels_by_mean_pay(
        read_input(spark, data_dir, "stored_salaries")
    )


def work_setting_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean pay in whole euros per work setting."""
    return overview.rounded_mean_pay_by(
        read_input(spark, data_dir, "stored_salaries"), "work_setting"
    )


def work_mode_labels_by_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean pay per work mode, with labels for every report locale."""
    stored_df = read_input(spark, data_dir, "stored_salaries")
    return overview.localized_work_modes(
        stored_df, read_input(spark, data_dir, "mode_labels")
    )


def report_top_titles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write `top_titles_report`, a text report listing the ten best-paid titles, one per line."""
    lines_df = reports.format_title_lines(top_paid_titles(spark, data_dir))
    return _write_report(
        lines_df, warehouse or Warehouse.trial(spark), "top_titles_report"
    )


def report_experience(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write `experience_report`, a text report with one section per experience level."""
    lines_df = reports.format_experience_lines(pay_by_experience(spark, data_dir))
    return _write_report(
        lines_df, warehouse or Warehouse.trial(spark), "experience_report"
    )


def report_work_mode(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write `work_mode_report`, a text report with one section per work mode."""
    lines_df = reports.format_work_mode_lines(pay_by_work_mode(spark, data_dir))
    return _write_report(
        lines_df, warehouse or Warehouse.trial(spark), "work_mode_report"
    )


def title_pay_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay statistics with exact quartiles per job title, directly from the raw data."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    return breakdowns.pay_quartiles_by_title(
        prepare_main_load(raw_df).rows, find_hot_groups(raw_df, ["job_title"])
    )


def top_titles_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-paid titles with at least five rows, per level and work setting."""
    return breakdowns.top_paid_titles_per_segment(
        read_input(spark, data_dir, "stored_salaries")
    )


def pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of post count and mean pay by category, country, company size and employment type."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    return breakdowns.cube(prepare_main_load(raw_df, *breakdowns.CUBE_DIMENSIONS).rows)


def yearly_pay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes in pay and remote work per job category."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    return breakdowns.yearly_trend(
        prepare_main_load(raw_df, "job_category", "work_year").rows
    )


def pay_histogram(spark: SparkSession, data_dir: str, width: int = 10_000) -> DataFrame:
    """Compute a pay histogram with equal-width bins for each experience level."""
    return breakdowns.histogram(read_input(spark, data_dir, "stored_salaries"), width)


def experience_step_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the increase in median pay between experience levels within each job title."""
    return comparisons.level_pay_premiums(
        read_input(spark, data_dir, "stored_salaries")
    )


def work_mode_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remote and hybrid pay with in-person pay for the same title and level."""
    return comparisons.work_mode_pay_gaps(
        read_input(spark, data_dir, "stored_salaries")
    )


def pay_position_in_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new submission's percentile rank among stored salaries, by title and overall."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    return comparisons.market_percentile_ranks(
        raw_df, read_input(spark, data_dir, "stored_salaries")
    )


def _write_report(lines_df: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Write a report and return its lines, materialized to avoid recomputing the analysis."""
    lines_df = materialize(lines_df)
    reports.write_report(lines_df, warehouse, table)
    return lines_df
