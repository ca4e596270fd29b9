"""Maintenance jobs for stored salary tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from payscope.analyses.as_it_stood import daily_pay_by_level
from payscope.loads import corrections, replace, revaluation, summary
from payscope.plans.defaults import RATE_INSTANT
from payscope.rates.current import euro_rate
from payscope.session import run_concurrently
from payscope.sources.csv_files import open_csv
from payscope.sources.csv_records import FULL_LAYOUT, extract_records
from payscope.sources.inputs import resolve_csv_source, read_input
from payscope.sources.warehouse import Warehouse


def corrections_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert and delete rows of `corrected_salaries` by id, quarantining invalid corrections."""
    stored = read_input(spark, data_dir, "stored_salaries")
    change_feed = read_input(spark, data_dir, "salary_corrections")
    warehouse = warehouse or Warehouse.trial(spark)
    return corrections.merge_corrections(
        stored, change_feed, warehouse, "corrected_salaries"
    )


def corrections_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each salary row version and its validity period to `salary_history` (SCD Type 2)."""
    stored = read_input(spark, data_dir, "stored_salaries")
    history = corrections.build_row_history(
        stored, read_input(spark, data_dir, "salary_corrections")
    )
    return (warehouse or Warehouse.trial(spark)).replace("salary_history", history)


def work_year_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    csv_path: str | None = None,
    year: int = 2025,
) -> DataFrame:
    """Overwrite one year of `yearly_salaries` from CSV files and return the totals per year."""
    warehouse, table = warehouse or Warehouse.trial(spark), "yearly_salaries"

    def init_table_if_missing() -> None:
        if not warehouse.exists(table):
            initial_df = replace.wide_load(read_input(spark, data_dir, "salary_rows"))
            replace.replace_by_year(initial_df, warehouse, table)

    def prepare_year() -> DataFrame:
        chunks = open_csv(spark, resolve_csv_source(spark, data_dir, csv_path))
        records = replace.rows_of_year(extract_records(chunks, FULL_LAYOUT), year)
        return replace.wide_load(records)

    _, new_rows = run_concurrently(spark, init_table_if_missing, prepare_year)
    return (
        replace.reload_year(new_rows, year, warehouse, table)
        .groupBy("work_year")
        .agg(count("*").alias("n_rows"), F.sum("salary_in_eur").alias("total_eur"))
    )


def stored_revaluation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rate_instant: datetime = RATE_INSTANT,
) -> DataFrame:
    """Write `revalued_salaries` with EUR amounts at the current rate and return the changes."""
    stored = read_input(spark, data_dir, "stored_salaries")
    rate = euro_rate(read_input(spark, data_dir, "fx_responses"), rate_instant)
    revaluation.revalue(
        stored, rate, warehouse or Warehouse.trial(spark), "revalued_salaries"
    )
    return revaluation.revaluation_changes(stored, rate)


def replace_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a table overwrite: titles added or removed, and changes in row counts and pay."""
    stored = read_input(spark, data_dir, "stored_salaries")
    return replace.preview_replace(stored, read_input(spark, data_dir, "salary_rows"))


def title_summary_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update `title_summary` with a new load, without rescanning existing rows."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "title_summary"
    summary.init_summary(
        read_input(spark, data_dir, "stored_salaries"), warehouse, table
    )
    summary.update_summary(read_input(spark, data_dir, "salary_rows"), warehouse, table)
    return summary.summary_statistics(warehouse.read(table))


def pay_as_it_stood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time row counts and mean salary per level after each day's corrections."""
    stored = read_input(spark, data_dir, "stored_salaries")
    return daily_pay_by_level(stored, read_input(spark, data_dir, "salary_corrections"))
