"""End-to-end ETL pipeline from CSV files to the salary table, analyses and report."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from payscope.analyses.overview import standard_analyses
from payscope.analyses.reports import build_full_report, write_report
from payscope.loads.cleaning import prepare_main_load, parse_numeric_columns
from payscope.quality.audit import SOURCE_ORDER, build_audit_record
from payscope.quality.profile import profile_table, profile_text
from payscope.quality.stages import nulls_by_stage
from payscope.rates.current import EuroRate, euro_rate
from payscope.schemas import SALARY_TABLE
from payscope.session import run_concurrently
from payscope.sources.csv_files import CsvSource, open_csv
from payscope.sources.csv_records import extract
from payscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class NoAcceptedFileError(ValueError):
    """Every input file is unreadable or missing required columns."""


def run_etl(
    source: CsvSource,
    rate_responses: DataFrame | None,
    rate_as_of: datetime,
    warehouse: Warehouse,
    table: str = SALARY_TABLE,
) -> DataFrame:
    """Overwrite the salary table from CSV files and return the three standard analyses.

    EUR amounts use the rate from `rate_responses` at `rate_as_of`, or the fallback rate if none.
    The run also overwrites these tables, each prefixed with the salary table's name:

        _rejected_files  files that produced no records, with the reason
        _source_profile  missing, distinct and most frequent values in the raw records
        _null_counts     null and row counts for the raw, outlier-filtered and loaded data
        _audit           numeric summary and first rows of the raw and loaded data
        _columns         the output table's column metadata, from the catalog
        _analyses        the analysis results
        _report          text report of the analyses, including the exchange rate used

    If no file is accepted or the load fails, the salary table is unchanged and no analyses run.
    Every table is fully overwritten, so an interrupted run can safely be retried.
    """
    spark = warehouse.spark
    records, rate = run_concurrently(
        spark,
        lambda: _extract(source, warehouse, table),
        lambda: euro_rate(rate_responses, rate_as_of),
    )
    analyses, _ = run_concurrently(
        spark,
        lambda: _load_and_analyse(records, rate, warehouse, table),
        lambda: warehouse.replace(f"{table}_source_profile", profile_text(records)),
    )
    return analyses


def _extract(source: CsvSource, warehouse: Warehouse, table: str) -> DataFrame:
    """Return records from the accepted files, parsed once and materialized in shared storage."""
    extraction = extract(open_csv(warehouse.spark, source))
    warehouse.replace(f"{table}_rejected_files", extraction.rejected_files)
    if not extraction.n_accepted:
        raise NoAcceptedFileError(f"No file can be loaded; see {table}_rejected_files")
    logger.info("Accepted %d of %d files", extraction.n_accepted, extraction.n_files)
    return extraction.records


def _load_and_analyse(
    records: DataFrame, rate: EuroRate, warehouse: Warehouse, table: str
) -> DataFrame:
    spark = warehouse.spark
    full_name = warehouse.full_name(table)
    load = prepare_main_load(records, *SOURCE_ORDER, rate=rate)
    salaries = warehouse.replace(
        table, load.rows.drop(*SOURCE_ORDER), notes=rate.as_notes()
    )
    logger.info("Replaced %s at the %s rate %s", full_name, rate.source, rate.value)
    fence = load.fences["salary_in_usd"]
    parsed_df = parse_numeric_columns(records)
    analyses, *_ = run_concurrently(
        spark,
        lambda: _analyse(salaries, rate, warehouse, table),
        lambda: warehouse.replace(
            f"{table}_audit", build_audit_record(parsed_df, load.rows, salaries, rate)
        ),
        lambda: warehouse.replace(
            f"{table}_null_counts", nulls_by_stage(records, fence)
        ),
        lambda: warehouse.replace(f"{table}_columns", profile_table(spark, full_name)),
    )
    return analyses


def _analyse(
    salaries: DataFrame, rate: EuroRate, warehouse: Warehouse, table: str
) -> DataFrame:
    analyses = warehouse.replace(f"{table}_analyses", standard_analyses(salaries))
    write_report(build_full_report(analyses, rate), warehouse, f"{table}_report")
    return analyses
