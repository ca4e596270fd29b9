"""Structured Streaming jobs.

Each job processes the data received since its last run in the same warehouse, then returns its
output table. If `every` is set to a trigger interval, such as `"1 minute"`, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payscope.analyses.overview import aggregate_by_work_setting
from payscope.operators.frames import FINGERPRINT_COLUMNS
from payscope.sources.inputs import read_input, stream_input
from payscope.sources.warehouse import Warehouse
from payscope.streaming import aggregates, corrections, ingest, rates
from payscope.streaming.runner import MICRO_BATCH, publish_aggregate


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append cleaned, typed records from incoming CSV files to `staged_records`, exactly once."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "staged_records"
    files = stream_input(spark, data_dir, "salary_files")
    return _await_and_read(
        ingest.ingest_files(files, warehouse, table, every), warehouse, table
    )


def stream_salary_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load incoming rows into `streamed_salaries`, filtered by the stored table's outlier fence."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "streamed_salaries"
    fence = ingest.get_or_create_fence(
        read_input(spark, data_dir, "stored_salaries"), warehouse, table
    )
    raw = stream_input(spark, data_dir, "salary_rows")
    return _await_and_read(
        ingest.load_rows(raw, fence, warehouse, table, every=every), warehouse, table
    )


def stream_drop_resent(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming submissions and write them to `unique_submissions`."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "unique_submissions"
    raw = stream_input(spark, data_dir, "salary_rows")
    query = ingest.deduplicate_submissions(raw, warehouse, table, every)
    return _await_and_read(query, warehouse, table).drop(*FINGERPRINT_COLUMNS)


def stream_work_mode_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep `work_mode_figures` up to date as rows are inserted into the salary table."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "work_mode_figures"
    stats = aggregate_by_work_setting(stream_input(spark, data_dir, "stored_salaries"))
    leading_cols = ["work_setting", "n_rows"]
    stats = stats.select(*leading_cols, *stats.drop(*leading_cols).columns)
    return _await_and_read(
        publish_aggregate(stats, warehouse, table, every), warehouse, table
    )


def stream_daily_pay(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `daily_pay` by level and submission date; late rows update their event-time day."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "daily_pay"
    daily_stats = aggregates.daily_pay(stream_input(spark, data_dir, "salary_rows"))
    return _await_and_read(
        publish_aggregate(daily_stats, warehouse, table, every), warehouse, table
    )


def stream_validation_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `validation_windows`: rule violations in new rows over 24-hour sliding windows."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "validation_windows"
    windows = aggregates.validation_windows(
        stream_input(spark, data_dir, "salary_rows")
    )
    return _await_and_read(
        publish_aggregate(windows, warehouse, table, every), warehouse, table
    )


def stream_latest_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `latest_rates`: each currency's latest valid rate and consecutive failure count."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "latest_rates"
    responses = stream_input(spark, data_dir, "fx_responses")
    query = rates.track_latest_rates(responses, warehouse, table, every)
    return _await_and_read(query, warehouse, table)


def stream_rate_conversion(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `converted_salaries`: each salary in EUR at the rate as of its arrival time."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "converted_salaries"
    raw = stream_input(spark, data_dir, "salary_rows")
    responses = stream_input(spark, data_dir, "fx_responses")
    query = rates.convert_on_arrival(raw, responses, warehouse, table, every)
    return _await_and_read(query, warehouse, table).drop("received_at", "salary_in_usd")


def stream_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge incoming corrections into `live_salaries`, handling late and duplicate events."""
    warehouse = warehouse or Warehouse.trial(spark)
    table = "live_salaries"
    stored = read_input(spark, data_dir, "stored_salaries")
    change_feed = stream_input(spark, data_dir, "salary_corrections")
    query = corrections.apply_corrections(
        stored, change_feed, warehouse, table, every=every
    )
    return _await_and_read(query, warehouse, table)


def _await_and_read(
    query: StreamingQuery, warehouse: Warehouse, table: str
) -> DataFrame:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.read(table).drop(MICRO_BATCH)
