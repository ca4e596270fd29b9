"""Streaming ingestion jobs that append incoming files and rows to tables."""

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from payscope.functions.text import as_written, cleaned, is_missing
from payscope.loads.cleaning import clean_columns
from payscope.loads.quarantine import with_drop_reason
from payscope.operators.fences import Fence
from payscope.operators.frames import fingerprint, create_literal_df, alias_columns
from payscope.quality.deliveries import SUBMISSION_FIELDS
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import LOAD_FIELDS
from payscope.session import run_concurrently
from payscope.sources.csv_files import parse_texts
from payscope.sources.csv_records import extract
from payscope.sources.warehouse import Warehouse
from payscope.streaming.runner import (
    append_batch,
    append_deduplicated,
    create_batch_partitioned_table,
    start_stream,
)

_LOAD_COLUMNS = "job_title string, salary_in_usd double, experience_level string, work_setting string"


def ingest_files(
    files_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Parse incoming CSV files and append the cleaned, typed records to a staging table.

    Files that yield no records are logged in `<table>_rejected_files`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        extracted = extract(parse_texts(batch_df))
        staged_df = clean_columns(
            extracted.records, "file_id", "record_no", *LOAD_FIELDS
        )
        rejected_df = extracted.rejected_files
        _write_batch_tables(
            warehouse,
            batch_id,
            {table: staged_df, f"{table}_rejected_files": rejected_df},
        )

    create_batch_partitioned_table(
        warehouse, table, f"file_id bigint, record_no bigint, {_LOAD_COLUMNS}"
    )
    return start_stream(files_df, write_batch, warehouse, table, every)


def get_or_create_fence(
    salaries_df: DataFrame, warehouse: Warehouse, table: str
) -> Fence:
    """Load salary outlier bounds from `<table>_fence`, computing and saving them on the first run."""
    fence_table = f"{table}_fence"
    if warehouse.exists(fence_table):
        return Fence(**warehouse.read(fence_table).first().asDict())
    fence = Fence.of(salaries_df, "salary_in_usd")
    schema = ", ".join(f"{name}: double" for name in vars(fence))
    warehouse.replace(
        fence_table, create_literal_df(warehouse.spark, [astuple(fence)], schema)
    )
    return fence


def load_rows(
    raw_df: DataFrame,
    fence: Fence,
    warehouse: Warehouse,
    table: str,
    rate: EuroRate = FALLBACK_RATE,
    every: str | None = None,
) -> StreamingQuery:
    """Clean, convert to EUR and append incoming rows that are valid and within the outlier bounds.

    Rejected rows are written to `<table>_quarantine` with all original columns and a `reason`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_reason = when(is_missing(col("experience_level")), "level_missing")
        invalid_reason = invalid_reason.when(col("amount") <= 0, "salary_not_positive")
        flagged_df = with_drop_reason(batch_df, fence).withColumn(
            "reason", coalesce("reason", invalid_reason)
        )
        valid_df = flagged_df.filter(isnull("reason")).select(
            "row_id",
            cleaned(col("job_title")).alias("job_title"),
            col("amount").alias("salary_in_usd"),
            cleaned(col("experience_level")).alias("experience_level"),
            as_written(col("work_setting")).alias("work_setting"),
            rate.convert(col("amount")).alias("salary_in_eur"),
        )
        rejected_df = flagged_df.filter(~isnull("reason")).drop("amount")
        _write_batch_tables(
            warehouse, batch_id, {table: valid_df, f"{table}_quarantine": rejected_df}
        )

    create_batch_partitioned_table(
        warehouse, table, f"row_id bigint, {_LOAD_COLUMNS}, salary_in_eur double"
    )
    return start_stream(raw_df, write_batch, warehouse, table, every)


def deduplicate_submissions(
    raw_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Append each submission once, regardless of how late its duplicates arrive.

    Rows with a null `submitted_at` are never duplicates. The rest are deduplicated by timestamp and
    fingerprint. Partial aggregation removes duplicates within each task before the shuffle, which
    a streaming `dropDuplicates` would not do.
    """
    columns = ["row_id", *SUBMISSION_FIELDS]
    fingerprint_cols = fingerprint(SUBMISSION_FIELDS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        undated_row_id = when(isnull("submitted_at"), col("row_id"))
        submissions_df = (
            batch_df.groupBy(*SUBMISSION_FIELDS, undated_row_id)
            .agg(F.min("row_id").alias("row_id"))
            .select(*columns, *alias_columns(fingerprint_cols))
        )
        append_deduplicated(
            submissions_df,
            ["submitted_at", *fingerprint_cols],
            warehouse,
            table,
            batch_id,
        )

    create_batch_partitioned_table(
        warehouse,
        table,
        raw_df.select(*columns, *alias_columns(fingerprint_cols)).schema.toDDL(),
    )
    return start_stream(raw_df.select(*columns), write_batch, warehouse, table, every)


def _write_batch_tables(
    warehouse: Warehouse, batch_id: int, dfs_by_table: dict[str, DataFrame]
) -> None:
    write_tasks = [
        partial(append_batch, warehouse, table, df, batch_id)
        for table, df in dfs_by_table.items()
    ]
    run_concurrently(warehouse.spark, *write_tasks)
