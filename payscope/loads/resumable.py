"""Load CSV files incrementally, processing each file exactly once.

Each run writes its rows and then its ledger entries, both partitioned by run number. The run
number is one more than the latest in the ledger, so if a run fails before writing the ledger, the
next run reuses its number and overwrites any rows it wrote.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from payscope.loads.cleaning import clean_columns
from payscope.loads.gated import with_loaded_totals
from payscope.loads.ledger import last_load_no
from payscope.operators.fences import with_group_fence
from payscope.operators.frames import null_safe_join, union_all
from payscope.operators.skew import hot_keys_by_size
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import LOAD_FIELDS
from payscope.sources.csv_files import FILE_COLUMNS, CsvSource, open_csv
from payscope.sources.csv_records import ExtractResult, extract
from payscope.sources.scratch import materialize
from payscope.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_NO = "run_no"


def load_new_files(
    source: CsvSource, warehouse: Warehouse, table: str, rate: EuroRate = FALLBACK_RATE
) -> DataFrame:
    """Load the files not yet recorded in `<table>_ledger` and return the full ledger.

    A file's outcome is `rejected`, `duplicate` (same content as an earlier file) or `loaded`.
    Outlier bounds are computed separately for each loaded file.
    """
    ledger_table = f"{table}_ledger"
    run_no = last_load_no(warehouse, ledger_table) + 1
    ledger_df = warehouse.read(ledger_table) if run_no > 1 else None
    extracted = extract(
        open_csv(warehouse.spark, source, skip=ledger_df), file_details=["digest"]
    )
    logger.info("Run %d found %d new files", run_no, extracted.n_files)
    if extracted.n_files or ledger_df is None:
        entries_df = materialize(_build_ledger_entries(extracted, ledger_df, run_no))
        warehouse.put_partition(
            table, _rows_to_load(extracted.records, entries_df, rate), RUN_NO, run_no
        )
        loaded_df = warehouse.read(table).filter(col(RUN_NO) == run_no)
        entries_df = with_loaded_totals(entries_df, loaded_df, "file_id")
        warehouse.put_partition(ledger_table, entries_df, RUN_NO, run_no)
    return warehouse.read(ledger_table)


def _build_ledger_entries(
    extracted: ExtractResult, ledger_df: DataFrame | None, run_no: int
) -> DataFrame:
    """Build one ledger entry per new file, without the loaded totals."""
    files_df = extracted.files.withColumn(RUN_NO, lit(run_no))
    if ledger_df is not None:
        files_df = union_all(files_df, ledger_df)
    earliest_file_id = F.min(struct(RUN_NO, "arrived_at", "file_id"))["file_id"]
    originals_df = files_df.groupBy("digest").agg(earliest_file_id.alias("original"))
    outcome = (
        when(col("reason").isNotNull(), "rejected")
        .when(col("original") != col("file_id"), "duplicate")
        .otherwise("loaded")
    )
    return null_safe_join(
        extracted.counted_files, originals_df, ["digest"], "inner"
    ).select(
        *FILE_COLUMNS,
        "digest",
        outcome.alias("outcome"),
        "reason",
        when(outcome == "duplicate", col("original")).alias("duplicate_of"),
        when(outcome == "loaded", col("n_records")).otherwise(0).alias("n_records"),
    )


def _rows_to_load(
    records_df: DataFrame, entries_df: DataFrame, rate: EuroRate
) -> DataFrame:
    duplicates_df = entries_df.filter(col("outcome") == "duplicate")
    records_df = records_df.join(duplicates_df, "file_id", "left_anti")
    cleaned_df = clean_columns(records_df, "file_id", "record_no", *LOAD_FIELDS)
    hot_keys = hot_keys_by_size(entries_df, ["file_id"], col("n_records"))
    return (
        with_group_fence(cleaned_df, ["file_id"], "salary_in_usd", hot_keys)
        .filter(col("in_fence") & col("job_title").isNotNull())
        .select(
            *cleaned_df.columns,
            rate.convert(col("salary_in_usd")).alias("salary_in_eur"),
        )
    )
