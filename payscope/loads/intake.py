"""Ingest CSV files into the landing table, then validate and load them into the declared table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from payscope.loads import declared, gated
from payscope.loads.ledger import last_load_no
from payscope.operators.ordered import running_sum, with_window_scans
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import LOAD_NO, SALARY_TABLE_COLUMNS, SOURCE_FIELDS
from payscope.session import run_concurrently
from payscope.sources.csv_files import CsvSource, open_csv
from payscope.sources.csv_records import FULL_LAYOUT, extract
from payscope.sources.scratch import materialize
from payscope.sources.warehouse import Warehouse

LANDED_TABLE = "landed_rows"

_LINEAGE_COLUMNS = ("batch_id", "row_id")


def land_files(
    source: CsvSource, warehouse: Warehouse, table: str = LANDED_TABLE
) -> DataFrame:
    """Append raw salary records from unprocessed files to the landing table and return the table.

    Each file is a batch. `row_id` increments across files, ordered by arrival time and file ID.
    The `<table>_files` manifest lists every file, with a reason if it was rejected. The manifest
    is written last, so rows from an interrupted run are overwritten by the next run.
    """
    manifest_table = f"{table}_files"
    load_no = last_load_no(warehouse, manifest_table) + 1
    manifest_df = warehouse.read(manifest_table) if load_no > 1 else None
    extracted = extract(
        open_csv(warehouse.spark, source, skip=manifest_df), FULL_LAYOUT
    )
    if manifest_df is not None and not extracted.n_files:
        return warehouse.read(table).filter(col(LOAD_NO) < load_no)
    n_landed = (
        0
        if manifest_df is None
        else manifest_df.agg(F.sum("n_records")).first()[0] or 0
    )
    scans = {"n_through": running_sum(col("n_records"))}
    files_df = with_window_scans(
        extracted.counted_files.drop("header"), [], ["arrived_at", "file_id"], scans
    )
    files_df = materialize(files_df)
    row_id = n_landed + col("n_through") - col("n_records") + col("record_no")
    records_df = extracted.records.join(files_df, "file_id").select(
        row_id.alias("row_id"),
        col("file_id").alias("batch_id"),
        col("arrived_at").alias("received_at"),
        lit(None).cast("timestamp").alias("submitted_at"),
        *SOURCE_FIELDS,
    )
    warehouse.put_partition(table, records_df, LOAD_NO, load_no)
    warehouse.put_partition(
        manifest_table, files_df.drop("n_through"), LOAD_NO, load_no
    )
    return warehouse.read(table)


def ingest_deliveries(
    source: CsvSource,
    initial_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    rate: EuroRate = FALLBACK_RATE,
) -> DataFrame:
    """Land new files and append valid batches to the table, which is seeded from `initial_df`.

    Appended rows keep their `batch_id` and `row_id`. Batch validation results are written to
    `<table>_verdicts`, and rows that violate the schema to `<table>_set_aside`. Each landing
    partition is loaded under the same load number, so a run first processes any partitions left
    pending by an interrupted run.
    """
    seed_df = initial_df.withColumns(
        {name: lit(None).cast("bigint") for name in _LINEAGE_COLUMNS}
    )
    landed_df, _ = run_concurrently(
        warehouse.spark,
        lambda: land_files(source, warehouse),
        lambda: declared.init_appendable_table(seed_df, warehouse, table),
    )
    last_landed_no = last_load_no(warehouse, f"{LANDED_TABLE}_files")
    for load_no in range(last_load_no(warehouse, table) + 1, last_landed_no + 1):
        raw_df = declared.with_raw_amount(landed_df.filter(col(LOAD_NO) == load_no))
        valid_df = gated.apply_quality_gate(
            raw_df, warehouse, table, load_no, "row_id", "written_usd"
        )
        rows = declared.DeclaredRows.of(valid_df, rate)
        first_id = declared.next_id(warehouse, table)
        declared.write_declared_partition(
            rows, first_id, warehouse, table, load_no, *_LINEAGE_COLUMNS
        )
    return warehouse.read(table).select(
        "id", *_LINEAGE_COLUMNS, *SALARY_TABLE_COLUMNS[1:]
    )
