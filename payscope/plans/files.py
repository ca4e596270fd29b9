"""CSV ingestion jobs. Set `csv_path` to read a file or directory instead of the input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from payscope.session import run_concurrently
from payscope.sources.csv_files import open_blocks, open_csv
from payscope.sources.csv_records import FULL_LAYOUT, check_files, extract
from payscope.sources.inputs import resolve_csv_source, read_input
from payscope.sources.warehouse import Warehouse


def csv_file_check(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Check that each file is readable, has the required columns and its records match the header."""
    return check_files(open_csv(spark, resolve_csv_source(spark, data_dir, csv_path)))


def csv_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Extract the four load columns from each file by header name, and write `rejected_files`."""
    result = extract(open_csv(spark, resolve_csv_source(spark, data_dir, csv_path)))
    (warehouse or Warehouse.trial(spark)).replace(
        "rejected_files", result.rejected_files
    )
    return result.records


def csv_extract_all_columns(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load files with differing headers into `csv_records`, using the full source schema."""
    warehouse = warehouse or Warehouse.trial(spark)
    result = extract(
        open_csv(spark, resolve_csv_source(spark, data_dir, csv_path)), FULL_LAYOUT
    )
    records_df, _ = run_concurrently(
        spark,
        lambda: warehouse.replace("csv_records", result.records),
        lambda: warehouse.replace("csv_records_rejected_files", result.rejected_files),
    )
    return records_df


def export_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract the load columns from exports stored as binary blocks, and write `rejected_exports`."""
    extension = when(col("gz_suffix"), ".csv.gz").otherwise(".csv")
    files_df = read_input(spark, data_dir, "export_files")
    files_df = files_df.withColumn("file_name", concat("file_id", extension))
    result = extract(
        open_blocks(files_df, read_input(spark, data_dir, "export_blocks"))
    )
    (warehouse or Warehouse.trial(spark)).replace(
        "rejected_exports", result.rejected_files
    )
    return result.records
