"""Readers for input tables, each a `<name>.parquet` file or directory in the data directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.skew import repartition_if_small
from payscope.schemas import STREAM_SCHEMAS

BATCH_BYTES_SETTING = "spark.payscope.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 2**30


def _input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark matches the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema stored in its files. Raise if it does not exist."""
    return spark.read.parquet(_input_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if small so expensive per-row work uses all cores."""
    return repartition_if_small(read_input(spark, data_dir, name))


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with size-limited micro-batches."""
    # The file stream source accepts a directory or a glob but not a single file, so use a glob.
    pattern = (
        escape_glob(_input_path(data_dir, name)).removesuffix("parquet") + "{parquet}"
    )
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(STREAM_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def resolve_csv_source(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame | str:
    """Return `csv_path` if given, otherwise the `salary_files` table of raw file contents."""
    return csv_path or read_input(spark, data_dir, "salary_files")
