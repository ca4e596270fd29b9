"""Load each batch independently, subject to a data quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every

from payscope.functions.text import is_missing
from payscope.loads.cleaning import (
    clean_columns,
    parse_numeric_columns,
    drop_missing_titles,
)
from payscope.loads.ledger import Ledger, last_load_no
from payscope.operators.fences import with_group_fence
from payscope.operators.frames import require_columns
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import LOAD_FIELDS, LOAD_NO, REQUIRED_FIELDS
from payscope.session import run_concurrently
from payscope.sources.warehouse import Warehouse

_COUNTS = ("n_read", "n_kept", "n_null_level", "n_not_positive")


def validate_batches(raw_df: DataFrame) -> DataFrame:
    """Return each batch's outlier bounds, row counts, violation counts and `passed` flag.

    Only rows that have a title and fall within the bounds are checked. A batch passes if none of
    them has a missing experience level or a non-positive salary.
    """
    require_columns(raw_df, ["batch_id", *REQUIRED_FIELDS])
    flagged_df = raw_df.select(
        "batch_id",
        "salary_in_usd",
        (~is_missing(col("job_title"))).alias("has_title"),
        (~is_missing(col("experience_level"))).alias("has_level"),
    )
    is_retained = col("in_fence") & col("has_title")
    return (
        with_group_fence(
            parse_numeric_columns(flagged_df), ["batch_id"], "salary_in_usd"
        )
        .groupBy("batch_id", "lower_bound", "upper_bound")
        .agg(
            count("*").alias("n_read"),
            count_if(is_retained).alias("n_kept"),
            count_if(is_retained & ~col("has_level")).alias("n_null_level"),
            count_if(is_retained & (col("salary_in_usd") <= 0)).alias("n_not_positive"),
        )
        .withColumn("passed", (col("n_null_level") == 0) & (col("n_not_positive") == 0))
    )


def apply_quality_gate(
    raw_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    load_no: int,
    *extra_columns: str,
) -> DataFrame:
    """Write validation results to `<table>_verdicts` and return the cleaned rows that pass."""
    warehouse.put_partition(
        f"{table}_verdicts", validate_batches(raw_df), LOAD_NO, load_no
    )
    validation_df = warehouse.read(f"{table}_verdicts").filter(col(LOAD_NO) == load_no)
    columns = [
        "batch_id",
        *extra_columns,
        *(name for name in LOAD_FIELDS if name in raw_df.columns),
    ]
    return (
        clean_columns(drop_missing_titles(raw_df), *columns)
        .join(validation_df.filter("passed"), "batch_id")
        .filter(col("salary_in_usd").between(col("lower_bound"), col("upper_bound")))
        .select(*columns)
    )


def load_valid_batches(
    raw_df: DataFrame, warehouse: Warehouse, table: str, rate: EuroRate = FALLBACK_RATE
) -> DataFrame:
    """Append new valid batches and return the validation results and loaded totals of all batches.

    Rows validated by an earlier load are skipped. Late-arriving rows are validated separately
    from the rest of their batch; its counts are summed, and it passes only if every part passes.
    """
    ledger = Ledger(warehouse, table, last_load_no(warehouse, table))
    if (new_df := ledger.new_rows(raw_df)) is not None:
        valid_df, _ = run_concurrently(
            warehouse.spark,
            lambda: apply_quality_gate(
                new_df, warehouse, table, ledger.next_no, "row_id"
            ),
            lambda: ledger.record(new_df),
        )
        converted_df = valid_df.withColumn(
            "salary_in_eur", rate.convert(col("salary_in_usd"))
        )
        warehouse.put_partition(table, converted_df, LOAD_NO, ledger.next_no)
    validation_df = (
        warehouse.read(f"{table}_verdicts")
        .filter(col(LOAD_NO) <= last_load_no(warehouse, table))
        .groupBy("batch_id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            every("passed").alias("passed"),
        )
    )
    return with_loaded_totals(validation_df, warehouse.read(table), "batch_id")


def with_loaded_totals(
    batches_df: DataFrame, loaded_df: DataFrame, join_key: str
) -> DataFrame:
    """Add each batch's loaded row count (`n_loaded`) and `total_eur`, defaulting to zero."""
    totals_df = loaded_df.groupBy(join_key).agg(
        count("*").alias("n_loaded"), F.sum("salary_in_eur").alias("total_eur")
    )
    return batches_df.join(totals_df, join_key, "left").fillna(
        0, ["n_loaded", "total_eur"]
    )
