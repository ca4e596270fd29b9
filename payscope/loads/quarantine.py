"""Quarantine the rows dropped by the main load so that each one can be audited."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from payscope.functions.numbers import to_number
from payscope.functions.text import is_missing
from payscope.loads.cleaning import prepare_main_load
from payscope.operators.fences import Fence
from payscope.operators.frames import with_columns_no_pushdown
from payscope.session import run_concurrently
from payscope.sources.warehouse import Warehouse


class RowReconciliationError(RuntimeError):
    """Raised when the loaded and dropped row counts do not sum to the input row count."""


def with_drop_reason(raw_df: DataFrame, fence: Fence) -> DataFrame:
    """Add the parsed USD `amount` and the first matching drop `reason` (null for valid rows)."""
    amount = col("amount")
    reason = when(is_missing(col("salary_in_usd")), "salary_missing")
    reason = reason.when(amount.isNull(), "salary_not_number")
    if fence.exists:
        reason = (
            reason.when(amount < fence.lower_bound, "below_fence")
            .when(amount > fence.upper_bound, "above_fence")
            .when(is_missing(col("job_title")), "title_missing")
        )
    else:
        reason = reason.otherwise("no_fence")
    parsed_df = with_columns_no_pushdown(
        raw_df, {"amount": to_number(col("salary_in_usd"))}
    )
    return parsed_df.withColumn("reason", reason)


def quarantine_dropped_rows(
    raw_df: DataFrame, warehouse: Warehouse, table: str
) -> DataFrame:
    """Overwrite the table with the full raw rows dropped by the main load, plus their `reason`.

    Raises `RowReconciliationError` if the dropped and loaded counts do not sum to the input count.
    """
    load = prepare_main_load(raw_df)
    flagged_df = with_drop_reason(raw_df, load.fences["salary_in_usd"])
    dropped_df = flagged_df.filter(col("reason").isNotNull()).drop("amount")
    n_dropped, n_loaded, n_read = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(table, dropped_df).count(),
        load.rows.count,
        raw_df.count,
    )
    if n_loaded + n_dropped != n_read:
        raise RowReconciliationError(
            f"Read {n_read} rows, loaded {n_loaded} and dropped {n_dropped}"
        )
    return warehouse.read(table)
