"""Null counts and dropped-row metrics for each stage of a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from payscope.functions.numbers import to_number
from payscope.loads.cleaning import (
    clean_columns,
    remove_outliers_sequentially,
    missing_as_null,
)
from payscope.operators.fences import Fence
from payscope.operators.frames import aggregate_to_rows, record
from payscope.schemas import AMOUNT_FIELDS, LOAD_FIELDS


def nulls_by_stage(raw: DataFrame, fence: Fence) -> DataFrame:
    """Count nulls and rows per main load column at the `read`, `fenced` and `final` stages."""
    df = missing_as_null(raw, LOAD_FIELDS).withColumn(
        "amount", to_number(col("salary_in_usd"))
    )
    in_bounds = fence.keeps(col("amount"))
    stage_filters = {
        "read": lit(True),
        "fenced": in_bounds,
        "final": in_bounds & ~isnull("job_title"),
    }
    counts = [
        record(
            stage=stage,
            column_name=name,
            n_null=count_if(stage_filter & isnull(name)),
            n_rows=count_if(stage_filter),
        )
        for stage, stage_filter in stage_filters.items()
        for name in LOAD_FIELDS
    ]
    return aggregate_to_rows(df, counts)


def fence_drop_counts(raw: DataFrame) -> DataFrame:
    """Return the fence and input, dropped and kept row counts for each amount column in turn."""
    input_filter, drop_counts = lit(True), []
    for name, fence in remove_outliers_sequentially(
        raw.select(*AMOUNT_FIELDS)
    ).fences.items():
        amount, bounds = col(name), fence.as_columns()
        output_filter = input_filter & fence.keeps(amount)
        drop_counts.append(
            record(
                column_name=name,
                n_in=count_if(input_filter),
                n_null=count_if(input_filter & amount.isNull()),
                **bounds,
                n_below=count_if(input_filter & (amount < bounds["lower_bound"])),
                n_above=count_if(input_filter & (amount > bounds["upper_bound"])),
                n_kept=count_if(output_filter),
            )
        )
        input_filter = output_filter
    return aggregate_to_rows(clean_columns(raw, *AMOUNT_FIELDS), drop_counts)
