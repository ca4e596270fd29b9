"""Running aggregations that work on both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, window

from payscope.functions.instants import DAY_MICROS, micros_between, utc_day
from payscope.functions.numbers import is_valid_amount
from payscope.loads.cleaning import (
    clean_columns,
    missing_as_null,
    parse_numeric_columns,
)
from payscope.quality.validation import row_violations
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import REQUIRED_FIELDS


def daily_pay(raw_df: DataFrame, rate: EuroRate = FALLBACK_RATE) -> DataFrame:
    """Compute row count, late row count and mean EUR salary by UTC submission day and level.

    A row is late if it was received more than one day after submission.
    """
    salary_usd = col("salary_in_usd")
    submitted_at = col("submitted_at")
    is_late = micros_between(submitted_at, col("received_at")) > DAY_MICROS
    return (
        clean_columns(
            raw_df, "submitted_at", "received_at", "experience_level", "salary_in_usd"
        )
        .filter(submitted_at.isNotNull() & is_valid_amount(salary_usd))
        .groupBy(utc_day(submitted_at).alias("submitted_day"), "experience_level")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            rate.convert(avg(salary_usd)).alias("avg_eur"),
        )
    )


def validation_windows(
    raw_df: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count violations of each validation rule over sliding windows on `received_at`."""
    parsed_df = parse_numeric_columns(
        missing_as_null(raw_df.select("received_at", *REQUIRED_FIELDS))
    )
    violations = row_violations(parsed_df)
    is_valid = ~violations["no_nulls"] & ~violations["positive_salary"]
    window_start = window("received_at", window_duration, slide_duration)[
        "start"
    ].alias("window_start")
    return (
        parsed_df.withColumns({**violations, "is_valid": is_valid})
        .groupBy(window_start)
        .agg(
            count("*").alias("n_rows"),
            count_if("no_nulls").alias("n_null_required"),
            count_if("positive_salary").alias("n_not_positive"),
            (count_if("is_valid") / count("*")).alias("valid_share"),
        )
    )
