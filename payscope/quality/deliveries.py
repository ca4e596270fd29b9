"""Batch quality checks: row previews, type inference, salary drift and duplicate detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, row_number, when

from payscope.functions.numbers import is_valid_amount, is_integer_text, to_number
from payscope.loads.cleaning import clean_columns, missing_as_null
from payscope.operators.frames import fingerprint, alias_columns
from payscope.operators.group_percentiles import group_percentiles
from payscope.operators.ordered import first_value, running_sum, with_window_scans
from payscope.operators.percentiles import column_percentiles
from payscope.operators.skew import find_hot_keys
from payscope.schemas import LOAD_FIELDS, NUMERIC_FIELDS, SOURCE_FIELDS
from payscope.session import run_concurrently

# Deduplication key: timestamped rows with the same raw values in all these fields are duplicates.
SUBMISSION_FIELDS = ("submitted_at", *SOURCE_FIELDS)


def preview_batches(raw: DataFrame, n: int = 3) -> DataFrame:
    """Return the first `n` raw rows of each batch, with the batch's row count.

    Spark applies the limit in every task before the shuffle, so large batches cost no more.
    """
    row_num = row_number().over(Window.partitionBy("batch_id").orderBy("row_id"))
    batch_sizes = raw.groupBy("batch_id").agg(count("*").alias("batch_rows"))
    preview = (
        raw.withColumn("place", row_num)
        .filter(col("place") <= n)
        .join(batch_sizes, "batch_id")
    )
    return missing_as_null(
        preview.select("batch_id", "place", "row_id", "batch_rows", *LOAD_FIELDS)
    )


def infer_column_types(raw: DataFrame) -> DataFrame:
    """Infer each numeric column's type per batch and report its first non-numeric value.

    The type is `empty`, `text`, `integer` or `float`. A column with missing values is never
    `integer`, because a non-nullable integer column cannot represent them.
    """
    text = col("text")
    invalid_value = col("offender")
    unpivoted = raw.unpivot(
        ["batch_id", "row_id"], list(NUMERIC_FIELDS), "column_name", "text"
    )
    # Group by the invalid value so that the full scan needs only numeric aggregates.
    type_counts = (
        missing_as_null(unpivoted, ["text"])
        .withColumn("offender", when(to_number(text).isNull(), text))
        .groupBy("batch_id", "column_name", invalid_value)
        .agg(
            count("*").alias("n_rows"),
            count(text).alias("n_values"),
            count_if(is_integer_text(text)).alias("n_integers"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    n_non_numeric = F.sum(when(invalid_value.isNotNull(), col("n_rows")).otherwise(0))
    inferred_type = (
        when(F.sum("n_values") == 0, "empty")
        .when(n_non_numeric > 0, "text")
        .when(F.sum("n_integers") == F.sum("n_rows"), "integer")
        .otherwise("float")
    )
    first_invalid = min_by(
        invalid_value, when(invalid_value.isNotNull(), col("first_row_id"))
    )
    return type_counts.groupBy("batch_id", "column_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("n_values").alias("n_values"),
        n_non_numeric.alias("n_not_number"),
        first_invalid.alias("first_offender"),
    )


def detect_pay_drift(
    raw: DataFrame, stored: DataFrame, factor: float = 2.0, min_values: int = 20
) -> DataFrame:
    """Compare each batch's median salary to the stored median and flag drift beyond `factor`."""
    usd = col("salary_in_usd")
    ratio = col("ratio")
    amounts = clean_columns(raw, "batch_id", "salary_in_usd").withColumn(
        "salary_in_usd", when(is_valid_amount(usd), usd)
    )
    (stored_median,), batch_medians = run_concurrently(
        raw.sparkSession,
        lambda: column_percentiles(stored.filter(usd > 0), "salary_in_usd", [0.5]),
        lambda: group_percentiles(
            amounts, ["batch_id"], "salary_in_usd", {"median_usd": 0.5}
        ),
    )
    has_drifted = (col("n_values") >= min_values) & (
        (ratio < 1 / factor) | (ratio > factor)
    )
    return (
        batch_medians.drop("mean")
        .withColumn("ratio", col("median_usd") / lit(stored_median).cast("double"))
        .withColumn("drifted", has_drifted.eqNullSafe(True))
    )


def find_duplicate_submissions(raw: DataFrame) -> DataFrame:
    """Return duplicate submissions, each with its occurrence number and the first arrival's IDs.

    Rows without `submitted_at` are never duplicates, since two people may report the same salary.
    """
    arrival_order = ["received_at", "row_id"]
    timestamped = raw.filter(col("submitted_at").isNotNull())
    # Using a fingerprint instead of the eleven string columns cuts the shuffle size to a quarter.
    keys = {**fingerprint(SUBMISSION_FIELDS), "submitted_at": col("submitted_at")}
    ranked = with_window_scans(
        timestamped.select(*alias_columns(keys), *arrival_order, "batch_id"),
        keys=list(keys),
        order=arrival_order,
        scans={
            "copy_no": running_sum(lit(1)),
            "first_row_id": first_value(col("row_id")),
            "first_batch_id": first_value(col("batch_id")),
        },
        hot=find_hot_keys(timestamped, ["submitted_at"]),
    )
    duplicates = ranked.filter(col("copy_no") > 1)
    return duplicates.select(
        "row_id", "batch_id", "first_row_id", "first_batch_id", "copy_no"
    )
