"""Jobs that profile, validate and repair salary data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payscope.loads import cleaning
from payscope.quality import (
    deliveries,
    outliers,
    profile,
    recovery,
    repair,
    repeated_fence,
    sampling,
    stages,
    validation,
)
from payscope.schemas import NUMERIC_FIELDS
from payscope.sources.inputs import read_input
from payscope.sources.warehouse import Warehouse


def source_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile each text column: size, missing count, distinct count and most frequent value.

    The names and types of all columns are written to `source_columns`.
    """
    raw_df = read_input(spark, data_dir, "salary_rows")
    (warehouse or Warehouse.trial(spark)).replace(
        "source_columns", profile.describe_schema(raw_df)
    )
    return profile.profile_text(raw_df)


def profile_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column: mean, spread, min, max, exact quartiles and parse failures."""
    return profile.describe_numeric_columns(read_input(spark, data_dir, "salary_rows"))


def loaded_table_columns(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Report the name, type and completeness of each column in a catalog table.

    If `table` is omitted, the stored salaries are registered as a temporary view and profiled.
    """
    if table is None:
        table = "payscope_stored_salaries"
        read_input(spark, data_dir, "stored_salaries").createOrReplaceTempView(table)
    return profile.profile_table(spark, table)


def validate_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation rules on the raw, cleaned and stored data."""
    datasets = validation.load_stages(read_input(spark, data_dir, "salary_rows"))
    datasets["stored"] = read_input(spark, data_dir, "stored_salaries")
    return validation.validate_datasets(datasets)


def missing_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in the raw data, after outlier filtering and in the final load."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    outlier_bounds = cleaning.prepare_main_load(raw_df).fences["salary_in_usd"]
    return stages.nulls_by_stage(raw_df, outlier_bounds).filter(col("n_null") > 0)


def sequential_fence_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report percentiles, bounds and drop counts for the two outlier filters, applied in sequence."""
    return stages.fence_drop_counts(read_input(spark, data_dir, "salary_rows"))


def clean_text_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = cleaning.DESCRIPTIVE_FIELDS,
) -> DataFrame:
    """Trim and lowercase text columns without dropping rows. Missing columns are skipped."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    existing_cols = [name for name in columns if name in raw_df.columns]
    return cleaning.clean_text(raw_df, columns).select("row_id", *existing_cols)


def coerce_numbers(
    spark: SparkSession, data_dir: str, strict_years: bool = False
) -> DataFrame:
    """Parse amounts as numbers and years as integers. Unparseable values become null."""
    raw_df = read_input(spark, data_dir, "salary_rows").select(
        "row_id", *NUMERIC_FIELDS
    )
    return cleaning.parse_numeric_columns(raw_df, strict_years=strict_years)


def batch_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each batch."""
    return deliveries.preview_batches(read_input(spark, data_dir, "salary_rows"))


def column_types_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each numeric column's type per batch, to find sources that send numbers as text."""
    return deliveries.infer_column_types(read_input(spark, data_dir, "salary_rows"))


def batch_pay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches whose median pay drifts from the stored table's, e.g. due to monthly amounts."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    return deliveries.detect_pay_drift(
        raw_df, read_input(spark, data_dir, "stored_salaries")
    )


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate submissions that an append would double-count."""
    return deliveries.find_duplicate_submissions(
        read_input(spark, data_dir, "salary_rows")
    )


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries that are outliers within their job title and experience level."""
    return outliers.find_peer_outliers(read_input(spark, data_dir, "salary_rows"))


def usd_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with inconsistent USD and local currency amounts, such as unconverted pay."""
    return outliers.find_conversion_mismatches(
        read_input(spark, data_dir, "salary_rows")
    )


def fence_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter outliers iteratively within each job title until no more rows are dropped."""
    return repeated_fence.iterate_fences(read_input(spark, data_dir, "salary_rows"))


def standardize_levels_and_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map source-specific experience levels and work settings to their canonical values."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    return repair.standardize(raw_df, read_input(spark, data_dir, "value_aliases"))


def recover_unreadable_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover unparseable USD salaries from their raw text or the local currency amount."""
    raw_df = read_input(spark, data_dir, "salary_rows")
    return recovery.mark_plausible(recovery.recover_salaries(raw_df), raw_df)


def impute_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unparseable salaries with the median of the closest peer group."""
    return repair.impute_salaries(read_input(spark, data_dir, "salary_rows"))


def stratified_review_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample stratified by level and work setting, with weights."""
    stored_df = read_input(spark, data_dir, "stored_salaries").drop("salary_in_usd")
    return sampling.stratified_sample(stored_df, size=size, seed=seed)
