"""Build an analysis-ready table from raw deliveries, recording an outcome for every row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from payscope.functions.numbers import is_valid_amount
from payscope.functions.text import is_missing
from payscope.loads.cleaning import clean_text, parse_numeric_columns
from payscope.operators.fences import Fence
from payscope.operators.frames import null_safe_join, union_all
from payscope.quality.deliveries import detect_pay_drift, find_duplicate_submissions
from payscope.quality.recovery import recover_salaries
from payscope.quality.repair import standardize
from payscope.rates.conversion import convert_as_of
from payscope.rates.responses import EURO, usable_rates
from payscope.schemas import LOAD_FIELDS
from payscope.session import run_concurrently
from payscope.sources.scratch import materialize, materialize_with_metrics
from payscope.sources.warehouse import Warehouse
from payscope.titles.counts import title_counts
from payscope.titles.families import assign_families

_CURATED_COLUMNS = (
    "job_title",
    "job_family",
    "experience_level",
    "work_setting",
    "salary_in_usd",
    "recovered",
    "salary_in_eur",
)


class RowCountMismatchError(RuntimeError):
    """The loaded and quarantined row counts do not sum to the input row count."""


@dataclass(frozen=True)
class CurationSources:
    """The raw rows and the reference tables used to validate and enrich them."""

    raw: DataFrame
    stored: DataFrame
    responses: DataFrame
    aliases: DataFrame
    keywords: DataFrame


def build_curated(
    sources: CurationSources, warehouse: Warehouse, table: str
) -> DataFrame:
    """Overwrite the table with valid rows and `<table>_quarantine` with the rejected raw rows.

    Returns each `row_id` with its curated values, if any, and the first matching outcome:

        copy        duplicate of an earlier submission
        drifted     the batch's salaries have drifted from those in the stored table
        no_salary   no finite, positive salary, even after recovery
        incomplete  missing job title or experience level
        outlier     salary outside the bounds computed from rows that passed the checks above
        loaded      standardized, assigned a job family, and converted to EUR as of submission

    Both tables are fully overwritten, and only if their row counts reconcile with the input.
    """
    spark = warehouse.spark
    is_loaded = col("outcome") == "loaded"
    classified_df, families, rates = run_concurrently(
        spark,
        lambda: _classify_rows(sources.raw, sources.stored),
        lambda: materialize(
            assign_families(title_counts(sources.raw), sources.keywords)
        ),
        lambda: materialize(usable_rates(sources.responses, EURO)),
    )
    converted_df = convert_as_of(classified_df.filter(is_loaded), "submitted_at", rates)
    passthrough_columns = "job_title", "salary_in_usd", "recovered", "salary_in_eur"
    standardized_df = clean_text(
        standardize(converted_df, sources.aliases, *passthrough_columns), ["job_title"]
    )
    curated_df = null_safe_join(
        standardized_df, families, ["job_title"], "left"
    ).select("row_id", *_CURATED_COLUMNS)
    quarantine_df = sources.raw.join(
        classified_df.filter(~is_loaded).select("row_id", "outcome"), "row_id"
    )
    (curated_df, curated_metrics), (quarantine_df, quarantine_metrics), n_read = (
        run_concurrently(
            spark,
            lambda: materialize_with_metrics(curated_df, n=count("*")),
            lambda: materialize_with_metrics(quarantine_df, n=count("*")),
            sources.raw.count,
        )
    )
    if curated_metrics["n"] + quarantine_metrics["n"] != n_read:
        raise RowCountMismatchError(
            f"Of {n_read} rows, {curated_metrics['n']} load and {quarantine_metrics['n']} do not"
        )
    quarantine_df = warehouse.replace(f"{table}_quarantine", quarantine_df).select(
        "row_id", "outcome"
    )
    curated_df = warehouse.replace(table, curated_df).withColumn(
        "outcome", lit("loaded")
    )
    return union_all(quarantine_df, curated_df)


def _classify_rows(raw_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return each row's load columns with its resolved salary, `recovered` flag and `outcome`."""
    duplicates, drifted_batches, recovered_salaries = run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(
            find_duplicate_submissions(raw_df).select("row_id", "copy_no")
        ),
        lambda: materialize(
            detect_pay_drift(raw_df, baseline_df)
            .filter("drifted")
            .select("batch_id", "drifted")
        ),
        lambda: materialize(
            recover_salaries(raw_df).select("row_id", "recovered_usd").dropna()
        ),
    )
    amount = coalesce("salary_in_usd", "recovered_usd")
    is_incomplete = is_missing(col("job_title")) | is_missing(col("experience_level"))
    outcome = (
        when(isnotnull("copy_no"), "copy")
        .when(col("drifted"), "drifted")
        .when(~is_valid_amount(amount).eqNullSafe(True), "no_salary")
        .when(is_incomplete, "incomplete")
    )
    classified_df = materialize(
        parse_numeric_columns(raw_df, ["salary_in_usd"])
        .join(drifted_batches, "batch_id", "left")
        .join(duplicates, "row_id", "left")
        .join(recovered_salaries, "row_id", "left")
        .withColumns({"salary_in_usd": amount, "recovered": isnotnull("recovered_usd")})
        .select(
            "row_id",
            "submitted_at",
            *LOAD_FIELDS,
            "recovered",
            outcome.alias("outcome"),
        )
    )
    fence = Fence.of(classified_df.filter(isnull("outcome")), "salary_in_usd")
    outlier_outcome = when(fence.keeps(col("salary_in_usd")), "loaded").otherwise(
        "outlier"
    )
    return classified_df.withColumn("outcome", coalesce("outcome", outlier_outcome))
