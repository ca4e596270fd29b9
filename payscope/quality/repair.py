"""Standardize labels and impute salaries so rows are not misgrouped or dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from payscope.functions.labels import level_rank
from payscope.functions.numbers import is_valid_amount
from payscope.functions.text import cleaned
from payscope.loads.cleaning import clean_columns, clean_text, missing_as_null
from payscope.operators.frames import null_safe_join, record
from payscope.operators.group_percentiles import group_percentiles
from payscope.operators.percentiles import column_percentiles
from payscope.operators.skew import find_hot_keys
from payscope.session import run_concurrently
from payscope.sources.scratch import materialize_with_metrics

# Peer groups used for median imputation, most specific first.
_DONOR_GROUPS = {
    "title_level": ["job_title", "experience_level"],
    "title": ["job_title"],
}


def standardize(
    raw: DataFrame, aliases: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Map source-specific experience level and work setting labels to standard values.

    Aliases are matched on cleaned text. If one maps to several standard values, the first in code
    point order is used. Unmatched levels are cleaned and unmatched settings keep their raw value.
    `passthrough_cols` are returned unchanged.
    """
    df = raw.select("row_id", "experience_level", "work_setting", *passthrough_cols)
    df = missing_as_null(clean_text(df, ["experience_level"]), ["work_setting"])
    level = col("experience_level")
    setting = col("work_setting")
    for field, join_key in (
        ("experience_level", level),
        ("work_setting", cleaned(setting)),
    ):
        alias_lookup = (
            aliases.filter(col("field_name") == field)
            .groupBy(cleaned(col("spelling")).alias("spelling"))
            .agg(F.min("standard_value").alias(f"standard_{field}"))
        )
        df = null_safe_join(
            df.withColumn("spelling", join_key), alias_lookup, ["spelling"], "left"
        )
    new_level = col("standard_experience_level")
    new_setting = col("standard_work_setting")
    return df.select(
        "row_id",
        coalesce(new_level, level).alias("experience_level"),
        new_level.isNotNull().alias("level_matched"),
        level_rank(coalesce(new_level, level)).alias("level_rank"),
        coalesce(new_setting, setting).alias("work_setting"),
        new_setting.isNotNull().alias("setting_matched"),
        *passthrough_cols,
    )


def impute_salaries(raw: DataFrame, min_donors: int = 5) -> DataFrame:
    """Impute missing or unparseable USD salaries with a peer group median.

    The `basis` is the first group with at least `min_donors` donors: same title and level, then
    same title. The fallback is all donors. Donors are rows with a finite, positive amount.
    """
    usd = col("salary_in_usd")
    df = clean_columns(raw, "row_id", "job_title", "experience_level", "salary_in_usd")
    df, metrics = materialize_with_metrics(df, n_donors=count_if(is_valid_amount(usd)))
    donors = df.filter(is_valid_amount(usd))
    hot_titles, (global_median,) = run_concurrently(
        raw.sparkSession,
        lambda: find_hot_keys(donors, ["job_title"]),
        lambda: column_percentiles(donors, "salary_in_usd", [0.5]),
    )
    missing_df = df.filter(usd.isNull())
    for basis, keys in _DONOR_GROUPS.items():
        candidate = record(
            basis=basis, n_donors=col("n_values"), filled_usd=col("median")
        )
        medians = group_percentiles(
            donors, keys, "salary_in_usd", {"median": 0.5}, hot_titles
        )
        eligible = medians.filter(col("n_values") >= min_donors).dropna(subset=keys)
        missing_df = null_safe_join(
            missing_df, eligible.select(*keys, candidate.alias(basis)), keys, "left"
        )
    fallback = record(
        basis="all", **metrics, filled_usd=lit(global_median).cast("double")
    )
    best_match = coalesce(*_DONOR_GROUPS, fallback)
    return missing_df.select("row_id", best_match.alias("nearest")).select(
        "row_id", "nearest.*"
    )
