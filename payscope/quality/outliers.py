"""Detect salaries that are outliers within their peer group, even if they pass the global fence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from payscope.functions.numbers import is_valid_amount, is_finite
from payscope.functions.text import cleaned
from payscope.loads.cleaning import clean_columns, find_hot_groups, drop_missing_titles
from payscope.operators.fences import with_group_fence
from payscope.operators.group_percentiles import with_group_percentiles
from payscope.operators.skew import HotKeys

PEER_GROUP_KEYS = ("job_title", "experience_level")
RATE_GROUP_KEYS = ("salary_currency", "work_year")
MEDIAN_RATE_PERCENTILE = {"usual_rate": 0.5}


def find_peer_outliers(raw: DataFrame) -> DataFrame:
    """Return finite salaries outside the outlier fence for their cleaned title and level."""
    usd = col("salary_in_usd")
    df = clean_columns(
        drop_missing_titles(raw), "row_id", *PEER_GROUP_KEYS, "salary_in_usd"
    ).filter(is_finite(usd))
    return (
        with_group_fence(
            df, PEER_GROUP_KEYS, "salary_in_usd", find_hot_groups(raw, PEER_GROUP_KEYS)
        )
        .filter((usd < col("lower_bound")) | (usd > col("upper_bound")))
        .select(
            *df.columns, "lower_bound", "upper_bound", col("n_values").alias("n_peers")
        )
    )


def implied_rates(raw: DataFrame) -> DataFrame:
    """Compute the implied rate (local / USD) for rows with valid amounts, a currency and a year."""
    local = col("salary")
    usd = col("salary_in_usd")
    return (
        clean_columns(raw, "row_id", *RATE_GROUP_KEYS, "salary", "salary_in_usd")
        .dropna(subset=RATE_GROUP_KEYS)
        .filter(is_valid_amount(local) & is_valid_amount(usd))
        .withColumn("salary_currency", cleaned(col("salary_currency")))
        .select("row_id", *RATE_GROUP_KEYS, (local / usd).alias("implied_rate"))
    )


def find_conversion_mismatches(raw: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return rows whose implied rate is not within `tolerance` of their currency-year median."""
    ratio = try_divide("implied_rate", "usual_rate")
    bounds = (round(1 - tolerance, 9), round(1 + tolerance, 9))
    # Rounding is slow, so only round ratios whose unrounded value is out of bounds.
    is_mismatch = when(~ratio.between(*bounds), ~F.round(ratio, 9).between(*bounds))
    rates = implied_rates(raw)
    hot_keys = HotKeys.all_groups(RATE_GROUP_KEYS)
    with_medians = with_group_percentiles(
        rates, RATE_GROUP_KEYS, "implied_rate", MEDIAN_RATE_PERCENTILE, hot_keys
    )
    return with_medians.filter(is_mismatch).drop("n_values")
