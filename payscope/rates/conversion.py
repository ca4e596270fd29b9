"""Point-in-time currency conversion of salaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from payscope.functions.instants import micros_between, period_number
from payscope.operators.frames import union_all
from payscope.operators.ordered import running_max, with_window_scans
from payscope.rates.responses import FALLBACK_EURO_RATE, RATE_TTL_MICROS


def convert_as_of(
    salaries: DataFrame, timestamp_col: str, euro_rates: DataFrame
) -> DataFrame:
    """Add `response_id`, `rate` and `salary_in_eur` to rows with `row_id` and `salary_in_usd`.

    Each row uses the latest unexpired rate as of its timestamp, or the fallback if there is none.

    Joining rows to all unexpired rates would be quadratic. Instead, both inputs are unioned and
    sorted by time, and the latest rate is forward-filled. The timeline is partitioned into
    periods of one TTL, and each rate appears in its own period and the next.
    """
    # Keep one response per timestamp, since identical rows cannot be distributed across tasks.
    deduplicated_rates = euro_rates.groupBy("fetched_at").agg(
        F.max(struct("fetched_at", "response_id", "rate")).alias("_offer")
    )
    rate_events = deduplicated_rates.select(
        _explode_rate_periods().alias("_period"),
        col("fetched_at").alias(timestamp_col),
        "_offer",
    )
    # Rows with a null timestamp never match a rate, so partition them by id to avoid skew.
    salary_events = salaries.withColumn(
        "_period", coalesce(_period(col(timestamp_col)), "row_id")
    )
    timeline = union_all(salary_events, rate_events)
    # Rate events have a null row_id, so they sort before salary rows with the same timestamp.
    forward_filled = with_window_scans(
        timeline,
        keys=["_period"],
        order=[timestamp_col, "row_id", "_offer"],
        scans={"_last": running_max(col("_offer"))},
    )
    latest = col("_last")
    fresh = when(
        micros_between(latest["fetched_at"], col(timestamp_col)) < RATE_TTL_MICROS,
        latest,
    )
    rate = coalesce(fresh["rate"], lit(FALLBACK_EURO_RATE))
    return forward_filled.filter(col("_offer").isNull()).select(
        *salaries.columns,
        fresh["response_id"].alias("response_id"),
        rate.alias("rate"),
        (col("salary_in_usd") * rate).alias("salary_in_eur"),
    )


def filter_to_rate_periods(
    salaries: DataFrame, timestamp_col: str, euro_rates: DataFrame
) -> DataFrame:
    """Keep rows that share a period with any rate, a superset of those the rates can convert."""
    rate_periods = euro_rates.select(
        _explode_rate_periods().alias("_period")
    ).distinct()
    return salaries.join(
        rate_periods, _period(col(timestamp_col)) == col("_period"), "left_semi"
    )


def _explode_rate_periods() -> Column:
    fetch_period = _period(col("fetched_at"))
    return explode(array(fetch_period, fetch_period + 1))


def _period(timestamp: Column) -> Column:
    return period_number(timestamp, RATE_TTL_MICROS)
