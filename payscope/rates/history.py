"""Exchange rate history: daily summaries and rate service outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from payscope.functions.instants import DAY_MICROS, period_number, add_micros, utc_day
from payscope.operators.frames import null_safe_join, union_all
from payscope.rates.responses import EURO, RATE_TTL_MICROS, distinct_calls, usable_rates
from payscope.sources.scratch import materialize


def daily_rates(responses: DataFrame) -> DataFrame:
    """Return call counts and the minimum, maximum and closing rate per currency and UTC day.

    Covers every day from a currency's first call to its last. The closing rate is forward-filled
    from the latest usable response, and `closing_day` is the date of that response.
    """
    rate, day = col("rate"), col("day")
    latest = F.max(when(rate.isNotNull(), struct("fetched_at", "response_id", "rate")))
    daily_stats = (
        distinct_calls(responses)
        .groupBy("currency", utc_day(col("fetched_at")).alias("day"))
        .agg(
            count("*").alias("n_calls"),
            count(rate).alias("n_usable"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
            latest.alias("newest"),
        )
    )
    window = Window.partitionBy("currency").orderBy(day)
    last_covered = coalesce(date_sub(lead(day).over(window), 1), day)
    had_calls = col("rate_day") == day
    return (
        daily_stats.withColumns(
            {"closing": F.max("newest").over(window), "last_covered": last_covered}
        )
        .withColumn("rate_day", explode(sequence(day, "last_covered")))
        .select(
            "currency",
            "rate_day",
            *[
                when(had_calls, col(c)).otherwise(0).alias(c)
                for c in ("n_calls", "n_usable")
            ],
            *[when(had_calls, col(c)).alias(c) for c in ("min_rate", "max_rate")],
            col("closing.rate").alias("closing_rate"),
            utc_day(col("closing.fetched_at")).alias("closing_day"),
        )
    )


def find_outages(responses: DataFrame, currency: str | None = None) -> DataFrame:
    """Find the gaps from a rate's expiry (inclusive) to the next usable response (exclusive).

    A gap cannot fit inside a time bucket of one TTL, so only the first and last response of each
    bucket need sorting: a few thousand rows per currency and year.
    """
    buckets = (
        usable_rates(responses, currency)
        .groupBy("currency", period_number(col("fetched_at"), RATE_TTL_MICROS))
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    )
    previous_fetch = lag("last").over(Window.partitionBy("currency").orderBy("first"))
    return buckets.select(
        "currency",
        add_micros(previous_fetch, RATE_TTL_MICROS).alias("period_start"),
        col("first").alias("period_end"),
    ).filter(col("period_start") < col("period_end"))


def fallback_periods(responses: DataFrame, salary_rows: DataFrame) -> DataFrame:
    """Return each euro rate outage with its counts of failed calls and salary rows received."""
    start = col("period_start")
    end = col("period_end")
    event_time = col("instant")
    days = sequence(period_number(start, DAY_MICROS), period_number(end, DAY_MICROS))
    # Outages are at least an hour apart, so joining on day matches at most 25 per event.
    outages = materialize(
        find_outages(responses, EURO).select(start, end, explode(days).alias("day"))
    )
    euro_responses = responses.filter(col("currency") == EURO)
    calls = euro_responses.select("response_id", "fetched_at").distinct()
    events = union_all(
        calls.select(col("fetched_at").alias("instant"), lit(True).alias("is_call")),
        salary_rows.select(
            col("received_at").alias("instant"), lit(False).alias("is_call")
        ),
    ).withColumn("day", period_number(event_time, DAY_MICROS))
    outage_events = null_safe_join(events, outages, ["day"], "inner").filter(
        (event_time >= start) & (event_time < end)
    )
    return (
        union_all(outages, outage_events)
        .groupBy(start, end)
        .agg(
            count_if("is_call").alias("n_failed_calls"),
            count_if(~col("is_call")).alias("n_salary_rows"),
        )
    )
