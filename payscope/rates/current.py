"""Point-in-time rate lookup, using the latest usable response from the preceding hour."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from payscope.operators.frames import create_literal_df, cross_join_variants, union_all
from payscope.rates.responses import (
    EURO,
    FALLBACK_EURO_RATE,
    RATE_TTL_MICROS,
    usable_rates,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EuroRate:
    """A USD-to-EUR rate and the id of its source response (None for the fallback rate)."""

    value: Decimal
    response_id: int | None = None

    @property
    def source(self) -> str:
        """Either `service` or `fallback`."""
        return "fallback" if self.response_id is None else "service"

    def convert(self, usd_amount: Column) -> Column:
        """Convert a double USD amount to EUR without rounding."""
        return usd_amount * float(self.value)

    def convert_exactly(self, usd_amount: Column) -> Column:
        """Convert a decimal USD amount to EUR without rounding."""
        return usd_amount * lit(self.value)

    def as_notes(self) -> dict[str, str]:
        """Return the metadata to store with a table converted at this rate."""
        metadata = {"euro_rate": str(self.value), "rate_source": self.source}
        if self.response_id is not None:
            metadata["rate_response_id"] = str(self.response_id)
        return metadata


FALLBACK_RATE = EuroRate(Decimal(str(FALLBACK_EURO_RATE)))


def euro_rate(responses: DataFrame | None, as_of: datetime) -> EuroRate:
    """Return the euro rate in effect at `as_of`, or log a warning and return the fallback.

    Ties are broken by the highest `response_id`.
    """
    latest = None
    if responses is not None:
        latest_first = [desc("fetched_at"), desc("response_id")]
        latest = (
            usable_rates(_filter_fresh_responses(responses, as_of), EURO)
            .orderBy(*latest_first)
            .first()
        )
    if latest is None:
        logger.warning(
            "No fresh euro rate at %s; using the fallback %s",
            as_of,
            FALLBACK_RATE.value,
        )
        return FALLBACK_RATE
    return EuroRate(Decimal(latest.rate_digits), latest.response_id)


def get_current_rates(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rate in effect at `as_of` for each logged currency, always including EUR.

    `rate_source` is `service` if a fresh rate exists, else `fallback` for EUR or `none` for others.
    """
    candidates = union_all(
        usable_rates(_filter_fresh_responses(responses, as_of)).select(
            "currency", struct("fetched_at", "response_id", "rate").alias("newest")
        ),
        responses.select("currency").distinct(),
        create_literal_df(responses.sparkSession, [[EURO]], "currency: string"),
    )
    latest = col("newest")
    is_euro = col("currency") == EURO
    source = (
        when(latest.isNotNull(), "service").when(is_euro, "fallback").otherwise("none")
    )
    return (
        candidates.groupBy("currency")
        .agg(F.max(latest).alias("newest"))
        .select(
            "currency",
            coalesce(latest["rate"], when(is_euro, FALLBACK_EURO_RATE)).alias("rate"),
            source.alias("rate_source"),
            "newest.response_id",
            "newest.fetched_at",
        )
    )


def pay_per_currency(salaries: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each job title's mean USD salary at every non-null rate from `get_current_rates`."""
    title_totals = (
        salaries.dropna(subset=["job_title", "salary_in_usd"])
        .groupBy("job_title")
        .agg(
            count("*").alias("n_rows"),
            F.sum("salary_in_usd").cast("double").alias("total"),
        )
    )
    available_rates = rates.filter(col("rate").isNotNull()).select("currency", "rate")
    avg_pay = col("total") / col("n_rows") * col("rate")
    return cross_join_variants(title_totals, available_rates).select(
        "job_title", "currency", "rate", "n_rows", avg_pay.alias("avg_pay")
    )


def _filter_fresh_responses(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Keep responses within their TTL at `as_of`, using a filter that can be pushed down."""
    if as_of.tzinfo is None:
        raise ValueError(f"The instant {as_of} needs a time zone")
    cutoff = as_of - timedelta(microseconds=RATE_TTL_MICROS)
    return responses.filter((col("fetched_at") > cutoff) & (col("fetched_at") <= as_of))
