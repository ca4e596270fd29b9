"""Exchange rate jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from payscope.loads.cleaning import clean_columns
from payscope.plans.defaults import RATE_INSTANT
from payscope.rates import conversion, current, history, responses
from payscope.sources.inputs import read_input, read_repartitioned
from payscope.sources.scratch import materialize
from payscope.sources.warehouse import Warehouse


def fx_current_rate(
    spark: SparkSession, data_dir: str, rate_instant: datetime = RATE_INSTANT
) -> DataFrame:
    """Return each currency's USD rate, valid for one hour, with a fallback for EUR."""
    return current.get_current_rates(
        read_input(spark, data_dir, "fx_responses"), rate_instant
    )


def fx_parse_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each API call's outcome and rate, and write the valid rates to `exchange_rates`."""
    calls = materialize(
        responses.distinct_calls(read_repartitioned(spark, data_dir, "fx_responses"))
    )
    valid_rates = calls.filter(col("rate").isNotNull()).drop("outcome")
    (warehouse or Warehouse.trial(spark)).replace("exchange_rates", valid_rates)
    return calls


def fx_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily rates per currency, with each day's range and success count."""
    return history.daily_rates(read_repartitioned(spark, data_dir, "fx_responses"))


def fx_fallback_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods without a fresh EUR rate and the number of salary rows received in each."""
    response_log = read_repartitioned(spark, data_dir, "fx_responses")
    return history.fallback_periods(
        response_log, read_input(spark, data_dir, "salary_rows")
    )


def convert_at_submission_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each salary to EUR using the rate as of its submission time."""
    raw = read_input(spark, data_dir, "salary_rows")
    rates = responses.usable_rates(
        read_repartitioned(spark, data_dir, "fx_responses"), responses.EURO
    )
    salaries = clean_columns(raw, "row_id", "submitted_at", "salary_in_usd")
    converted = conversion.convert_as_of(salaries, "submitted_at", rates)
    return converted.select("row_id", "response_id", "rate", "salary_in_eur")


def pay_in_every_currency(
    spark: SparkSession, data_dir: str, rate_instant: datetime = RATE_INSTANT
) -> DataFrame:
    """Return the mean salary per job title in each currency that has a current rate."""
    rates = fx_current_rate(spark, data_dir, rate_instant)
    return current.pay_per_currency(
        read_input(spark, data_dir, "stored_salaries"), rates
    )
