"""Parsing of the rate service's response log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from payscope.functions.instants import HOUR_MICROS
from payscope.functions.json_text import is_object, get_member_json, parse_member
from payscope.functions.numbers import is_finite
from payscope.operators.frames import with_columns_no_pushdown

EURO = "EUR"

# A rate is valid while its age is strictly less than this TTL.
RATE_TTL_MICROS = HOUR_MICROS

# USD-to-EUR rate used when no fresh rate is available from the service.
FALLBACK_EURO_RATE = 0.94

_RATE_JSON_FIELD = "conversion_rate"
_HTTP_OK = 200


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into an `outcome` and, if that is `ok`, a `rate`. Keeps duplicates.

    The other outcomes are `no_answer`, `bad_status`, `bad_body` and `no_rate`. `rate_digits` holds
    the rate's original text, for exact decimal arithmetic.
    """
    status = col("status")
    body = col("body")
    rate_text = col("rate_digits")
    parsed = with_columns_no_pushdown(
        responses.withColumn(
            "body", when(status == _HTTP_OK, parse_member(body, _RATE_JSON_FIELD))
        ),
        {
            "well_formed": is_object(body),
            "rate_digits": get_member_json(body, _RATE_JSON_FIELD),
        },
    )
    rate = rate_text.try_cast("double")
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status != _HTTP_OK, "bad_status")
        .when(~col("well_formed"), "bad_body")
        .when(col("rate").isNull(), "no_rate")
        .otherwise("ok")
    )
    return parsed.withColumn("rate", when(is_finite(rate), rate)).select(
        "response_id",
        "currency",
        "fetched_at",
        outcome.alias("outcome"),
        "rate",
        "rate_digits",
    )


def distinct_calls(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate responses to one row per call; the log may contain exact duplicates."""
    return parse_responses(responses).drop("rate_digits").distinct()


def usable_rates(responses: DataFrame, currency: str | None = None) -> DataFrame:
    """Return responses with a valid rate, optionally filtered by currency. Keeps duplicates."""
    successful = responses.filter(col("status") == _HTTP_OK)
    if currency is not None:
        successful = successful.filter(col("currency") == currency)
    return parse_responses(successful).filter(col("rate").isNotNull()).drop("outcome")
