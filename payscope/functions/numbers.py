"""Parse numbers and years from strings.

Spark's cast accepts `1d`, `1f`, `NaN` and `1e400` as numbers, so the format is validated first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    lit,
    pmod,
    raise_error,
    rint,
    when,
)

_PADDING = " \t\n\v\f\r"
_SHORT_DIGITS = r"\A[0-9]{1,15}\z"
_BIGINT_LIMIT = 2.0**63


def _signed_pattern(body: str) -> str:
    return rf"(?i)\A[\t-\r ]*+[+-]?+(?:{body})[\t-\r ]*+\z"


_INTEGER = _signed_pattern(r"[0-9]++")
_DECIMAL = _signed_pattern(r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?+[0-9]++)?+")
_INFINITY = _signed_pattern(r"inf(?:inity)?")


def is_finite(value: Column) -> Column:
    """Check whether a double is neither infinite nor NaN; null for null input."""
    return F.abs(value) < math.inf


def is_valid_amount(value: Column) -> Column:
    """Check whether a double is finite and positive; null for null input."""
    return (value > 0) & (value < math.inf)


def to_number(text: Column) -> Column:
    """Parse a decimal number or infinity as a double. Anything else yields null, never NaN."""
    parsed = text.try_cast("double")
    return (
        when(text.rlike(_SHORT_DIGITS), text.try_cast("bigint").cast("double"))
        .when(text.rlike(_DECIMAL), when(is_finite(parsed), parsed))
        .when(text.rlike(_INFINITY), parsed)
    )


def to_decimal(text: Column, number: Column, decimal_type: str) -> Column:
    """Parse the text as `decimal_type`, rounding only once; null on overflow.

    `number` is `to_number(text)`. It prevents values that underflow to zero, such as
    `1e-999999999`, from being expanded digit by digit.
    """
    numeric_text = when(number == 0, "0").when(
        is_finite(number), btrim(text, lit(_PADDING))
    )
    return numeric_text.try_cast(decimal_type)


def is_integer_text(text: Column) -> Column:
    """Check whether the text is an integer (no decimal point or exponent) that fits in a bigint."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint")).isNotNull()


def to_year(number: Column, strict: bool = False) -> Column:
    """Cast an integer-valued double to bigint. Other numbers yield null, or raise if `strict`."""
    is_integral = (
        (rint(number) == number) & (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT)
    )
    year = when(is_integral, number.try_cast("bigint"))
    if not strict:
        return year
    error_message = concat(lit("A year is not a whole number: "), number.cast("string"))
    return year.when(number.isNotNull(), raise_error(error_message))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
