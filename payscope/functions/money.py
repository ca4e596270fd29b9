"""Monetary rounding. Ties round away from zero, and overflow raises an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit

CENTS_TYPE = "decimal(10,2)"


def to_cents(amount: Column) -> Column:
    """Round an amount to cents.

    Rounding to nine decimal places first removes the floating-point error that would make a
    double such as 2.675 round the wrong way. This step does not affect decimal amounts.
    """
    return F.round(amount, 9).cast(CENTS_TYPE)


def divide_for_rounding(total: Column, count: Column) -> Column:
    """Compute `total / count` for exact numeric types, truncated to three decimal places.

    Rounding the result to cents or whole units matches rounding the exact quotient. Spark's
    decimal division and `avg` round internally, which would cause double rounding.
    """
    thousandths = call_function("div", total * 1000, count)
    return thousandths.cast("decimal(20,0)") * lit(Decimal("0.001"))
