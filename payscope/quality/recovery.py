"""Recover missing or unparseable USD salaries from the raw values in the same row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    replace,
    translate,
    try_divide,
    when,
)

from payscope.functions.numbers import is_valid_amount
from payscope.functions.text import clean_field
from payscope.loads.cleaning import clean_text, parse_numeric_columns
from payscope.operators.fences import Fence
from payscope.operators.frames import null_safe_join
from payscope.operators.group_percentiles import group_percentiles
from payscope.operators.skew import HotKeys
from payscope.quality.outliers import (
    RATE_GROUP_KEYS,
    MEDIAN_RATE_PERCENTILE,
    implied_rates,
)

# Matches unambiguous formats such as `$85,000`, `85_000 usd` and `85.5k`.
_DOLLAR_NOTATION = (
    r"\A\$?((?:[0-9]{1,3}(?:[,_ ][0-9]{3})++|[0-9]++)(?:\.[0-9]++)?k?)(?: ?usd)?\z"
)


def recover_salaries(raw: DataFrame) -> DataFrame:
    """Return `recovered_usd` and its `basis` for each row without a parseable USD amount.

    The basis is `notation` if the amount just uses a non-standard format. Otherwise it is
    `local_amount`: the local salary converted at the median rate for that currency and year.
    Both columns are null if the amount cannot be recovered.
    """
    with_raw_usd = raw.withColumn("raw_salary_in_usd", col("salary_in_usd"))
    unparseable = parse_numeric_columns(with_raw_usd, ["salary_in_usd"]).filter(
        isnull("salary_in_usd")
    )
    df = clean_text(
        parse_numeric_columns(unparseable, ["salary", "work_year"]), ["salary_currency"]
    )
    hot_keys = HotKeys.all_groups(RATE_GROUP_KEYS)
    rates = group_percentiles(
        implied_rates(raw),
        RATE_GROUP_KEYS,
        "implied_rate",
        MEDIAN_RATE_PERCENTILE,
        hot_keys,
    )
    candidates = {
        "notation": _parse_dollar_notation(col("raw_salary_in_usd")),
        "local_amount": try_divide("salary", "usual_rate"),
    }
    is_valid = {basis: is_valid_amount(col(basis)) for basis in candidates}
    return (
        null_safe_join(df, rates, RATE_GROUP_KEYS, "left")
        .withColumns(candidates)
        .select(
            "row_id",
            "raw_salary_in_usd",
            coalesce(*[when(is_valid[b], b) for b in candidates]).alias("basis"),
            coalesce(*[when(is_valid[b], col(b)) for b in candidates]).alias(
                "recovered_usd"
            ),
        )
    )


def mark_plausible(recovered: DataFrame, raw: DataFrame) -> DataFrame:
    """Add an `in_fence` flag for recovered amounts within the main load's outlier fence."""
    fence = Fence.of(parse_numeric_columns(raw, ["salary_in_usd"]), "salary_in_usd")
    amount = col("recovered_usd")
    return recovered.withColumn(
        "in_fence", when(amount.isNotNull(), fence.keeps(amount))
    )


def _parse_dollar_notation(text: Column) -> Column:
    digits = translate(
        regexp_extract(clean_field(text), _DOLLAR_NOTATION, 1), ",_ ", ""
    )
    return replace(digits, lit("k"), lit("e3")).try_cast("double")
