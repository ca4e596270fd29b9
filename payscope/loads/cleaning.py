"""Cleaning rules shared by all loads. A rule is skipped if the source lacks its column."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from payscope.functions.numbers import to_number, to_year
from payscope.functions.text import as_written, clean_field, is_missing
from payscope.operators.fences import Fence
from payscope.operators.frames import (
    with_columns_no_pushdown,
    lowercase_column_names,
    require_columns,
)
from payscope.operators.skew import HotKeys, find_hot_keys
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.schemas import AMOUNT_FIELDS, LOAD_FIELDS, NUMERIC_FIELDS, SOURCE_FIELDS

# Text columns normalized during a load. `work_setting` keeps its raw value because the analyses
# label it by exact match.
CLEANED_FIELDS = tuple(
    field
    for field in SOURCE_FIELDS
    if field not in (*NUMERIC_FIELDS, "salary_currency", "work_setting")
)

# Text columns that describe a job.
DESCRIPTIVE_FIELDS = ("job_title", "job_category", "experience_level", "work_setting")


def missing_as_null(
    raw_df: DataFrame, columns: Iterable[str] = SOURCE_FIELDS
) -> DataFrame:
    """Replace missing-value tokens in the given columns with null."""
    return raw_df.withColumns(
        {name: as_written(text) for name, text in _columns_as_strings(raw_df, columns)}
    )


def clean_text(
    raw_df: DataFrame, columns: Iterable[str] = DESCRIPTIVE_FIELDS
) -> DataFrame:
    """Trim and lowercase the given columns; missing values become null."""
    return with_columns_no_pushdown(
        raw_df,
        {
            name: clean_field(text)
            for name, text in _columns_as_strings(raw_df, columns)
        },
    )


def parse_numeric_columns(
    raw_df: DataFrame,
    columns: Iterable[str] = NUMERIC_FIELDS,
    strict_years: bool = False,
) -> DataFrame:
    """Parse amounts as doubles and the year as a bigint; unparseable values become null.

    With `strict_years`, a numeric year that is not an integer fails the job.
    """
    parsed_columns = {
        name: to_number(text) for name, text in _columns_as_strings(raw_df, columns)
    }
    df = with_columns_no_pushdown(raw_df, parsed_columns)
    if "work_year" in parsed_columns:
        return df.withColumn("work_year", to_year(col("work_year"), strict_years))
    return df


def clean_columns(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, normalizing text and parsing numbers without dropping rows."""
    require_columns(raw_df, columns)
    return _normalize_text_columns(parse_numeric_columns(raw_df.select(*columns)))


def drop_missing_titles(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a missing job title."""
    return raw_df.filter(~is_missing(col("job_title").cast("string")))


def find_hot_groups(raw_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect skewed groups by their cleaned key values. Only a sample of the rows is cleaned."""
    text_keys = [key for key in keys if key not in NUMERIC_FIELDS]
    return find_hot_keys(
        raw_df,
        keys,
        prepare=lambda sample: clean_text(parse_numeric_columns(sample), text_keys),
    )


@dataclass(frozen=True)
class SalaryLoad:
    """The `rows` retained by a load and the outlier bounds (`fences`) applied to each column."""

    rows: DataFrame
    fences: dict[str, Fence]


def remove_outliers_sequentially(raw_df: DataFrame) -> SalaryLoad:
    """Parse each amount column and drop its outliers, computing bounds on the remaining rows."""
    df, fences = raw_df, {}
    for name, _ in _columns_as_strings(raw_df, AMOUNT_FIELDS):
        df = parse_numeric_columns(df, [name])
        fences[name] = Fence.of(df, name)
        df = df.filter(fences[name].keeps(col(name)))
    return SalaryLoad(df, fences)


def prepare_load(
    raw_df: DataFrame, rate: EuroRate = FALLBACK_RATE, strict_years: bool = False
) -> SalaryLoad:
    """Apply all cleaning rules to the columns present in `raw_df`, and add `salary_in_eur`.

    Outliers are dropped first, then rows without a title. Unknown columns pass through.
    """
    raw_df = lowercase_column_names(raw_df)
    require_columns(raw_df, ["job_title", "salary_in_usd"])
    inliers = remove_outliers_sequentially(raw_df)
    df = _normalize_text_columns(
        parse_numeric_columns(
            drop_missing_titles(inliers.rows), ["work_year"], strict_years
        )
    )
    eur_amount = rate.convert(col("salary_in_usd"))
    return SalaryLoad(df.withColumn("salary_in_eur", eur_amount), inliers.fences)


def prepare_main_load(
    raw_df: DataFrame, *extra_columns: str, rate: EuroRate = FALLBACK_RATE
) -> SalaryLoad:
    """Prepare a load of title, USD salary, level and work setting, followed by `extra_columns`."""
    require_columns(raw_df, [*LOAD_FIELDS, *extra_columns])
    return prepare_load(raw_df.select(*LOAD_FIELDS, *extra_columns), rate)


def _normalize_text_columns(df: DataFrame) -> DataFrame:
    return missing_as_null(
        clean_text(df, CLEANED_FIELDS), ["salary_currency", "work_setting"]
    )


def _columns_as_strings(
    df: DataFrame, columns: Iterable[str]
) -> list[tuple[str, Column]]:
    return [(name, col(name).cast("string")) for name in columns if name in df.columns]
