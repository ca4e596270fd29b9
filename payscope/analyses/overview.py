"""Standard salary analyses by title, experience level and work mode.

Strings are grouped exactly as stored, and nulls form their own group. `salary_in_eur` may be a
decimal or a double. Each analysis aggregates first, so only the small result is ranked.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc_nulls_first,
    lit,
    row_number,
    stddev_samp,
    when,
)
from pyspark.sql.types import DecimalType

from payscope.functions.labels import (
    MODE_LABELS,
    REPORT_LOCALE,
    label_key,
    level_rank,
    look_up,
    mode_label,
)
from payscope.functions.money import divide_for_rounding, to_cents
from payscope.operators.frames import create_literal_df, cross_join_variants, union_all

# Experience levels whose mean pay is reported for each work mode.
COMPARED_LEVELS = ("senior", "mid", "entry")

_PAY_STATS_COLUMNS = ("avg_eur", "min_eur", "max_eur", "stddev_eur", "n_rows")
_LEVEL_COLUMNS = tuple(f"avg_{level}" for level in COMPARED_LEVELS)


def mean_pay(salaries: DataFrame, condition: Column | None = None) -> Column:
    """Build the aggregate for mean EUR pay, ready for rounding; exact for a decimal column."""
    salary_eur = (
        col("salary_in_eur")
        if condition is None
        else when(condition, col("salary_in_eur"))
    )
    if isinstance(salaries.schema["salary_in_eur"].dataType, DecimalType):
        return divide_for_rounding(F.sum(salary_eur), count(salary_eur))
    return avg(salary_eur)


def best_paid_titles(salaries: DataFrame, top: int = 10) -> DataFrame:
    """Return the titles with the highest mean pay. Titles with only null salaries sort first."""
    sort_order = _pay_sort_order("avg_eur", "job_title")
    titles_df = salaries.groupBy("job_title").agg(
        to_cents(mean_pay(salaries)).alias("avg_eur"), count("*").alias("n_rows")
    )
    return _with_rank(titles_df.orderBy(*sort_order).limit(top), sort_order)


def experience_statistics(salaries: DataFrame) -> DataFrame:
    """Return pay mean, range and stddev per level, ranked by seniority with unknown levels last."""
    level = col("experience_level")
    levels_df = salaries.groupBy(level).agg(*_pay_stats_aggregates(salaries))
    return _with_rank(levels_df, [level_rank(level), level.asc_nulls_last()])


def aggregate_by_work_setting(salaries: DataFrame) -> DataFrame:
    """Return pay mean, range, stddev and level means per work setting, in batch or streaming."""
    level_means = [
        to_cents(mean_pay(salaries, col("experience_level") == level)).alias(name)
        for level, name in zip(COMPARED_LEVELS, _LEVEL_COLUMNS)
    ]
    return salaries.groupBy("work_setting").agg(
        *_pay_stats_aggregates(salaries), *level_means
    )


def work_mode_statistics(salaries: DataFrame) -> DataFrame:
    """Add labels and row percentages to `aggregate_by_work_setting`, ranking highest pay first."""
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    percent = divide_for_rounding(col("n_rows") * lit(Decimal(100)), total_rows)
    settings_df = aggregate_by_work_setting(salaries).select(
        "work_setting",
        mode_label(col("work_setting")).alias("mode_label"),
        *_PAY_STATS_COLUMNS,
        *_LEVEL_COLUMNS,
        percent.cast("decimal(5,2)").alias("pct_rows"),
    )
    return _with_rank(settings_df, _pay_sort_order("avg_eur", "work_setting"))


def standard_analyses(salaries: DataFrame) -> DataFrame:
    """Union the three analyses, tagged by `analysis`, with the grouping key in `group_value`."""
    analysis_specs = [
        ("title", "job_title", best_paid_titles),
        ("experience", "experience_level", experience_statistics),
        ("work_mode", "work_setting", work_mode_statistics),
    ]
    tagged_dfs = [
        analysis_fn(salaries)
        .withColumnRenamed(key_col, "group_value")
        .withColumn("analysis", lit(name))
        for name, key_col, analysis_fn in analysis_specs
    ]
    return union_all(*tagged_dfs).select(
        "analysis",
        "place",
        "group_value",
        "mode_label",
        *_PAY_STATS_COLUMNS,
        *_LEVEL_COLUMNS,
        "pct_rows",
    )


def rounded_mean_pay_by(salaries: DataFrame, key_col: str) -> DataFrame:
    """Return the row count and mean pay in whole euros, grouped by `key_col`."""
    avg_salary = F.round(mean_pay(salaries)).cast("bigint")
    return salaries.groupBy(key_col).agg(
        count("*").alias("n_rows"), avg_salary.alias("avg_salary")
    )


def rank_levels_by_mean_pay(salaries: DataFrame) -> DataFrame:
    """Rank experience levels by their mean pay in whole euros."""
    levels_df = rounded_mean_pay_by(salaries, "experience_level")
    output_df = levels_df.select("experience_level", "avg_salary", "n_rows")
    return _with_rank(output_df, _pay_sort_order("avg_salary", "experience_level"))


def localized_work_modes(salaries: DataFrame, labels: DataFrame) -> DataFrame:
    """Return count and mean pay per work mode, for each locale in `labels` and the report locale.

    Settings that differ only in case, surrounding whitespace or `-` versus `_` count as one mode.
    """
    modes_df = (
        salaries.filter(col("work_setting").isNotNull())
        .groupBy(label_key(col("work_setting")).alias("label_key"))
        .agg(count("*").alias("n_rows"), to_cents(mean_pay(salaries)).alias("avg_eur"))
    )
    report_locale_df = create_literal_df(
        labels.sparkSession, [[REPORT_LOCALE]], "locale: string"
    )
    locales_df = union_all(labels.select("locale"), report_locale_df).distinct()
    default_label = when(
        col("locale") == REPORT_LOCALE, look_up(col("label_key"), MODE_LABELS)
    )
    label_text = coalesce("label_text", default_label).alias("label_text")
    return (
        cross_join_variants(modes_df, locales_df)
        .join(labels, ["locale", "label_key"], "left")
        .select("locale", "label_key", label_text, "n_rows", "avg_eur")
    )


def _pay_stats_aggregates(salaries: DataFrame) -> list[Column]:
    return [
        to_cents(mean_pay(salaries)).alias("avg_eur"),
        to_cents(F.min("salary_in_eur")).alias("min_eur"),
        to_cents(F.max("salary_in_eur")).alias("max_eur"),
        to_cents(stddev_samp("salary_in_eur")).alias("stddev_eur"),
        count("*").alias("n_rows"),
    ]


def _pay_sort_order(pay_col: str, key_col: str) -> list[Column]:
    return [desc_nulls_first(pay_col), asc_nulls_last(key_col)]


def _with_rank(df: DataFrame, sort_order: list[Column]) -> DataFrame:
    return df.select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
