"""Row counts per distinct job title, and aggregates over groups of titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from payscope.loads.cleaning import clean_columns, drop_missing_titles
from payscope.operators.frames import null_safe_join, record


def title_counts(raw_df: DataFrame) -> DataFrame:
    """Return the row count (`n_rows`) for each cleaned `job_title`, excluding missing titles."""
    titles = clean_columns(drop_missing_titles(raw_df), "job_title")
    return titles.groupBy("job_title").agg(count("*").alias("n_rows"))


def with_group_totals(
    titles: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Add the group's most frequent title, title and row counts, and `extra_aggs` to each title."""
    most_frequent = F.min(record(rarity=-col("n_rows"), title=col("job_title")))[
        "title"
    ]
    group_totals = titles.groupBy(group_col).agg(
        most_frequent.alias("group_title"),
        count("*").alias("group_spellings"),
        F.sum("n_rows").alias("group_rows"),
        *extra_aggs,
    )
    return null_safe_join(titles, group_totals, [group_col], "inner")
