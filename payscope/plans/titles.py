"""Jobs that normalize and classify job titles."""

from pyspark.sql import DataFrame, SparkSession

from payscope.sources.inputs import read_input
from payscope.titles import counts, families, spelling, synonyms


def title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify job titles into families using keyword rules, with the row count for each."""
    titles = counts.title_counts(read_input(spark, data_dir, "salary_rows"))
    return families.assign_families(
        titles, read_input(spark, data_dir, "title_keywords")
    )


def title_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles linked by one-character typos and suggest each group's most common spelling."""
    return spelling.spelling_groups(
        counts.title_counts(read_input(spark, data_dir, "salary_rows"))
    )


def title_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge synonymous titles that differ by abbreviation, language or team suffix."""
    return synonyms.synonym_groups(read_input(spark, data_dir, "salary_rows"))


def top_paid_jobs(spark: SparkSession, data_dir: str, min_rows: int = 20) -> DataFrame:
    """Return the ten highest-paid jobs, merging titles so rare spellings don't skew the ranking."""
    return synonyms.best_paid_jobs(
        title_synonym_groups(spark, data_dir), min_rows=min_rows
    )
