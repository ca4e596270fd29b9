"""Classify job titles into families using keyword rules."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    struct,
    substring,
    when,
)

from payscope.functions.text import cleaned
from payscope.operators.frames import MAX_LITERAL_ROWS, record

_RULE_TYPE = "struct<rule_no: bigint, job_family: string>"
_PREFIX_LENGTH = 3


def assign_families(
    titles: DataFrame, keywords: DataFrame, max_literal_rules: int = MAX_LITERAL_ROWS
) -> DataFrame:
    """Match each `title_counts` title to the lowest-numbered rule whose keyword it contains.

    Keywords are cleaned first. Small rule sets are inlined as literals; large ones are joined.
    """
    rules = keywords.select(
        "rule_no", cleaned(col("keyword")).alias("keyword"), "job_family"
    )
    rules = rules.filter(col("keyword") != "")
    collected_rules = rules.limit(max_literal_rules + 1).collect()
    if len(collected_rules) <= max_literal_rules:
        matched = _match_by_literals(titles, sorted(collected_rules))
    else:
        matched = _match_by_join(titles, rules)
    return matched.select("job_title", "rule.*", "n_rows")


def _match_by_literals(titles: DataFrame, rules: list[Row]) -> DataFrame:
    match_exprs = [
        when(
            col("job_title").contains(keyword),
            record(rule_no=rule_no, job_family=family),
        )
        for rule_no, keyword, family in rules
    ]
    return titles.withColumn("rule", coalesce(*match_exprs, lit(None).cast(_RULE_TYPE)))


def _match_by_join(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules, limiting candidates by joining title character n-grams to keyword prefixes."""
    ngrams = [
        regexp_extract_all("job_title", lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in range(1, _PREFIX_LENGTH + 1)
    ]
    best_matches = (
        titles.select(
            "job_title", explode(array_distinct(concat(*ngrams))).alias("start")
        )
        .join(
            rules.withColumn("start", substring("keyword", 1, _PREFIX_LENGTH)), "start"
        )
        .filter(col("job_title").contains(col("keyword")))
        .groupBy("job_title")
        .agg(F.min(struct("rule_no", "job_family")).alias("rule"))
    )
    return titles.join(best_matches, "job_title", "left")
