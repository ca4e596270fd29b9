"""Validation rules: required columns exist and contain no nulls, and salaries are positive."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from payscope.loads.cleaning import (
    remove_outliers_sequentially,
    missing_as_null,
    parse_numeric_columns,
    drop_missing_titles,
)
from payscope.operators.frames import aggregate_to_rows, record, union_all
from payscope.schemas import REQUIRED_FIELDS


def row_violations(df: DataFrame) -> dict[str, Column]:
    """Return a non-null failure condition per check on typed rows, skipping missing columns."""
    null_checks = [isnull(name) for name in REQUIRED_FIELDS if name in df.columns]
    is_positive = (
        col("salary_in_usd") > 0 if "salary_in_usd" in df.columns else lit(True)
    )
    return {
        "no_nulls": reduce(operator.or_, null_checks, lit(False)),
        "positive_salary": ~is_positive.eqNullSafe(True),
    }


def validate(df: DataFrame) -> DataFrame:
    """Return the violation count and pass/fail result for each check, plus an `overall` row.

    Failed checks are reported, never raised. Row-level checks pass on empty input.
    """
    n_missing_columns = lit(len(set(REQUIRED_FIELDS) - set(df.columns))).cast("bigint")
    violations = row_violations(df)
    violation_counts = {
        "columns_present": n_missing_columns,
        **{check: count_if(condition) for check, condition in violations.items()},
        "overall": count_if(reduce(operator.or_, violations.values()))
        + n_missing_columns,
    }
    checks = [
        record(check_name=check, n_rows=count("*"), n_bad=n_bad, passed=n_bad == 0)
        for check, n_bad in violation_counts.items()
    ]
    return aggregate_to_rows(df, checks)


def is_valid(df: DataFrame) -> bool:
    """Return whether the typed rows pass all checks."""
    return all(check.passed for check in validate(df).collect())


def validate_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Run `validate` on each dataset and union the results, labeled by dataset name."""
    results = [
        validate(df).select(lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    ]
    return union_all(*results)


def load_stages(raw: DataFrame) -> dict[str, DataFrame]:
    """Return the `raw` and `cleaned` datasets, limited to the required columns that exist."""
    df = missing_as_null(
        raw.select(*[name for name in REQUIRED_FIELDS if name in raw.columns])
    )
    inliers = remove_outliers_sequentially(df).rows
    return {
        "raw": parse_numeric_columns(df),
        "cleaned": (
            drop_missing_titles(inliers) if "job_title" in df.columns else inliers
        ),
    }
