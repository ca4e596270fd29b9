"""Run audit records: counts, statistics and preview values for each column at each stage."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from payscope.operators.frames import aggregate_to_rows, record, union_all
from payscope.quality.profile import NUMERIC_STATS, finite_figures
from payscope.rates.current import EuroRate
from payscope.session import run_concurrently

PREVIEW_ROWS = 3
SOURCE_ORDER = ("file_id", "record_no")


def build_audit_record(
    source_df: DataFrame, cleaned_df: DataFrame, loaded_df: DataFrame, rate: EuroRate
) -> DataFrame:
    """Return one row per column for the `read` and `loaded` stages, with the run's exchange rate.

    `source_df` and `cleaned_df` hold the records before and after cleaning, with their source
    positions. Statistics for the `loaded` stage come from `loaded_df`, the written table.
    """
    stages = run_concurrently(
        source_df.sparkSession,
        lambda: _describe_stage("read", source_df.drop(*SOURCE_ORDER), source_df),
        lambda: _describe_stage("loaded", loaded_df, cleaned_df),
    )
    return union_all(*stages).withColumns(
        {
            "rate": lit(float(rate.value)),
            "used_fallback": lit(rate.source == "fallback"),
        }
    )


def _describe_stage(stage: str, df: DataFrame, preview_source: DataFrame) -> DataFrame:
    numeric_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    preview, *statistics = run_concurrently(
        df.sparkSession,
        lambda: preview_source.orderBy(*SOURCE_ORDER).take(PREVIEW_ROWS),
        *(partial(finite_figures, df, name) for name in numeric_cols),
    )
    stats_by_col = dict(zip(numeric_cols, statistics))
    null_stats = dict.fromkeys(NUMERIC_STATS, lit(None).cast("double"))
    column_profiles = []
    for name in df.columns:
        first_values = [row[name] for row in preview]
        column_profiles.append(
            record(
                stage=stage,
                column_name=name,
                n_rows=count("*"),
                n_null=count("*") - count(name),
                **stats_by_col.get(name, null_stats),
                first_texts=lit(None if name in stats_by_col else first_values).cast(
                    "array<string>"
                ),
                first_numbers=lit(first_values if name in stats_by_col else None).cast(
                    "array<double>"
                ),
            )
        )
    return aggregate_to_rows(df, column_profiles)
