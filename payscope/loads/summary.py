"""Incrementally aggregate salaries by title and level without rescanning previously loaded rows.

Each group stores counts, the exact sum, the min and max, and the sum of squared deviations from
the mean. Merging two summaries gives the summary of all their rows (Chan, Golub and LeVeque, 1979).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide, var_pop, when

from payscope.functions.money import divide_for_rounding, to_cents
from payscope.loads.declared import DeclaredRows
from payscope.loads.ledger import Ledger
from payscope.schemas import LOAD_NO
from payscope.session import run_concurrently
from payscope.sources.warehouse import Warehouse

_KEYS = ("job_title", "experience_level")


def init_summary(salaries_df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Create the summary table from the stored salaries if it does not exist."""
    if not warehouse.exists(table):
        initial_df = _summarize(salaries_df).withColumn(
            "n_added", lit(0).cast("bigint")
        )
        warehouse.replace(table, initial_df)


def update_summary(raw_df: DataFrame, warehouse: Warehouse, table: str) -> None:
    """Merge unprocessed raw rows into the summary, applying the same filters as an append load."""
    ledger = Ledger(warehouse, table, int(warehouse.notes(table).get(LOAD_NO, 0)))
    if (new_df := ledger.new_rows(raw_df)) is not None:
        valid_df, _ = run_concurrently(
            warehouse.spark,
            lambda: DeclaredRows.of_main_load(new_df).fitting,
            lambda: ledger.record(new_df),
        )
        increment_df = _summarize(valid_df).withColumn("n_added", col("n_rows"))
        merged_df = _merge_summaries(warehouse.read(table), increment_df)
        warehouse.replace(table, merged_df, notes={LOAD_NO: str(ledger.next_no)})


def summary_statistics(summary_df: DataFrame) -> DataFrame:
    """Return each group's counts, plus its mean, min, max and stddev rounded to cents."""
    n_paid = col("n_paid")
    stddev = when(n_paid > 1, sqrt(col("squared_deviations") / (n_paid - 1)))
    return summary_df.select(
        *_KEYS,
        "n_rows",
        "n_added",
        to_cents(divide_for_rounding(col("total"), n_paid)).alias("avg_eur"),
        to_cents(col("least")).alias("min_eur"),
        to_cents(col("greatest")).alias("max_eur"),
        to_cents(stddev).alias("stddev_eur"),
    )


def _summarize(salaries_df: DataFrame) -> DataFrame:
    salary_eur = col("salary_in_eur")
    return salaries_df.groupBy(*_KEYS).agg(
        count("*").alias("n_rows"),
        count(salary_eur).alias("n_paid"),
        F.sum(salary_eur).alias("total"),
        F.min(salary_eur).alias("least"),
        F.max(salary_eur).alias("greatest"),
        (var_pop(salary_eur) * count(salary_eur)).alias("squared_deviations"),
    )


def _merge_summaries(existing_df: DataFrame, increment_df: DataFrame) -> DataFrame:
    """Merge two summaries. Assumes each has at most one row per group."""
    n_paid = col("n_paid")
    mean = try_divide(col("total").cast("double"), n_paid)
    weight = try_divide(F.min(n_paid), F.sum(n_paid)) * F.max(n_paid)
    between_sum_squares = F.pow(F.max(mean) - F.min(mean), 2) * weight
    return (
        existing_df.unionByName(increment_df)
        .groupBy(*_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(n_paid).alias("n_paid"),
            F.sum("total").cast(existing_df.schema["total"].dataType).alias("total"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            (F.sum("squared_deviations") + between_sum_squares).alias(
                "squared_deviations"
            ),
            F.sum("n_added").alias("n_added"),
        )
    )
