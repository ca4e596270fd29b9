"""Revalue stored EUR amounts, originally loaded at different exchange rates, at a single rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from payscope.rates.current import EuroRate
from payscope.schemas import EUR_TYPE
from payscope.sources.warehouse import Warehouse


def revalue(
    salaries_df: DataFrame, rate: EuroRate, warehouse: Warehouse, table: str
) -> DataFrame:
    """Overwrite the table with salaries revalued at `rate`, recording the rate in its notes."""
    revalued_df = salaries_df.withColumn("salary_in_eur", _revalued_euros(rate))
    return warehouse.replace(table, revalued_df, notes=rate.as_notes())


def revaluation_changes(salaries_df: DataFrame, rate: EuroRate) -> DataFrame:
    """Return the EUR amount before and after revaluation for each ID, with a `changed` flag."""
    amounts_df = salaries_df.select(
        "id",
        col("salary_in_eur").alias("old_eur"),
        _revalued_euros(rate).alias("new_eur"),
    )
    return amounts_df.withColumn("changed", ~col("old_eur").eqNullSafe(col("new_eur")))


def _revalued_euros(rate: EuroRate) -> Column:
    """Convert USD to EUR, falling back to the existing EUR amount when USD is null."""
    return coalesce(
        rate.convert_exactly(col("salary_in_usd")).cast(EUR_TYPE), "salary_in_eur"
    )
