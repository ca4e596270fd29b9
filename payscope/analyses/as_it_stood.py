"""Point-in-time pay per experience level, as of the end of each day's corrections.

Daily snapshots are never materialized. Each row version adds a positive delta to its level on its
start day and a negative delta on its end day. Running sums of the deltas give the daily metrics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from payscope.functions.instants import utc_day
from payscope.loads.corrections import get_latest_changes, get_valid_changes
from payscope.operators.frames import record, union_all
from payscope.operators.ordered import with_row_numbers
from payscope.rates.current import FALLBACK_RATE, EuroRate
from payscope.sources.scratch import materialize, materialize_with_metrics


def daily_pay_by_level(
    salaries: DataFrame, corrections: DataFrame, rate: EuroRate = FALLBACK_RATE
) -> DataFrame:
    """Return end-of-day row count and mean EUR pay per non-empty level and UTC day with changes."""
    changes_df = get_valid_changes(corrections).withColumn(
        "as_of_day", utc_day(col("changed_at"))
    )
    salary_eur = rate.convert_exactly(col("salary_in_usd")).alias("salary_in_eur")
    daily_df = get_latest_changes(changes_df, "as_of_day")
    daily_df = materialize(
        daily_df.select("id", "as_of_day", "sets_row", "experience_level", salary_eur)
    )
    days_df = with_row_numbers(
        daily_df.select("as_of_day").distinct(), ["as_of_day"], "day_no"
    )
    days_df, metrics = materialize_with_metrics(days_df, n=count("*"))
    daily_df = daily_df.join(days_df, "as_of_day")

    # Window partitions stay small: at most one row per day for each id here, and each level below.
    next_change_day = lead("day_no").over(Window.partitionBy("id").orderBy("day_no"))
    first_changes_df = daily_df.groupBy("id").agg(F.min("day_no").alias("end_no"))
    versions_df = union_all(
        daily_df.withColumn("end_no", next_change_day).filter("sets_row"),
        salaries.join(first_changes_df, "id", "left").withColumn("day_no", lit(1)),
    )
    deltas = array(
        record(day_no=col("day_no"), sign=1), record(day_no=col("end_no"), sign=-1)
    )
    level_window = Window.partitionBy("experience_level").orderBy("day_no")
    sign = col("sign")

    def cumulative_sum(delta: Column) -> Column:
        return F.sum(F.sum(delta)).over(level_window)

    n_salaries = cumulative_sum(when(isnotnull("salary_in_eur"), sign))
    total_eur = cumulative_sum(
        when(sign > 0, col("salary_in_eur")).otherwise(-col("salary_in_eur"))
    )
    return (
        versions_df.select("experience_level", "salary_in_eur", inline(deltas))
        .filter(isnotnull("day_no"))
        .groupBy("experience_level", "day_no")
        .agg(
            cumulative_sum(sign).alias("n_rows"),
            try_divide(total_eur.cast("double"), n_salaries).alias("avg_eur"),
            lead("day_no", default=metrics["n"] + 1).over(level_window).alias("end_no"),
        )
        .filter("n_rows > 0 AND day_no < end_no")
        .withColumn("day_no", explode(sequence("day_no", col("end_no") - 1)))
        .join(days_df, "day_no")
        .select("as_of_day", "experience_level", "n_rows", "avg_eur")
    )
