"""Deterministic sampling of the salary table for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from payscope.operators.frames import null_safe_join


def stratified_sample(
    salaries: DataFrame,
    strata: Sequence[str] = ("experience_level", "work_setting"),
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `size` rows uniformly from each stratum and add each row's sampling `weight`.

    Rows with the lowest seeded hash of their id are selected, so the sample does not depend on
    row order or partitioning. Each task selects its own candidates before the shuffle.
    """
    stratum_window = Window.partitionBy(*strata)
    hash_rank = row_number().over(
        stratum_window.orderBy(xxhash64(lit(seed), "id"), "id")
    )
    sampled = (
        salaries.withColumn("draw_no", hash_rank)
        .filter(col("draw_no") <= size)
        .withColumns(
            {
                "pick_no": row_number().over(stratum_window.orderBy("id")),
                "n_drawn": count("*").over(stratum_window),
            }
        )
    )
    stratum_sizes = salaries.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = (col("stratum_rows") / col("n_drawn")).alias("weight")
    other_cols = [name for name in salaries.columns if name not in strata]
    return null_safe_join(sampled, stratum_sizes, strata, "inner").select(
        *strata, "pick_no", "stratum_rows", weight, *other_cols
    )
