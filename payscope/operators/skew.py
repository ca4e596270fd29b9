"""Data skew detection: find groups that are too large for one task.

A group is hot if it has more than `max_group_rows` rows, or more than 20% of all rows.
Operators process regular groups with a single shuffle and distribute hot groups across many
tasks. Both code paths are exact, so the classification never affects the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, lit, xxhash64

MAX_GROUP_ROWS_SETTING = "spark.payscope.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 400_000
MAX_GROUP_SHARE = 0.2
MAX_HOT_KEYS = 50_000

# Groups below this fraction of the row limit are not worth splitting, regardless of their share.
_NEGLIGIBLE_GROUP_RATIO = 0.04

# Expected sample size for a group at the row limit, which estimates its size to within about 4%.
_SAMPLE_ROWS_AT_LIMIT = 600


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive parsing uses all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() < n_cores else df


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of the hot groups, indexed by the hash of their key columns.

    If there are too many to list, `complete` is false and every group is treated as hot.
    """

    keys: tuple[str, ...]
    sizes: Mapping[int, int]
    complete: bool = True

    @classmethod
    def all_groups(cls, keys: Sequence[str]) -> "HotKeys":
        """Treat every group as hot, for low-cardinality keys where detection is not worthwhile."""
        return cls(tuple(keys), {}, complete=False)

    def __bool__(self) -> bool:
        return bool(self.sizes) or not self.complete

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows of regular groups and the rows of hot groups."""
        if self.sizes and self.complete:
            columns = ", ".join(f"`{key}`" for key in self.keys)
            hashes = ", ".join(f"{key_hash}L" for key_hash in self.sizes)
            is_hot = expr(f"xxhash64({columns}) IN ({hashes})")
        else:
            is_hot = lit(not self.complete)
        return df.filter(~is_hot), df.filter(is_hot)

    def above_fair_share(self, n_tasks: int) -> "HotKeys":
        """Keep only the groups that would cause stragglers in a stage of `n_tasks` tasks.

        Many similarly sized groups are not a problem for operators that can spill to disk.
        """
        rows_per_task = sum(self.sizes.values()) / n_tasks
        sizes = {key_hash: n for key_hash, n in self.sizes.items() if n > rows_per_task}
        return replace(self, sizes=sizes, complete=True)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_HOT_KEYS,
    max_share: float = MAX_GROUP_SHARE,
    prepare: Callable[[DataFrame], DataFrame] = lambda sample_df: sample_df,
) -> HotKeys:
    """Find hot keys by estimating group sizes from a small random sample.

    `prepare` normalizes the sampled keys to match how the rows will be grouped.
    """
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_group_rows(df.sparkSession))
    sample_df = prepare(df.select(*keys).sample(fraction, seed=0))
    return hot_keys_by_size(sample_df, keys, lit(1 / fraction), max_keys, max_share)


def hot_keys_by_size(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    max_keys: int = MAX_HOT_KEYS,
    max_share: float = MAX_GROUP_SHARE,
) -> HotKeys:
    """Find hot keys from weighted rows, where each row represents `weight` rows of its group."""
    limit = max_group_rows(df.sparkSession)
    largest_groups = dict(
        df.withColumn("_key_hash", xxhash64(*keys))
        .rollup("_key_hash")
        .agg(ceil(F.sum(weight)).alias("_size"))
        .filter(col("_size") > limit * _NEGLIGIBLE_GROUP_RATIO)
        .orderBy(desc("_size"))
        .limit(max_keys + 1)
        .collect()
    )
    threshold = min(limit, max_share * largest_groups.pop(None, 0))
    sizes = {key_hash: n for key_hash, n in largest_groups.items() if n > threshold}
    return HotKeys(tuple(keys), sizes, complete=len(sizes) < max_keys)
