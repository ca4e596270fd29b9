"""Helpers for transforming and joining DataFrames."""

import heapq
import math
import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

MAX_LITERAL_ROWS = 1_000
FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")

_TIME_CELLS, _TIME_RANGES = 8_192, 32


class ColumnError(ValueError):
    """Raised when a source is missing a required column or has ambiguous column names."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ColumnError` if any of the columns is missing. Names are case-sensitive."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ColumnError(
            f"The source lacks the columns {missing}; it has {df.columns}"
        )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `ColumnError` if this produces duplicates."""
    names = [name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ColumnError(f"Column names differ only in case: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields) -> Column:
    """Build a struct from columns and literal values."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a null-aware 128-bit hash of the columns as two bigint columns."""
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_inputs = [expr for name in columns for expr in (isnull(name), name)]
    return {
        hash_col: xxhash64(lit(hash_col), *hash_inputs)
        for hash_col in FINGERPRINT_COLUMNS
    }


def aggregate_to_rows(df: DataFrame, records: Iterable[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per `record` of aggregate expressions."""
    return df.agg(array(*records).alias("records")).select(inline("records"))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like `withColumns`, but block predicate pushdown through them.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    Wrapping it in a nondeterministic, always-true condition prevents this.
    Filters that should be pushed down to the scan must therefore be applied first.
    """
    always_true = spark_partition_id() >= 0
    return df.withColumns(
        {name: when(always_true, column) for name, column in columns.items()}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows and a schema such as `"name: string, n: int"`."""
    return spark.range(1, numPartitions=1).select(
        _inline_literal_rows(rows, f"struct<{schema}>")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality on `keys`, keeping the key columns of `left`.

    Spark broadcasts `right` if it is small enough. Otherwise each side gets its own shuffle,
    even directly after an aggregation, so adaptive query execution can split a skewed key.
    """
    renamed_df = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    condition = reduce(
        operator.and_, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    )
    return left.join(renamed_df, condition, how).drop(
        *[f"_other_{key}" for key in keys]
    )


def get_time_bounds(df: DataFrame, timestamp_col: str) -> tuple[Column, Column]:
    """Return the min and max of a timestamp column as literals, to enable data skipping."""
    micros = unix_micros(timestamp_col)
    bounds = df.agg(F.min(micros), F.max(micros)).first()
    earliest, latest = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    return earliest, latest


def build_time_range_filter(
    df: DataFrame, timestamp_col: str, filter_col: str, lookahead_micros: int = 0
) -> Column:
    """Build a coarse predicate on `filter_col` that covers every timestamp in `df`.

    It also covers `lookahead_micros` after each timestamp, and may match other values too.
    The predicate consists of a few literal ranges, so a scan can skip files and pages between them.
    """
    micros = unix_micros(timestamp_col)
    earliest, latest = df.agg(F.min(micros), F.max(micros)).first()
    if earliest is None:
        return lit(False)
    bin_index = floor((micros - earliest) / ((latest - earliest) // _TIME_CELLS + 1))
    bound_aggs = F.min(micros).alias("start"), (F.max(micros) + lookahead_micros).alias(
        "end"
    )
    bins = sorted(
        df.filter(micros.isNotNull()).groupBy(bin_index).agg(*bound_aggs).collect()
    )
    gaps = [(before.end, after.start) for before, after in pairwise(bins)]
    widest_gaps = sorted(
        heapq.nlargest(_TIME_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [earliest, *(bound for gap in widest_gaps for bound in gap), bins[-1].end]
    bounds = [timestamp_micros(lit(bound)) for bound in bounds]
    return reduce(operator.or_, map(col(filter_col).between, bounds[::2], bounds[1::2]))


def cross_join_variants(
    df: DataFrame, variants_df: DataFrame, page_rows: int = MAX_LITERAL_ROWS
) -> DataFrame:
    """Cross join `df` with a table of variants, such as currencies or languages.

    Up to `page_rows` variants are inlined in the plan as literals, avoiding a join and shuffle.
    Larger tables are hashed into pages of about that size and joined on the page number.
    """
    variant_rows = variants_df.limit(page_rows + 1).collect()
    if len(variant_rows) <= page_rows:
        return df.select(
            "*", _inline_literal_rows(variant_rows, variants_df.schema.simpleString())
        )
    n_pages = math.ceil(variants_df.count() / page_rows)
    paged_df = variants_df.withColumn(
        "_page", pmod(F.hash(*variants_df.columns), lit(n_pages))
    )
    replicated_df = df.withColumn("_page", explode(sequence(lit(0), lit(n_pages - 1))))
    return replicated_df.join(paged_df, "_page").drop("_page")


def _inline_literal_rows(rows: Iterable[Sequence], struct_type: str) -> Column:
    structs = [struct(*map(lit, row)).cast(struct_type) for row in rows]
    return inline(array(*structs).cast(f"array<{struct_type}>"))
