"""Column-level profiling of source data and loaded tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    stddev_samp,
    when,
)

from payscope.functions.numbers import is_finite, to_number
from payscope.functions.text import as_written, is_missing
from payscope.operators.frames import (
    aggregate_to_rows,
    with_columns_no_pushdown,
    create_literal_df,
    alias_columns,
    record,
    union_all,
)
from payscope.operators.percentiles import column_percentiles
from payscope.schemas import NUMERIC_FIELDS
from payscope.session import run_concurrently

# A column's distinct values are listed when its cardinality is below this threshold.
LOW_CARDINALITY_THRESHOLD = 10

NUMERIC_STATS = (
    "mean_value",
    "stddev_value",
    "min_value",
    "p25",
    "p50",
    "p75",
    "max_value",
)


def profile_text(raw: DataFrame) -> DataFrame:
    """Profile each string column: missing count, distinct count and most frequent value.

    Low-cardinality columns also list their distinct values. Values are not normalized, and all
    columns are counted in a single scan.
    """
    string_cols = [name for name, dtype in raw.dtypes if dtype == "string"]
    value, n = col("value"), col("n")
    counts = (
        raw.unpivot(
            [], [_quoted_column(name) for name in string_cols], "column_name", "value"
        )
        .groupBy("column_name", value)
        .agg(count("*").alias("n"))
        .withColumn("value", as_written(value))
    )
    # Add a zero count for each column so it appears in the profile even if the source is empty.
    zero_rows = [(name, 0) for name in string_cols]
    zero_counts = create_literal_df(
        raw.sparkSession, zero_rows, "column_name: string, n: bigint"
    )
    most_frequent = F.min(when(value.isNotNull(), record(rarity=-n, value=value)))
    # The sketch has a fixed size but retains every value of a low-cardinality column.
    sketch = expr(
        f"approx_top_k(value, {LOW_CARDINALITY_THRESHOLD}, {4 * LOW_CARDINALITY_THRESHOLD})"
    )
    distinct_values = sort_array(array_compact(sketch["item"]))
    return (
        union_all(counts, zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(value.isNull(), n)).alias("n_missing"),
            count(value).alias("n_distinct"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
            when(count(value) < LOW_CARDINALITY_THRESHOLD, distinct_values).alias(
                "few_values"
            ),
        )
    )


def describe_numeric_columns(
    raw: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Return each column's missing and invalid counts and exact statistics of its finite values."""
    tasks = [partial(_describe_numeric_column, raw, name) for name in columns]
    return union_all(*run_concurrently(raw.sparkSession, *tasks))


def _describe_numeric_column(raw: DataFrame, name: str) -> DataFrame:
    text, number = col("text"), col("number")
    text_df = raw.select(_quoted_column(name).cast("string").alias("text"))
    parsed_df = with_columns_no_pushdown(text_df, {"number": to_number(text)})
    stats = {
        "column_name": lit(name),
        "n_missing": count_if(is_missing(text)),
        "n_not_number": count_if(number.isNull() & ~is_missing(text)),
        "n_infinite": count(number) - count_if(is_finite(number)),
        "n_finite": count_if(is_finite(number)),
        **finite_figures(parsed_df, "number"),
    }
    return parsed_df.agg(*alias_columns(stats))


def finite_figures(rows: DataFrame, name: str) -> dict[str, Column]:
    """Return aggregate expressions for the `NUMERIC_STATS` of a column's finite values."""
    finite = when(is_finite(col(name)), col(name))
    quartile_values = column_percentiles(
        rows.select(finite.alias(name)), name, [0.25, 0.5, 0.75]
    )
    quartiles = [lit(value).cast("double") for value in quartile_values]
    stats = avg(finite), stddev_samp(finite), F.min(finite), *quartiles, F.max(finite)
    return dict(zip(NUMERIC_STATS, stats, strict=True))


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return each column's name and type from the schema, without scanning the data."""
    schema_rows = [
        (ordinal, *column) for ordinal, column in enumerate(rows.dtypes, start=1)
    ]
    output_schema = "ordinal: int, column_name: string, data_type: string"
    return create_literal_df(rows.sparkSession, schema_rows, output_schema)


def profile_table(spark: SparkSession, table: str) -> DataFrame:
    """Profile a catalog table's column types, null counts and maximum string lengths.

    Raises an error if the table does not exist.
    """

    def profile_column(ordinal: int, name: str, data_type: str) -> Column:
        is_text = data_type.startswith(("string", "varchar", "char"))
        return record(
            column_name=name,
            ordinal=ordinal,
            data_type=data_type,
            n_rows=count("*"),
            n_null=count("*") - count(_quoted_column(name)),
            max_length=(
                F.max(length(_quoted_column(name)))
                if is_text
                else lit(None).cast("int")
            ),
        )

    df = spark.table(table)
    schema_rows = spark.sql(
        "DESCRIBE TABLE IDENTIFIER(:name)", {"name": table}
    ).collect()
    columns = enumerate(schema_rows[: len(df.columns)], start=1)
    column_profiles = [
        profile_column(ordinal, column.col_name, column.data_type)
        for ordinal, column in columns
    ]
    return aggregate_to_rows(df, column_profiles)


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")
