"""Exchange rate streams that handle late, out-of-order and duplicate API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from payscope.functions.instants import add_micros
from payscope.loads.cleaning import parse_numeric_columns
from payscope.operators.frames import (
    build_time_range_filter,
    null_safe_join,
    get_time_bounds,
    union_all,
)
from payscope.operators.skew import repartition_if_small
from payscope.rates.conversion import convert_as_of, filter_to_rate_periods
from payscope.rates.responses import EURO, RATE_TTL_MICROS, distinct_calls, usable_rates
from payscope.sources.warehouse import Warehouse
from payscope.streaming.revisions import PARTITION_COLUMN, MergeOnReadTable
from payscope.streaming.runner import (
    MICRO_BATCH,
    append_batch,
    append_deduplicated,
    start_stream,
)

_CALL_ORDER = ("fetched_at", "response_id")
_LATEST_COLUMNS = (
    "currency string, rate double, response_id bigint, fetched_at timestamp, "
    "n_calls bigint, n_failed_since bigint"
)
_SALARY_COLUMNS = ("row_id", "received_at", "salary_in_usd")
_CONVERTED_COLUMNS = (
    "row_id bigint, received_at timestamp, salary_in_usd double, "
    "response_id bigint, rate double, salary_in_eur double"
)


def track_latest_rates(
    responses_df: DataFrame, warehouse: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest valid rate, call count and failures since that rate for each currency.

    Each API call is also appended once to `<table>_calls`, which is used for deduplication.
    """
    calls_table = f"{table}_calls"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_deduplicated(
            distinct_calls(repartition_if_small(batch_df)),
            _CALL_ORDER,
            warehouse,
            calls_table,
            batch_id,
        )
        commit_marker = {MICRO_BATCH: str(batch_id)}
        if warehouse.notes(table) != commit_marker:
            latest_df = _update_latest_rates(
                warehouse.read(table), warehouse.read(calls_table), batch_id
            )
            warehouse.replace(table, latest_df, notes=commit_marker)

    warehouse.create(table, warehouse.spark.createDataFrame([], _LATEST_COLUMNS))
    return start_stream(responses_df, write_batch, warehouse, table, every)


def _update_latest_rates(
    latest_df: DataFrame, calls_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a micro-batch's new API calls into the latest rates.

    If a currency keeps its rate, new failures are added to the existing count. If a new call
    supersedes it, the failures after that call are recounted. None of those can predate the
    batch's earliest call, so older calls are skipped.
    """
    is_new = col(MICRO_BATCH).eqNullSafe(batch_id)
    has_rate = col("rate").isNotNull()
    new_calls_df = calls_df.filter(is_new)
    successful_call = when(
        has_rate, struct(*_CALL_ORDER, "rate", is_new.alias("is_new"))
    )
    currency_stats_df = (
        union_all(latest_df, new_calls_df.withColumn("n_calls", lit(1)))
        .groupBy("currency")
        .agg(
            F.max(successful_call).alias("last"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_failed_since").alias("n_failed_before"),
        )
    )
    has_new_rate = col("last.is_new").eqNullSafe(True)
    is_after_last_success = struct(*_CALL_ORDER) > struct(
        *[f"last.{name}" for name in _CALL_ORDER]
    )
    failed_calls_df = calls_df.filter(~has_rate)
    if batch_id > 0:
        failed_calls_df = failed_calls_df.filter(
            col("fetched_at") >= get_time_bounds(new_calls_df, "fetched_at")[0]
        )
    failure_counts_df = (
        null_safe_join(failed_calls_df, currency_stats_df, ["currency"], "inner")
        .filter((isnull("last") | is_after_last_success) & (has_new_rate | is_new))
        .groupBy("currency")
        .agg(count("*").alias("n_counted"))
    )
    prior_failure_count = when(~has_new_rate, col("n_failed_before"))
    return currency_stats_df.join(failure_counts_df, "currency", "left").select(
        "currency",
        "last.rate",
        "last.response_id",
        "last.fetched_at",
        "n_calls",
        (zeroifnull(prior_failure_count) + zeroifnull("n_counted")).alias(
            "n_failed_since"
        ),
    )


def convert_on_arrival(
    raw_df: DataFrame,
    responses_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Convert each incoming salary to EUR using the exchange rate as of `received_at`.

    Rows are written immediately using the rates received so far, which are stored in
    `<table>_rates`. The output is a `MergeOnReadTable`, so a late-arriving rate updates only the
    affected rows.
    """
    rates_table = f"{table}_rates"
    converted_table = MergeOnReadTable(warehouse, table, "row_id", version=["revision"])

    def convert_to_eur(df: DataFrame, batch_id: int) -> DataFrame:
        earliest, latest = get_time_bounds(df, "received_at")
        in_time_range = col("fetched_at").between(
            add_micros(earliest, -RATE_TTL_MICROS), latest
        )
        rates_df = warehouse.read(rates_table).filter(in_time_range)
        return convert_as_of(df, "received_at", rates_df).withColumn(
            "revision", lit(batch_id)
        )

    def reconvert_affected_rows(batch_id: int) -> DataFrame:
        new_rates_df = warehouse.read(rates_table).filter(col(MICRO_BATCH) == batch_id)
        in_time_range = build_time_range_filter(
            new_rates_df, "fetched_at", "received_at", RATE_TTL_MICROS
        )
        existing_df = warehouse.read(converted_table.base).filter(
            (col(PARTITION_COLUMN) < batch_id) & in_time_range
        )
        candidates_df = filter_to_rate_periods(
            existing_df, "received_at", new_rates_df
        ).select(*_SALARY_COLUMNS, PARTITION_COLUMN)
        updated_df = convert_to_eur(candidates_df, batch_id).join(
            new_rates_df, "response_id", "semi"
        )
        return updated_df.select(*existing_df.columns)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls_df = batch_df.filter(isnull("row_id"))
        new_rates_df = (
            usable_rates(calls_df)
            .select("response_id", "fetched_at", "rate")
            .distinct()
        )
        new_salaries_df = parse_numeric_columns(
            batch_df.filter(~isnull("row_id")).select(*_SALARY_COLUMNS)
        )
        append_batch(warehouse, rates_table, new_rates_df, batch_id)
        converted_table.add_part(convert_to_eur(new_salaries_df, batch_id), batch_id)
        if batch_id > 0:
            converted_table.revise(reconvert_affected_rows(batch_id), batch_id)

    template_df = warehouse.spark.createDataFrame([], _CONVERTED_COLUMNS)
    converted_table.create(
        template_df.withColumn("revision", lit(0)), shown=template_df.columns
    )
    combined_df = union_all(
        raw_df.select(*_SALARY_COLUMNS), responses_df.filter(col("currency") == EURO)
    )
    return start_stream(combined_df, write_batch, warehouse, table, every)
