"""Parallel parsing of CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes. The file is therefore divided
into line-aligned splits, and each split is scanned under both assumptions. A window over the small
scan summaries resolves each split's initial quote state and first record number. The few records
that cross a split boundary are reassembled from their fragments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    concat,
    count,
    count_if,
    element_at,
    get,
    inline,
    is_valid_utf8,
    lag,
    last,
    lit,
    octet_length,
    replace,
    size,
    substr,
    when,
)

from payscope.functions import csv_text
from payscope.functions.csv_text import (
    is_truncated,
    split_records,
    strip_byte_order_mark,
)
from payscope.operators.frames import record
from payscope.sources.csv_pieces import SPLIT_KEYS, concat_ordered_text
from payscope.sources.scratch import materialize


def parse_splits(splits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's `digest` and byte-level `fault`, and the chunks of all readable files.

    Each chunk has `file_id`, `first_record_no` and a non-empty array of consecutive `records`.
    """
    splits = materialize(_with_quote_scan(splits))
    resolved = splits.join(materialize(_resolve_split_states(splits)), SPLIT_KEYS)
    text = col("text")
    hashes = map(bit_xor, csv_text.line_hashes(text, col("n_lines_before")))
    file_metadata = resolved.groupBy("file_id").agg(
        csv_text.digest(*hashes).alias("digest"), F.min("fault").alias("fault")
    )
    normalized_text = when(col("starts_inside"), _reopen_quoted_field(text)).otherwise(
        _strip_leading_bom(text)
    )
    resolved = resolved.filter("readable").withColumn(
        "records", split_records(normalized_text)
    )
    return file_metadata, _contained_records(resolved).unionByName(
        materialize(_stitch_boundary_records(resolved))
    )


def _with_quote_scan(splits: DataFrame) -> DataFrame:
    """Add each split's final quote state and count of records started, for both initial states."""
    text = col("text")
    outside = col("outside")
    inside = col("inside")
    error = when(text.isNull(), "broken_gzip").when(~is_valid_utf8(text), "not_utf8")
    valid_text = when(error.isNull(), text).otherwise("")
    splits = splits.withColumns({"fault": error, "text": valid_text})
    candidate_parses = {
        "outside": split_records(_strip_leading_bom(text)),
        "inside": split_records(_reopen_quoted_field(text)),
    }
    return splits.withColumns(candidate_parses).select(
        *splits.columns,
        (octet_length(text) - octet_length(replace(text, lit("\n")))).alias("n_lines"),
        is_truncated(outside).alias("open_if_outside"),
        is_truncated(inside).alias("open_if_inside"),
        size(outside).alias("begun_if_outside"),
        (size(inside) - 1).alias("begun_if_inside"),
    )


def _resolve_split_states(splits: DataFrame) -> DataFrame:
    """Resolve each split's boundary quote states, records started, and record and line offsets."""
    file_window = Window.partitionBy("file_id").orderBy("block", "piece")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if_outside = col("open_if_outside")
    if_inside = col("open_if_inside")
    # Each split preserves, flips or sets the quote state. The state after a split is therefore
    # the last value set, combined with the parity of the flips since then.
    odd_flips = col("odd_flips")
    last_set = last(
        when(if_outside == if_inside, if_outside != odd_flips), ignorenulls=True
    )
    n_started = when(col("starts_inside"), col("begun_if_inside"))
    is_error_free = count("fault").over(full_window) == 0
    return (
        splits.withColumn(
            "odd_flips", count_if(if_outside & ~if_inside).over(file_window) % 2 == 1
        )
        .withColumn(
            "ends_inside", last_set.over(file_window).eqNullSafe(True) != odd_flips
        )
        .withColumn(
            "starts_inside", lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("n_begun", n_started.otherwise(col("begun_if_outside")))
        .withColumn("n_before", F.sum("n_begun").over(file_window) - col("n_begun"))
        .select(
            *SPLIT_KEYS,
            *("starts_inside", "ends_inside", "n_begun", "n_before"),
            (F.sum("n_lines").over(file_window) - col("n_lines")).alias(
                "n_lines_before"
            ),
            (is_error_free & ~last("ends_inside").over(full_window)).alias("readable"),
        )
    )


def _contained_records(splits: DataFrame) -> DataFrame:
    n_complete = col("n_begun") - col("ends_inside").cast("int")
    return splits.filter(n_complete > 0).select(
        "file_id",
        col("n_before").alias("first_record_no"),
        F.slice("records", col("starts_inside").cast("int") + 1, n_complete).alias(
            "records"
        ),
    )


def _stitch_boundary_records(splits: DataFrame) -> DataFrame:
    record_offset = col("n_before")
    n_started = col("n_begun")
    head = record(
        first_record_no=record_offset - 1, text=substr(get("records", 0), lit(2))
    )
    tail = record(
        first_record_no=record_offset + n_started - 1, text=element_at("records", -1)
    )
    fragments = array(
        when(col("starts_inside"), head),
        when(col("ends_inside") & (n_started > 0), tail),
    )
    return (
        splits.filter(col("starts_inside") | col("ends_inside"))
        .select(*SPLIT_KEYS, inline(array_compact(fragments)))
        .groupBy("file_id", "first_record_no")
        .agg(array(concat_ordered_text("block", "piece")).alias("records"))
    )


def _reopen_quoted_field(text: Column) -> Column:
    """Prepend a quote so that text starting inside a quoted field parses as a new record."""
    return concat(lit('"'), text)


def _strip_leading_bom(text: Column) -> Column:
    return when(col("is_first"), strip_byte_order_mark(text)).otherwise(text)
