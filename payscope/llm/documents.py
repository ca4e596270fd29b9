"""Helpers for reading and preparing the operators' input documents."""

from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
    to_json,
    when,
)

from payscope.llm.tasks import unused_column_name

_TUNING_FRACTION = 0.1
_TUNING_PARTITIONS = 16
_MAX_TUNING_TEXT_BYTES = 2**15


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the minimum `content_col` for each key, and all rows with a null key.

    In the common case of no duplicates, the check reads only the key column.
    """
    keyed_df = df.filter(isnotnull(key_col))
    if keyed_df.groupBy(key_col).count().filter("count > 1").isEmpty():
        return df
    temp_col = unused_column_name(df)
    row = struct("*")
    deduped_df = keyed_df.groupBy(key_col).agg(
        min_by(row, struct(content_col, to_json(row))).alias(temp_col)
    )
    return deduped_df.select(f"{temp_col}.*").union(df.filter(isnull(key_col)))


def select_comparable_docs(docs: DataFrame, text: Column) -> DataFrame:
    """Select `doc_id` and `text` for comparison, excluding documents with a null id."""
    return docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"), text.alias("text")
    )


def apply_text_operator(
    docs: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    new_text: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Update and filter documents using an operator's output, preserving the input columns.

    `new_text` and `keep` are evaluated on the operator's output columns, which cannot collide with
    the document columns here. A row is unchanged where `new_text` is null; otherwise its text is
    replaced and `n_chars`, if present, is recomputed.
    """
    annotated_df = operator(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    updated_doc = original_doc = col("document")
    if new_text is not None:
        updated_doc = updated_doc.withField("text", new_text)
        if "n_chars" in docs.columns:
            n_chars = length(new_text).cast(docs.schema["n_chars"].dataType)
            updated_doc = updated_doc.withField("n_chars", n_chars)
        updated_doc = when(new_text.isNull(), original_doc).otherwise(updated_doc)
    filtered_df = annotated_df if keep is None else annotated_df.filter(keep)
    return filtered_df.select(updated_doc.alias("document")).select("document.*")


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def sample_texts_for_tuning(docs: DataFrame, max_rows: int) -> pa.Array:
    """Sample texts for performance tuning, skipping very long ones. Never affects results.

    The sampled partitions are spread across the table, and each task stops at its row limit,
    so the cost does not grow with the corpus.
    """
    texts = docs.select(sanitized_text().alias("text")).sample(_TUNING_FRACTION, seed=0)
    rdd = texts.filter(octet_length("text") <= _MAX_TUNING_TEXT_BYTES).rdd
    n_partitions = rdd.getNumPartitions()
    partition_ids = list(range(0, n_partitions, n_partitions // _TUNING_PARTITIONS + 1))
    rows_per_task = max_rows // max(len(partition_ids), 1)
    sample = rdd.context.runJob(
        rdd, lambda rows: islice(rows, rows_per_task), partition_ids
    )
    return pa.array([row.text for row in sample], pa.string())
