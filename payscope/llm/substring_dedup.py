"""Substring deduplication using Rabin-Karp hashes over sliding windows of words."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list

from payscope.llm.arrays import (
    merge_intervals,
    segment_indices,
    positions_in_segments,
    python_values,
)
from payscope.llm.documents import (
    select_comparable_docs,
    deduplicate_by_key,
    total_bytes,
    sanitized_text,
)
from payscope.llm.fingerprints import Occurrences, find_repeated_fingerprints
from payscope.llm.tasks import (
    checkpointed,
    chunk_slices,
    unused_column_name,
    with_computed_columns,
)
from payscope.llm.words import hash_pairs, rolling_hashes, split_words

_TYPICAL_WORD_BYTES = 6
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>,"
    " kept_text string"
)


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` words that duplicates an earlier one.

    Occurrences are ordered by document id, then by position, and are matched against the original
    input. Adds `n_words`, `n_removed`, `removed` (merged ranges of word indices) and `kept_text`
    (the remaining text with its whitespace preserved).

    Nothing is removed from null, empty or too-short texts, or from rows with a null id.
    Rows are deduplicated by id.
    """
    docs = deduplicate_by_key(docs)
    duplicates = find_repeated_fingerprints(
        select_comparable_docs(docs, sanitized_text()),
        partial(_fingerprint_windows, window=window),
        n_expected=total_bytes(docs) // _TYPICAL_WORD_BYTES,
        with_first=False,
    )
    temp_col = unused_column_name(docs)
    starts_by_doc = duplicates.groupBy("doc_id").agg(
        collect_list(col("place").cast("int")).alias(temp_col)
    )
    return with_computed_columns(
        docs.join(checkpointed(starts_by_doc), "doc_id", "left"),
        partial(_remove_spans_batch, window=window),
        [sanitized_text().cast("binary"), coalesce(temp_col, array())],
        _RESULT_SCHEMA,
    ).drop(temp_col)


def _fingerprint_windows(batch: pa.RecordBatch, window: int) -> Iterator[Occurrences]:
    for chunk in chunk_slices(batch["text"]):
        words = split_words(batch["text"][chunk])
        n_windows = np.maximum(words.counts - window + 1, 0)
        row_indices = segment_indices(n_windows)
        positions = positions_in_segments(n_windows)
        starts = words.offsets[row_indices] + positions
        fingerprint, routing_hash = (
            rolling_hashes(hashes[words.codes], starts, starts + window)
            for hashes in hash_pairs(words.distinct)
        )
        # Drop the low bits, which are the weakest in a polynomial hash modulo 2^64.
        routing_hash >>= np.uint64(16)
        yield Occurrences(
            fingerprint,
            routing_hash,
            batch["doc_id"][chunk].to_numpy()[row_indices],
            positions,
        )


def _remove_spans_batch(
    texts: pa.Array, repeats: pa.ListArray, window: int
) -> list[tuple]:
    pairs = zip(python_values(texts), python_values(repeats))
    return list(zip(*(_remove_spans(text, starts, window) for text, starts in pairs)))


def _remove_spans(text: bytes, window_starts: np.ndarray, window: int) -> tuple:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]), len(text)
    )
    n_words = len(word_starts) - 1
    if not len(window_starts):
        return n_words, 0, [], text
    starts, ends = merge_intervals(window_starts, window_starts + window)
    kept_ranges = zip([0, *word_starts[ends]], [*word_starts[starts], len(text)])
    kept_text = b"".join(text[start:end] for start, end in kept_ranges)
    removed_spans = list(zip(starts.tolist(), ends.tolist()))
    n_removed = int((ends - starts).sum())
    return (
        n_words,
        n_removed,
        removed_spans,
        kept_text.rstrip() if ends[-1] == n_words else kept_text,
    )
