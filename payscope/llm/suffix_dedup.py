"""Exact, corpus-wide deduplication of byte substrings using sharded suffix arrays.

1. Every window has an anchor, and identical windows have the same anchor. Text whose anchor is
   unique in the corpus cannot be a duplicate. The rest is sharded by the location of its anchor's
   first occurrence, so a duplicate is co-located with its original as one contiguous passage.
2. A very frequent anchor would cause partition skew. Its segments are deduplicated first, so
   identical ones are sorted only once, and are partitioned by the bytes around the anchor.
3. Each shard's suffix array is built by external induced sorting. In each range of suffixes that
   share a window-length prefix, every suffix except the earliest starts a duplicate.

Hashes are only used for partitioning. Duplicates are identified by comparing the actual bytes.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from payscope.llm.anchors import START_SHIFT, AnchorSelector, unpack_positions
from payscope.llm.arrays import (
    to_byte_buffer,
    merge_intervals,
    python_values,
    is_run_start,
)
from payscope.llm.documents import (
    select_comparable_docs,
    deduplicate_by_key,
    total_bytes,
)
from payscope.llm.fingerprints import find_repeated_fingerprints
from payscope.llm.induced_sort import Suffixes, sort_suffixes
from payscope.llm.spill import AppendOnlyArray, Workspace
from payscope.llm.tasks import (
    checkpointed,
    chunk_slices,
    map_batches,
    unused_column_name,
    with_computed_columns,
)
from payscope.operators.frames import union_all

# Anchors that first occur in the same 2^14-byte block of a document share a shard key (`home`).
_SHARD_KEY_BITS = 14
_MAX_OCCURRENCES = 8
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = 2**22,
    space: Workspace = Workspace(),
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that duplicates an earlier one.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross
    documents, and are matched against the original input. Adds `n_bytes`, `n_removed`, `removed`
    (merged byte ranges) and `kept_bytes`, which may contain partial UTF-8 characters.

    Nothing is removed from null, empty or too-short texts, or from rows with a null id. Rows are
    deduplicated by id. `shard_bytes` and `space` tune task size and memory, not the result.
    """
    docs = deduplicate_by_key(docs)
    selector = AnchorSelector(window)
    raw_text = coalesce(col("text").cast("binary"), lit(b""))
    passages = checkpointed(
        _find_candidate_passages(select_comparable_docs(docs, raw_text), selector)
    )
    candidate_dfs = [passages.filter("home IS NOT NULL")]
    duplicate_dfs = [passages.filter("text IS NULL").select("doc_id", "start", "end")]
    skewed_df = passages.filter("home IS NULL AND text IS NOT NULL")
    max_segments = max(shard_bytes // (8 * window), 1)
    for distinct_df, duplicate_df in _split_skewed_segments(
        skewed_df, selector, max_segments
    ):
        candidate_dfs.append(distinct_df)
        duplicate_dfs.append(duplicate_df)

    shards = union_all(*candidate_dfs).select("home", "doc_id", "start", "text")
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(total_bytes(shards) / shard_bytes), n_cores)
    shards = shards.repartition(n_shards, "home").sortWithinPartitions(
        "doc_id", "start"
    )
    find_duplicates = partial(_find_repeats_in_shard, window=window, space=space)
    duplicate_dfs.append(
        map_batches(shards, find_duplicates, "doc_id bigint, start bigint, end bigint")
    )

    temp_col = unused_column_name(docs)
    spans = struct(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    spans_by_doc = checkpointed(
        union_all(*duplicate_dfs).groupBy("doc_id").agg(spans.alias(temp_col))
    )
    return with_computed_columns(
        docs.join(spans_by_doc, "doc_id", "left"),
        lambda *columns: list(zip(*map(_remove_spans, *map(python_values, columns)))),
        [
            raw_text,
            *(coalesce(f"{temp_col}.{field}", array()) for field in ("starts", "ends")),
        ],
        f"n_bytes bigint, n_removed bigint, removed {_SPANS_TYPE}, kept_bytes binary",
    ).drop(temp_col)


def _find_candidate_passages(docs: DataFrame, selector: AnchorSelector) -> DataFrame:
    """Return the location, text and shard key (`home`) of each passage with a repeated anchor.

    Segments with a very frequent anchor get a null shard key, and `lead` is the anchor's offset
    within them. Their later duplicates in the same document are merged into spans with null `text`.
    """
    n_segments = 2 * total_bytes(docs) // selector.n_offsets
    segments = find_repeated_fingerprints(
        docs, selector.segments, n_segments, with_first=True
    )
    segments = checkpointed(segments)
    first_block = F.min(
        struct("doc_id", shiftright("place", START_SHIFT + _SHARD_KEY_BITS))
    )
    # Zero is the sentinel for "no shard key". Real keys are forced odd so they cannot collide with it.
    shard_key = when(
        count("*") <= _MAX_OCCURRENCES, xxhash64(first_block).bitwiseOR(1)
    ).otherwise(0)
    shard_keys_df = segments.groupBy("fingerprint").agg(shard_key.alias("home"))
    segments_by_doc = (
        segments.join(checkpointed(shard_keys_df), "fingerprint")
        .groupBy("doc_id")
        .agg(collect_list("place").alias("places"), collect_list("home").alias("homes"))
    )
    merge_segments = partial(_merge_segments, window=selector.window)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            passages_by_doc = map(merge_segments, *map(python_values, chunk.columns))
            yield list(zip(*chain.from_iterable(passages_by_doc)))

    schema = "home bigint, doc_id bigint, start int, end int, lead int, text binary"
    return map_batches(
        docs.join(checkpointed(segments_by_doc), "doc_id"), extract_passages, schema
    )


def _merge_segments(
    doc_id: int, text: bytes, places: np.ndarray, homes: np.ndarray, window: int
) -> Iterator[tuple]:
    """Merge a document's adjacent segments by shard key, and deduplicate those without a key."""
    order = places.argsort()
    (starts, anchor_offsets, sizes), homes = (
        unpack_positions(places[order]),
        homes[order],
    )
    is_start = is_run_start(homes) | (homes == 0)
    is_start[1:] |= starts[1:] != (starts + sizes)[:-1]
    homes = homes[is_start]
    starts = starts[is_start]
    anchor_offsets = anchor_offsets[is_start]
    ends = starts + np.add.reduceat(sizes, np.flatnonzero(is_start)) + window - 1
    seen = set()
    is_duplicate = np.zeros(len(starts), bool)
    for i, row in enumerate(np.column_stack([homes, starts, ends, anchor_offsets])):
        shard_key, start, end, anchor_offset = row.tolist()
        passage = text[start:end]
        is_duplicate[i] = not shard_key and passage in seen
        if not is_duplicate[i]:
            seen.add(passage)
            yield shard_key or None, doc_id, start, end, anchor_offset, passage
    for start, end in zip(*merge_intervals(starts[is_duplicate], ends[is_duplicate])):
        yield None, doc_id, int(start), int(end), None, None


def _split_skewed_segments(
    segments: DataFrame, selector: AnchorSelector, max_segments: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield distinct segments keyed into bounded groups, and the spans of their later duplicates.

    Windows with similar anchor offsets overlap beyond the anchor itself, so the overlapping bytes
    are hashed as their shard key. Oversized groups are repeatedly split into narrower bands of
    offsets. With a band width of one, each segment is a single window keyed by its full content.
    """
    window = selector.window
    n_offsets = selector.n_offsets
    for band_width in (n_offsets, math.isqrt(n_offsets), 1):
        last_offset = f"(lead + {window} - length(text))"
        band_min = expr(
            f"explode(sequence({last_offset} - {last_offset} % {band_width}, lead, {band_width}))"
        )
        band_max = f"least(lowest + {band_width - 1}, {n_offsets - 1})"
        n_skipped = f"greatest(lead - {band_max}, 0)"
        overlap = f"substring(text, lead - lowest + 1, {window} + lowest - {band_max})"
        split_df = segments.withColumn("lowest", band_min).selectExpr(
            f"xxhash64(lowest, {overlap}) AS home",
            "doc_id",
            f"start + {n_skipped} AS start",
            f"lead - {n_skipped} AS lead",
            f"substring(text, {n_skipped} + 1, lead - {n_skipped} - lowest + {window}) AS text",
        )
        first_occurrence = F.min(struct("doc_id", "start")).alias("first")
        distinct_df = (
            split_df.groupBy("home", "lead", "text")
            .agg(first_occurrence)
            .select("*", "first.*")
        )
        distinct_df = checkpointed(distinct_df.drop("first"))
        spans = split_df.select("doc_id", "start", expr("start + length(text) AS end"))
        duplicate_df = spans.join(distinct_df, ["doc_id", "start"], "anti")
        # Skip shard keys with a single segment, since there is nothing to compare it with.
        key_counts = distinct_df.groupBy("home").count().filter("count > 1")
        group_size = col("count")
        key_counts = checkpointed(key_counts)
        is_skewed = (group_size > max_segments) & lit(band_width > 1)
        yield distinct_df.join(
            key_counts.filter(~is_skewed), "home", "semi"
        ), duplicate_df
        if key_counts.filter(is_skewed).isEmpty():
            return
        segments = distinct_df.join(key_counts.filter(is_skewed), "home", "semi")


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int, space: Workspace
) -> Iterator[list]:
    """Yield the duplicate spans in a shard. Passages must be sorted by `doc_id` and `start`."""
    buffers = [
        AppendOnlyArray(space, dtype)
        for dtype in (np.uint16, np.int64, np.int64, np.int64)
    ]
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        symbols = np.insert(data + np.uint16(1), offsets[1:], 0)
        shard_offsets = buffers[0].length + offsets[:-1] + np.arange(len(batch))
        source_locations = batch["doc_id"].to_numpy(), batch["start"].to_numpy()
        for buffer, values in zip(buffers, (symbols, shard_offsets, *source_locations)):
            buffer.write(values)
    text, shard_offsets, doc_ids, starts = (buffer.finish() for buffer in buffers)
    is_duplicate = space.zeros(len(text), bool)
    for positions in _find_duplicate_suffixes(
        sort_suffixes(text, 256, window, space), window, space
    ):
        is_duplicate[positions] = True
    for block in space.blocks(len(text)):
        positions = block.start + np.flatnonzero(is_duplicate[block])
        span_starts, span_ends = merge_intervals(positions, positions + window)
        row_indices = shard_offsets.searchsorted(span_starts, "right") - 1
        shift = starts[row_indices] - shard_offsets[row_indices]
        yield [doc_ids[row_indices], span_starts + shift, span_ends + shift]


def _find_duplicate_suffixes(
    suffixes: Suffixes, window: int, space: Workspace
) -> Iterator[np.ndarray]:
    """Yield all but the earliest position in each group of suffixes sharing `window` leading bytes."""
    prev_min = 0
    for block in space.blocks(len(suffixes.positions)):
        positions = np.append(prev_min, suffixes.positions[block])
        group_starts = np.flatnonzero(np.append(True, suffixes.common[block] < window))
        group_mins = np.minimum.reduceat(positions, group_starts)
        yield positions[
            positions
            != np.repeat(group_mins, np.diff(group_starts, append=len(positions)))
        ]
        prev_min = group_mins[-1]


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
    if not len(starts):
        return len(text), 0, [], text
    starts, ends = (bounds.tolist() for bounds in merge_intervals(starts, ends))
    kept_bytes = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return len(text), len(text) - len(kept_bytes), list(zip(starts, ends)), kept_bytes
