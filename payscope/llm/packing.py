"""Pack tokenized documents into training sequences.

Shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021) needs only the histogram of lengths, so the plan's size depends on the
sequence length rather than the corpus size. Each piece is then assigned to a slot by its rank
among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    repeat,
    row_number,
    sequence,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from payscope.llm.arrays import (
    lengths_to_offsets,
    segment_indices,
    positions_in_segments,
    from_byte_buffer,
)
from payscope.llm.documents import sanitized_text
from payscope.llm.tasks import checkpointed, chunk_slices, map_batches
from payscope.llm.tokenizer import ID_TYPE, broadcast_model, worker_encoder
from payscope.operators.skew import shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "times",
    "first_offset",
)


class Pattern(NamedTuple):
    """Layout of `n_packs` sequences of `used` tokens, as (length, count) pairs in `contents`."""

    used: int
    contents: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, count: int, n_packs: int) -> "Pattern":
        """Return a pattern for `n_packs` packs, each with `count` more pieces of `length`."""
        contents = dict(self.contents)
        contents[length] = contents.get(length, 0) + count
        return Pattern(self.used + length * count, tuple(contents.items()), n_packs)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest packs, opening new packs when they do not fit.

    Each distinct length adds at most three patterns.
    """
    patterns: list[Pattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest, n_per_pack = heapq.heappop(patterns), 1
            else:
                n_per_pack = min(capacity // length, n_remaining)
                shortest = Pattern(0, (), n_remaining // n_per_pack)
            n_packs = min(shortest.n_packs, n_remaining)
            heapq.heappush(patterns, shortest.extended(length, n_per_pack, n_packs))
            if n_packs < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_packs)
                )
            n_remaining -= n_packs * n_per_pack
    return sorted(patterns, reverse=True)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[int, list[Pattern]]:
    """Return the maximum piece length and the packing patterns after splitting to that length.

    Pieces that fill a whole sequence are never split. Mixed lengths pack well without splitting.
    If there is too much padding, e.g. when every piece is just over half a sequence, the maximum
    length is halved until the padding is acceptable.
    """
    min_packs = -(-sum(length * n for length, n in histogram.items()) // capacity)
    max_length = capacity
    while True:
        split_histogram = Counter()
        for length, n in histogram.items():
            step = capacity if length == capacity else max_length
            split_histogram.update({step: length // step * n, length % step: n})
        del split_histogram[0]
        patterns = shortest_pack_first(split_histogram, capacity)
        if (
            sum(pattern.n_packs for pattern in patterns)
            <= (1 + max_padding) * min_packs + 1
        ):
            return max_length, patterns
        max_length //= 2


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Return one row per document piece, with its assigned sequence and offset.

    Each document is tokenized and terminated with `end_id`. It is split if it exceeds `capacity`,
    and otherwise only as needed to keep the sequence count within `1 + max_padding` times the
    theoretical minimum, plus one. The output columns are `doc_id`, `start`, `length`, `ids`
    (little-endian 32-bit integers), `doc_tokens`, `sequence_id` and `offset`.

    All rows are packed, including duplicates and rows with a null id; a null or empty text yields
    only `end_id`. Other columns are ignored. The result is independent of row order: pieces of
    equal length are ranked by a hash, then by id and start.
    """
    pieces = checkpointed(_tokenize_and_split(docs, tokenizer_file, end_id, capacity))
    histogram = dict(pieces.groupBy("length").count().collect())
    max_length, patterns = plan_packing(histogram, capacity, max_padding)
    if max_length < capacity:
        pieces = _split_long_pieces(pieces, max_length, capacity)
    slots = np.array([*_slots(patterns)], np.int64)
    slot_table = pa.table(
        list(slots.reshape(-1, len(_SLOT_COLUMNS)).T), names=_SLOT_COLUMNS
    )
    slots_df = _broadcast_if_small(
        docs.sparkSession.createDataFrame(slot_table), len(slots)
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(pieces, capacity)
        .join(slots_df, join_condition)
        .select(
            *pieces.columns,
            expr("first_sequence + (rank - first_rank) DIV times").alias("sequence_id"),
            expr("first_offset + (rank - first_rank) % times * length").alias("offset"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into sequences with `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    Sequences are padded to `capacity`, unless their length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_padding = when(bit_count("n_tokens") > 1, capacity - col("n_tokens")).otherwise(0)
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_padding))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    model = broadcast_model(docs.sparkSession, tokenizer_file)

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokenizer = worker_encoder(model.value)
        for chunk in (
            batch[part] for batch in batches for part in chunk_slices(batch["text"])
        ):
            ids, offsets = tokenizer.ids(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // capacity)
            rows = segment_indices(n_pieces)
            starts = positions_in_segments(n_pieces) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            binary_ids = from_byte_buffer(
                ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
            )
            yield [
                chunk["doc_id"].take(rows),
                starts,
                lengths,
                binary_ids,
                doc_tokens[rows],
            ]

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_batches(texts, generate_pieces, schema)


def _split_long_pieces(pieces: DataFrame, max_length: int, capacity: int) -> DataFrame:
    length = col("length")
    offset = col("skipped")
    bytes_per_id = ID_TYPE.itemsize
    step = when(length == capacity, capacity).otherwise(max_length)
    split_columns = {
        "start": col("start") + offset,
        "length": least(length - offset, step),
        "ids": substring("ids", offset * bytes_per_id + 1, step * bytes_per_id),
    }
    exploded = pieces.withColumn("skipped", explode(sequence(lit(0), length - 1, step)))
    return exploded.withColumns(split_columns).drop("skipped")


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and sequence placement for each piece length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_per_pack in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += n_per_pack * pattern.n_packs
            yield length, first_rank, next_rank[
                length
            ], first_sequence, n_per_pack, offset
            offset += length * n_per_pack
        first_sequence += pattern.n_packs


def _rank_within_length(pieces: DataFrame, n_lengths: int) -> DataFrame:
    """Add a zero-based rank within each length, salting to avoid skew from very common lengths."""
    n_buckets = shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn(
        "lane", pmod(xxhash64("doc_id", "start"), lit(n_buckets))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane").count().withColumn("n_before", rank_offset)
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "lane").orderBy(*pieces.columns)
    )
    return (
        salted.join(
            _broadcast_if_small(bucket_offsets, n_lengths * n_buckets),
            ["length", "lane"],
        )
        .withColumn("rank", col("n_before") + local_rank - 1)
        .select(*pieces.columns, "rank")
    )


def _broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    return broadcast(df) if max_row_count <= MAX_BROADCAST_ROWS else df
