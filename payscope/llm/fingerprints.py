"""Duplicate fingerprint detection across a corpus.

There is about one fingerprint per word, too many to store as individual Spark rows. They are
shuffled in compressed blocks to buckets of bounded size, which are processed independently.

A map-side combine runs before every shuffle, so only the earliest occurrence of a fingerprint is
sent to its bucket. The rest are known duplicates and are partitioned by position, so even a
passage shared by a third of the corpus causes no skew. If there are too many buckets for a single
shuffle to produce reasonably sized blocks, the shuffle runs in multiple rounds.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from payscope.llm.arrays import mix64, python_values, run_offsets, is_run_start
from payscope.llm.tasks import map_batches, map_groups
from payscope.operators.skew import shuffle_partitions

BUCKET_SIZE = 600_000
MAX_FAN_OUT = 512

# Co-locate known duplicates in the same range of 2^16 document positions for better compression.
_STRETCH_BITS = 16

# Row indices of the occurrence matrix, and the possible values of its state row.
_FINGERPRINT, _ROUTE, _DOC_ID, _PLACE, _STATE = range(5)
_ALONE, _FIRST, _LATER = range(3)


class Occurrences(NamedTuple):
    """Fingerprint occurrences as parallel 64-bit arrays. Precedence is by `doc_id`, then `place`.

    `route` is a second hash that selects the bucket. Fingerprints can only collide within a
    bucket, so the collision probability stays below 1e-13 per fingerprint at any corpus size.
    """

    fingerprint: np.ndarray
    route: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray


def find_repeated_fingerprints(
    docs: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Iterable[Occurrences]],
    n_expected: int,
    with_first: bool,
) -> DataFrame:
    """Return `fingerprint`, `doc_id` and `place` for every occurrence after a fingerprint's first.

    `with_first` also includes the earliest occurrence of each repeated fingerprint.
    `n_expected` is the estimated total number of occurrences.
    """
    min_buckets = max(
        math.ceil(n_expected / BUCKET_SIZE), shuffle_partitions(docs.sparkSession)
    )
    n_rounds = max(1, math.ceil(math.log(min_buckets, MAX_FAN_OUT)))
    fan_out = math.ceil(min_buckets ** (1 / n_rounds))
    build_blocks = partial(
        _build_shuffle_blocks, fan_out=fan_out, n_buckets=fan_out**n_rounds
    )

    def partition_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for occurrences in (
            chunk for batch in batches for chunk in extract_occurrences(batch)
        ):
            routed = occurrences._replace(
                route=occurrences.route % np.uint64(fan_out**n_rounds)
            )
            for start in range(0, len(occurrences.doc_id), BUCKET_SIZE):
                rows = [
                    column[start : start + BUCKET_SIZE].view(np.int64)
                    for column in routed
                ]
                entries = np.stack([*rows, np.full_like(rows[0], _ALONE)])
                yield build_blocks(
                    entries, int(mix64(rows[_DOC_ID][:1] + rows[_PLACE][:1])[0])
                )

    def repartition_bucket(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield build_blocks(_unpack(batch["parcel"]), batch["bucket"][0].as_py())

    def find_duplicates(batch: pa.RecordBatch) -> Iterator[list]:
        entries = _unpack(batch["parcel"])
        _mark_duplicates(entries)
        mask = entries[_STATE] >= (_FIRST if with_first else _LATER)
        yield [entries[row][mask] for row in (_FINGERPRINT, _DOC_ID, _PLACE)]

    block_schema = "bucket bigint, parcel binary"
    # Sort the input so that a retried task produces identical blocks.
    blocks = map_batches(
        docs.sortWithinPartitions("doc_id"), partition_occurrences, block_schema
    )
    for _ in range(n_rounds - 1):
        blocks = map_groups(blocks, ["bucket"], [], repartition_bucket, block_schema)
    output_schema = "fingerprint bigint, doc_id bigint, place bigint"
    return map_groups(blocks, ["bucket"], [], find_duplicates, output_schema)


def _mark_duplicates(entries: np.ndarray) -> None:
    """Mark each repeated fingerprint's earliest entry `_FIRST` and the rest `_LATER`, in place."""
    candidates = np.flatnonzero(entries[_STATE] != _LATER)
    by_fingerprint = candidates[np.argsort(entries[_FINGERPRINT][candidates])]
    counts = np.diff(run_offsets(entries[_FINGERPRINT][by_fingerprint]))
    duplicates = by_fingerprint[np.repeat(counts > 1, counts)]
    duplicates = duplicates[np.lexsort(entries[_PLACE::-1].take(duplicates, axis=1))]
    is_first = is_run_start(
        entries[_FINGERPRINT][duplicates], entries[_ROUTE][duplicates]
    )
    entries[_STATE][duplicates] = np.where(is_first, _FIRST, _LATER)


def _build_shuffle_blocks(
    entries: np.ndarray, source: int, fan_out: int, n_buckets: int
) -> tuple[list, list]:
    """Return the destination buckets and compressed blocks for one shuffle round.

    Each round shifts one base-`fan_out` route digit into the bucket id and one source digit out.
    """
    _mark_duplicates(entries)
    is_duplicate = entries[_STATE] == _LATER
    range_hashes = mix64(entries[_DOC_ID][is_duplicate]) ^ mix64(
        entries[_PLACE][is_duplicate] >> _STRETCH_BITS, seed=1
    )
    entries[_ROUTE][is_duplicate] = range_hashes % np.uint64(n_buckets)
    entries[_ROUTE], digits = np.divmod(entries[_ROUTE], fan_out)
    order = np.argsort(digits.astype(np.uint16), kind="stable")
    offsets = run_offsets(digits[order])
    buckets = source * fan_out % n_buckets + digits[order[offsets[:-1]]]
    entries, compressor = entries.take(order, axis=1), zstandard.ZstdCompressor(level=1)
    return buckets, [
        _pack(entries[:, start:end], compressor) for start, end in pairwise(offsets)
    ]


def _pack(entries: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """XOR-delta encode the entries, split them into byte planes and compress them.

    Adjacent entries differ in few bits, so the deltas compress well.
    """
    deltas = entries.copy()
    deltas[:, 1:] ^= entries[:, :-1]
    planes = deltas.view(np.uint8).reshape(len(entries), -1, 8).transpose(0, 2, 1)
    return compressor.compress(planes.tobytes())


def _unpack(blocks: pa.Array) -> np.ndarray:
    parts = []
    decompressor = zstandard.ZstdDecompressor()
    for block in python_values(blocks):
        planes = np.frombuffer(decompressor.decompress(block), np.uint8).reshape(
            _STATE + 1, 8, -1
        )
        deltas = planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
        parts.append(np.bitwise_xor.accumulate(deltas, axis=1))
    return np.concatenate(parts, axis=1)
