"""Random-indexing word vectors (Kanerva et al., 2000) and per-document pooling.

Every context has a fixed sparse random index vector. A word's vector is the sum of its contexts'
index vectors and has two halves: one for adjacent words across the corpus, and one for spelling
features, which also cover rare or unseen words. Words are hashed to the rows of a fixed-size
table, so there is no vocabulary to store or prune.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from payscope.llm.arrays import to_byte_buffer, mix64, segment_indices, python_values
from payscope.llm.documents import sanitized_text
from payscope.llm.tasks import chunk_slices, map_batches
from payscope.llm.words import Words, hash_pairs, split_words

HALF_DIM = 32
POOLED_DIM = 6 * HALF_DIM + 1

_NON_ZEROS = 2
_TABLE_BLOCKS = 256
_WORD_BATCH_SIZE = 4096


def build_context_table(docs: DataFrame, n_buckets: int = 2**16) -> np.ndarray:
    """Compute a unit-length context vector for each word hash bucket over all documents.

    The sums are integers, so they do not depend on how the corpus is partitioned.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sums = np.zeros(n_buckets * HALF_DIM, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                _accumulate_contexts(sums, split_words(batch["text"][chunk]))
        if sums.any():
            blocks = np.array_split(sums, _TABLE_BLOCKS)
            yield [
                range(len(blocks)),
                [zstandard.compress(block, 1) for block in blocks],
            ]

    def merge_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        compressed = (
            sums for batch in batches for sums in python_values(batch["sums"])
        )
        total = sum(
            np.frombuffer(zstandard.decompress(sums), np.int64) for sums in compressed
        )
        yield pa.record_batch({"block": [key[0].as_py()], "sums": [total.tobytes()]})

    schema = "block bigint, sums binary"
    partial_sums = map_batches(
        docs.select(sanitized_text().alias("text")), sum_partition, schema
    )
    blocks = sorted(
        partial_sums.groupBy("block").applyInArrow(merge_sums, schema).collect()
    )
    sums = np.frombuffer(b"".join(block.sums for block in blocks), np.int64)
    return _normalize(np.resize(sums, (n_buckets, HALF_DIM)).astype(np.float32))


def pooled_vectors(texts: pa.Array, context_table: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into their mean, standard deviation, mean absolute difference
    between consecutive words, and log word count. A text without words yields a zero vector.
    """
    words = split_words(texts)
    buckets = hash_pairs(words.distinct)[0] % np.uint64(len(context_table))
    vectors = np.hstack([context_table[buckets], _spelling_vectors(words.distinct)])
    sums, square_sums, diff_sums = np.zeros((3, len(texts), 2 * HALF_DIM))
    for i, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        for batch_start in range(start, end, _WORD_BATCH_SIZE):
            window = vectors.take(
                words.codes[batch_start : min(batch_start + _WORD_BATCH_SIZE + 1, end)],
                0,
            )
            batch = window[:_WORD_BATCH_SIZE]
            sums[i] += batch.sum(0)
            square_sums[i] += np.square(batch).sum(0)
            diff_sums[i] += np.abs(window[1:] - window[:-1]).sum(0)
    n = np.maximum(words.counts, 1)[:, None]
    stddev = np.sqrt(np.maximum(square_sums / n - np.square(sums / n), 0))
    mean_diff = diff_sums / np.maximum(n - 1, 1)
    return np.hstack([sums / n, stddev, mean_diff, np.log(n)]).astype(np.float32)


def _index_entries(
    hashes: np.ndarray, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and signs of the index vectors' non-zero entries."""
    for entry in range(_NON_ZEROS):
        bits = mix64(hashes, seed * _NON_ZEROS + entry).view(np.int64)
        yield bits % HALF_DIM, np.where(bits < 0, -1, 1)


def _accumulate_contexts(sums: np.ndarray, words: Words) -> None:
    row_hashes, index_hashes = hash_pairs(words.distinct)
    row_starts = (row_hashes % np.uint64(len(sums) // HALF_DIM)).astype(
        np.int64
    ) * HALF_DIM
    in_same_text = np.diff(segment_indices(words.counts)) == 0
    left = words.codes[:-1][in_same_text]
    right = words.codes[1:][in_same_text]
    for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
        starts = row_starts.take(word)
        for positions, signs in _index_entries(index_hashes, side):
            np.add.at(sums, starts + positions.take(neighbour), signs.take(neighbour))


def _spelling_vectors(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    predicates = (
        pc.utf8_is_alpha,
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_digit,
    )
    word_shape = sum(
        predicate(words).to_numpy(False) << bit
        for bit, predicate in enumerate(predicates)
    )
    features = (
        word_shape,
        data[offsets[:-1]],
        data[offsets[1:] - 1],
        np.minimum(np.diff(offsets), 24),
    )
    vectors = np.zeros((len(words), HALF_DIM), np.float32)
    for seed, feature in enumerate(features):
        index_vectors = np.zeros((256, HALF_DIM), np.float32)
        for positions, signs in _index_entries(np.arange(256), seed):
            index_vectors[np.arange(256), positions] += signs
        vectors += index_vectors.take(feature, 0)
    return _normalize(vectors)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
