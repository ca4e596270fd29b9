"""Exact token counts using a two-tier map-side lookup.

The first tier is a fixed-size broadcast table of token counts for frequent pre-tokens.
Misses fall back to the tokenizer through the worker's cache. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payscope.llm.arrays import segment_sums
from payscope.llm.documents import sample_texts_for_tuning, sanitized_text
from payscope.llm.tasks import with_computed_columns
from payscope.llm.tokenizer import (
    ID_TYPE,
    CachedEncoder,
    library_encoder,
    broadcast_model,
    worker_encoder,
)
from payscope.llm.words import hash_pairs


class TokenCountCache:
    """A hash table mapping pre-tokens to token counts, using nine bytes per slot.

    One hash of the pre-token selects the slot and a second is stored as its key. On a collision,
    the more frequent pre-token keeps the slot and the other is a cache miss.
    """

    def __init__(self, tokenizer: CachedEncoder, sample: pa.Array, n_slots: int):
        self._keys = np.zeros(n_slots, np.uint64)
        self._lengths = np.zeros(n_slots, np.uint8)
        pre_tokens = tokenizer.pre_tokens(sample)
        most_frequent = pre_tokens.distinct.take(
            np.argsort(-np.bincount(pre_tokens.codes))[:n_slots]
        )
        lengths = _token_lengths(tokenizer, most_frequent)
        slots, keys = self._addresses(most_frequent)
        cached_indices = np.unique(slots, return_index=True)[1]
        cached_indices = cached_indices[
            lengths[cached_indices] <= np.iinfo(np.uint8).max
        ]
        self._keys[slots[cached_indices]] = keys[cached_indices]
        self._lengths[slots[cached_indices]] = lengths[cached_indices]

    def look_up(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached token count of each pre-token and the indices of cache misses."""
        slots, keys = self._addresses(pre_tokens)
        return self._lengths[slots].astype(np.int64), np.flatnonzero(
            self._keys[slots] != keys
        )

    def _addresses(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        slot_hashes, key_hashes = hash_pairs(pre_tokens)
        return slot_hashes % np.uint64(len(self._keys)), key_hashes


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    sample_rows: int = 1_000,
    table_slots: int = 2**18,
) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count without added special tokens.

    Null or empty text has zero tokens, and duplicate rows are each counted. `sample_rows` texts are
    sampled to find frequent pre-tokens; `sample_rows` and `table_slots` only affect performance.
    """
    model = broadcast_model(docs.sparkSession, tokenizer_file)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        TokenCountCache(
            library_encoder(model.value),
            sample_texts_for_tuning(docs, sample_rows),
            table_slots,
        )
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        tokenizer = worker_encoder(model.value)
        pre_tokens = tokenizer.pre_tokens(texts)
        lengths, misses = broadcast_cache.value.look_up(pre_tokens.distinct)
        lengths[misses] = _token_lengths(tokenizer, pre_tokens.distinct.take(misses))
        return [segment_sums(lengths[pre_tokens.codes], pre_tokens.offsets)]

    return with_computed_columns(
        docs, count_batch, [sanitized_text()], "n_tokens bigint"
    )


def _token_lengths(tokenizer: CachedEncoder, pre_tokens: pa.Array) -> np.ndarray:
    return (
        np.fromiter(map(len, tokenizer.packed_ids(pre_tokens)), np.int64)
        // ID_TYPE.itemsize
    )
