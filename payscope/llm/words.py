"""Word splitting and rolling hashes for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from payscope.llm.arrays import lengths_to_offsets, python_values

# Base of the polynomial hash (modulo 2^64): an odd number with well-distributed bits.
_HASH_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`.

    Expensive operations run once per distinct word, and `codes` maps the results to occurrences.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat, ordered array of words."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty strings."""
    lists = pc.ascii_split_whitespace(texts)
    parts = lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    return Words.of(
        parts.filter(is_word), lengths_to_offsets(is_word)[lists.offsets.to_numpy()]
    )


def hash_pairs(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string, as an array of shape (2, n)."""
    values = python_values(strings.cast(pa.large_binary()))
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, values)), "<u8")
        .reshape(-1, 2)
        .T
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each `values[start:end]`, in constant time per slice."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        pow(_HASH_BASE, -1, 2**64), len(values)
    )[starts]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
