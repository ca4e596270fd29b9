"""Anchor (minimizer) selection, used to route identical byte sequences to the same shard.

A window's anchor is its k-gram with the minimum hash, taking the leftmost on ties (Schleimer et
al., "Winnowing", 2003). It depends only on the window's bytes, so identical windows have the same
anchor at the same offset. A segment is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from payscope.llm.arrays import to_byte_buffer, mix64, is_run_start
from payscope.llm.fingerprints import Occurrences

# A segment's `place` is bit-packed: the start position is shifted left by this many bits, and the
# low bits hold two equal-width fields, the anchor offset in the first window and the window count.
START_SHIFT = 32

_HALF_BITS = START_SHIFT // 2
_WINDOWS_AT_ONCE, _SLICES_TOGETHER = 2**16, 32
_POSITION_MASK = np.uint32(2**17 - 1)
_BYTE_HASHES = mix64(np.arange(256)).astype(np.uint32)


@dataclass(frozen=True)
class AnchorSelector:
    """Selects anchors for sliding windows of `window` bytes."""

    window: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length, a power of two near a third of the window size.

        This is long enough to make chance matches rare and short enough for many windows to share.
        """
        return 2 ** max((self.window // 3).bit_length() - 1, 0)

    @property
    def n_offsets(self) -> int:
        """Number of candidate anchor offsets in a window."""
        return self.window - self.anchor_bytes + 1

    def segments(self, batch: pa.RecordBatch) -> Iterator[Occurrences]:
        """Yield segments of binary texts, keyed by anchor hash and covering each window once."""
        data, offsets = to_byte_buffer(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        slice_starts = range(0, len(data) - self.window + 1, _WINDOWS_AT_ONCE)
        for i in range(0, len(slice_starts), _SLICES_TOGETHER):
            starts = slice_starts[i : i + _SLICES_TOGETHER]
            slices = [self._segments_from(start, data, offsets) for start in starts]
            fingerprints, rows, packed_positions = map(np.concatenate, zip(*slices))
            yield Occurrences(
                fingerprints, mix64(fingerprints), doc_ids[rows], packed_positions
            )

    def _segments_from(
        self, slice_start: int, data: np.ndarray, offsets: np.ndarray
    ) -> tuple:
        """Return segment fingerprints, row indices and packed positions for a cache-sized slice."""
        hashes = self._hashes(
            data[slice_start : slice_start + _WINDOWS_AT_ONCE + self.window - 1]
        )
        anchors = self._least_in_windows(hashes)
        # The texts are concatenated, so split and clip the runs at document boundaries.
        is_boundary = np.append(is_run_start(anchors), True)
        doc_range = slice(
            *offsets.searchsorted([slice_start, slice_start + len(anchors)])
        )
        is_boundary[offsets[doc_range] - slice_start] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        rows = offsets.searchsorted(slice_start + starts, "right") - 1
        sizes = (
            np.minimum(bounds[1:], offsets[rows + 1] - slice_start - self.window + 1)
            - starts
        )
        starts = starts[sizes > 0]
        rows = rows[sizes > 0]
        sizes = sizes[sizes > 0]
        low_bits = (anchors[starts] - starts) << _HALF_BITS | sizes
        packed_positions = (
            slice_start + starts - offsets[rows]
        ) << START_SHIFT | low_bits
        return (
            self._fingerprints(data, slice_start + anchors[starts]),
            rows,
            packed_positions,
        )

    def _fingerprints(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        kgrams = sliding_window_view(data, self.anchor_bytes)[anchors]
        words = kgrams.view(f"u{min(self.anchor_bytes, 8)}").T
        return reduce(
            lambda acc, word: mix64(acc) ^ word, words, np.zeros(1, np.uint64)
        )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a cheap hash of every anchor-length substring, used only for ranking."""
        hashes = _BYTE_HASHES.take(data)
        for level in range(self.anchor_bytes.bit_length() - 1):
            combined = hashes[: -(2**level)] * (_BYTE_HASHES[level] | 1)
            combined += hashes[2**level :]
            hashes = combined
        return hashes

    def _least_in_windows(self, hashes: np.ndarray) -> np.ndarray:
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while width < self.n_offsets:
            step = min(width, self.n_offsets - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & _POSITION_MASK


def unpack_positions(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack each segment's start, anchor offset in the first window and window count."""
    return packed >> START_SHIFT, *np.divmod(packed % 2**START_SHIFT, 2**_HALF_BITS)
