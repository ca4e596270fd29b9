"""Suffix and longest common prefix (LCP) arrays for one shard, built by external induced sorting.

Based on Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is L-type if it is greater than the next one and S-type otherwise. An LMS suffix
(leftmost S-type, or valley) is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending scan induces the order of the L-type suffixes and a descending scan that of
the S-type ones. LMS suffixes are sorted by naming LMS substrings and recursing on the reduced text.

The scans keep their (bucket, rank, position, LCP) tuples in a disk-backed priority queue and write
their output sequentially. Texts and per-symbol tables are memory-mapped, so memory usage depends
on the `Workspace` and is nearly independent of shard size.

A text is a concatenation of strings of positive symbols, each terminated by a zero sentinel.
Sentinels never match and are ordered by position.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from payscope.llm.spill import ExternalPriorityQueue, AppendOnlyArray, Workspace

_LCP_BITS = 16
MAX_LCP_CAP = 2**_LCP_BITS - 2


class Suffixes(NamedTuple):
    """Start positions of sorted suffixes, and each suffix's LCP length with its predecessor."""

    positions: np.ndarray
    common: np.ndarray

    def select(self, index: slice | np.ndarray) -> "Suffixes":
        """Return the suffixes selected by a slice, mask or index array."""
        return Suffixes(self.positions[index], self.common[index])


def sort_suffixes(
    text: np.ndarray, n_symbols: int, max_lcp: int, space: Workspace
) -> Suffixes:
    """Sort the suffixes starting with a symbol from 1 to `n_symbols`, capping LCPs at `max_lcp`."""
    if max_lcp > MAX_LCP_CAP or n_symbols.bit_length() + len(text).bit_length() > 61:
        raise ValueError(
            "A suffix of this text does not fit a queue item; use smaller shards"
        )
    return _RecursionLevel(text, n_symbols, max_lcp, space).sort()


@dataclass(frozen=True)
class _RecursionLevel:
    text: np.ndarray
    n_symbols: int
    cap: int
    space: Workspace

    @property
    def _index_type(self) -> type:
        return np.int32 if len(self.text) < 2**31 - MAX_LCP_CAP else np.int64

    @property
    def _symbol_bits(self) -> int:
        return (self.n_symbols + 1).bit_length()

    @property
    def _slab(self) -> int:
        """Queue batch size, chosen to fit in cache and limit induction within a batch."""
        return min(self.space.block // 8 + 1, 16 * math.isqrt(len(self.text)))

    def sort(self) -> Suffixes:
        lms_positions = self._valleys()
        names, n_names = self._name_stretches(lms_positions)
        if n_names == sum(
            np.count_nonzero(names[block]) for block in self.space.blocks(len(names))
        ):
            reduced_sa = self._sort_distinct(names, n_names)
        else:
            reduced_sa = sort_suffixes(names, n_names, self.cap, self.space)
        l_scan = self._scan(
            self._sorted_valleys(lms_positions, reduced_sa), downwards=False
        )
        l_suffixes = self._reversed(
            batch.select(is_induced) for batch, is_induced in l_scan
        )
        l_batches = map(l_suffixes.select, self.space.blocks(len(l_suffixes.positions)))
        return self._reversed(
            batch for batch, _ in self._scan(l_batches, downwards=True)
        )

    def _valleys(self) -> np.ndarray:
        """Find the LMS and sentinel positions by scanning the text backwards."""
        lms_positions = AppendOnlyArray(self.space, self._index_type)
        next_is_s_type = True
        for block in reversed(self.space.blocks(len(self.text))):
            padded = self.text.take(
                np.arange(block.start - 1, block.stop + 1), mode="wrap"
            )
            prev_symbols = padded[:-2]
            symbols = padded[1:-1]
            next_symbols = padded[2:]
            # In a run of equal symbols, every suffix has the same type as the last one.
            run_ends = np.flatnonzero(
                np.append((symbols != next_symbols) | (symbols == 0), True)
            )
            is_s_type = np.append(symbols < next_symbols, next_is_s_type)[run_ends]
            is_s_type = np.repeat(is_s_type, np.diff(run_ends, prepend=-1))
            is_lms = (is_s_type[:-1] & (prev_symbols > symbols)) | (symbols == 0)
            lms_positions.write(block.start + np.flatnonzero(is_lms)[::-1])
            next_is_s_type = is_s_type[0]
        return lms_positions.finish()[::-1]

    def _name_stretches(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its dense rank. Sentinels keep the name zero.

        Each pass sorts by as many further symbols as fit in a key, skipping exhausted substrings.
        """
        blocks = self.space.blocks(len(lms_positions))
        names = self.space.zeros(len(lms_positions), self._index_type)
        depth = 0
        pending = AppendOnlyArray(self.space, self._index_type)
        for block in blocks:
            pending.write(block.start + np.flatnonzero(self.text[lms_positions[block]]))
            names[block] = self.text[lms_positions[block]] > 0
        while pending.length:
            name_bits = len(lms_positions).bit_length() if depth else 1
            offsets = range(
                depth, depth := depth + (63 - name_bits) // self._symbol_bits
            )
            pending = self._refine_names(
                names, lms_positions, pending.finish(), offsets
            )
        dense_ranks = self.space.zeros(len(lms_positions), self._index_type)
        n_names = 0
        for block in blocks:
            dense_ranks[names[block]] = names[block] > 0
        for block in blocks:
            dense_ranks[block] = n_names + np.cumsum(dense_ranks[block])
            n_names = int(dense_ranks[block.stop - 1])
        for block in blocks:
            names[block] = dense_ranks[names[block]]
        return names, n_names

    def _refine_names(
        self,
        names: np.ndarray,
        lms_positions: np.ndarray,
        pending: np.ndarray,
        offsets: range,
    ) -> AppendOnlyArray:
        """Break ties using the symbols at `offsets` and return the substrings with symbols left.

        Each name is incremented by the number of previously tied substrings that now sort lower.
        """
        queue = ExternalPriorityQueue(self.space)
        remaining = AppendOnlyArray(self.space, self._index_type)
        for block in self.space.blocks(len(pending)):
            indices = pending[block].astype(np.int64)
            starts = lms_positions[indices]
            ends = lms_positions[indices + 1]
            keys = names[indices].astype(np.int64)
            for offset in offsets:
                # An LMS substring ends in S-type, so it sorts after a longer one with L-type there.
                symbols = self.text.take(starts + offset, mode="clip")
                keys <<= self._symbol_bits
                keys |= np.where(starts + offset <= ends, symbols, self.n_symbols + 1)
            order = keys.argsort()
            queue.push(keys[order], indices[order])
            remaining.write(indices[starts + offsets[-1] <= ends])
        n_popped = 0
        last_key = -1
        name_start = 0
        key_start = 0
        for keys, indices in queue.drain(self._slab):
            ranks = np.arange(n_popped, n_popped := n_popped + len(keys))
            key_diffs = keys ^ np.append(last_key, keys[:-1])
            is_new_name = key_diffs >> len(offsets) * self._symbol_bits != 0
            name_starts = np.maximum.accumulate(
                np.where(is_new_name, ranks, name_start)
            )
            key_starts = np.maximum.accumulate(np.where(key_diffs, ranks, key_start))
            names[indices] += key_starts - name_starts
            last_key = keys[-1]
            name_start = name_starts[-1]
            key_start = key_starts[-1]
        return remaining

    def _sort_distinct(self, names: np.ndarray, n_names: int) -> Suffixes:
        position_by_name = self.space.zeros(n_names + 1, self._index_type)
        for block in self.space.blocks(len(names)):
            position_by_name[names[block]] = np.arange(block.start, block.stop)
        return Suffixes(position_by_name[1:], self.space.zeros(n_names, np.uint16))

    def _sorted_valleys(
        self, lms_positions: np.ndarray, reduced_sa: Suffixes
    ) -> Iterator[Suffixes]:
        """Yield sentinels, then sorted LMS suffixes with LCPs converted from names to symbols."""
        for block in self.space.blocks(len(lms_positions)):
            sentinels = lms_positions[block][self.text[lms_positions[block]] == 0]
            yield Suffixes(sentinels, np.zeros_like(sentinels))
        last_position = len(self.text) - 1
        for block in self.space.blocks(len(reduced_sa.positions)):
            positions = lms_positions[reduced_sa.positions[block]]
            min_lcp = (
                lms_positions[reduced_sa.positions[block] + reduced_sa.common[block]]
                - positions
            )
            predecessors = np.append(last_position, positions[:-1])
            yield Suffixes(positions, self._compare(positions, predecessors, min_lcp))
            last_position = positions[-1]

    def _reversed(self, batches: Iterable[Suffixes]) -> Suffixes:
        """Materialize a scan in reverse order, shifting the LCPs by one to keep them aligned."""
        positions = AppendOnlyArray(self.space, self._index_type)
        lcp = AppendOnlyArray(self.space, np.uint16)
        for batch in batches:
            positions.write(batch.positions)
            lcp.write(batch.common)
        lcp.write(np.zeros(1))
        return Suffixes(positions.finish()[::-1], lcp.finish()[:0:-1])

    def _scan(
        self, seeds: Iterable[Suffixes], downwards: bool
    ) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield sorted batches of seed and induced suffixes, with a mask of the induced ones.

        Each symbol has two buckets: an even one for induced suffixes, then an odd one for seeds.
        Within a bucket, induced suffixes are ordered by the rank of their inducer.
        """
        rank_bits = len(self.text).bit_length()
        queue = ExternalPriorityQueue(self.space)
        n_seeds = 0
        for positions, lcp in seeds:
            ranks = np.arange(n_seeds, n_seeds := n_seeds + len(positions))
            keys = (
                self._buckets(self.text[positions], downwards) + 1
            ) << rank_bits | ranks
            queue.push(keys, positions.astype(np.int64) << _LCP_BITS | lcp)

        range_min = _StreamingRangeMin(self.cap)
        last_range_end = self.space.zeros(self.n_symbols + 1, np.int64)
        n_done, last_bucket, last_position = 0, -2, 0
        for keys, values in queue.drain(self._slab):
            buckets, values, inserted = self._completed(
                keys >> rank_bits, values, downwards
            )
            positions = values >> _LCP_BITS
            bucket_diffs = buckets ^ np.append(last_bucket, buckets[:-1])
            lcp = values.astype(np.uint16) * (bucket_diffs == 0)
            boundaries = np.flatnonzero(bucket_diffs == 1)
            predecessors = np.where(
                boundaries, positions[boundaries - 1], last_position
            )
            lcp[boundaries] = self._compare(
                positions[boundaries], predecessors, np.ones_like(boundaries)
            )

            # The LCP of adjacent suffixes in a bucket is the LCP of their inducers plus one.
            inducers, targets = self._inducers(buckets, positions, downwards)
            keys = np.sort(targets << rank_bits | (n_done + inducers))
            symbols = keys >> (rank_bits + 1)
            ends = (keys & (2**rank_bits - 1)) + 1
            starts = last_range_end.take(symbols)
            np.copyto(starts[1:], ends[:-1], where=symbols[1:] == symbols[:-1])
            last_range_end[symbols] = ends
            starts, ends = starts - n_done, ends - n_done
            # Inserted tuples sort first and may depend on each other, so iterate to a fixed point.
            interior = np.flatnonzero(bucket_diffs[inserted] == 0)
            while len(interior):
                induced_lcp = range_min.one_more(lcp, starts[interior], ends[interior])
                if np.array_equal(induced_lcp, lcp[inserted[interior]]):
                    break
                lcp[inserted[interior]] = induced_lcp
            keys = keys[len(inserted) :]
            starts = starts[len(inserted) :]
            ends = ends[len(inserted) :]
            induced_lcp = range_min.one_more(lcp, starts, ends)
            queue.push(keys, (positions.take(ends - 1) - 1) << _LCP_BITS | induced_lcp)

            yield Suffixes(positions, lcp), buckets & 1 == 0
            range_min.advance(lcp)
            n_done = n_done + len(buckets)
            last_bucket = buckets[-1]
            last_position = positions[-1]

    def _buckets(self, symbols: np.ndarray, downwards: bool) -> np.ndarray:
        return (self.n_symbols - symbols if downwards else symbols).astype(
            np.int64
        ) << 1

    def _inducers(
        self, buckets: np.ndarray, positions: np.ndarray, downwards: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and target buckets for suffixes that induce the one a symbol earlier."""
        prev_symbols = self.text.take(positions - 1)
        targets = self._buckets(prev_symbols, downwards)
        inducers = np.flatnonzero((prev_symbols > 0) & (targets >= buckets))
        return inducers, targets.take(inducers)

    def _completed(
        self, buckets: np.ndarray, values: np.ndarray, downwards: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the batch merged with tuples induced within its own range, and their indices."""
        generations, offset = [], 0
        targets, positions = buckets, values >> _LCP_BITS
        while len(targets) and buckets[0] < buckets[-1]:
            inducers, induced_buckets = self._inducers(targets, positions, downwards)
            in_batch = induced_buckets < buckets[-1]
            parents = offset + inducers[in_batch]
            offset = offset + len(targets)
            targets = induced_buckets[in_batch]
            positions = positions[inducers[in_batch]] - 1
            generations.append((targets, positions, parents))
        if len(generations) <= 1:
            return buckets, values, buckets[:0]
        targets, positions, parents = map(np.concatenate, zip(*generations))
        insertion_points = buckets.searchsorted(np.sort(targets), "right")
        inserted = insertion_points + np.arange(len(insertion_points))
        # Each pass sorts one more generation by the rank of its inducers.
        ranks = np.append(np.delete(np.arange(offset), inserted), inserted)
        for _ in generations[1:]:
            order = np.argsort(targets * offset + ranks[parents])
            ranks[len(buckets) + order] = inserted
        values = np.insert(
            values, insertion_points, positions[order] << _LCP_BITS | self.cap
        )
        return np.insert(buckets, insertion_points, targets[order]), values, inserted

    def _compare(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        """Compute the capped LCP of each suffix pair, skipping `min_lcp` symbols known to match."""
        lcp = np.minimum(min_lcp, self.cap)
        pairs = (lcp < self.cap).nonzero()[0]
        while len(pairs):
            offsets = lcp[pairs]
            symbols = self.text[left[pairs] + offsets]
            pairs = pairs[
                (symbols == self.text[right[pairs] + offsets]) & (symbols > 0)
            ]
            lcp[pairs] += 1
            pairs = pairs[lcp[pairs] < self.cap]
        return lcp


class _StreamingRangeMin:
    """Range minimum queries over a stream of small integers, processed one block at a time.

    For earlier blocks, only the last position of each value needs to be stored.
    """

    def __init__(self, cap: int):
        self._cap = cap
        self._last_at = np.full(cap + 1, -(2**62))

    def one_more(
        self, block: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the minimum of each half-open range plus one, clamped to the cap.

        Ranges must end in the current block. A negative start is an offset into earlier blocks.
        """
        cross_block = np.flatnonzero(starts < 0)
        prev_minima = np.maximum.accumulate(self._last_at).searchsorted(
            starts[cross_block]
        )
        starts = np.maximum(starts, 0)
        # Read floor(log2(length)) from the float64 exponent bits.
        levels = ((ends - starts).astype(np.float64).view(np.int64) >> 52) - 1023
        # Sparse table: row k holds the minima of all ranges of length 2^k, so any query takes
        # two lookups.
        table = np.empty((levels.max(initial=0) + 1, len(block)), block.dtype)
        table[0] = row = block
        for level in range(1, len(table)):
            half = 2 ** (level - 1)
            row = np.minimum(
                row[:-half], row[half:], out=table[level, : len(row) - half]
            )
        row_offsets = levels * len(block)
        minima = np.minimum(
            table.take(row_offsets + starts),
            table.take(row_offsets + ends - (1 << levels)),
        )
        minima[cross_block] = np.minimum(minima[cross_block], prev_minima)
        return np.minimum(minima + 1, self._cap)

    def advance(self, block: np.ndarray) -> None:
        """Record the last position of each value in the block and advance past it."""
        self._last_at[block] = np.arange(len(block))
        self._last_at -= len(block)
