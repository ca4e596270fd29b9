"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each character boundary has one best path, stored as a backpointer. Only boundaries within the
maximum piece length of the current position can still be extended. Once their paths share a
common ancestor, the pieces before it are final and can be emitted and freed.

A unigram model scores a path by summing its piece scores. Byte-pair (BPE) scores are merge
priorities, so their sum is meaningless. The BPE encoding is the unique path in which every pair of
adjacent pieces re-encodes to the same pair (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). A BPE transition scores zero for such a pair and is disallowed otherwise.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

DISALLOWED_SCORE = -math.inf

# Unigram penalty for an out-of-vocabulary character, relative to the lowest piece score.
_UNKNOWN_PENALTY = 10.0
_CACHED_PAIRS = 2**17


@dataclass(slots=True, eq=False)
class _Path:
    end: int
    piece: str
    score: float
    before: "_Path | None"


class Segmenter:
    """Segments text into pieces. Each out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], byte_pair: bool):
        self._scores, self._byte_pair = scores, byte_pair
        self._longest = max(map(len, scores), default=1)
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._step = (
            lru_cache(_CACHED_PAIRS)(self._pair_step)
            if byte_pair
            else self._unigram_step
        )
        # Map each piece prefix to the pieces that are suffixes of it, longest first.
        self._pieces_ending = {
            prefix: (
                *(prefix[i:] for i in range(len(prefix) - 1) if prefix[i:] in scores),
                prefix[-1],
            )
            for prefix in {
                piece[: i + 1] for piece in scores for i in range(len(piece))
            }
        }

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path incrementally as the input is consumed."""
        pieces_by_prefix = self._pieces_ending
        score_transition = self._step
        max_length = self._longest
        window = deque([_Path(0, "", 0.0, None)], max_length)
        prefix = ""
        for end, character in enumerate(characters, 1):
            prefix += character
            while prefix and prefix not in pieces_by_prefix:
                prefix = prefix[1:]
            best_score = DISALLOWED_SCORE
            for piece in pieces_by_prefix.get(prefix) or [character]:
                parent = window[len(piece) - 1]
                score = parent.score + score_transition(parent.piece, piece)
                if score > best_score:
                    best_score = score
                    best_path = _Path(end, piece, score, parent)
                    if self._byte_pair:
                        break
            window.appendleft(best_path)
            if end % max_length == 0:
                yield from _commit(_find_common_ancestor(window))
        yield from _commit(window[0])

    def _unigram_step(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _pair_step(self, prev_piece: str, piece: str) -> float:
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            priorities = [
                self._scores.get(left + right, DISALLOWED_SCORE)
                for left, right in pairwise(parts)
            ]
            max_priority = max(priorities)
            if max_priority == DISALLOWED_SCORE:
                break
            index = priorities.index(max_priority)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return (
            0.0
            if parts == ([prev_piece, piece] if prev_piece else [piece])
            else DISALLOWED_SCORE
        )


def _find_common_ancestor(paths: Iterable[_Path]) -> _Path:
    """Return the latest node shared by all paths."""
    by_end = {path.end: path for path in paths}
    while len(by_end) > 1:
        parent = by_end.pop(max(by_end)).before
        by_end[parent.end] = parent
    return by_end.popitem()[1]


def _commit(end_node: _Path) -> list[str]:
    """Return the pending pieces up to `end_node`, and clear its backpointer to free them."""
    pieces, path = [], end_node
    while path.before:
        pieces.append(path.piece)
        path = path.before
    end_node.before = None
    return pieces[::-1]
