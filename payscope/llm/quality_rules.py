"""Heuristic quality filtering with a short-circuiting cascade of rules.

Each rule is profiled on a sample, and the rules then run in order of rejections per second.
Evaluation stops at the first rule that rejects a text, so expensive metrics are computed only for
texts that pass the earlier rules. Rule order affects the cost, but never which texts are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payscope.llm.arrays import python_values
from payscope.llm.documents import sample_texts_for_tuning, sanitized_text
from payscope.llm.tasks import with_computed_columns

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Lazily computed metrics for a single UTF-8 text."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace (space and U+0009 to U+000D)."""
        return self.text.split()

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return len(self.text.translate(None, _WHITESPACE + _CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup and menus."""
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def n_shouted_words(self) -> int:
        """The number of all-uppercase words, considering only ASCII letters."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated trigrams, including first occurrences."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        is_repeated = (
            np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
        )
        return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3))))


class Rule(NamedTuple):
    """A named rejection predicate. It must handle any text, since it may run first."""

    name: str
    rejects: Callable[[TextMetrics], bool]


BASE_RULES = (
    Rule("too_short", lambda text: text.n_words < 50),
    Rule("repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda text: 4 * text.n_symbols > text.n_words),
    Rule("shouting", lambda text: 2 * text.n_shouted_words > text.n_words),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
)


class RuleEstimate(NamedTuple):
    """A rule's CPU time on a sample and the indices of the texts it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def estimate_rule(rule: Rule, sample: Sequence[bytes]) -> RuleEstimate:
    """Profile a rule in isolation, so that its timing includes every metric it needs."""
    start_time = time.thread_time()
    rejected = frozenset(
        i for i, text in enumerate(sample) if rule.rejects(TextMetrics(text))
    )
    return RuleEstimate(rule, max(time.thread_time() - start_time, 1e-9), rejected)


def cascade_order(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Order rules greedily by rejections per second, ignoring texts that earlier rules reject."""
    remaining, ordered_rules, rejected = list(estimates), [], set()
    while remaining:
        best = max(
            remaining,
            key=lambda estimate: len(estimate.rejected - rejected) / estimate.seconds,
        )
        remaining.remove(best)
        ordered_rules.append(best.rule)
        rejected |= best.rejected
    return ordered_rules


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 500,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `TextMetrics` attributes named in `report` to every row.

    Null and empty texts have no words, so the standard rules reject them. If several rules would
    reject a text, `rejected_by` names the one that ran first, which may vary between runs.
    """
    sample = python_values(sample_texts_for_tuning(docs, sample_rows).cast(pa.binary()))
    cascade = cascade_order([estimate_rule(rule, sample) for rule in rules])

    def evaluate_text(text: TextMetrics) -> tuple:
        rejected_by = next((rule.name for rule in cascade if rule.rejects(text)), None)
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(text, name) for name in report),
        )

    def evaluate_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(*(evaluate_text(TextMetrics(text)) for text in python_values(texts)))
        )

    fields = [
        "kept boolean",
        "rejected_by string",
        *(f"{name} bigint" for name in report),
    ]
    return with_computed_columns(
        docs, evaluate_batch, [sanitized_text().cast("binary")], ", ".join(fields)
    )
