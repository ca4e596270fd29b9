"""Brute-force reference implementations that share no code with the operators under test."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def duplicate_window_mask(sequences: dict, window: int) -> dict[int, list[bool]]:
    """Return a mask per document that flags elements covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [False] * len(sequence)
        for start in range(len(sequence) - window + 1):
            if sequence[start : start + window] in seen:
                masks[doc_id][start : start + window] = [True] * window
            seen.add(sequence[start : start + window])
    return masks


def find_flagged_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def components(ids, edges) -> dict[int, int]:
    component_by_id = {i: {i} for i in ids}
    for a, b in edges:
        if component_by_id[a] is not component_by_id[b]:
            merged = component_by_id[a] | component_by_id[b]
            component_by_id.update(dict.fromkeys(merged, merged))
    return {i: min(members) for i, members in component_by_id.items()}


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + size]) for start in starts}


def expected_near_duplicates(
    texts: dict, shingle_size: int, threshold: str
) -> list[tuple]:
    sets = {i: shingles(text, shingle_size) for i, text in texts.items()}
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (n := len(sets[a] & sets[b]))
        and n >= min_jaccard * (len(sets[a]) + len(sets[b]) - n)
    ]
    return [
        (i, len(sets[i]), root, i == root)
        for i, root in components(sets, edges).items()
    ]


def expected_text_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2))
    repeat_starts = [
        i
        for i in range(len(tokens) - 2)
        if trigram_counts[tuple(tokens[i : i + 3])] > 1
    ]
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )
