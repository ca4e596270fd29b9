"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

import heapq
import tracemalloc
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from payscope.llm import fingerprints, jobs
from payscope.llm.induced_sort import sort_suffixes
from payscope.llm.spill import ExternalPriorityQueue, Workspace
from payscope.llm.substring_dedup import remove_repeated_windows
from payscope.llm.suffix_dedup import remove_repeated_bytes
from tests.helpers import assert_same_rows
from tests.llm import by_hand
from tests.llm.made_up import create_documents_df


def expected_removed_words(texts: dict, window: int) -> dict:
    return by_hand.duplicate_window_mask(
        {i: tuple(by_hand.words(t)) for i, t in texts.items()}, window
    )


def expected_removed_bytes(texts: dict, window: int) -> dict:
    return by_hand.duplicate_window_mask(
        {i: (t or "").encode() for i, t in texts.items()}, window
    )


def test_substring_dedup_matches_brute_force(spark, corpus_dir, texts):
    expected = []
    for doc_id, mask in expected_removed_words(texts, 20).items():
        kept_text = " ".join(
            compress(by_hand.words(texts[doc_id]), [not removed for removed in mask])
        )
        expected.append(
            (doc_id, len(mask), sum(mask), sha256(kept_text.encode()).hexdigest())
        )
    assert_same_rows(jobs.substring_dedup(spark, corpus_dir), expected)


def test_multi_level_counting_matches_brute_force(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET_SIZE", 2_000)
    monkeypatch.setattr(fingerprints, "MAX_FAN_OUT", 3)
    actual = remove_repeated_windows(
        create_documents_df(spark, odd_texts, 7), window=4
    ).collect()
    expected = {
        i: by_hand.find_flagged_spans(mask)
        for i, mask in expected_removed_words(odd_texts, 4).items()
    }
    assert {row.doc_id: row.removed for row in actual} == expected


def test_kept_text_preserves_whitespace(spark):
    texts = {1: " a b\tc ", 2: "x\n\ny a  b c\nz ", 3: "w  a b c\n", 4: "a b c"}
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, texts), window=3
    ).select("doc_id", "kept_text")
    assert dict(deduped_df.collect()) == {1: " a b\tc ", 2: "x\n\ny z ", 3: "w", 4: ""}


def test_suffix_array_dedup_matches_brute_force(spark, corpus_dir, texts):
    expected = []
    for doc_id, mask in expected_removed_bytes(texts, 100).items():
        kept_bytes = bytes(
            compress((texts[doc_id] or "").encode(), [not removed for removed in mask])
        )
        counts = len(mask), sum(mask), len(by_hand.find_flagged_spans(mask))
        expected.append((doc_id, *counts, sha256(kept_bytes).hexdigest()))
    assert_same_rows(jobs.suffix_array_dedup(spark, corpus_dir), expected)


def test_byte_dedup_handles_skewed_anchors_and_disk_spill(spark, odd_texts):
    rng = np.random.default_rng(0)
    shared_line = "one line that all of these share"
    texts = {i: text for i, text in odd_texts.items() if len(text or "") < 300}
    for doc_id in range(900):
        texts[doc_id] = shared_line.join(
            "".join(rng.choice([*"abcé"], 14)) for _ in range(2)
        )
    actual = remove_repeated_bytes(
        create_documents_df(spark, texts), 40, 12_000, Workspace(256, 500)
    ).collect()
    expected = {
        i: by_hand.find_flagged_spans(mask)
        for i, mask in expected_removed_bytes(texts, 40).items()
    }
    assert {row.doc_id: row.removed for row in actual} == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=25), st.integers(1, 5)),
        max_size=4,
    ),
    st.integers(1, 40),
    st.sampled_from([Workspace(), Workspace(16, block=5), Workspace(16, block=80)]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(repeats, max_lcp, workspace):
    text = [*(symbol for segment, count in repeats for symbol in segment * count), 0]
    suffixes = {i: text[i : text.index(0, i)] for i in range(len(text)) if text[i]}
    expected_positions = sorted(suffixes, key=suffixes.get)
    adjacent_pairs = zip(
        [[], *map(suffixes.get, expected_positions)],
        map(suffixes.get, expected_positions),
    )
    actual = sort_suffixes(np.array(text, np.uint16), 3, max_lcp, workspace)
    assert actual.positions.tolist() == expected_positions
    assert actual.common.tolist() == [
        min(len(commonprefix(pair)), max_lcp) for pair in adjacent_pairs
    ]


def test_suffix_sort_peak_memory_is_below_suffix_array_size():
    text = np.append(np.random.default_rng(0).integers(1, 27, 2_000_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    try:
        result = sort_suffixes(
            text, 26, 100, Workspace(memory_bytes=2**15, block=2**13)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < result.positions.nbytes
    prev_positions = result.positions[:-1]
    next_positions = result.positions[1:]
    lcp = result.common[1:]
    assert (text[prev_positions + lcp] < text[next_positions + lcp]).all()


def test_external_priority_queue_matches_heapq():
    queue = ExternalPriorityQueue(Workspace(memory_bytes=64, block=50))
    heap = []
    batches = queue.drain(30)
    for keys in np.sort(np.random.default_rng(0).permutation(120_000).reshape(-1, 100)):
        queue.push(keys, -keys)
        for key in keys.tolist():
            heapq.heappush(heap, key)
        popped_keys, values = next(batches)
        assert (
            popped_keys.tolist()
            == [heapq.heappop(heap) for _ in popped_keys]
            == (-values).tolist()
        )
    assert np.concatenate([keys for keys, _ in batches]).tolist() == sorted(heap)
