"""Test near-duplicate detection for texts and vectors against brute-force pairwise comparison."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payscope.llm import embedding_dedup, jobs
from payscope.llm.embedding_dedup import (
    compute_cell_membership,
    merge_pivots,
    find_near_duplicate_vectors,
)
from payscope.llm.linking import find_component_roots
from payscope.llm.minhash import SimilarityConfig, cluster_near_duplicates
from tests.helpers import assert_same_rows, read_input_rows
from tests.llm import by_hand
from tests.llm.made_up import apply_random_edits, create_documents_df, generate_text


def test_minhash_clusters_match_brute_force(spark, corpus_dir, texts):
    expected = by_hand.expected_near_duplicates(texts, 3, "0.85")
    assert_same_rows(jobs.minhash_dedup(spark, corpus_dir), expected)


def test_group_split_across_blocks_preserves_all_edges(spark):
    rng = random.Random(1)
    variants = [generate_text(rng, 250)]
    for _ in range(150):
        variants.append(
            apply_random_edits(
                rng, rng.choice(variants[:40]), rng.choice([0, 1, 3, 5, 6, 7])
            )
        )
    texts = dict(enumerate(rng.sample(variants, len(variants))))
    expected = by_hand.expected_near_duplicates(texts, 5, "0.8")
    assert 5 < sum(row[-1] for row in expected) < 100
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spark, texts), block_rows=3),
        expected,
    )


def test_similarity_threshold_is_inclusive():
    config = SimilarityConfig(shingle_words=1, threshold=0.85)
    texts = pa.array([" ".join(map(str, range(n))) for n in (2000, 1700, 1699)])
    signatures = [
        row.tobytes() for row in config.signatures(config.shingle_sets(texts))
    ]
    is_match = config.full_test(
        pa.record_batch({"text": texts, "signature": signatures})
    )
    assert is_match(0, np.array([1, 2])).tolist() == [True, False]


def test_signatures_within_hamming_radius_share_a_key():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    n_chunks = config.n_chunks
    chunk_size = config.chunk_size
    for _ in range(200):
        pair = np.tile(
            rng.integers(2**16, size=n_chunks * chunk_size, dtype=np.uint16), (2, 1)
        )
        flips_by_chunk = [
            i * chunk_size + rng.permutation(chunk_size)[:2] for i in range(n_chunks)
        ]
        *flips, extra_flip = rng.permutation(np.concatenate(flips_by_chunk))
        pair[1, flips] ^= 1
        assert (
            len(flips) == config.radius and len(np.intersect1d(*config.keys(pair))) == 1
        )
        pair[1, extra_flip] ^= 1
        assert not len(np.intersect1d(*config.keys(pair)))


def test_signature_distances_are_binomial():
    rng = np.random.default_rng(0)
    config = SimilarityConfig(threshold=0.85)
    unions = rng.integers(2**64, size=(4000, 200), dtype=np.uint64)
    mismatches = config.signatures(unions[:, :185]) != config.signatures(unions[:, 15:])
    distances = mismatches.sum(1)
    n_hashes = mismatches.shape[1]
    assert distances.mean() == pytest.approx(0.15 * n_hashes, rel=0.02)
    assert distances.var() == pytest.approx(0.15 * 0.85 * n_hashes, rel=0.1)
    assert distances.max() <= config.radius


def test_duplicates_are_connected_without_comparing_all_pairs():
    compared = []

    def always_match(_: int, candidates: np.ndarray) -> np.ndarray:
        compared.extend(candidates)
        return np.ones(len(candidates), bool)

    assert (
        not find_component_roots(np.arange(1000), always_match).any()
        and len(compared) == 999
    )


def expected_link_components(rows: list[dict]) -> list[tuple]:
    valid_vectors = [
        (
            row["vec_id"],
            (row["label"], len(vector)),
            np.array(vector) / math.hypot(*vector),
        )
        for row in rows
        if row["label"] is not None and (vector := row["embedding"])
        if all(x is not None and math.isfinite(x) for x in vector) and any(vector)
    ]
    edges = [
        (a, b)
        for a, group_a, u in valid_vectors
        for b, group_b, v in valid_vectors
        if a != b and group_a == group_b and u @ v >= 0.93
    ]
    degrees = Counter(a for a, _ in edges)
    roots = by_hand.components([row["vec_id"] for row in rows], edges)
    return [(i, degrees[i], root, i == root) for i, root in roots.items()]


def test_embedding_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = expected_link_components(read_input_rows(sample_dir, "embeddings"))
    assert_same_rows(jobs.embedding_dedup(spark, sample_dir), expected)


def test_edges_across_cells_and_tiles_are_counted_once(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(size=(700, 5)).tolist(),
        *rng.normal(1, 0.1, (100, 5)).tolist(),
    ]
    vectors += [vectors[0]] * 300 + [[1e300] * 5, [1e-300] * 5, [1.0, 2.0], [2.0, 4.1]]
    vectors += [None, [], [0.0] * 5, [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 6
    labels = rng.choice([1, 2, None], len(vectors), p=[0.8, 0.15, 0.05])
    ids = rng.permutation(len(vectors)) - 5
    table = pa.table(
        {"vec_id": ids, "embedding": vectors, "label": labels, "id": ids * 0}
    )
    actual = find_near_duplicate_vectors(spark.createDataFrame(table), block_rows=40)
    assert_same_rows(actual, expected_link_components(table.to_pylist()))


def test_handles_duplicate_and_null_vector_ids_and_empty_input(spark):
    rows = [(1, [1.0], 0), (1, [1.0], 0), (2, [3.0], 0), (None, [1.0], 0)]
    vectors = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>, label int"
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)]
    assert_same_rows(find_near_duplicate_vectors(vectors), expected)
    assert find_near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_only_vectors_near_a_cell_boundary_are_replicated():
    angles = np.radians([10, 50, 70, 85])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    primary_cells, membership = compute_cell_membership(
        unit_vectors, np.eye(2), threshold=0.955
    )
    cells = [np.flatnonzero(row).tolist() for row in membership]
    assert primary_cells.tolist() == [0, 2, 2, 3] and cells == [
        [0, 1],
        [0, 2],
        [2, 3],
        [3],
    ]
    assert [len({cell // 2 for cell in row}) for row in cells] == [1, 2, 1, 1]


@pytest.mark.parametrize("threshold", [-1, -0.6, 0, 0.5, 0.93, 0.999])
@pytest.mark.parametrize("n_dimensions", [2, 3, 16])
def test_matching_pairs_are_colocated_once_and_cores_contain_only_matches(
    threshold, n_dimensions
):
    rng = np.random.default_rng(0)
    std_devs = rng.choice([0.01, 0.1, 0.3, 10], (600, 1))
    unit_vectors = rng.normal(1, std_devs, (600, n_dimensions))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    centroids = merge_pivots(unit_vectors[:30], threshold)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    primary_cells, membership = compute_cell_membership(
        unit_vectors, centroids, threshold
    )
    is_match = unit_vectors @ unit_vectors.T >= threshold
    same_cell = primary_cells[:, None] == primary_cells
    in_other_cell = membership[:, primary_cells]
    assert (same_cell | (in_other_cell ^ in_other_cell.T))[is_match].all()
    assert is_match[same_cell & (primary_cells % 2 == 1)].all()


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(0)
    n_duplicates = 3000
    n_unique = 50
    vectors = [
        *rng.normal(1, 0.05, (n_duplicates, 32)),
        *rng.normal(size=(n_unique, 32)),
    ]
    n_tile_rows = spark.sparkContext.accumulator(0)
    original_join_tile = embedding_dedup._join_tile

    def join_tile_spy(tile: pa.RecordBatch, threshold: float):
        n_tile_rows.add(len(tile))
        return original_join_tile(tile, threshold)

    monkeypatch.setattr(embedding_dedup, "_join_tile", join_tile_spy)
    ids = np.arange(len(vectors))
    table = pa.table({"vec_id": ids, "embedding": vectors, "label": ids * 0})
    actual = find_near_duplicate_vectors(spark.createDataFrame(table), block_rows=100)
    duplicate_rows = [(i, n_duplicates - 1, 0, i == 0) for i in range(n_duplicates)]
    assert_same_rows(
        actual,
        duplicate_rows + [(i, 0, i, True) for i in range(n_duplicates, len(vectors))],
    )
    assert 0 < n_tile_rows.value <= 3 * n_unique
