"""Near-duplicate document detection using MinHash and a multi-index Hamming join.

A signature stores 16 bits of each minimum hash (Li and Konig, "b-Bit Minwise Hashing", 2010). The
Hamming distance between two signatures is the number of positions at which they differ. When split
into `m` chunks, two signatures at a distance below `2m` have a chunk with at most one mismatch, by
the pigeonhole principle (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
2012). Each chunk is indexed once per possible mismatch position, so every such pair shares a key.

Documents that share a key and are within the Hamming radius form candidate groups. Texts are joined
in only at that point, and the links within each group are verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from payscope.llm.arrays import (
    binary_to_matrix,
    mix64,
    lengths_to_offsets,
    segment_indices,
    positions_in_segments,
    matrix_to_binary,
    is_run_start,
)
from payscope.llm.documents import (
    select_comparable_docs,
    deduplicate_by_key,
    sanitized_text,
)
from payscope.llm.fingerprints import Occurrences, find_repeated_fingerprints
from payscope.llm.linking import LinkPredicate, components_within_groups
from payscope.llm.tasks import checkpointed, chunk_slices, with_computed_columns
from payscope.llm.words import hash_pairs, rolling_hashes, split_words

_SYMBOL = np.uint16
_SHINGLE_BATCH_SIZE = 1024
_SIGNATURE_BATCH_BYTES = 2**20

# One block row is the memory budget for a text of this many shingles, or for several signatures.
_TYPICAL_SHINGLES = 1_000
_SIGNATURES_PER_TEXT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Documents are linked if their Jaccard similarity is at least `threshold`.

    Similarity is measured on shingle sets. The signature length is chosen so that a pair exactly
    at the threshold falls outside the Hamming radius with probability at most `miss_chance`. This
    false negative rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    chunk_size: int = 6

    def __post_init__(self):
        if not 1 - 1.8 / self.chunk_size <= self.threshold <= 1 or self.chunk_size < 2:
            raise ValueError(
                "The threshold must lie between 1 - 1.8 / chunk_size and 1"
            )

    @cached_property
    def n_chunks(self) -> int:
        """The minimum number of chunks that keeps the false negative rate within `miss_chance`."""
        return next(m for m in count(1) if self._chance_beyond(m) <= self.miss_chance)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return 2 * self.n_chunks - 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing."""
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        rows = segment_indices(n_shingles)
        starts = words.offsets[rows] + positions_in_segments(n_shingles)
        word_hashes = hash_pairs(words.distinct)[0][words.codes]
        hashes = mix64(rolling_hashes(word_hashes, starts, starts + widths[rows]))
        sorted_hashes = map(
            np.sort, np.split(hashes, lengths_to_offsets(n_shingles)[1:-1])
        )
        return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature per set, permuting by multiplication modulo 2^32."""
        factors = (
            mix64(np.arange(self.n_chunks * self.chunk_size)).astype(np.uint32)[:, None]
            | 1
        )
        min_hashes = np.full((len(sets), len(factors)), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32) | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (factors * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(1),
                    out=row,
                )
        return mix64(min_hashes).astype(_SYMBOL)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return an index key per signature position: a leave-one-out hash of its chunk."""
        positions = np.arange(signatures.shape[1])
        hashes = mix64(signatures + (positions << 16)).reshape(
            len(signatures), -1, self.chunk_size
        )
        leave_one_out = hashes.sum(2, keepdims=True) - hashes
        return leave_one_out.reshape(signatures.shape)

    def radius_test(self, tile: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate linking rows whose `signature` values are within the Hamming radius."""
        signatures = binary_to_matrix(tile["signature"], _SYMBOL)
        return (
            lambda row, others: (signatures[others] != signatures[row]).sum(1)
            <= self.radius
        )

    def full_test(self, tile: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate verifying `radius_test` links by exact Jaccard similarity of `text`."""
        texts = tile["text"]
        within_radius = self.radius_test(tile)
        sets = [
            hashes
            for chunk in chunk_slices(texts)
            for hashes in self.shingle_sets(texts[chunk])
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        bitsets = _shared_element_bitsets(sets)
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def is_linked(row: int, others: np.ndarray) -> np.ndarray:
            linked = within_radius(row, others)
            candidates = others[linked]
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                1, np.int64
            )
            union = sizes[candidates] + sizes[row] - intersection
            linked[linked] = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            return linked

        return is_linked

    def _chance_beyond(self, n_chunks: int) -> float:
        """Return the probability that a pair at the threshold has `2 * n_chunks`+ mismatches."""
        n = n_chunks * self.chunk_size
        p_match = min(self.threshold, 1 - 1e-12)
        errors = np.arange(1, n + 1)
        log_binom = np.cumsum(np.log(n + 1 - errors) - np.log(errors))
        log_probs = (
            log_binom + errors * math.log1p(-p_match) + (n - errors) * math.log(p_match)
        )
        return np.exp(log_probs[errors >= 2 * n_chunks]).sum()


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 1_000,
) -> DataFrame:
    """Cluster near-duplicate documents; return `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the minimum id in the cluster, and only that document is kept. A text shorter
    than a shingle counts as one shingle. Null, empty and blank texts have no shingles and never
    match. Rows are deduplicated by id; rows with a null id are kept with a null `component_id`.
    Other columns are ignored. `block_rows` bounds task memory and does not affect the result.
    """
    docs = deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))

    def compute_sketches(texts: pa.Array) -> list:
        sets = config.shingle_sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [[*map(len, sets)], digests, matrix_to_binary(config.signatures(sets))]

    schema = "n_shingles bigint, set_digest binary, signature binary"
    sketches = checkpointed(
        with_computed_columns(docs, compute_sketches, [sanitized_text()], schema).drop(
            "text"
        )
    )
    comparable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Documents with identical shingle sets are compared once, represented by their minimum id.
    canonical_ids = checkpointed(
        comparable.groupBy("set_digest").agg(F.min("doc_id").alias("id"))
    )
    unique_sketches = comparable.select(
        col("doc_id").alias("id"), "n_shingles", "signature"
    )
    unique_sketches = checkpointed(unique_sketches.join(canonical_ids, "id", "semi"))

    candidate_groups = _find_candidate_groups(unique_sketches, config, block_rows)
    texts = select_comparable_docs(docs, sanitized_text()).withColumnRenamed(
        "doc_id", "id"
    )
    candidates = checkpointed(
        candidate_groups.join(unique_sketches, "id").join(texts, "id")
    )
    load = greatest(col("n_shingles") / _TYPICAL_SHINGLES, lit(1)) / block_rows
    members = candidates.select("group", "id", least(load, lit(0.5)).alias("load"))
    features = candidates.select("id", "signature", "text")
    roots = components_within_groups(members, features, config.full_test)

    clusters = canonical_ids.join(roots, col("id") == col("node"), "left").select(
        "set_digest", coalesce("root", "id").alias("class_id")
    )
    component_id = when(isnotnull("doc_id"), coalesce("class_id", "doc_id"))
    return sketches.join(clusters, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, config).filter("NOT kept").select("doc_id")
    )
    return docs.join(checkpointed(duplicate_ids), "doc_id", "anti")


def _find_candidate_groups(
    sketches: DataFrame, config: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return `group` and `id` for documents transitively linked by signatures within the radius."""

    def generate_keys(batch: pa.RecordBatch) -> Iterator[Occurrences]:
        for chunk in chunk_slices(batch["signature"], _SIGNATURE_BATCH_BYTES):
            keys = config.keys(binary_to_matrix(batch["signature"][chunk], _SYMBOL))
            ids = np.repeat(batch["doc_id"][chunk].to_numpy(), keys.shape[1])
            yield Occurrences(
                keys.ravel(), mix64(keys.ravel()), ids, np.zeros_like(ids)
            )

    signatures = sketches.select("id", "signature")
    n_keys = sketches.count() * config.n_chunks * config.chunk_size
    docs = signatures.withColumnRenamed("id", "doc_id")
    shared_keys = checkpointed(
        find_repeated_fingerprints(docs, generate_keys, n_keys, with_first=True)
    )
    members = shared_keys.select(
        col("fingerprint").alias("group"),
        col("doc_id").alias("id"),
        lit(1 / (block_rows * _SIGNATURES_PER_TEXT)).alias("load"),
    )
    roots = components_within_groups(members, signatures, config.radius_test)
    endpoints = explode(array("node", "root")).alias("id")
    return roots.select(col("root").alias("group"), endpoints).distinct()


def _shared_element_bitsets(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset over the elements that occur in more than one set."""
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    bits = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    bitsets = np.zeros((len(sets), bits.max(initial=0) // 64 + 1), np.uint64)
    rows = segment_indices([len(shingles) for shingles in sets])[is_shared]
    np.bitwise_or.at(
        bitsets, (rows, bits // 64), np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitsets
