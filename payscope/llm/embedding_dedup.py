"""Near-duplicate vector detection using an exact metric range join.

For unit vectors, cosine similarity of at least `t` is equivalent to Euclidean distance of at most
`r = sqrt(2 - 2t)`. Within each label, vectors are partitioned into Voronoi cells by nearest pivot.
If a vector has a neighbour in another cell, then by the triangle inequality that cell's pivot is
at most `2r` farther away than its own, and the boundary between the cells is at most `r` away.
Each vector is replicated to the lower-numbered cells that satisfy both bounds, so every pair
within `r` is found exactly once and the cells can be joined independently.

Exact duplicates are collapsed before the join. Near duplicates are also cheap: they share a pivot,
and the vectors within half the threshold angle of a pivot (its core) are all linked without
pairwise comparison. A core is a separate cell that only receives replicas within range of it.

Large cells are split into tiles (pairs of blocks). A tile emits a neighbour count and one edge per
vector instead of every matching pair.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    sequence,
    size,
    sqrt,
    when,
    zeroifnull,
)

from payscope.llm.arrays import lengths_to_offsets
from payscope.llm.documents import deduplicate_by_key
from payscope.llm.linking import find_component_roots, index_array, hash_bucket_for_id
from payscope.llm.tasks import checkpointed, map_groups
from payscope.operators.components import connected_components
from payscope.operators.frames import FINGERPRINT_COLUMNS, fingerprint, null_safe_join
from payscope.operators.skew import shuffle_partitions

MAX_PIVOTS = 2_048

# Exceeds the floating-point error of a distance, which is largest near zero.
_TOLERANCE = 1e-6

# A space groups vectors by label and dimension. Its pivot `i` has cell `2i` and core `2i+1`.
_CELL_KEYS = ["space", "cell"]


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, block_rows: int = 1_000
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Reads `vec_id`, `embedding` and `label`. Vectors with the same label and dimension are linked
    if their double-precision cosine similarity is at least `threshold`. `component_id` is the
    minimum id in the connected component, and only that vector is marked as kept.

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or
    non-finite element. Rows that share an id are deduplicated, keeping the minimum vector; rows
    with a null id are kept and have no component. Other columns are ignored. `block_rows` bounds
    per-task memory and does not affect the result.
    """
    vectors = deduplicate_by_key(
        vectors.select(col("vec_id").cast("bigint"), "embedding", "label"),
        "vec_id",
        "embedding",
    )
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    hash_cols = fingerprint(["label", "embedding"])
    keyed = vectors.withColumns(
        {name: when(is_valid, hash_cols[name]) for name in hash_cols}
    )
    groups = keyed.filter(is_valid).groupBy(*FINGERPRINT_COLUMNS)
    groups = checkpointed(
        groups.agg(F.min("vec_id").alias("id"), count("*").alias("n_copies"))
    )
    points = vectors.withColumnRenamed("vec_id", "id").join(
        groups.drop(*FINGERPRINT_COLUMNS), "id"
    )

    assignments = checkpointed(
        _assign_cells(checkpointed(points), threshold, block_rows)
    )
    edges = map_groups(
        _build_tiles(assignments, block_rows),
        [*_CELL_KEYS, "host_block", "guest_block"],
        ["id"],
        partial(_join_tile, threshold=threshold),
        "id bigint, n_partners bigint, linked_id bigint",
    )
    edges = checkpointed(edges.union(_links_within_cores(assignments)))
    neighbour_counts = edges.groupBy("id").agg(F.sum("n_partners").alias("n_partners"))
    roots = connected_components(edges.select("id", "linked_id")).withColumnRenamed(
        "node", "id"
    )

    group_results = groups.join(neighbour_counts, "id", "left").join(
        roots, "id", "left"
    )
    component_id = coalesce("root", "id", "vec_id")
    return keyed.join(group_results, list(FINGERPRINT_COLUMNS), "left").select(
        "vec_id",
        (zeroifnull(col("n_copies") - 1) + zeroifnull("n_partners")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _assign_cells(points: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Assign each point its `space`, its `home` cell and the list of all `cells` it appears in."""
    points = points.withColumn("n_dimensions", size("embedding"))
    n_points = count("*")
    spaces = points.groupBy("label", "n_dimensions").agg(
        F.min("id").alias("space"),
        ceil(n_points / block_rows).alias("n_blocks"),
        ceil(greatest(4 * sqrt(n_points), n_points / MAX_PIVOTS)).alias("per_pivot"),
    )
    points = null_safe_join(points, spaces, ["label", "n_dimensions"], "inner")
    blocks = points.withColumn("block", hash_bucket_for_id(col("n_blocks"), seed=1))
    is_sampled = (hash_bucket_for_id(col("per_pivot"), seed=2) == 0) | (
        col("id") == col("space")
    )

    def select_pivots(batch: pa.RecordBatch) -> Iterator[list]:
        centres = merge_pivots(_unit_vectors(batch["embedding"]), threshold).astype(
            np.float32
        )
        n = len(centres)
        yield [batch["space"][:n], batch["n_blocks"][:n], range(n), list(centres)]

    def assign_block_cells(block: pa.Table, block_pivots: pa.Table) -> pa.Table:
        centres = _unit_vectors(
            block_pivots.sort_by("number")["centre"].combine_chunks()
        )
        vectors = (
            _unit_vectors(block["embedding"].combine_chunks())
            if len(block)
            else centres[:0]
        )
        home_cells, membership = compute_cell_membership(vectors, centres, threshold)
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(membership.sum(1)), np.nonzero(membership)[1]
        )
        return (
            block.select(point_cols)
            .append_column("home", [home_cells])
            .append_column("cells", cells)
        )

    sample = points.filter(is_sampled).select("space", "n_blocks", "id", "embedding")
    pivot_schema = "space bigint, n_blocks bigint, number bigint, centre array<float>"
    pivots = checkpointed(
        map_groups(sample, ["space"], ["id"], select_pivots, pivot_schema)
    )
    # The pivot table is small, so repartition it for parallelism before replicating it per block.
    pivots = pivots.repartition(
        shuffle_partitions(points.sparkSession), "space", "number"
    )
    pivots = pivots.withColumn("block", explode(index_array(col("n_blocks"))))

    point_cols = ["space", "id", "n_copies", "embedding"]
    schema = (
        f"{points.select(point_cols).schema.toDDL()}, home bigint, cells array<bigint>"
    )
    by_block = blocks.select(*point_cols, "block").groupBy("space", "block")
    return by_block.cogroup(pivots.groupBy("space", "block")).applyInArrow(
        assign_block_cells, schema
    )


def merge_pivots(candidates: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily cluster similar unit vectors and return each cluster's sum (centroid direction)."""
    pivots = []
    while len(candidates):
        # Require non-negative similarity to the first vector so the sum cannot be zero.
        in_cluster = np.append(
            True, candidates[1:] @ candidates[0] >= max(threshold, 0)
        )
        pivots.append(candidates[in_cluster].sum(0))
        candidates = candidates[~in_cluster]
    return np.array(pivots)


def compute_cell_membership(
    vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and its membership mask over all cells and cores."""
    radius = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    angle = math.acos(threshold)
    cosines = vectors @ centres.T
    rows = np.arange(len(vectors))
    pivot = cosines.argmax(1)
    max_cosine = cosines.max(1, keepdims=True)
    pivot_in_range = (
        _cosine_to_euclidean(cosines) - _cosine_to_euclidean(max_cosine) <= 2 * radius
    )
    boundary_in_range = (
        max_cosine - cosines
        <= radius * _cosine_to_euclidean(centres[pivot] @ centres.T) + _TOLERANCE
    )
    in_cell = (
        pivot_in_range & boundary_in_range & (np.arange(len(centres)) <= pivot[:, None])
    )
    in_core = in_cell & (cosines >= math.cos(min(1.5 * angle, math.pi)) - _TOLERANCE)
    home_is_core = max_cosine[:, 0] >= math.cos(angle / 2) + _TOLERANCE
    in_cell[rows, pivot] = ~home_is_core
    membership = np.stack([in_cell, in_core], axis=2).reshape(
        len(vectors), 2 * len(centres)
    )
    return 2 * pivot + home_is_core, membership


def _is_core() -> Column:
    return col("cell") % 2 == 1


def _links_within_cores(assignments: DataFrame) -> DataFrame:
    """Return each core point's neighbour count within its core and the core's minimum id."""
    members = assignments.select("space", col("home").alias("cell"), "id", "n_copies")
    members = members.filter(_is_core())
    cores = members.groupBy(_CELL_KEYS).agg(
        F.sum("n_copies").alias("size"), F.min("id").alias("least")
    )
    return null_safe_join(members, cores, _CELL_KEYS, "inner").selectExpr(
        "id", "size - n_copies", "least"
    )


def _build_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Pair each block of a cell's home points with every block of replicas in that cell.

    In non-core cells, each home block is also paired with itself and all later home blocks.
    """
    assignments = assignments.withColumn("cell", explode("cells"))
    assignments = assignments.withColumn("at_home", col("cell") == col("home"))
    n_home_blocks = col("n_own")
    n_replica_blocks = col("n_visiting")
    is_home = col("at_home")
    cells = assignments.groupBy(_CELL_KEYS).agg(
        ceil(count_if(is_home) / block_rows).alias("n_own"),
        ceil(count_if(~is_home) / block_rows).alias("n_visiting"),
    )
    cells = cells.filter((n_home_blocks > 0) & (~_is_core() | (n_replica_blocks > 0)))
    replica_block = n_home_blocks + hash_bucket_for_id(n_replica_blocks, seed=3)
    block = when(is_home, hash_bucket_for_id(n_home_blocks, seed=3)).otherwise(
        replica_block
    )
    first_block = when(is_home & _is_core(), n_home_blocks).otherwise(0)
    last_block = (
        when(is_home, n_home_blocks + n_replica_blocks).otherwise(n_home_blocks) - 1
    )
    blocks = null_safe_join(assignments, cells, _CELL_KEYS, "inner").withColumn(
        "block", block
    )
    return blocks.withColumn(
        "other", explode(sequence(first_block, last_block))
    ).select(
        *_CELL_KEYS,
        least("block", "other").alias("host_block"),
        greatest("block", "other").alias("guest_block"),
        (col("block") <= col("other")).alias("is_host"),
        (col("block") >= col("other")).alias("is_guest"),
        "id",
        "n_copies",
        "embedding",
    )


def _join_tile(tile: pa.RecordBatch, threshold: float) -> Iterator[list]:
    """Yield the neighbour count and minimum connected id for each point matched in the tile."""
    vectors = _unit_vectors(tile["embedding"])
    left, right = (
        np.flatnonzero(tile[side].to_numpy(False)) for side in ("is_host", "is_guest")
    )
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    adjacency[np.ix_(left, right)] = vectors[left] @ vectors[right].T >= threshold
    np.fill_diagonal(adjacency, False)
    rows = np.flatnonzero(adjacency.any(0) | adjacency.any(1))
    adjacency = adjacency[np.ix_(rows, rows)]
    adjacency |= adjacency.T
    ids, n_copies = (tile[name].to_numpy()[rows] for name in ("id", "n_copies"))
    roots = find_component_roots(ids, lambda row, others: adjacency[row, others])
    yield [ids, adjacency @ n_copies, ids[roots]]


def _unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
