"""Connected components under a pairwise predicate, within groups of any size.

Candidate pairs are never materialized as rows. Each task compares the members of a bounded-size
tile, skips pairs that are already connected, and emits at most one link per member.

1. Split each group into blocks and replicate a few of its members, the pivots, to every block.
   Single-block groups are complete after this pass.
2. In a larger group of near duplicates, most members are now connected through the pivots. Only
   unmatched members (those outside the main component) can add links, so only they are compared
   with the rest of the group.

The result is equivalent to an all-pairs comparison within each group. A group of near duplicates
costs one pass over its members, plus one per block of unmatched members.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from payscope.llm.tasks import checkpointed, map_groups
from payscope.operators.components import connected_components
from payscope.operators.frames import null_safe_join

_PIVOTS = 12
_BLOCK_CAPACITY = 1_000_000

# Takes a row index and candidate row indices in a tile; returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def find_component_roots(labels: np.ndarray, is_linked: LinkPredicate) -> np.ndarray:
    """Return the first row index in each row's component. Equal labels count as linked."""
    roots = np.arange(len(labels))
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            row = stack.pop()
            is_neighbor = labels[unvisited] == labels[row]
            is_neighbor[~is_neighbor] = is_linked(row, unvisited[~is_neighbor])
            roots[unvisited[is_neighbor]] = root
            stack += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
    return roots


def components_within_groups(
    members: DataFrame,
    features: DataFrame,
    test_for: Callable[[pa.RecordBatch], LinkPredicate],
) -> DataFrame:
    """Return `node` and `root` (its component's minimum id) for every linked non-root id.

    `members` has `group`, `id` and `load`, the fraction of a block that the member occupies; an id
    may belong to many groups. `features` has one row per `id`, with the columns that `test_for`
    needs to build a tile's link predicate.
    """
    # Convert loads to integers so that their sum does not depend on row order.
    members = members.withColumn("load", ceil(col("load") * _BLOCK_CAPACITY))
    group_stats = members.groupBy("group").agg(
        count("*").alias("n_members"),
        _num_blocks(F.sum("load")).alias("n_blocks"),
        bit_xor(xxhash64("id")).alias("ids_hash"),
        F.min("id").alias("least"),
    )
    # Deduplicate groups with identical members.
    distinct_groups = group_stats.groupBy(
        "n_members", "n_blocks", "ids_hash", "least"
    ).agg(F.min("group").alias("group"))
    members_with_stats = members.join(distinct_groups.filter("n_members > 1"), "group")
    # Using the minimum id as a pivot makes overlapping groups emit mostly the same star edges.
    is_pivot = (hash_bucket_for_id(col("n_members"), seed=1) < _PIVOTS) | (
        col("id") == col("least")
    )
    primary_block = hash_bucket_for_id(col("n_blocks"), seed=2)
    blocks = when(is_pivot, index_array(col("n_blocks"))).otherwise(
        array(primary_block)
    )
    tile_members = members_with_stats.withColumn("tile", explode(blocks)).select(
        "group",
        "tile",
        "id",
        "load",
        col("id").alias("label"),
        is_pivot.alias("leads"),
        ((col("n_blocks") > 1) & (col("tile") == primary_block)).alias("unfinished"),
    )
    links = checkpointed(_link_tiles(tile_members, features, test_for))
    pending = links.filter("unfinished")
    if not pending.isEmpty():
        links = links.union(
            checkpointed(
                _link_tiles(_build_unmatched_tiles(pending), features, test_for)
            )
        )
    return connected_components(links.select("id", "label"))


def hash_bucket_for_id(n_buckets: Column, seed: int) -> Column:
    """Hash `id` with `seed` into a bucket in `[0, n_buckets)`."""
    return pmod(xxhash64(lit(seed), "id"), n_buckets)


def index_array(n: Column) -> Column:
    """Return the array `[0, ..., n - 1]`. `n` must be positive."""
    return sequence(lit(0), n - 1)


def _num_blocks(load: Column) -> Column:
    return ceil(load / _BLOCK_CAPACITY)


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each unmatched block with every block in its group, including itself."""
    components = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    groups = components.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        _num_blocks(F.max("load")).alias("n_main"),
        _num_blocks(F.sum("load") - F.max("load")).alias("n_stray"),
    )
    n_main = col("n_main")
    n_unmatched = col("n_stray")
    is_main = col("label") == col("main")
    main_block = n_unmatched + hash_bucket_for_id(n_main, seed=3)
    block = when(is_main, main_block).otherwise(hash_bucket_for_id(n_unmatched, seed=3))
    tile_ids = transform(
        index_array(when(is_main, n_unmatched).otherwise(n_unmatched + n_main)),
        lambda other: greatest(block, other) * n_unmatched + least(block, other),
    )
    return null_safe_join(
        members, groups.filter("n_stray > 0"), ["group"], "inner"
    ).select(
        "group",
        explode(tile_ids).alias("tile"),
        "id",
        "load",
        "label",
        is_main.alias("leads"),
        lit(False).alias("unfinished"),
    )


def _link_tiles(
    members: DataFrame,
    features: DataFrame,
    test_for: Callable[[pa.RecordBatch], LinkPredicate],
) -> DataFrame:
    return map_groups(
        members.join(features, "id"),
        ["group", "tile"],
        [desc("leads"), "id"],
        partial(_link_tile, test_for=test_for),
        "group bigint, id bigint, load bigint, unfinished boolean, label bigint",
    )


def _link_tile(
    tile: pa.RecordBatch, test_for: Callable[[pa.RecordBatch], LinkPredicate]
) -> Iterator[list]:
    """Link members to their component root's label; yield only changed or unfinished rows."""
    labels = tile["label"].to_numpy()
    new_labels = labels[find_component_roots(labels, test_for(tile))]
    passthrough = [
        tile[name].to_numpy(False) for name in ("group", "id", "load", "unfinished")
    ]
    should_emit = (new_labels != labels) | passthrough[-1]
    yield [column[should_emit] for column in (*passthrough, new_labels)]
