"""Connected components of a graph with bigint node IDs.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the longest path length,
the edge count never grows, and a node's neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from payscope.operators.frames import null_safe_join
from payscope.sources.scratch import materialize


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Map each connected, non-root `node` to its `root`, the smallest node ID in its component.

    `graph_df` is a two-column edge list. Direction, self-loops and duplicate edges are ignored.
    """
    endpoints = graph_df.columns
    edges_df = graph_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges_df = materialize(_deduplicate_edges(edges_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("parent", "root")


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter(col("node") != col("parent")).distinct()


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = null_safe_join(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    joined_df = null_safe_join(edges_df, _min_parents(edges_df), ["node"], "inner")
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return _deduplicate_edges(
        joined_df.select(child.alias("node"), col("least").alias("parent"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and that parent is a root."""
    nodes_df = edges_df.groupBy("node").agg(
        F.min("parent").alias("parent"), count("*").alias("n")
    )
    internal_df = (
        nodes_df.select(col("parent").alias("node"))
        .distinct()
        .join(nodes_df, "node", "semi")
    )
    return nodes_df.filter("n > 1").isEmpty() and internal_df.isEmpty()
