"""Cluster job titles connected by single-character typos.

Two strings are within edit distance 1 if and only if both match a pattern with one wildcard, such
as `dat? engineer`, where the wildcard matches zero or one code point. Strings are therefore grouped
by pattern instead of compared pairwise, and group size is bounded by the size of the alphabet.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
    overlay,
    right,
    sequence,
    substr,
)

from payscope.operators.components import connected_components
from payscope.operators.frames import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    null_safe_join,
    alias_columns,
)
from payscope.operators.skew import shuffle_partitions
from payscope.sources.scratch import materialize
from payscope.titles.counts import with_group_totals

# Pattern generation is quadratic in string length, so long strings are split into segments.
_LONG_TEXT_THRESHOLD = 64
_SEGMENT_LENGTH = 32


def spelling_groups(titles: DataFrame, min_length: int = 5) -> DataFrame:
    """Group `title_counts` rows that are transitively linked by typos and add the group totals.

    Titles shorter than `min_length` are never linked.
    """
    # Frequent titles get low node IDs. Typos cluster around them, so most groups form in one pass.
    by_frequency = titles.orderBy(desc("n_rows"), "job_title")
    nodes = materialize(by_frequency.withColumn("node", monotonically_increasing_id()))
    roots = connected_components(
        _build_typo_edges(nodes.filter(F.length("job_title") >= min_length))
    )
    members = nodes.join(roots, "node", "left").select(
        "job_title", "n_rows", coalesce("root", "node").alias("root")
    )
    return with_group_totals(members, "root").drop("root")


def with_edit_patterns(df: DataFrame, column: str, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` and a fingerprint for each wildcard pattern of a string of any length.

    Two strings share a fingerprint if and only if their edit distance is at most 1.
    """
    length = F.length(column)
    n_partitions = shuffle_partitions(df.sparkSession)
    # Exploding into patterns multiplies the row count, so repartition across all tasks first.
    short_df = df.filter(length <= _LONG_TEXT_THRESHOLD).repartition(
        n_partitions, column
    )
    long_df = df.filter(length >= _LONG_TEXT_THRESHOLD).repartition(
        n_partitions, column
    )
    segments = _candidate_segments(long_df, column, *keep_cols)
    short_patterns = _with_wildcard_patterns(short_df, column)
    long_patterns = _with_wildcard_patterns(segments, "stretch", *FINGERPRINT_COLUMNS)
    return short_patterns.select(*keep_cols, *FINGERPRINT_COLUMNS).union(
        long_patterns.select(*keep_cols, *FINGERPRINT_COLUMNS)
    )


def _with_wildcard_patterns(
    df: DataFrame, column: str, *context_cols: str
) -> DataFrame:
    """Explode to one row per wildcard pattern, fingerprinting the pattern with `context_cols`."""
    text = col(column)
    deletion_variant = overlay(text, lit(""), col("gap"), lit(1))
    return (
        df.withColumn("gap", explode(sequence(lit(1), F.length(text) + 1)))
        .withColumn("rest", explode(array(text, deletion_variant)))
        .withColumns(fingerprint([*context_cols, "gap", "rest"]))
        .drop("gap", "rest")
    )


def _build_typo_edges(titles: DataFrame) -> DataFrame:
    """Build an edge from each title to the lowest node ID of every pattern it matches."""
    patterns = with_edit_patterns(titles, "job_title", "node")
    min_node = F.min("node").over(Window.partitionBy(*FINGERPRINT_COLUMNS))
    return patterns.select("node", min_node.alias("first_fitting"))


def _candidate_segments(df: DataFrame, column: str, *keep_cols: str) -> DataFrame:
    """Return the segments (`stretch`) whose surrounding text matches that of another string.

    Each row includes a fingerprint of the surrounding text. Strings one edit apart differ within
    a single segment. Segment boundaries depend on the shorter string's length, so each string is
    split both for its own length and for that length minus one.
    """
    text = col(column)
    shorter_length = col("shorter")
    start = col("start")
    suffix_length = greatest(shorter_length - start - _SEGMENT_LENGTH, lit(0))
    segment = substr(text, start + 1, F.length(text) - start - suffix_length)
    segments = (
        df.withColumn("shorter", explode(array(F.length(text) - 1, F.length(text))))
        .withColumn(
            "start", explode(sequence(lit(0), shorter_length, lit(_SEGMENT_LENGTH)))
        )
        .withColumns({"before": left(text, start), "after": right(text, suffix_length)})
        .select(
            *keep_cols,
            segment.alias("stretch"),
            *alias_columns(fingerprint(["before", "after"]))
        )
    )
    shared_fingerprints = (
        segments.groupBy(*FINGERPRINT_COLUMNS).count().filter(col("count") > 1)
    )
    return null_safe_join(
        segments, shared_fingerprints, FINGERPRINT_COLUMNS, "left_semi"
    )
