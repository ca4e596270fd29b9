"""Test generic operators against Python and native Spark references, with and without skew."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lead, lit, when, xxhash64

from payscope.operators.components import connected_components
from payscope.operators.fences import Fence, with_group_fence
from payscope.operators.frames import (
    ColumnError,
    fingerprint,
    lowercase_column_names,
    cross_join_variants,
)
from payscope.operators.group_percentiles import group_percentiles
from payscope.operators.ordered import (
    first_value,
    next_value,
    running_max,
    running_sum,
    group_aggregate,
    with_window_scans,
    with_row_numbers,
)
from payscope.operators.percentiles import column_percentiles
from payscope.operators.skew import HotKeys, find_hot_keys
from payscope.session import session_setting
from tests import by_hand
from tests.helpers import assert_same_rows

FRACTIONS = {"least": 0.0, "p05": 0.05, "median": 0.5, "p95": 0.95, "greatest": 1.0}


def generate_edge_case_series() -> dict[str, list[float]]:
    rng = random.Random(0)
    return {
        "spread": [rng.lognormvariate(11, 1) for _ in range(999)],
        "tied": [rng.choice([1.0, 1.0, 2.0]) for _ in range(500)],
        "crowded": [1 + i * 2**-52 for i in range(300)] + [1.001, 1 + 1e-9],
        "tiny": [i * 5e-324 for i in range(-50, 50)] + [-0.0],
        "vast": [
            rng.choice([-1, 1]) * 10.0 ** rng.randrange(-9, 300) for _ in range(200)
        ],
        "endless": [-math.inf, math.inf, *map(float, range(100))],
        "single": [7.0],
        "none": [],
    }


def create_series_df(spark, series: dict):
    pairs = [
        (key, value)
        for key, values in series.items()
        for value in [*values, *[None] * 9]
    ]
    keys, values = zip(*pairs)
    return spark.createDataFrame(
        pa.table({"key": keys, "amount": pa.array(values, pa.float64())})
    )


@pytest.mark.parametrize("name", generate_edge_case_series())
def test_column_percentiles_are_exact(spark, name):
    values = generate_edge_case_series()[name]
    fractions = list(FRACTIONS.values())
    actual = column_percentiles(
        create_series_df(spark, {name: values}), "amount", fractions
    )
    assert actual == [by_hand.percentile(values, fraction) for fraction in fractions]


def test_group_percentiles_are_exact(spark, either_route):
    series = generate_edge_case_series() | {None: [float(i) for i in range(50)]}
    result_df = group_percentiles(
        create_series_df(spark, series), ["key"], "amount", FRACTIONS
    )
    expected = [
        (key, len(values), *[by_hand.percentile(values, p) for p in FRACTIONS.values()])
        for key, values in series.items()
    ]
    assert {row[0]: tuple(row) for row in result_df.drop("mean").collect()} == {
        row[0]: row for row in expected
    }


def test_all_keys_are_treated_as_hot_when_max_keys_is_exceeded(spark):
    df = create_series_df(spark, {"a": [1.0, 2.0], "b": [3.0] * 20, "c": [5.0] * 30})
    with session_setting(spark, "spark.payscope.maxGroupRows", 6):
        hot_keys = find_hot_keys(df, ["key"], max_keys=2)
    assert hot_keys.split(df)[0].isEmpty()
    result_df = group_percentiles(df, ["key"], "amount", {"median": 0.5}, hot_keys)
    assert_same_rows(
        result_df, [("a", 2, 1.5, 1.5), ("b", 20, 3.0, 3.0), ("c", 30, 5.0, 5.0)]
    )


@pytest.mark.parametrize("third", [30_000, 500_000])
def test_detects_hot_key_with_one_third_of_rows(spark, third):
    df = spark.range(3 * third).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    regular_df, hot_df = find_hot_keys(df, ["key"]).split(df)
    assert (regular_df.count(), hot_df.count()) == (2 * third, third)


def test_above_fair_share_excludes_evenly_sized_groups():
    hot_keys = HotKeys(("key",), {0: 10**9} | dict.fromkeys(range(1, 1000), 10**6))
    assert list(hot_keys.above_fair_share(n_tasks=100).sizes) == [0]


FENCE_CASES = {
    "plain": [float(i) for i in range(101)] + [500.0, math.inf],
    "single": [7.0],
    "equal and huge": [999_999_999_999.0] * 5,
    "no bounds": [1.0, 2.0, math.inf],
    "none": [],
}


@pytest.mark.parametrize("name", FENCE_CASES)
def test_fence_keeps_only_rows_within_finite_bounds(spark, name):
    df = create_series_df(spark, {name: FENCE_CASES[name]})
    lower, upper = by_hand.fence(FENCE_CASES[name])
    inliers_df = df.filter(Fence.of(df, "amount").keeps(col("amount")))
    assert_same_rows(
        inliers_df, [(name, v) for v in FENCE_CASES[name] if lower <= v <= upper]
    )


def test_fence_is_computed_per_group(spark, either_route):
    flagged_df = with_group_fence(
        create_series_df(spark, FENCE_CASES), ["key"], "amount"
    )
    expected = [("single", 7.0), *[("plain", float(i)) for i in range(101)]]
    expected += [("equal and huge", 999_999_999_999.0)] * 5
    assert_same_rows(flagged_df.filter("in_fence").select("key", "amount"), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_scans_match_native_window_functions(spark, either_route, keys):
    df = spark.range(600).select(
        "id",
        when(col("id") % 3 > 0, col("id") % 150).alias("key"),
        (F.hash("id") % 4).alias("tied"),
        when(col("id") % 50 == 0, F.hash("id")).alias("rare"),
    )
    scans = {
        "so_far": running_sum(col("id")),
        "greatest": running_max(col("rare")),
        "least": group_aggregate(F.min, col("rare")),
        "next": next_value(col("id")),
        "first": first_value(col("rare")),
    }
    window = Window.partitionBy(*keys).orderBy("tied", "id")
    expected_df = df.select(
        "*",
        F.sum("id").over(window),
        F.max("rare").over(window),
        F.min("rare").over(Window.partitionBy(*keys)),
        lead("id").over(window),
        first("rare").over(window),
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_same_rows(
            with_window_scans(df, keys, ["tied", "id"], scans), expected_df
        )


def test_row_numbers_are_consecutive(spark):
    df = spark.range(5000).select(xxhash64("id").alias("key"))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = with_row_numbers(df, ["key"], "number", first=11)
    assert_same_rows(
        numbered_df, enumerate(sorted(row.key for row in df.collect()), start=11)
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(100, 600), 500)
    edges = [*zip(chain, chain[1:]), (3, 1), (1, 3), (3, 2), (9, 9)]
    roots_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(
        roots_df, [(2, 1), (3, 1), *[(node, 100) for node in range(101, 600)]]
    )


@pytest.mark.parametrize("n_variants", [0, 2, 7])
def test_cross_join_handles_any_number_of_variants(spark, n_variants):
    variants_df = spark.range(n_variants).toDF("variant")
    joined_df = cross_join_variants(spark.range(3), variants_df, page_rows=2)
    assert_same_rows(
        joined_df, [(i, variant) for i in range(3) for variant in range(n_variants)]
    )


def test_fingerprint_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = spark.createDataFrame(pairs * 2, "left string, right string")
    fingerprints_df = df.withColumns(fingerprint(df.columns)).drop(*df.columns)
    assert fingerprints_df.distinct().count() == len(pairs)


def test_rejects_column_names_differing_only_by_case(spark):
    assert lowercase_column_names(spark.range(1).toDF("ID")).columns == ["id"]
    with pytest.raises(ColumnError, match="id"):
        lowercase_column_names(spark.range(1).select("id", lit(1).alias("ID")))
