"""Test data quality logic that cannot be expressed in SQL."""

import random
import statistics
import time

import pytest
from pyspark.errors import AnalysisException

from payscope.plans import quality
from payscope.quality.recovery import recover_salaries
from payscope.quality.repeated_fence import iterate_fences
from payscope.quality.sampling import stratified_sample
from payscope.quality.validation import (
    is_valid,
    load_stages,
    validate,
    validate_datasets,
)
from payscope.sources.inputs import read_input
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    create_input_df,
    group_by_key,
    read_input_rows,
)


def expected_resolved_rows(raw_rows: list[dict]) -> list[tuple]:
    pay = [
        (by_hand.cleaned(r["job_title"]), by_hand.number(r["salary_in_usd"]))
        for r in raw_rows
    ]
    finite = [
        (t, usd)
        for t, usd in pay
        if t is not None and usd is not None and usd - usd == 0
    ]
    results = []
    for title, salaries in group_by_key(finite).items():
        remaining, n_removal_rounds = salaries, 0
        while True:
            lower, upper = by_hand.fence(remaining)
            inliers = [usd for usd in remaining if lower <= usd <= upper]
            if len(inliers) == len(remaining):
                break
            remaining, n_removal_rounds = inliers, n_removal_rounds + 1
        stats = (
            (statistics.fmean(remaining), lower, upper)
            if remaining
            else (None, None, None)
        )
        results.append((title, len(salaries), n_removal_rounds, len(remaining), *stats))
    return results


def test_fences_iterate_until_convergence(spark, data_dir):
    expected = expected_resolved_rows(read_input_rows(data_dir, "salary_rows"))
    assert_same_rows(quality.fence_until_stable(spark, data_dir), expected)


def test_masked_outliers_are_removed_iteratively(spark, either_route):
    pay = {
        "layered": [*range(100, 118), 10**4, 10**6, 10**8],
        "lost to rounding": [0.1234567] * 8,
        "no bounds": [-1e308, 1e308] * 4,
    }
    rows = [
        {"job_title": title, "salary_in_usd": str(usd)}
        for title in pay
        for usd in pay[title]
    ]
    expected = expected_resolved_rows(rows)
    assert [row[2:4] for row in expected] == [(3, 18), (1, 0), (1, 0)]
    assert_same_rows(
        iterate_fences(create_input_df(spark, "salary_rows", rows)), expected
    )


def test_large_unskewed_groups_converge_in_linear_time(spark):
    raw_df = spark.range(800_000).selectExpr(
        "id % 8 AS job_title", "id AS salary_in_usd"
    )
    start_time = time.monotonic()
    assert [row.n_kept for row in iterate_fences(raw_df).collect()] == [100_000] * 8
    assert time.monotonic() - start_time < 90


def test_recovers_only_unambiguous_salaries(spark):
    # The malformed amounts are synthetic test data.
    raw_amounts = [
        "$85,000",
        "85_000 USD",
        "85.5k",
        "85,00",
        "80000-90000",
        None,
        "100",
    ]
    local_salary = {"salary_currency": "EUR", "work_year": "2024", "salary": "90"}
    rows = [{"row_id": i, "salary_in_usd": text} for i, text in enumerate(raw_amounts)]
    rows[-2:] = [row | local_salary for row in rows[-2:]]
    result_df = recover_salaries(create_input_df(spark, "salary_rows", rows)).drop(
        "raw_salary_in_usd"
    )
    expected = [(0, "notation", 85e3), (1, "notation", 85e3), (2, "notation", 85.5e3)]
    expected += [(3, None, None), (4, None, None), (5, "local_amount", 100.0)]
    assert_same_rows(result_df, expected)


def test_column_metadata_is_read_from_catalog(spark, data_dir):
    rows = read_input_rows(data_dir, "stored_salaries")
    data_types = [
        "bigint",
        "string",
        "decimal(18,2)",
        "decimal(18,4)",
        "string",
        "string",
    ]
    expected = []
    for ordinal, (name, data_type) in enumerate(zip(rows[0], data_types), start=1):
        values = [row[name] for row in rows if row[name] is not None]
        max_length = max(map(len, values)) if data_type == "string" else None
        expected.append(
            (name, ordinal, data_type, len(rows), len(rows) - len(values), max_length)
        )
    assert_same_rows(quality.loaded_table_columns(spark, data_dir), expected)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        quality.loaded_table_columns(spark, data_dir, table="unknown")


def test_missing_column_fails_validation_without_raising(spark):
    df = spark.createDataFrame([("dev",), (None,)], "job_title string")
    assert not is_valid(df)
    assert_same_rows(
        validate(df).select("check_name", "n_bad"),
        [
            ("columns_present", 2),
            ("no_nulls", 1),
            ("positive_salary", 0),
            ("overall", 3),
        ],
    )
    for raw_df in (df, df.toDF("salary_in_usd"), df.toDF("other")):
        assert validate_datasets(load_stages(raw_df)).count() == 8


def test_columns_to_clean_are_configurable(spark, odd_dir):
    cleaned_df = quality.clean_text_columns(
        spark, odd_dir, columns=["employment_type", "absent"]
    )
    assert cleaned_df.columns == ["row_id", "employment_type"]
    assert {row[1] for row in cleaned_df.collect()} == {"full-time", "contract", None}


def test_each_stratum_is_sampled_uniformly(spark, data_dir):
    rows = sorted(
        read_input_rows(data_dir, "stored_salaries"), key=lambda row: row["id"]
    )
    strata = group_by_key(
        ((r["experience_level"], r["work_setting"]), r["id"]) for r in rows
    )
    sample = quality.stratified_review_sample(spark, data_dir).orderBy("id").collect()
    sample_by_stratum = group_by_key((row[:2], row) for row in sample)
    ranks = []
    assert sample_by_stratum.keys() == strata.keys()
    for stratum, ids in strata.items():
        sample_size = min(50, len(ids))
        expected = [
            (i + 1, len(ids), len(ids) / sample_size) for i in range(sample_size)
        ]
        assert [row[2:5] for row in sample_by_stratum[stratum]] == expected
        assert (
            len({row.id for row in sample_by_stratum[stratum]} & set(ids))
            == sample_size
        )
        ranks += [
            (ids.index(row.id) + 0.5) / len(ids) for row in sample_by_stratum[stratum]
        ]
    assert abs(statistics.fmean(ranks) - 0.5) < 1 / len(ranks) ** 0.5


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir):
    rows = read_input_rows(odd_dir, "stored_salaries")
    shuffled_df = create_input_df(
        spark, "stored_salaries", random.Random(0).sample(rows, len(rows))
    )
    sample_df = stratified_sample(read_input(spark, odd_dir, "stored_salaries"), size=3)
    assert_same_rows(stratified_sample(shuffled_df.repartition(5), size=3), sample_df)
    assert (
        not stratified_sample(shuffled_df, size=3, seed=1)
        .exceptAll(sample_df)
        .isEmpty()
    )


def test_source_profile_reports_all_column_names_and_types(spark, odd_dir, warehouse):
    quality.source_profile(spark, odd_dir, warehouse)
    columns = sorted(warehouse.read("source_columns").collect())
    assert len(columns) == 15
    assert columns[2:5] == [
        (3, "received_at", "timestamp"),
        (4, "submitted_at", "timestamp"),
        (5, "work_year", "string"),
    ]
