"""Test that physical plans and partitioning scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from payscope.operators.ordered import running_sum, with_window_scans
from payscope.operators.skew import MAX_GROUP_ROWS_SETTING
from payscope.plans import analyses, quality, rates
from payscope.rates.conversion import convert_as_of
from payscope.session import session_setting
from tests.helpers import assert_same_rows, scratch_files, count_scratch_rows


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job) -> str:
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (analyses.top_paid_titles, {"job_title", "salary_in_eur"}),
        (analyses.pay_by_experience, {"experience_level", "salary_in_eur"}),
        (
            analyses.pay_by_work_mode,
            {"experience_level", "work_setting", "salary_in_eur"},
        ),
        (analyses.title_pay_statistics, {"job_title", "salary_in_usd"}),
        (quality.sequential_fence_bounds, {"salary", "salary_in_usd"}),
    ],
)
def test_plan_has_single_scan_with_column_pruning(plan_of, job, columns):
    assert get_scanned_columns(plan_of(job)) == [columns]


def test_current_rate_pushes_down_time_and_status_filters(plan_of):
    plan = plan_of(rates.fx_current_rate)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)\nReadSchema: .*body", plan)
    assert (
        "GreaterThan(fetched_at" in pushed_filters
        and "EqualTo(status,200)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        analyses.top_titles_per_segment,
        quality.batch_previews,
        quality.stratified_review_sample,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        analyses.pay_position_in_market,
        analyses.work_mode_labels_by_locale,
        rates.convert_at_submission_time,
        rates.fx_fallback_periods,
        rates.pay_in_every_currency,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, job):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(job))


def test_skewed_group_is_distributed_across_partitions(spark):
    key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = spark.range(90_000).withColumn("key", key)
    with (
        session_setting(spark, MAX_GROUP_ROWS_SETTING, 2_000),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        result_df = with_window_scans(
            df, ["key"], ["id"], {"place": running_sum(lit(1))}
        )
        by_partition = result_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        stats = by_partition.agg(
            count("*").alias("n"), F.max("place").alias("last")
        ).collect()
    assert max(partition.last for partition in stats) == 30_000
    assert max(partition.n for partition in stats) < 12_000


def test_duplicate_responses_do_not_cause_partition_skew(spark):
    salaries_df = spark.range(3_000).selectExpr(
        "id AS row_id", "timestamp_seconds(id) AS received_at", "1D AS salary_in_usd"
    )
    duplicate_responses_df = spark.range(90_000).selectExpr(
        "7L AS response_id", "timestamp_seconds(1000) AS fetched_at", "0.5D AS rate"
    )
    files_before = scratch_files(spark)
    with session_setting(spark, MAX_GROUP_ROWS_SETTING, 2_000):
        converted_df = convert_as_of(salaries_df, "received_at", duplicate_responses_df)
    assert_same_rows(
        converted_df.groupBy("rate").count(), [(0.94, 1_000), (0.5, 2_000)]
    )
    assert (
        max(count_scratch_rows([file]) for file in scratch_files(spark) - files_before)
        < 2_000
    )
