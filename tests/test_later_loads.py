"""Tests for incremental loads, CSV ingestion and run audit records."""

import logging
import math
import statistics

import pytest

from payscope.loads import declared, intake
from payscope.plans import upkeep
from payscope.plans.sql import render_sql
from payscope.sources.inputs import read_input
from payscope.sources.warehouse import Warehouse
from tests import by_hand
from tests.helpers import (
    query_duckdb,
    assert_same_rows,
    with_read_counter,
    data_files,
    create_input_df,
    group_by_key,
    read_input_rows,
    scratch_files,
    count_scratch_rows,
    stopped_at,
)
from tests.made_up import NOON, to_arrow_table, offset_by_minutes, write_tables


def make_posts(row_ids: range, title: str = "dev") -> list[dict]:
    base_row = {"job_title": title, "salary_in_usd": "100", "experience_level": "mid"}
    return [
        base_row | {"row_id": i, "batch_id": i // 4, "received_at": NOON}
        for i in row_ids
    ]


def test_declared_load_cleans_and_writes_rows_once(spark, sample_dir, warehouse):
    raw_df = read_input(spark, sample_dir, "salary_rows")
    instrumented_df, n_reads = with_read_counter(raw_df, "experience_level")
    scratch_before = scratch_files(spark)
    loaded_df = declared.load_declared(instrumented_df, warehouse, "pay")
    assert loaded_df.count() <= n_reads.value <= raw_df.count()
    assert (
        count_scratch_rows(scratch_files(spark) - scratch_before)
        < 0.01 * loaded_df.count()
    )


def expected_landed_rows(input_files: list[dict]) -> list[dict]:
    sorted_files = sorted(
        input_files, key=lambda file: (file["arrived_at"], file["file_id"])
    )
    arrival_times = {file["file_id"]: file["arrived_at"] for file in input_files}
    return [
        row
        | {
            "row_id": i,
            "batch_id": row["file_id"],
            "received_at": arrival_times[row["file_id"]],
        }
        for i, row in enumerate(
            by_hand.all_csv_records(sorted_files, all_columns=True), start=1
        )
    ]


def expected_intake(data_dir: str):
    accepted_rows = []
    landed_rows = expected_landed_rows(read_input_rows(data_dir, "salary_files"))
    for batch in group_by_key((row["batch_id"], row) for row in landed_rows).values():
        parsed = [
            (r, usd)
            for r in batch
            if (usd := by_hand.number(r["salary_in_usd"])) is not None
        ]
        low, high = by_hand.fence([usd for _, usd in parsed])
        filtered = [
            (r, usd)
            for r, usd in parsed
            if r["job_title"] is not None and low <= usd <= high
        ]
        if all(
            row["experience_level"] is not None and usd > 0 for row, usd in filtered
        ):
            accepted_rows += [row for row, _ in filtered]
    expected_sql = f"""
        SELECT id, NULL::BIGINT, NULL::BIGINT, * EXCLUDE (id) FROM stored_salaries
        UNION ALL
        SELECT (SELECT max(id) FROM stored_salaries) + row_number() OVER (ORDER BY row_id),
               batch_id, row_id, job_title, usd_text::DECIMAL(18, 2) AS usd,
               (usd::DECIMAL(30, 2) * 0.94)::DECIMAL(18, 4), experience_level, work_setting
        FROM ({render_sql("typed_rows")})
        WHERE length(job_title) <= 255
          AND greatest(length(experience_level), length(work_setting)) <= 50"""
    return query_duckdb(
        expected_sql, data_dir, salary_rows=to_arrow_table("salary_rows", accepted_rows)
    )


def test_ingestion_recovers_from_interrupted_runs(spark, sample_dir, warehouse):
    input_files = read_input_rows(sample_dir, "salary_files")
    input_files.sort(key=lambda file: (file["arrived_at"], file["file_id"]))
    stored_df = read_input(spark, sample_dir, "stored_salaries")

    def run(n_files: int):
        files_df = create_input_df(spark, "salary_files", input_files[:n_files])
        return intake.ingest_deliveries(files_df, stored_df, warehouse, "pay")

    run(20)
    initial_data_files = data_files(warehouse, "pay")
    for n_files, table in ((40, "landed_rows_files"), (60, "pay")):
        with stopped_at(Warehouse, "put_partition", table):
            run(n_files)
    for _ in range(2):
        assert_same_rows(run(len(input_files)), expected_intake(sample_dir))
    assert initial_data_files <= data_files(warehouse, "pay")


def expected_column_audit(stage: str, rows: list[dict], column_name: str) -> tuple:
    values = [row[column_name] for row in rows]
    counts = stage, column_name, len(values), values.count(None)
    if not column_name.startswith("salary"):
        return *counts, *[None] * 7, values[:3], None
    finite = [value for value in values if value is not None and math.isfinite(value)]
    quantiles = [
        by_hand.percentile(finite, fraction) for fraction in (0, 0.25, 0.5, 0.75, 1)
    ]
    return (
        *counts,
        statistics.fmean(finite),
        statistics.stdev(finite),
        *quantiles,
        None,
        values[:3],
    )


def test_point_in_time_salaries_track_level_changes_across_days(
    spark, odd_tables, tmp_path
):
    multi_day_corrections = [
        row
        | {
            "changed_at": row["changed_at"]
            and offset_by_minutes(row["correction_id"] ** 2 % 97 * 720)
        }
        for row in odd_tables["salary_corrections"]
    ]
    data_dir = write_tables(
        tmp_path, odd_tables | {"salary_corrections": multi_day_corrections}
    )
    expected = query_duckdb(render_sql("pay_as_it_stood"), data_dir)
    assert_same_rows(upkeep.pay_as_it_stood(spark, data_dir), expected)
