"""Test that streaming output is independent of micro-batch boundaries and interruptions."""

import random
from decimal import Decimal

import pytest

from payscope.operators.frames import build_time_range_filter
from payscope.operators.skew import MAX_GROUP_ROWS_SETTING
from payscope.plans import streams
from payscope.plans.sql import render_sql
from payscope.quality.deliveries import SUBMISSION_FIELDS
from payscope.schemas import LOAD_FIELDS
from payscope.session import session_setting
from payscope.sources.inputs import read_input, stream_input
from payscope.sources.warehouse import Warehouse
from payscope.streaming import ingest, runner
from payscope.streaming.runner import COMPACT_EVERY_SETTING, append_batch
from tests import by_hand
from tests.helpers import (
    query_duckdb,
    assert_same_rows,
    data_files,
    create_input_df,
    read_input_rows,
    scratch_files,
    stopped_at,
)
from tests.made_up import offset_by_minutes, write_tables

N_DELIVERIES = 3


def split_into_deliveries(tables: dict[str, list[dict]]) -> list[dict]:
    """Randomly split each table across deliveries, but put all stored salaries in the first."""
    rng = random.Random(0)
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return [
        {name: rows[part::N_DELIVERIES] for name, rows in shuffled.items()}
        | {"stored_salaries": [] if part else tables["stored_salaries"]}
        for part in range(N_DELIVERIES)
    ]


def run_incrementally(
    job,
    deliveries: list[dict],
    warehouse: Warehouse,
    input_dir,
    fail_at: tuple[str, str],
):
    """Run the job after each delivery, interrupting the second run during its micro-batch."""
    first, second, third = deliveries
    first_run_warehouse = Warehouse(warehouse.spark, warehouse.database)
    job(warehouse.spark, write_tables(input_dir, first, 0), first_run_warehouse)
    with stopped_at(Warehouse, *fail_at):
        job(warehouse.spark, write_tables(input_dir, second, 1), warehouse)
    return job(warehouse.spark, write_tables(input_dir, third, 2), warehouse)


def test_work_mode_stats_update_incrementally(odd_tables, odd_dir, warehouse, tmp_path):
    deliveries = [
        {"stored_salaries": odd_tables["stored_salaries"][part::3]} for part in range(3)
    ]
    fail_at = ("_rename", "work_mode_figures__new")
    stats_df = run_incrementally(
        streams.stream_work_mode_stats, deliveries, warehouse, tmp_path, fail_at
    )
    assert_same_rows(
        stats_df, query_duckdb(render_sql("stream_work_mode_stats"), odd_dir)
    )


def test_every_row_is_either_loaded_or_quarantined(
    odd_tables, odd_dir, warehouse, tmp_path
):
    fail_at = ("put_partition", "streamed_salaries_quarantine")
    deliveries = split_into_deliveries(odd_tables)
    loaded_df = run_incrementally(
        streams.stream_salary_load, deliveries, warehouse, tmp_path, fail_at
    )
    assert_same_rows(loaded_df, query_duckdb(render_sql("stream_salary_load"), odd_dir))
    quarantined_df = warehouse.read("streamed_salaries_quarantine")
    all_ids = [[row["row_id"]] for row in odd_tables["salary_rows"]]
    assert_same_rows(
        loaded_df.select("row_id").union(quarantined_df.select("row_id")), all_ids
    )


def expected_staged_rows(input_files: list[dict]) -> list:
    parsers = {"job_title": by_hand.cleaned, "experience_level": by_hand.cleaned}
    parsers["salary_in_usd"] = by_hand.number
    return [
        (
            record | {name: parse(record[name]) for name, parse in parsers.items()}
        ).values()
        for record in by_hand.all_csv_records(input_files)
    ]


def test_csv_ingest_stages_sample_files(spark, sample_dir):
    expected = expected_staged_rows(read_input_rows(sample_dir, "salary_files"))
    assert_same_rows(streams.stream_csv_ingest(spark, sample_dir), expected)


def test_files_are_staged_or_rejected_exactly_once(odd_tables, warehouse, tmp_path):
    files = odd_tables["salary_files"]
    fail_at = ("put_partition", "staged_records_rejected_files")
    deliveries = split_into_deliveries(odd_tables)
    staged_df = run_incrementally(
        streams.stream_csv_ingest, deliveries, warehouse, tmp_path, fail_at
    )
    assert_same_rows(staged_df, expected_staged_rows(files))
    rejected = [
        [file["file_id"]] for file in files if by_hand.csv_records(file) is None
    ]
    assert_same_rows(
        warehouse.read("staged_records_rejected_files").select("file_id"), rejected
    )


def assert_one_row_per_submission(deduped_df, data_dir: str) -> None:
    fields = ", ".join(SUBMISSION_FIELDS)
    expected = f"""SELECT DISTINCT {fields} FROM salary_rows WHERE submitted_at IS NOT NULL
                   UNION ALL SELECT {fields} FROM salary_rows WHERE submitted_at IS NULL"""
    assert_same_rows(deduped_df.drop("row_id"), query_duckdb(expected, data_dir))
    raw_df = read_input(deduped_df.sparkSession, data_dir, "salary_rows")
    assert deduped_df.exceptAll(raw_df.select(deduped_df.columns)).isEmpty()


def test_deduplicates_sample_submissions(spark, sample_dir):
    assert_one_row_per_submission(
        streams.stream_drop_resent(spark, sample_dir), sample_dir
    )


def test_deduplication_state_survives_restart(odd_tables, odd_dir, warehouse, tmp_path):
    deliveries = split_into_deliveries(odd_tables)
    fail_at = ("_supersede", "unique_submissions")
    with session_setting(warehouse.spark, COMPACT_EVERY_SETTING, 2):
        deduped_df = run_incrementally(
            streams.stream_drop_resent, deliveries, warehouse, tmp_path, fail_at
        )
    assert warehouse.partitions("unique_submissions_seen") == ["1", "2"]
    assert warehouse.partitions("unique_submissions") == ["1", "2"]
    assert_one_row_per_submission(deduped_df, odd_dir)


@pytest.mark.parametrize(
    "stop",
    [
        ("_point", "ids__new"),
        ("_rename", "ids"),
        ("_rename", "ids__new"),
        ("_supersede", "ids"),
    ],
    ids="-".join,
)
def test_small_batch_compaction_is_idempotent_after_interruption(
    spark, warehouse, stop
):
    def append(batch_id: int) -> None:
        append_batch(
            warehouse, "ids", spark.range(4 * batch_id, 4 * batch_id + 4), batch_id
        )

    with session_setting(spark, COMPACT_EVERY_SETTING, 2):
        for batch_id in range(4):
            append(batch_id)
        with stopped_at(Warehouse, *stop):
            append(4)
        rows_after_failure = (
            runner.read_before_batch(warehouse, "ids", 4).select("id").collect()
        )
        append(4)
    assert_same_rows(rows_after_failure, spark.range(16))
    assert_same_rows(warehouse.read("ids"), enumerate([1] * 8 + [3] * 8 + [4] * 4))


def test_compaction_skips_full_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(runner, "_FULL_BATCH_ROWS", 4)
    with session_setting(spark, COMPACT_EVERY_SETTING, 2):
        for batch_id in range(3):
            append_batch(warehouse, "ids", spark.range(4), batch_id)
    assert warehouse.partitions("ids") == ["0", "1", "2"]


def test_running_stream_ingests_new_files(spark, odd_tables, warehouse, tmp_path):
    files_df = stream_input(spark, write_tables(tmp_path, {}), "salary_files")
    query = ingest.ingest_files(files_df, warehouse, "staged", every="1 second")
    try:
        query.processAllAvailable()
        write_tables(tmp_path, odd_tables, part=1)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = expected_staged_rows(odd_tables["salary_files"])
    assert_same_rows(warehouse.read("staged").drop("micro_batch"), expected)


def test_large_csv_is_split_across_tasks(spark, warehouse, tmp_path):
    csv_text = ",".join(LOAD_FIELDS) + "\nchief of all,1,senior,Remote" * 50_000
    data_dir = write_tables(
        tmp_path, {"salary_files": [{"file_id": 1, "csv_text": csv_text}]}
    )
    staged_df = streams.stream_csv_ingest(spark, data_dir, warehouse)
    counts = (
        staged_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    )
    assert sum(n for _, n in counts) == 50_000 and max(n for _, n in counts) < 25_000


def test_outlier_fence_persists_across_restarts(spark, warehouse, tmp_path):
    for part, stored_usd in enumerate([100, 900_000]):
        base_row = {"job_title": "a", "experience_level": "b"}
        tables = {
            "stored_salaries": [{"id": part, "salary_in_usd": Decimal(stored_usd)}],
            "salary_rows": [
                base_row | {"salary_in_usd": usd} for usd in ("100", "900000")
            ],
        }
        loaded_df = streams.stream_salary_load(
            spark, write_tables(tmp_path, tables, part), warehouse
        )
    assert [row.salary_in_usd for row in loaded_df.collect()] == [100, 100]


def test_corrections_rewrite_base_table_only_on_compaction(
    spark, odd_tables, odd_dir, warehouse, tmp_path
):
    snapshots = []
    with session_setting(spark, COMPACT_EVERY_SETTING, 3):
        for part in range(6):
            tables = {
                "stored_salaries": [] if part else odd_tables["stored_salaries"],
                "salary_corrections": odd_tables["salary_corrections"][part::6],
            }
            data_dir = write_tables(tmp_path, tables, part)
            merged_df = streams.stream_corrections_merge(spark, data_dir, warehouse)
            snapshots.append(data_files(warehouse, "live_salaries_base"))
    assert (
        snapshots[0]
        == snapshots[1]
        != snapshots[2]
        == snapshots[3]
        == snapshots[4]
        != snapshots[5]
    )
    assert warehouse.partitions("live_salaries_changes") == ["3", "4", "5"]
    assert_same_rows(merged_df, query_duckdb(render_sql("corrections_merge"), odd_dir))


def test_late_rate_updates_only_affected_hour_and_cleans_up_scratch(
    spark, warehouse, tmp_path
):
    rows = [
        {"row_id": i, "received_at": offset_by_minutes(min(i, 300))} for i in range(600)
    ]
    late_rate = {
        "response_id": 7,
        "fetched_at": offset_by_minutes(90),
        "currency": "EUR",
        "status": 200,
    }
    late_rate["body"] = '{"conversion_rate": 0.5}'
    files_before, snapshots = scratch_files(spark), []
    with session_setting(spark, MAX_GROUP_ROWS_SETTING, 100):
        for part, tables in enumerate(
            [{"salary_rows": rows}, {"fx_responses": [late_rate]}]
        ):
            data_dir = write_tables(tmp_path, tables, part)
            converted_df = streams.stream_rate_conversion(spark, data_dir, warehouse)
            snapshots.append(data_files(warehouse, "converted_salaries_base"))
    affected_ids = [[row_id] for row_id in range(90, 150)]
    assert_same_rows(converted_df.filter("rate = 0.5").select("row_id"), affected_ids)
    assert_same_rows(
        warehouse.read("converted_salaries_changes").select("row_id"), affected_ids
    )
    assert snapshots[0] <= snapshots[1] and scratch_files(spark) == files_before


def test_time_range_filter_excludes_gaps_between_batch_ranges(spark):
    def create_df(*offsets: int):
        return create_input_df(
            spark,
            "salary_rows",
            [{"submitted_at": offset_by_minutes(offset)} for offset in offsets],
        )

    batch_offsets = [-30_000, *range(0, 1000, 7)]
    in_range = build_time_range_filter(
        create_df(*batch_offsets), "submitted_at", "submitted_at"
    )
    assert create_df(*batch_offsets, -30_001, -20_000, -1, 1000).filter(
        in_range
    ).count() == len(batch_offsets)
