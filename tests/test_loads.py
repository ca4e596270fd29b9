"""Tests for the side outputs, failure recovery and idempotency of loads."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from payscope.loads import declared
from payscope.loads.etl import NoAcceptedFileError, run_etl
from payscope.loads.resumable import load_new_files
from payscope.plans import upkeep
from payscope.plans.sql import render_sql
from payscope.quality.profile import profile_table
from payscope.rates.current import euro_rate
from payscope.sources.inputs import read_input
from payscope.sources.warehouse import Warehouse
from tests import by_hand
from tests.helpers import (
    query_duckdb,
    assert_same_rows,
    data_files,
    create_input_df,
    report_text,
    stopped_at,
)
from tests.made_up import NOON, offset_by_minutes, write_tables

LEDGER_COLUMNS = [
    "file_id",
    "outcome",
    "duplicate_of",
    "n_records",
    "n_loaded",
    "total_eur",
]
SMALL_FILE = (
    "job_title,salary_in_usd,experience_level,work_setting\n Dev ,100,Mid,Remote\n"
)


def test_failed_etl_loads_nothing_and_can_be_rerun(spark, warehouse, tmp_path):
    def run():
        return run_etl(
            str(tmp_path), create_input_df(spark, "fx_responses", []), NOON, warehouse
        )

    (tmp_path / "wrong.csv").write_text("a;b\n1;2\n")
    with pytest.raises(NoAcceptedFileError):
        run()
    assert warehouse.read("salaries_rejected_files").first().reason == "missing_columns"
    (tmp_path / "pay.csv").write_text(SMALL_FILE)
    with stopped_at(Warehouse, "_rename", "salaries__new"):
        run()
    assert not warehouse.exists("salaries") and not warehouse.exists(
        "salaries_analyses"
    )
    assert run().count() == 3
    assert_same_rows(
        warehouse.read("salaries"), [("dev", 100.0, "mid", "Remote", 94.0)]
    )
    report = report_text(warehouse, "salaries_report").splitlines()
    assert report[0] == "1 USD = 0.94 EUR (taux de secours)"
    assert report[3] == "📊 dev:  94€ (Nombre de postes: 1)"
    assert report[-1] == "      • Mid :  94€"


def test_exchange_rate_expires_after_one_hour(spark):
    response = {"currency": "EUR", "status": 200, "fetched_at": NOON}
    responses_df = create_input_df(
        spark,
        "fx_responses",
        [
            response | {"response_id": i, "body": f'{{"conversion_rate": 0.{i}}}'}
            for i in (8, 9, 7)
        ],
    )
    rates = [
        str(euro_rate(responses_df, offset_by_minutes(n)).value)
        for n in (-0.001, 0, 59.999, 60)
    ]
    assert rates == ["0.94", "0.9", "0.9", "0.94"]


def test_rows_violating_declared_schema_are_quarantined(spark, warehouse):
    rows = [
        {"job_title": "📈" * 255, "salary_in_usd": "0.125"},
        {
            "job_title": "x" * 256,
            "salary_in_usd": "1",
            "work_setting": "Remote".ljust(51),
        },
        {"job_title": "a", "salary_in_usd": "2e14"},
        {"job_title": "b", "salary_in_usd": "1e16"},
    ]
    raw_df = create_input_df(
        spark, "salary_rows", [row | {"row_id": i} for i, row in enumerate(rows)]
    )
    loaded_df = declared.load_declared(raw_df, warehouse, "declared")
    assert_same_rows(
        loaded_df, [(1, "📈" * 255, Decimal("0.13"), Decimal("0.1222"), None, None)]
    )
    violations = [(1, "job_title"), (1, "work_setting"), (2, "salary_in_eur")]
    violations += [(3, "salary_in_usd"), (3, "salary_in_eur")]
    assert_same_rows(
        warehouse.read("declared_set_aside").select("row_id", "column_name"), violations
    )
    profile_df = profile_table(spark, warehouse.full_name("declared"))
    assert (
        profile_df.filter("column_name = 'job_title'").first().data_type
        == "varchar(255)"
    )


def expected_ledger(input_files: list[dict]) -> list[tuple]:
    ledger, first_id_by_content = [], {}
    for file in sorted(
        input_files, key=lambda file: (file["arrived_at"], file["file_id"])
    ):
        records = by_hand.csv_records(file)
        original_id = first_id_by_content.setdefault(file["csv_text"], file["file_id"])
        if records is None:
            ledger.append((file["file_id"], "rejected", None, 0, 0, 0.0))
        elif original_id != file["file_id"]:
            ledger.append((file["file_id"], "duplicate", original_id, 0, 0, 0.0))
        else:
            salaries = [
                (r["job_title"], by_hand.number(r["salary_in_usd"])) for r in records
            ]
            salaries = [(title, usd) for title, usd in salaries if usd is not None]
            low, high = by_hand.fence([usd for _, usd in salaries])
            loaded_eur = [
                usd * 0.94
                for title, usd in salaries
                if title is not None and low <= usd <= high
            ]
            totals = (len(records), len(loaded_eur), sum(loaded_eur, 0.0))
            ledger.append((file["file_id"], "loaded", None, *totals))
    return ledger


def test_ledger_is_consistent_after_interrupted_runs(spark, odd_tables, warehouse):
    input_files = sorted(
        odd_tables["salary_files"], key=lambda f: (f["arrived_at"], f["file_id"])
    )

    def run(n_files: int):
        return load_new_files(
            create_input_df(spark, "salary_files", input_files[:n_files]),
            warehouse,
            "pay",
        )

    run(4)
    initial_data_files = data_files(warehouse, "pay")
    with stopped_at(Warehouse, "put_partition", "pay_ledger"):
        run(16)
    expected = expected_ledger(input_files)
    for _ in range(2):
        assert_same_rows(run(len(input_files)).select(LEDGER_COLUMNS), expected)
    assert warehouse.read("pay").count() == sum(entry[4] for entry in expected)
    assert initial_data_files <= data_files(warehouse, "pay")


def test_new_files_in_directory_are_loaded_incrementally(spark, warehouse, tmp_path):
    for name, text in [
        ("a", SMALL_FILE),
        ("b", SMALL_FILE),
        ("c", SMALL_FILE + "Ops,50"),
    ]:
        (tmp_path / f"{name}.csv").write_text(text)
        ledger_df = load_new_files(str(tmp_path), warehouse, "pay")
    expected = [(1, "loaded", 1), (2, "duplicate", 0), (3, "loaded", 2)]
    assert_same_rows(ledger_df.select("run_no", "outcome", "n_loaded"), expected)


def test_reload_clears_year_with_no_new_records(spark, odd_dir, tmp_path):
    (tmp_path / "pay.csv").write_text(SMALL_FILE)
    years = upkeep.work_year_reload(spark, odd_dir, csv_path=str(tmp_path)).collect()
    assert {row.work_year for row in years} == {None, 23, 2021, 2023, 2024}


def test_merge_is_idempotent_and_quarantines_invalid_corrections(
    spark, odd_dir, warehouse
):
    for _ in range(2):
        merged_df = upkeep.corrections_merge(spark, odd_dir, warehouse)
    assert_same_rows(merged_df, query_duckdb(render_sql("corrections_merge"), odd_dir))
    invalid_sql = f"""SELECT correction_id FROM salary_corrections
                  EXCEPT SELECT correction_id FROM ({render_sql("valid_corrections")})"""
    quarantined_df = warehouse.read("corrected_salaries_invalid").select(
        "correction_id"
    )
    assert_same_rows(quarantined_df, query_duckdb(invalid_sql, odd_dir))


def test_summary_refresh_counts_each_load_once(spark, odd_dir, warehouse):
    with stopped_at(Warehouse, "_rename", "title_summary"):
        upkeep.title_summary_refresh(spark, odd_dir, warehouse)
    for _ in range(2):
        summary_df = upkeep.title_summary_refresh(spark, odd_dir, warehouse)
    assert_same_rows(
        summary_df, query_duckdb(render_sql("title_summary_refresh"), odd_dir)
    )


def test_revaluation_updates_only_eur_salaries(spark, odd_dir, warehouse):
    changes_df = upkeep.stored_revaluation(spark, odd_dir, warehouse)
    stored_df = read_input(spark, odd_dir, "stored_salaries")
    expected_df = stored_df.join(changes_df, "id").withColumn(
        "salary_in_eur", col("new_eur")
    )
    assert_same_rows(
        warehouse.read("revalued_salaries"), expected_df.select(stored_df.columns)
    )
    assert "euro_rate" in warehouse.notes("revalued_salaries")
