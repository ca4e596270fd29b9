"""Test the content and formatting of text reports."""

from decimal import Decimal

import pytest

from payscope.plans import analyses
from payscope.plans.sql import render_sql
from tests.helpers import query_duckdb, assert_same_rows, report_text
from tests.made_up import write_tables


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    columns = ("job_title", "experience_level", "work_setting", "salary_in_eur")
    rows = [
        ("data\nchief 100%", "senior", "Remote", Decimal("12345.99")),
        ("data\nchief 100%", "mid", "Remote", Decimal("0.004")),
        ("debtor", "straße", "Field", Decimal("-3.5")),
        (None, None, "Field", None),
    ]
    records = [{"id": i, **dict(zip(columns, row))} for i, row in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("small"), {"stored_salaries": records})


def test_top_titles_report_format(spark, small_dir, warehouse):
    lines = [
        "📊 -: -€ (Nombre de postes: 1)",
        "📊 data\nchief 100%:  6173€ (Nombre de postes: 2)",
        "📊 debtor: -3€ (Nombre de postes: 1)",
    ]
    assert_same_rows(
        analyses.report_top_titles(spark, small_dir, warehouse), enumerate(lines, 1)
    )
    assert report_text(warehouse, "top_titles_report") == "\n".join(lines) + "\n"


def test_experience_report_format(spark, small_dir, warehouse):
    lines = sorted(analyses.report_experience(spark, small_dir, warehouse).collect())
    assert [tuple(line) for line in lines[10:16]] == [
        (3, 1, "📊 Niveau : STRASSE"),
        (3, 2, "   → Salaire moyen : -3€"),
        (3, 3, "   → Fourchette : -3€ - -3€"),
        (3, 4, "   → Écart-type : -€"),
        (3, 5, "   → Nombre de postes : 1"),
        (4, 1, "📊 Niveau : -"),
    ]
    assert report_text(warehouse, "experience_report").splitlines() == [
        row.line for row in lines
    ]


def test_work_mode_report_omits_null_and_zero_means(spark, small_dir, warehouse):
    lines = sorted(analyses.report_work_mode(spark, small_dir, warehouse).collect())
    assert [tuple(line) for line in lines[:8]] == [
        (1, 1, "📊 Mode : Télétravail"),
        (1, 2, "   → Salaire moyen global :  6173€"),
        (1, 3, "   → Fourchette :  0€ -  12345€"),
        (1, 4, "   → Écart-type :  8729€"),
        (1, 5, "   → Nombre de postes : 2 (50.00% du total)"),
        (1, 6, "   → Moyenne par niveau :"),
        (1, 7, "      • Senior :  12345€"),
        (2, 1, "📊 Mode : -"),
    ]
    assert report_text(warehouse, "work_mode_report").splitlines() == [
        row.line for row in lines
    ]


def test_reports_include_all_analysis_rows(spark, data_dir):
    titles, levels, modes = (
        query_duckdb(render_sql(name), data_dir).to_pylist()
        for name in ("top_paid_titles", "pay_by_experience", "pay_by_work_mode")
    )
    n_means = sum(
        bool(m[f"avg_{level}"]) for m in modes for level in ("senior", "mid", "entry")
    )
    assert analyses.report_top_titles(spark, data_dir).count() == len(titles)
    assert analyses.report_experience(spark, data_dir).count() == 5 * len(levels)
    assert (
        analyses.report_work_mode(spark, data_dir).count() == 6 * len(modes) + n_means
    )
