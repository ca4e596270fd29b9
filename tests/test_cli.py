"""Tests for the command-line interface."""

import pytest

from payscope.cli import build_parser, main, run
from tests.made_up import NOON


def test_job_parameters_are_exposed_as_cli_options():
    parse_args = build_parser().parse_args
    paris_timestamp = "2025-03-31T14:00+02:00"
    assert (
        parse_args(
            ["fx_current_rate", "data", "--rate-instant", paris_timestamp]
        ).rate_instant
        == NOON
    )
    assert parse_args(["coerce_numbers", "data", "--strict-years"]).strict_years is True
    assert parse_args(
        ["clean_text_columns", "data", "--columns", "a", "b"]
    ).columns == ["a", "b"]


def test_run_prints_and_saves_result(spark, odd_dir, warehouse, capsys):
    command = [
        "pay_histogram",
        odd_dir,
        "--width",
        "50000",
        "--database",
        warehouse.database,
    ]
    run(spark, build_parser().parse_args([*command, "--save-as", "bands"]))
    assert "cumulative_share" in capsys.readouterr().out
    assert {row.band_start % 50_000 for row in warehouse.read("bands").collect()} == {0}


def test_save_as_requires_database(capsys):
    with pytest.raises(SystemExit):
        main(["pay_histogram", "data", "--save-as", "bands"])
    assert "--database" in capsys.readouterr().err
