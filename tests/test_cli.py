"""Tests for the command-line interface."""

from datetime import date

import pytest

from perilbook.catalog import JOBS
from perilbook.cli import build_parser, main
from perilbook.specifications import specification
from tests.compare import assert_matches_sql


def test_parser_lists_all_jobs_and_accepts_job_specific_options(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    assert parser.parse_args(["exposure_report", "book"]).asof is None
    args = parser.parse_args(
        ["exposure_report_history", "book", "--first-month", "2023-02-01"]
    )
    assert (args.first_month, args.rerun) == (date(2023, 2, 1), False)
    with pytest.raises(SystemExit):
        parser.parse_args(["quota_share", "book", "--asof", "2024-06-01"])
    assert "unrecognized arguments" in capsys.readouterr().err


def test_job_writes_result_and_overwrites_only_with_replace_flag(
    spark, messy_book, tmp_path
):
    result_path = str(tmp_path / "result")
    command = ["net_premium", messy_book, "--result", result_path, "--asof"]
    assert main([*command, "2023-06-01"]) == 0
    assert main([*command, "2024-06-01"]) == 1
    assert main([*command, "2024-06-01", "--replace"]) == 0
    assert_matches_sql(
        spark.read.parquet(result_path), messy_book, specification("net_premium")
    )


def test_streaming_job_writes_table_and_prints_rows(
    spark, messy_book, tmp_path, capsys
):
    assert (
        main(["stream_premium_totals", messy_book, "--output-dir", str(tmp_path)]) == 0
    )
    assert "net_premium" in capsys.readouterr().out
    assert (tmp_path / "premium_totals").is_dir()


def test_missing_table_is_reported_without_traceback(spark, tmp_path, capsys):
    assert main(["net_premium", str(tmp_path)]) == 1
    assert "perilbook: table fact_prem is missing" in capsys.readouterr().err
