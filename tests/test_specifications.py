"""Tests that every job with a SQL specification returns the same result as that SQL."""

import pytest

from perilbook.catalog import JOBS
from perilbook.specifications import has_specification, specification
from tests.compare import assert_matches_sql

JOBS_WITH_SPECIFICATION = [name for name in JOBS if has_specification(name)]

# Expected row counts for jobs that return rows even when the input is empty.
EMPTY_BOOK_ROW_COUNTS = {
    "source_control_counts": 16,
    "orphan_rows": 12,
    "premium_rollup": 1,
    "peril_accumulation": 1,
    "premium_restatement": 60,
}


def check(spark, book: str, job_name: str) -> int:
    return assert_matches_sql(
        JOBS[job_name](spark, book), book, specification(job_name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SPECIFICATION)
def test_job_matches_specification_on_messy_book(spark, messy_book, name):
    assert check(spark, messy_book, name) > 0


@pytest.mark.parametrize(
    "name", [*EMPTY_BOOK_ROW_COUNTS, "exposure_report", "stream_ledger_ingest"]
)
def test_job_matches_specification_on_empty_book(spark, empty_book, name):
    assert check(spark, empty_book, name) == EMPTY_BOOK_ROW_COUNTS.get(name, 0)


def test_report_matches_specification_without_ansi_mode_or_auto_broadcast(
    spark, sample_book, settings
):
    settings(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert check(spark, sample_book, "exposure_report") > 0
