"""Tests that a job's as-of date defaults to the first day of the current month."""

import inspect
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest

from perilbook import Sources, set_default_date
from perilbook.catalog import JOBS
from perilbook.plans.report.blocks import (
    location_schedule,
    net_premium,
    policies_in_force,
)
from perilbook.report_date import get_current_month_start
from tests.books import CODES, write_book
from tests.compare import rows

ASOF_JOBS = [
    name
    for name, job in JOBS.items()
    if {"book", "asof"} <= {*inspect.signature(job).parameters}
]

pytestmark = pytest.mark.usefixtures("no_chosen_date")


def refuse(relation: str):
    raise InterruptedError(relation)


@pytest.mark.parametrize("name", ASOF_JOBS)
def test_asof_date_is_resolved_before_sources_are_read(spark, name):
    extra_args = ["reports/june"] if name == "report_premium_refresh" else []
    with pytest.raises(InterruptedError) as exc_info:
        JOBS[name](spark, Sources(refuse), *extra_args)
    job_frame = next(entry for entry in exc_info.traceback if entry.name == name)
    assert job_frame.locals["asof"] == get_current_month_start(spark)


def test_default_date_excludes_future_bookings_and_includes_current_coverage(
    spark, tmp_path
):
    tables = {
        "code_list": CODES,
        "insurance_policy": [(1, "A-1", "2020-01-01", "2099-01-01", 0, 1, 1)],
        "policy_risk_location": [(10, 1, 1, "2098-01-01")],
        "fact_prem": [
            ("A-1", 100, "2020-01-01", "bus", "premium", None),
            ("A-1", 900, "2098-01-01", "bus", "premium", None),
        ],
    }
    book = write_book(tmp_path, tables)
    assert rows(net_premium(spark, book)) == [("a-1", 100, None, None)]
    assert location_schedule(spark, book).count() == 1
    assert policies_in_force(spark, book).count() == 1

    set_default_date(date(2098, 6, 1))
    assert rows(net_premium(spark, book)) == [("a-1", 1000, None, None)]
    assert rows(net_premium(spark, book, date(2019, 1, 1))) == []


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_current_month_uses_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    assert get_current_month_start(spark) == datetime.now(
        ZoneInfo(zone)
    ).date().replace(day=1)
