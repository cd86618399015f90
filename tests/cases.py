"""Row builders for small synthetic books with hand-computed expected results."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from perilbook.catalog import JOBS
from tests.books import CODES, write_book
from tests.compare import assert_same_rows, rows

Row = tuple[str, tuple]
Check = Callable[[str, Sequence[Row], Sequence[tuple]], None]

# Product, limit definition and property codes, matching tests.books.CODES.
FINE_ART = 1
JEWELERS = 2
SPECIE = 3
UNLABELLED = 5
POLICY_LIMIT = 0
FLOOD = 1
TRIA = 2
TERRORISM = 3
UNDEFINED = 99
CONTENTS, EQ_LIMIT, WS_LIMIT, FLOOD_LIMIT = range(4)


def policy(
    policy_id,
    policy_number,
    start="2024-01-01",
    end="2025-01-01",
    product=1,
    writer=1,
    excess=None,
):
    return "insurance_policy", (
        policy_id,
        policy_number,
        start,
        end,
        excess,
        product,
        writer,
    )


def location(location_id, policy_id, removed_at=None):
    return "policy_risk_location", (location_id, policy_id, 1, removed_at)


def address(location_id, state="NY", postal="10001", street="1 Elm St"):
    return "postal_address", (location_id, street, None, "Albany", state, postal, "US")


def building(location_id, year_built, construction, occupancy, custom=None):
    row = (location_id, year_built, 1, None, construction, custom, occupancy, None)
    return "policy_risk_location_building", row


def value(location_id, text, kind=CONTENTS):
    return "custom_property", (location_id, kind, text)


def part(part_id, policy_id):
    return "policy_coverage_part", (part_id, policy_id)


def limit(
    part_id, amount, definition=POLICY_LIMIT, wording=None, quota=None, declined=None
):
    return "policy_limit", (part_id, definition, wording, amount, quota, declined)


def deductible(part_id, label, amount):
    return "policy_deductible_sir", (part_id, label, amount)


def insured(policy_id, name):
    return "policy_insured", (policy_id, policy_id, name)


def entry(
    policy_number,
    amount,
    booked_at="2024-02-01",
    kind="premium",
    source="bus",
    loaded=None,
):
    return "fact_prem", (policy_number, amount, booked_at, source, kind, loaded)


def in_book(policy_number):
    return "v_bus", (policy_number,)


def make_checker(spark: SparkSession, folder: Path) -> Check:
    """Return a function that runs a job on the given rows and asserts its expected output.

    Expected dates and timestamps are given as ISO strings.
    """

    def check(
        job_name: str, input_rows: Sequence[Row], expected: Sequence[tuple]
    ) -> None:
        tables = defaultdict(list, code_list=CODES)
        for table, row in input_rows:
            tables[table].append(row)
        actual = rows(JOBS[job_name](spark, write_book(folder, tables)))
        assert_same_rows([tuple(map(_format_if_date, row)) for row in actual], expected)

    return check


def _format_if_date(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "minutes").removesuffix(" 00:00")
    return value.isoformat() if isinstance(value, date) else value
