"""Tests for the report's business rules, using variations of one policy with hand-computed results.

Each case is remapped to its own IDs and policy number so that all cases share one report run.
"""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from perilbook import Rules, exposure_report
from perilbook.operators.report import REPORT_COLUMNS, build_report_from_staging
from perilbook.plans.report.blocks import flood_limit_total, location_schedule
from perilbook.plans.report.monthly import staging_rows
from perilbook.report_date import get_current_month_start
from perilbook.sources import TABLES
from tests.books import CODES, write_book
from tests.compare import assert_same_rows, rows

ASOF = date(1998, 6, 1)

BASE_TABLES = {
    "insurance_policy": [(1, "BFAJ-1", "1998-01-01", "1999-01-01", 250000, 1, 1)],
    "policy_risk_location": [(10, 1, 1, None)],
    "postal_address": [(10, "1 Main St", "Suite 2", "Fresno", "CA", "93650", "US")],
    "policy_risk_location_building": [(10, 1950, 3, "Main", 2, None, 7, None)],
    "custom_property": [
        (10, 0, "900000"),
        (10, 1, "500000"),
        (10, 2, "400000"),
        (10, 3, "300000"),
    ],
    "policy_coverage_part": [(20, 1), (21, 1)],
    "policy_limit": [
        (20, 0, "Policy Limit", 1000000, 4000000, False),
        (20, 1, "Flood", 70000, None, False),
        (20, 2, "TRIA", 0, None, False),
    ],
    "policy_deductible_sir": [
        (20, "Policy Deductible", "2500.5"),
        (20, "California Earthquake", 10000),
        (20, "Windstorm", 7500),
        (20, "Flood", 5000),
    ],
    "policy_insured": [(30, 1, "Maple Gallery")],
    "fact_prem": [
        ("BFAJ-1", 12000, "1998-01-05", "bus", "premium", None),
        ("BFAJ-1", -2000, "1998-06-01", "BUS", "premium", None),
        ("BFAJ-1", 1500, "1998-01-05", "bus", "add_ded", None),
    ],
    "v_bus": [("BFAJ-1",)],
}
BASE_ROW = dict(
    zip(
        REPORT_COLUMNS,
        [
            *(
                "BFAJ-1",
                "Maple Gallery",
                date(1998, 1, 1),
                date(1999, 1, 1),
                "Fine Art",
                "Sam Lee",
            ),
            *(1, 10, "1 Main St Suite 2", "Fresno", "CA", "93650", "US"),
            *(1950, 3, "Gallery", "Joisted Masonry", 2),
            *("USD", 1000000, 25, 250000, 2501, 10000, 8500),
            *(900000, 500000, 10000, 400000, 7500, 300000, 5000),
            *("N", "Y", "Y"),
        ],
        strict=True,
    )
)
BARE_LOCATION = {
    **dict.fromkeys(
        [*REPORT_COLUMNS[8:18], "Contents", "EQ_Limit", "WS_Limit", "Flood_Limit"]
    ),
    "Location_Number": 2,
    "location_ID": 11,
}
NO_DEDUCTIBLES = dict.fromkeys(name for name in REPORT_COLUMNS if "Deductible" in name)
UNCHANGED, NO_ROW = [{}], []


def change(table: str, index: int | None = None, **values) -> dict:
    """Return a base table override with `values` set on row `index`, or on all rows by default."""
    return {
        table: [
            (
                tuple(
                    values.get(name, base_value)
                    for name, base_value in zip(TABLES[table], row)
                )
                if index in (None, position)
                else row
            )
            for position, row in enumerate(BASE_TABLES[table])
        ]
    }


def add(table: str, *extra_rows: tuple) -> dict:
    return {table: [*BASE_TABLES[table], *extra_rows]}


CASES = {
    "the base policy": ({}, UNCHANGED),
    "a term may end on the day": (
        change("insurance_policy", expiration_date="1998-06-01"),
        [{"Expiration_Date": ASOF}],
    ),
    "a term may start later that day": (
        change("insurance_policy", effective_date="1998-06-01 09:00"),
        [{"Effective_Date": ASOF}],
    ),
    "a term that has ended": (
        change("insurance_policy", expiration_date="1998-05-31"),
        NO_ROW,
    ),
    "a booking later that day is out": (
        change("fact_prem", 1, d_book="1998-06-01 09:00"),
        [{"Gross_Policy_Premium": 12000, "Net_Policy_Premium": 10500}],
    ),
    "removal at midnight": (
        change("policy_risk_location", removed_from_policy_date="1998-06-01"),
        NO_ROW,
    ),
    "removal later that day": (
        change("policy_risk_location", removed_from_policy_date="1998-06-01 09:00"),
        UNCHANGED,
    ),
    "specie in any spelling": (change("insurance_policy", division_id=3), NO_ROW),
    "names sort without case": (add("policy_insured", (30, 1, "atelier")), UNCHANGED),
    "ledger numbers fold": (change("fact_prem", pol_num="bfaj-1 "), UNCHANGED),
    "a leading space makes another number": (
        change("fact_prem", pol_num=" BFAJ-1"),
        [{"Gross_Policy_Premium": None, "Net_Policy_Premium": None}],
    ),
    "the greatest text wins": (
        add(
            "custom_property",
            (10, 0, "1000000"),
            (10, 1, "1000000"),
            (10, 2, "1000000"),
        ),
        UNCHANGED,
    ),
    "for flood the greatest number wins": (
        add("custom_property", (10, 3, "1000000"), (10, 3, "TBD")),
        [{"Flood_Limit": 1000000}],
    ),
    "a flood limit of '0'": (
        change("custom_property", 3, property_value="0"),
        [{"Flood_Limit": None}],
    ),
    "a flood limit of '0.00'": (
        change("custom_property", 3, property_value="0.00"),
        [{"Flood_Limit": 0}],
    ),
    "no deduction, no net": (
        {"fact_prem": BASE_TABLES["fact_prem"][:2]},
        [{"Net_Policy_Premium": None}],
    ),
    "halves round away from zero": (
        change("custom_property", 0, property_value="12345678900.5"),
        [{"Contents": 12345678901}],
    ),
    "unreadable contents": (
        add("custom_property", (10, 0, "N/A")),
        [{"Contents": None}],
    ),
    "custom occupancies that are equal once cut": (
        {
            "policy_risk_location_building": [
                (
                    10,
                    1950,
                    3,
                    None,
                    2,
                    None,
                    100,
                    f"Climate-controlled private viewing {room}",
                )
                for room in ("vault", "room")
            ]
        },
        [{"Occupancy_Type": "Climate-controlled private vie"}],
    ),
    "no suite": (change("postal_address", suite=None), [{"Street": "1 Main St "}]),
    "no street": (change("postal_address", street=None), [{"Street": None}]),
    "no underwriter": (
        change("insurance_policy", underwriter_id=99),
        [{"Underwriter": " "}],
    ),
    "cover that is not declined": (
        change("policy_limit", 2, is_not_covered=None),
        UNCHANGED,
    ),
    "declined cover": (
        change("policy_limit", 2, is_not_covered=True),
        [{"Include_TRIA": "N"}],
    ),
    "conflicting cover": (
        add("policy_limit", (20, 2, "TRIA", 0, None, True)),
        [{}, {"Include_TRIA": "N"}],
    ),
    "limits and shares multiply": (
        add("policy_limit", (20, 0, "Policy Limit", 2000000, 4000000, False)),
        [
            {"Policy_Limit": n * 10**6, "Part_of_Limit": share}
            for n in (1, 2)
            for share in (25, 50)
        ],
    ),
    "a building that differs only in description": (
        add("policy_risk_location_building", (10, 1950, 3, "Annex", 2, None, 7, None)),
        UNCHANGED,
    ),
    "policy amounts repeat per location": (
        add("policy_risk_location", (11, 1, 2, None)),
        [{}, BARE_LOCATION],
    ),
    "an expired policy under the same number": (
        add("insurance_policy", (2, "BFAJ-1", "1996-01-01", "1997-01-01", 0, 1, 1))
        | add("policy_risk_location", (11, 2, 2, None)),
        [{}, BARE_LOCATION],
    ),
    "a policy without locations under the same number": (
        add("insurance_policy", *[(n, "BFAJ-1", None, None, 0, 1, 1) for n in (2, 3)]),
        [{}, {**BARE_LOCATION, "Location_Number": None, "location_ID": None}],
    ),
    "no product": (change("insurance_policy", division_id=99), NO_ROW),
    "no policy limit": ({"policy_limit": BASE_TABLES["policy_limit"][1:]}, NO_ROW),
    "no location": ({"policy_risk_location": []}, NO_ROW),
    "deductibles on a part without limits": (
        change("policy_deductible_sir", policy_coverage_part_id=21),
        [NO_DEDUCTIBLES],
    ),
    "an undefined limit backs earthquake only": (
        change("policy_deductible_sir", policy_coverage_part_id=21)
        | add("policy_limit", (21, 99, "Other", 1, None, False)),
        [{**NO_DEDUCTIBLES, "EQ_Deductible": 10000}],
    ),
    "outside finance's book": ({"v_bus": []}, [{"Flood_Limit": None}]),
    "the share goes by wording": (
        change("policy_limit", 0, description="Other"),
        [{"Part_of_Limit": None}],
    ),
    "no quota": (
        change("policy_limit", 0, full_quota_amount=None),
        [{"Part_of_Limit": 0}],
    ),
    "a zero quota": (
        change("policy_limit", 0, full_quota_amount=0),
        [{"Part_of_Limit": 0}],
    ),
    "a third of the quota": (
        change("policy_limit", 0, full_quota_amount=3000000),
        [{"Part_of_Limit": Decimal("33.333333")}],
    ),
    "the policy's flood limit is not printed": (
        change("policy_limit", 1, amount=80000),
        UNCHANGED,
    ),
    "unknown classes": (
        change(
            "policy_risk_location_building",
            occupancy_class_type_id=11,
            construction_class_type_id=7,
        ),
        [
            {
                "Occupancy_Type": None,
                "Construction_Type": None,
                "Construction_Type_Code": 7,
            }
        ],
    ),
    "jewelers' contents that round to zero": (
        change("insurance_policy", division_id=2)
        | change("custom_property", 0, property_value="0.4"),
        [{"Product": "Jewelers Block", "Contents": 1000000}],
    ),
    "jewelers without contents": (
        change("insurance_policy", division_id=2)
        | {"custom_property": BASE_TABLES["custom_property"][1:]},
        [{"Product": "Jewelers Block", "Contents": 1000000}],
    ),
    "a second address": (
        add("postal_address", (10, "9 Side St", None, "Fresno", "CA", "93650", "US")),
        [{}, {"Street": "9 Side St "}],
    ),
}

_ID_COLUMNS = {
    "policy_id",
    "policy_risk_location_id",
    "parent_id",
    "instance_id",
    "location_id",
}
_ID_COLUMNS |= {"policy_coverage_part_id", "policy_insured_id"}


def remap_row_ids(case_index: int, row: dict) -> tuple:
    """Return the row's values with its IDs and policy number made unique to the given case."""

    def remap_value(name: str, value):
        if name in _ID_COLUMNS and value is not None:
            return value + case_index * 100
        return (
            value.replace("-1", f"-{case_index}")
            if name in ("policy_number", "pol_num")
            else value
        )

    return tuple(remap_value(name.lower(), value) for name, value in row.items())


def write_single_case_book(directory, overrides: dict) -> str:
    return write_book(directory, {**BASE_TABLES, **overrides, "code_list": CODES})


@pytest.fixture(scope="module", params=["direct", "staged"])
def reported(request, spark, tmp_path_factory) -> list[tuple]:
    tables = defaultdict(list, code_list=CODES)
    for case_index, (overrides, _) in enumerate(CASES.values()):
        for table, table_rows in (BASE_TABLES | overrides).items():
            tables[table] += [
                remap_row_ids(case_index, dict(zip(TABLES[table], row)))
                for row in table_rows
            ]
    book = write_book(tmp_path_factory.mktemp("cases"), tables)
    if request.param == "direct":
        return rows(exposure_report(spark, book, ASOF))
    return rows(build_report_from_staging(staging_rows(spark, book, ASOF), ASOF))


@pytest.mark.parametrize(("case", "name"), list(enumerate(CASES)))
def test_case_produces_expected_rows(reported, case, name):
    expected = [
        remap_row_ids(case, BASE_ROW | overrides) for overrides in CASES[name][1]
    ]
    assert_same_rows([row for row in reported if row[0] == f"BFAJ-{case}"], expected)


def test_earlier_asof_date_changes_only_premium(spark, tmp_path):
    report_df = exposure_report(
        spark, write_single_case_book(tmp_path, {}), date(1998, 1, 1)
    )
    null_premiums = {"Gross_Policy_Premium": None, "Net_Policy_Premium": None}
    assert [row.asDict() for row in report_df.collect()] == [BASE_ROW | null_premiums]


def test_asof_date_defaults_to_current_month_start(spark, tmp_path, no_chosen_date):
    month_start = get_current_month_start(spark).isoformat()
    one_day_policy = change(
        "insurance_policy", effective_date=month_start, expiration_date=month_start
    )
    assert (
        exposure_report(spark, write_single_case_book(tmp_path, one_day_policy)).count()
        == 1
    )


def test_custom_rules_override_defaults(spark, tmp_path):
    rules = Rules(
        currency="GBP",
        ledger_source="treaty",
        excluded_products=(),
        fallback_product="Specie",
        personal_terror_prefixes=(),
        occupancy_width=3,
    )
    specie = change("insurance_policy", division_id=3)
    book = write_single_case_book(
        tmp_path, specie | change("custom_property", 0, property_value="0")
    )
    (row,) = exposure_report(spark, book, ASOF, rules).collect()
    assert row.asDict() == BASE_ROW | {
        "Product": "SPECIE ",
        "Currency": "GBP",
        "Gross_Policy_Premium": None,
        "Net_Policy_Premium": None,
        "Contents": 1000000,
        "Personal_Terror": "N",
        "Occupancy_Type": "Gal",
    }


@pytest.mark.parametrize("definition", [0, 3])
def test_strict_mode_raises_on_unparseable_amount(spark, tmp_path, definition):
    book = write_single_case_book(
        tmp_path, add("custom_property", (10, definition, "N/A"))
    )
    with pytest.raises(Exception, match="not a plain number: 'N/A'"):
        exposure_report(spark, book, ASOF, Rules(strict=True)).collect()


def test_strict_mode_ignores_unreported_amounts(spark, tmp_path):
    removed_location = add("policy_risk_location", (11, 1, 2, "1998-01-15"))
    book = write_single_case_book(
        tmp_path,
        removed_location | add("custom_property", (11, 0, "N/A"), (11, 3, "N/A")),
    )
    (row,) = exposure_report(spark, book, ASOF, Rules(strict=True)).collect()
    assert row.asDict() == BASE_ROW


def test_schedule_keeps_policy_without_locations_but_drops_policy_with_all_removed(
    spark, tmp_path
):
    no_locations = add("insurance_policy", (2, "BCIN-2", None, None, None, None, None))
    all_removed = change("policy_risk_location", removed_from_policy_date="1998-01-15")
    schedule_df = location_schedule(
        spark, write_single_case_book(tmp_path, no_locations | all_removed), ASOF
    )
    assert rows(schedule_df) == [("BCIN-2", *[None] * 12, "N")]


def test_flood_limits_are_summed_before_rounding(spark, tmp_path):
    book = write_single_case_book(
        tmp_path, add("policy_limit", *[(21, 1, None, "0.3", None, True)] * 2)
    )
    assert rows(flood_limit_total(spark, book)) == [(10, 1, 70001)]
