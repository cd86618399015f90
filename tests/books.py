"""Builders for small test books. All names, addresses and amounts are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from perilbook.sources.schemas import TABLES, get_struct_type

Tables = Mapping[str, Sequence[tuple]]


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write one Parquet file. Timestamps may be ISO strings, and amounts numbers or strings."""
    schema = to_arrow_schema(get_struct_type(table))
    columns = [
        pa.array([_coerce_value(row[index], field.type) for row in rows], field.type)
        for index, field in enumerate(schema)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_book(folder: Path, tables: Tables) -> str:
    """Write all twelve source tables; any missing from ``tables`` are written empty."""
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def code_list(**code_lists: Mapping[int, str | None | tuple]) -> list[tuple]:
    """Build ``code_list`` rows. Employees are given as ``(first_name, last_name)`` tuples."""
    return [
        (
            (code, name, None, *entry)
            if isinstance(entry, tuple)
            else (code, name, entry, None, None)
        )
        for name, entries in code_lists.items()
        for code, entry in entries.items()
    ]


CODES = code_list(
    division={
        1: "Fine Art",
        2: "Jewelers Block",
        3: "SPECIE ",
        4: "JEWELERS BLOCK ",
        5: None,
    },
    limit_definition={
        0: "Policy Limit",
        1: "Flood",
        2: "TRIA",
        3: "Terrorism",
        4: "POLICY LIMIT ",
        5: None,
    },
    custom_property_definition={
        0: "Value at Risk",
        1: "Earthquake Limit (per location)",
        2: "Windstorm Limit (per location)",
        3: "Flood Limit (per location)",
        4: "VALUE AT RISK ",
        5: " Value at Risk",
        6: None,
    },
    underwriting_employee={
        1: ("Sam", "Lee"),
        2: (None, "Ng"),
        3: (None, None),
        4: ("Sam", "Lee"),
    },
)

_TERM_DAYS = [
    "2020-01-01",
    "2022-06-01",
    "2023-06-01",
    "2023-10-01",
    "2024-01-31",
    "2024-02-29",
    "2024-05-01",
    "2024-05-31",
    "2024-06-01",
    "2024-06-02",
    "2024-12-01",
    "2025-06-01",
    "2099-12-31",
]
_TIMES_OF_DAY = [
    "00:00",
    "00:00",
    "00:00:00.000001",
    "00:30",
    "09:00",
    "23:59:59.999999",
]
_AMOUNTS = [
    None,
    0,
    "0.4",
    "0.5",
    "-2.5",
    "0.0001",
    1,
    "999.5",
    1000,
    "33333.3333",
    250000,
    10**12,
]
_AMOUNT_TEXTS = [
    *[
        None,
        "0",
        "0 ",
        " 0",
        "0.00",
        "0.4",
        "0.5",
        "-0.5",
        "+7",
        "007",
        "5.",
        ".5",
        " 12 ",
        "-300",
    ],
    *[
        "900000",
        "1000000",
        "45000",
        "45000.50",
        "9" * 18,
        "9" * 18 + ".5",
        "1" + "0" * 18,
    ],
    *[
        "1.4" + "9" * 45,
        "0" * 45 + "8",
        "",
        " ",
        ".",
        "-",
        "12\n",
        "\t12",
        "1 2",
        "1.2.3",
    ],
    *["TBD", "1e6", "1,000", "NaN", "５０"],
]
_STREETS = [
    *[
        None,
        "",
        " ",
        "1 Elm Street",
        "1 Elm  Street",
        "1 ELM ST.",
        "2 Fjørd Road",
        "2 FJØRD ROAD",
    ],
    *[
        '3 Mill Lane, "The Barn"',
        "4 Quay Road\nrear entrance",
        "5 Dock Road c\\o porter",
    ],
]
_CLASS_TEXTS = [
    None,
    "",
    "Adobe",
    *[f"🔒 Climate-controlled viewing vault {n}" for n in (1, 2)],
]


def generate_messy_tables(seed: int, num_policies: int = 160) -> Tables:
    """Generate a book from small pools of edge-case values, so keys, dates and amounts collide."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_or_null(values: Sequence, null_rate: float = 0.04):
        return None if rng.random() < null_rate else pick(values)

    def pick_timestamp(days: Sequence[str] = _TERM_DAYS) -> str | None:
        return pick_or_null([f"{pick(days)}T{pick(_TIMES_OF_DAY)}"])

    def pick_text_variant(values: Sequence[str]) -> str | None:
        text = pick(values)
        equivalent_variants = [text] * 12 + [text.lower(), text.upper() + "  "] * 3
        return pick_or_null([*equivalent_variants, " " + text, text + "\t"])

    def pick_foreign_key(ids: Sequence[int]) -> int | None:
        return pick_or_null([pick(ids)] * 30 + [ids[0], -1, -2])

    def generate_with_duplicates(count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    policy_ids = range(1, num_policies + 1)
    location_ids = range(1001, 1001 + num_policies * 3)
    part_ids = range(5001, 5001 + num_policies * 2)
    prefixes = ["BFAJ", "BAPS", "BCIN"]
    policy_numbers = [
        "",
        *[f"{pick(prefixes)}-{number}" for number in range(num_policies)],
    ]
    common_names = [
        "",
        " ",
        "Éclat 画廊",
        "bfaj-1",
        *[f"Maple Gallery {n}" for n in range(num_policies // 5)],
    ]
    rare_names = [f"Collector {number}" for number in range(num_policies * 2)]
    deductible_labels = [
        "Policy Deductible",
        "Flood",
        "Earthquake",
        "California Earthquake",
    ]
    deductible_labels += ["Windstorm", "Florida Windstorm", "Named Windstorm"]

    def make_insured_row() -> tuple:
        policy_id = pick_foreign_key(policy_ids)
        return (
            rng.randrange(num_policies),
            policy_id,
            pick_text_variant(common_names if (policy_id or 0) % 3 else rare_names),
        )

    return {
        "code_list": CODES,
        "insurance_policy": [
            (
                policy_id,
                pick_text_variant(policy_numbers),
                pick_timestamp(_TERM_DAYS[:-3]),
                pick_timestamp(_TERM_DAYS[2:] + _TERM_DAYS[-5:]),
                pick(_AMOUNTS[:-1]),
                pick_or_null([1, 1, 1, 1, 2, 2, 3, 4, 5, 99]),
                pick_or_null([1, 2, 3, 4, 99]),
            )
            for policy_id in policy_ids
        ],
        "policy_risk_location": [
            (
                location_id,
                pick_foreign_key(policy_ids),
                pick_or_null([1, 2, 3]),
                pick([None, None, pick_timestamp()]),
            )
            for location_id in location_ids
        ],
        "postal_address": generate_with_duplicates(
            num_policies * 4,
            lambda: (
                pick_foreign_key(location_ids),
                pick(_STREETS),
                pick([None, "", "Suite 2"]),
                pick_text_variant(["Fresno", "Åre"]),
                pick_text_variant(["CA", "NY", ""]),
                pick_text_variant(["09159", "09159-1234", "Q1 2ZX", ""]),
                pick_text_variant(["US", "US", "CA"]),
            ),
        ),
        "policy_risk_location_building": generate_with_duplicates(
            num_policies * 4,
            lambda: (
                pick_foreign_key(location_ids),
                pick_or_null([0, 999, 1000, 1959, 1959, 1959, 2024, 2025]),
                pick_or_null([-1, 3, 3, 3, 999]),
                pick_or_null(["", "Main gallery", "Rear villa"]),
                pick_or_null([1, 6, 7, 100]),
                pick(_CLASS_TEXTS),
                pick_or_null([0, 1, 10, 100, 100]),
                pick(_CLASS_TEXTS),
            ),
        ),
        "custom_property": generate_with_duplicates(
            num_policies * 22,
            lambda: (
                pick_foreign_key(location_ids),
                pick_or_null([0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 99]),
                pick([pick(_AMOUNT_TEXTS), str(rng.randrange(2_000_000))]),
            ),
        ),
        "policy_coverage_part": [
            (part_id, pick_foreign_key(policy_ids)) for part_id in part_ids
        ],
        "policy_limit": generate_with_duplicates(
            num_policies * 5,
            lambda: (
                pick_foreign_key(part_ids),
                pick_or_null([0, 0, 1, 2, 3, 4, 5, 99, 99]),
                pick_text_variant(["Policy Limit", "Flood", "Other"]),
                pick(_AMOUNTS),
                pick(_AMOUNTS),
                pick([None, True, False]),
            ),
        ),
        "policy_deductible_sir": generate_with_duplicates(
            num_policies * 4,
            lambda: (
                pick_foreign_key(part_ids),
                pick_text_variant(deductible_labels),
                pick(_AMOUNTS),
            ),
        ),
        "policy_insured": generate_with_duplicates(num_policies * 3, make_insured_row),
        "fact_prem": generate_with_duplicates(
            num_policies * 25,
            lambda: (
                pick_text_variant(
                    [pick(policy_numbers)] * 5 + [policy_numbers[1], "NONE-1"]
                ),
                pick([*_AMOUNTS, -1, -1000, -1000, 1000]),
                pick_timestamp(["2019-03-01", *_TERM_DAYS]),
                pick_text_variant(["bus"] * 8 + ["legacy"]),
                pick_text_variant(["premium", "premium", "add_ded", "tax"]),
                pick_timestamp(),
            ),
        ),
        "v_bus": generate_with_duplicates(
            num_policies * 2, lambda: (pick_text_variant([*policy_numbers, "NONE-2"]),)
        ),
    }


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(value)
    if pa.types.is_timestamp(data_type) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value
