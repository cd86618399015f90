"""Tests for address entity resolution. All addresses are synthetic."""

from collections import defaultdict

from perilbook.plans.clients.premises import premises_accumulation, premises_resolution
from perilbook.specifications import specification
from tests.books import write_book
from tests.compare import assert_same_rows, query, rows

# Fields: ground-truth building, street, city, state, postal code, country, expected match rule.
ADDRESSES = [
    *[("depot", "7 Harbour Drive", "Fresno", "CA", "93650", "US", "as_written")] * 10,
    (
        "depot",
        "7 HÂRBOUR  Dr., c\\o porter",
        None,
        "ca ",
        "93650-0001",
        "us",
        "as_written",
    ),
    ("depot", "7 Harbour Dr", "Fresno", None, "93650", None, "as_written"),
    ("depot", "7 Harbour Dr", "FRESNO", "CA", None, None, "inferred_postal_code"),
    ("depot", "7 Harbuor Dr", "Fresno", "CA", "93650", "US", "corrected_street"),
    ("depot", "7 Harbor Drive", "Fresno", "CA", "93650", None, "corrected_street"),
    ("two slips away", "7 Arbours Drive", "Fresno", "CA", "93650", "US", "as_written"),
    ("next door", "9 Harbour Drive", "Fresno", "CA", "93650", "US", "as_written"),
    ("annex", "7a Harbour Drive", "Fresno", "CA", "93650", "US", "as_written"),
    ("the road", "7 Harbour Road", "Fresno", "CA", "93650", "US", "as_written"),
    ("other town", "7 Harbour Drive", "Albany", "NY", "12201", "US", "as_written"),
    ("abroad", "3 Elm Street", "Ulm", None, "89073", "DE", "as_written"),
    ("at home", "3 Elm Street", "Reno", "NV", "89073", "US", "as_written"),
    ("namesake city", "3 Elm Street", "Reno", "TX", "", "US", "city_only"),
    ("north end", "5 Oak Lane", "Reno", "NV", "89501", "US", "as_written"),
    ("south end", "5 Oak Lane", "Reno", "NV", "89502", "US", "as_written"),
    *[("either end", "5 Oak Ln", "Reno", "NV", None, "US", "city_only")] * 2,
    ("holley", "1 Holley Lane", "Reno", "NV", "89501", "US", "as_written"),
    ("tholley", "1 Tholley Lane", "Reno", "NV", "89501", "US", "as_written"),
    ("main", "10 Main St", "Reno", "NV", "89501", "US", "as_written"),
    ("main", "2nd Floor, 10 Main St", "Reno", "NV", "89501", "US", "as_written"),
    ("main", "2nd Floor 10 Main Street", "Reno", "NV", "89501", "US", "as_written"),
    ("main", "Suite 200 10 Main St #4", "Reno", "NV", "89501", "US", "as_written"),
    (
        "main",
        "3 doors left of the lift, 10 Main St",
        "Reno",
        "NV",
        "89501",
        "US",
        "as_written",
    ),
    ("oak", "2nd Floor, 99 Oak Ave", "Reno", "NV", "89501", "US", "as_written"),
    ("broadway", "2nd Floor, 12 Broadway", "Reno", "NV", "89501", "US", "as_written"),
    ("broadway", "12 Broadway Unit B", "Reno", "NV", "89501", "US", "as_written"),
    ("unknown", None, "Fresno", "CA", "93650", "US", "unresolved"),
    ("also unknown", " ", "Fresno", "CA", "93650", "US", "unresolved"),
    ("nowhere", "7 Harbour Drive", None, None, None, None, "unresolved"),
]


def test_merges_address_variants_and_keeps_distinct_buildings_separate(spark, tmp_path):
    addresses = [
        (n, street, None, *rest) for n, (_, street, *rest, _) in enumerate(ADDRESSES)
    ]
    tables = {
        "postal_address": [*addresses, addresses[0], (-1, *addresses[0][1:])],
        "policy_risk_location": [(n, None, None, None) for n in range(len(ADDRESSES))],
    }
    book = write_book(tmp_path, tables)
    resolved = premises_resolution(spark, book).sort("location_id").collect()

    assert [row.matched_by for row in resolved] == [
        address[-1] for address in ADDRESSES
    ]
    pairs = {(address[0], row.premises_id) for address, row in zip(ADDRESSES, resolved)}
    assert (
        len(pairs)
        == len({building for building, _ in pairs})
        == len({key for _, key in pairs})
    )


def test_accumulation_counts_live_location_once_per_building(spark, messy_book):
    sql = f"SELECT location_id, policy_id, contents FROM ({specification('live_locations')})"
    live_locations = {row[0]: row for row in query(messy_book, sql)}
    locations_by_premises = defaultdict(set)
    for row in premises_resolution(spark, messy_book).collect():
        if row.location_id in live_locations:
            locations_by_premises[row.premises_id].add(live_locations[row.location_id])

    def aggregate(locations: set) -> tuple:
        values = [contents for _, _, contents in locations if contents is not None]
        return (
            len({row[1] for row in locations}),
            len(locations),
            sum(values) if values else None,
        )

    result = [
        (row[0], *row[3:]) for row in rows(premises_accumulation(spark, messy_book))
    ]
    assert_same_rows(
        result,
        [(key, *aggregate(group)) for key, group in locations_by_premises.items()],
    )
