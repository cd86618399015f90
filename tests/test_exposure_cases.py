"""Tests for the exposure accumulation jobs against hand-calculated results."""

from tests.cases import (
    EQ_LIMIT,
    FLOOD,
    FLOOD_LIMIT,
    JEWELERS,
    SPECIE,
    TERRORISM,
    TRIA,
    UNDEFINED,
    UNLABELLED,
    WS_LIMIT,
    address,
    building,
    deductible,
    in_book,
    insured,
    limit,
    location,
    part,
    policy,
    value,
)


def test_building_class_cube_counts_location_once_per_cell(check):
    book = [
        *[policy(1, "A"), location(10, 1), location(11, 1), value(10, "100")],
        *[building(10, 1955, 1, 3), building(10, 87, 1, 3)],
    ]
    no_building_groupings = ("cod", "co-", "c-d", "-od", "c--", "-o-")
    expected = [
        *[
            (dimensions, None, None, None, 1, None)
            for dimensions in no_building_groupings
        ],
        *[
            ("cod", 1, 3, 1950, 1, 100),
            ("cod", 1, 3, None, 1, 100),
            ("co-", 1, 3, None, 1, 100),
        ],
        *[("c-d", 1, None, 1950, 1, 100), ("c-d", 1, None, None, 1, 100)],
        *[("-od", None, 3, 1950, 1, 100), ("-od", None, 3, None, 1, 100)],
        *[("c--", 1, None, None, 1, 100), ("-o-", None, 3, None, 1, 100)],
        *[("--d", None, None, 1950, 1, 100), ("--d", None, None, None, 2, 100)],
        ("---", None, None, None, 2, 100),
    ]
    check("building_class_cube", book, expected)


def test_exposure_movement_classifies_changes_between_month_starts(check):
    book = [
        *[
            policy(1, "A"),
            policy(2, "B", "2024-06-01 23:00"),
            policy(3, "C", end="2024-05-31"),
        ],
        *[location(10, 1, "2024-06-01 09:00"), value(10, "1")],
        *[location(11, 1, "2024-06-01"), value(11, "20")],
        *[location(12, 1, "2024-05-01"), value(12, "9999")],
        *[location(20, 2), location(30, 3, "2024-05-15"), value(30, "300")],
    ]
    movements = {"kept": 1, "removed": 20, "added": None, "expired": 300}
    check(
        "exposure_movement",
        book,
        [("fine art", name, 1, x) for name, x in movements.items()],
    )


def test_flood_limits_are_omitted_outside_book_or_without_defined_limit(check):
    book = [
        *[policy(1, "A"), in_book("a "), part(1, 1), limit(1, 1, FLOOD)],
        *[policy(2, "B"), in_book("B"), part(2, 2), limit(2, 1, UNDEFINED)],
        *[policy(3, "C"), part(3, 3), limit(3, 1)],
        *[location(10, 1), address(10), address(10, "ny "), address(10, "NJ")],
        *[value(10, text, FLOOD_LIMIT) for text in ("900", "1000", "TBD")],
        *[location(11, 1), address(11), value(11, "0.4", FLOOD_LIMIT)],
        *[location(20, 2), address(20), value(20, "50", FLOOD_LIMIT)],
        *[location(30, 3), value(30, "7.5", FLOOD_LIMIT)],
    ]
    expected = [
        ("us", "ny", 2, 1000, 50),
        ("us", "nj", 1, 1000, 0),
        (None, None, 1, 0, 8),
    ]
    check("flood_accumulation", book, expected)


def test_policy_is_in_force_on_month_starts_within_term(check):
    book = [
        policy(1, "A", "2024-01-01 09:00", "2024-03-01"),
        policy(2, "B", "2024-11-02", "2099-12-31", UNLABELLED),
        policy(3, "C", "2024-01-02", "2024-01-31"),
        *[location(10, 1, "2024-02-01"), value(10, "100")],
        *[location(11, 1, "2024-02-01 00:01"), value(11, "5")],
    ]
    expected = [
        ("2024-01-01", "fine art", 1, 2, 105),
        ("2024-02-01", "fine art", 1, 1, 5),
        ("2024-03-01", "fine art", 1, 0, None),
        ("2024-12-01", None, 1, 0, None),
    ]
    check("in_force_by_month", book, expected)


def test_limit_adequacy_flags_only_contents_above_rounded_limit(check):
    book = [
        *[
            policy(1, "A"),
            part(1, 1),
            limit(1, "99.5"),
            limit(1, 40),
            limit(1, 9999, FLOOD),
        ],
        *[
            location(10, 1),
            location(11, 1),
            location(12, 1),
            location(13, 1, "2024-02-01"),
        ],
        *[value(10, "100"), value(11, "101"), value(12, "TBD"), value(13, "500")],
        *[policy(2, "A"), location(20, 2), value(20, "90"), value(20, "1000")],
        *[policy(3, "B"), part(3, 3), limit(3, 5), location(30, 3)],
    ]
    expected = [
        (1, 3, 201, 101, 100, 1),
        (2, 1, 90, 90, None, None),
        (3, 1, None, None, 5, 0),
    ]
    check("limit_adequacy", book, expected)


def test_peak_exposure_returns_earliest_date_of_maximum(check):
    book = [
        policy(1, "A", end="2024-03-01"),
        *[policy(2, "B", "2024-03-01"), policy(3, "C", "2024-06-01")],
        *[location(10, 1), value(10, "100"), address(10)],
        *[location(20, 2), value(20, "50"), address(20)],
        *[location(30, 3), value(30, "100"), address(30)],
        *[location(11, 1, "2024-03-01"), value(11, "70"), address(11, "NJ")],
        *[location(12, 1, "2024-03-01 00:01"), value(12, "70"), address(12, "CT")],
        *[location(21, 2), value(21, "60"), address(21, "NJ"), address(21, "CT")],
        *[location(13, 1), value(13, "0"), address(13, "TX")],
    ]
    expected = [
        ("us", "ny", "2024-03-01", 150, 2),
        ("us", "nj", "2024-01-01", 70, 1),
        ("us", "ct", "2024-03-01", 130, 2),
    ]
    check("peak_exposure_by_state", book, expected)


def test_multiple_addresses_are_not_double_counted_in_subtotals(check):
    book = [
        *[policy(1, "A"), location(10, 1), value(10, "100"), value(10, "10", EQ_LIMIT)],
        *[address(10), address(10, postal="10002"), address(10, "NJ", "07001")],
        *[location(11, 1), value(11, "5"), value(11, "7", WS_LIMIT)],
    ]
    regions = [
        ("postal_code", "us", "ny", "10001"),
        ("postal_code", "us", "ny", "10002"),
        ("postal_code", "us", "nj", "07001"),
        *[
            ("state", "us", "ny", None),
            ("state", "us", "nj", None),
            ("country", "us", None, None),
        ],
    ]
    null_regions = [
        (level, None, None, None) for level in ("postal_code", "state", "country")
    ]
    expected = [
        *[(*region, 1, 100, 10, None) for region in regions],
        *[(*region, 1, 5, None, 7) for region in null_regions],
        ("total", None, None, None, 2, 105, 10, 7),
    ]
    check("peril_accumulation", book, expected)


def test_total_loss_applies_deductible_excess_share_and_limit(check):
    book = [
        *[
            policy(1, "A", excess=100),
            in_book("A"),
            part(1, 1),
            deductible(1, "Earthquake", 50),
        ],
        limit(1, 400, wording="Policy Limit", quota=800),
        *[location(10, 1), address(10), address(10, postal="10002"), value(10, "1000")],
        *[
            value(10, "300", EQ_LIMIT),
            value(10, "5000", WS_LIMIT),
            value(10, "60", FLOOD_LIMIT),
        ],
        *[location(11, 1), address(11), value(11, "200"), value(11, "900", EQ_LIMIT)],
        *[policy(2, "B"), part(2, 2), limit(2, 1000, wording="Policy Limit")],
        *[location(20, 2), address(20), value(20, "30")],
        *[value(20, "40", EQ_LIMIT), value(20, "10", FLOOD_LIMIT)],
        *[
            location(21, 2),
            address(21, "NJ"),
            value(21, "0"),
            value(21, "40", EQ_LIMIT),
        ],
    ]
    expected = [
        ("earthquake", "us", "ny", 2, 300 + 200 + 30, (500 - 50 - 100) / 2 + 30),
        ("windstorm", "us", "ny", 1, 1000, 400.0),
        ("flood", "us", "ny", 1, 60, 0.0),
    ]
    check("peril_total_loss", book, expected)


def test_address_clash_requires_live_locations_from_two_policies(check):
    book = [
        *[policy(1, "A"), location(10, 1), location(11, 1), value(10, "100")],
        *[
            policy(2, "A"),
            location(20, 2),
            location(21, 2, "2024-06-01"),
            value(20, "30"),
        ],
        *[address(10), address(10), address(11, street="1 ELM  ST")],
        address(20, "NJ", "100 01", "1elm st"),
        *[address(n, street="2 Oak St") for n in (10, 11, 21)],
        *[address(n, street=" ") for n in (10, 20)],
    ]
    check("shared_address_clash", book, [("1elmst", "10001", 2, 3, 130, 100)])


def test_any_non_declined_terrorism_limit_covers_only_its_own_policy(check):
    book = [
        *[policy(1, "A"), part(1, 1), limit(1, 1, TERRORISM, declined=True)],
        *[limit(1, 1, TRIA, declined=True), limit(1, 1, TRIA)],
        *[policy(2, "A"), part(2, 2), limit(2, 1, TERRORISM, declined=False)],
        *[
            location(10, 1),
            address(10),
            value(10, "100"),
            location(11, 1),
            value(11, "3"),
        ],
        *[location(20, 2), address(20), value(20, "20")],
    ]
    expected = [
        ("us", "ny", "albany", 2, 120, 100, 20),
        (None, None, None, 1, 3, 3, None),
    ]
    check("terrorism_accumulation", book, expected)


def test_top_locations_breaks_ties_by_lowest_id(check):
    book = [
        policy(1, "A ", product=SPECIE),
        value(12, "900"),
        value(12, "1000"),
        address(12),
    ]
    for n in range(1, 13):
        book += [location(n, 1), address(n), value(n, "100")]
    book += [location(13, 1), value(13, "TBD")]
    tied_rows = [("us", "ny", n + 1, n, "A ", 100) for n in range(1, 10)]
    check("top_locations_by_state", book, [("us", "ny", 1, 12, "A ", 900), *tied_rows])


def test_policies_in_force_includes_terms_starting_or_ending_on_as_of_date(check):
    book = [
        policy(1, "A", "2023-06-01 09:00", "2024-06-01", writer=2),
        policy(2, "A", "2024-06-01 23:00", product=JEWELERS, writer=None),
        *[policy(3, "B", product=SPECIE), policy(4, "C", product=UNLABELLED)],
        policy(5, "D", end=None),
        *[insured(1, name) for name in ("Zed", "zed ", "", None, "abe")],
        *[location(10, 1), location(11, 1, "2024-06-01")],
    ]
    expected = [
        (1, "A", "2023-06-01", "2024-06-01", "Fine Art", " Ng", "zed ", 3, 1),
        (2, "A", "2024-06-01", "2025-01-01", "Jewelers Block", " ", None, 0, 0),
    ]
    check("policies_in_force", book, expected)
