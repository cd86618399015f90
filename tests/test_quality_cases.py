"""Tests for the data quality audits, using hand-computed expected results."""

from tests.cases import (
    EQ_LIMIT,
    FLOOD,
    FLOOD_LIMIT,
    SPECIE,
    TRIA,
    UNDEFINED,
    UNLABELLED,
    WS_LIMIT,
    address,
    building,
    deductible,
    entry,
    in_book,
    insured,
    limit,
    location,
    part,
    policy,
    value,
)


def test_ignored_deductible_gets_first_matching_exclusion_reason(check):
    book = [
        *[
            policy(1, "A"),
            policy(2, None),
            part(1, 1),
            part(2, 1),
            part(3, 1),
            part(4, 2),
        ],
        *[limit(1, 1), limit(2, 1, UNDEFINED), limit(4, 1)],
        *[deductible(1, "FLOOD ", 5)] * 2,
        *[deductible(1, "Flood", 9), deductible(1, None, 1)],
        *[deductible(2, "Flood", 7), deductible(2, "Earthquake", None)],
        *[deductible(3, "Earthquake", 4), deductible(3, "Named Windstorm", 2)],
        *[deductible(4, "Flood", 8), deductible(99, "Flood", 6)],
    ]
    expected = [
        ("flood", "counted", 3, 9),
        (None, "other_label", 1, 1),
        ("flood", "no_defined_limit", 1, 7),
        ("earthquake", "counted", 1, None),
        ("earthquake", "no_limit", 1, 4),
        ("named windstorm", "other_label", 1, 2),
        ("flood", "no_policy", 2, 8),
    ]
    check("ignored_deductibles", book, expected)


def test_reconciliation_does_not_double_count_premium(check):
    book = [
        *[policy(1, "A"), policy(2, "a "), in_book("A"), in_book("A")],
        *[entry("A", 100), entry("A", 100), entry("A", 3, kind="tax")],
        *[policy(3, "B"), entry("B", 9, "2024-06-01 00:01")],
        *[policy(4, "C"), entry("C", 1, kind="fee")],
        *[in_book("D"), in_book(None), entry(" ", 5), entry("E", 6, source="legacy")],
    ]
    expected = [
        ("a", 2, True, 3, 200, "matched"),
        ("b", 1, False, 0, None, "no_ledger"),
        ("c", 1, False, 1, None, "not_in_book"),
        ("d", 0, True, 0, None, "no_policy"),
        ("", 0, False, 1, 5, "no_policy"),
    ]
    check("ledger_policy_reconciliation", book, expected)


def test_nth_reversal_matches_nth_original_even_if_original_is_later(check):
    book = [
        *[
            entry("A", 50, "2024-03-01"),
            entry("A", 50, "2024-05-01"),
            entry("A", 50, kind="tax"),
        ],
        *[
            entry("a", -50, day)
            for day in ("2024-02-01", "2024-04-01", "2024-04-01", None)
        ],
    ]
    pairs = [(1, "2024-02-01", "2024-03-01"), (2, "2024-04-01", "2024-05-01")]
    pairs += [(3, "2024-04-01", None)]
    check(
        "ledger_reversal_matching",
        book,
        [("a", "premium", 50, *pair) for pair in pairs],
    )


def test_limit_label_conflicts_are_counted_across_coverage_parts_per_policy(check):
    book = [
        *[policy(1, "A "), part(1, 1), part(3, 1), policy(2, "A "), part(2, 2)],
        *[limit(1, 1, wording="POLICY LIMIT "), limit(2, 1, wording="Policy Limit")],
        *[limit(1, 1), limit(3, 1, wording=" Policy Limit"), limit(3, 1, FLOOD)],
        limit(3, None, UNDEFINED, "Policy Limit"),
    ]
    check("limit_label_conflicts", book, [(1, "A ", 1, 2, 1)])


def test_location_is_complete_if_any_row_qualifies(check):
    book = [
        *[policy(1, "A"), location(10, 1), address(10), address(10), value(10, "0.5")],
        *[building(10, 2024, 100, 100, custom="Adobe"), building(10, 87, 7, 10)],
        *[location(11, 1), address(11, street=" "), address(11, postal=None)],
        *[building(11, 2025, 100, 11), value(11, "0.4")],
        *[policy(2, "B", writer=None), location(20, 2)],
    ]
    check(
        "location_data_completeness",
        book,
        [(1, 2, 1, 1, 1, 1, 1), (None, 1, 0, 0, 0, 0, 0)],
    )


def test_orphan_check_uses_only_direct_parent_and_matching_code_list(check):
    book = [
        policy(1, "A", writer=5),
        *[location(10, 1), location(11, 9), location(12, 9), location(13, None)],
        *[
            address(11),
            address(99),
            building(None, 1950, 1, 1),
            value(10, "1", UNDEFINED),
        ],
        *[
            part(1, 9),
            limit(1, 1, 5),
            deductible(7, "Flood", 1),
            deductible(8, "Flood", 1),
        ],
    ]
    expected = [
        ("insurance_policy.division_id", 1, 0, 0, 0),
        ("insurance_policy.underwriter_id", 1, 0, 1, 1),
        ("policy_risk_location.policy_id", 4, 1, 2, 1),
        ("policy_coverage_part.policy_id", 1, 0, 1, 1),
        ("policy_insured.policy_id", 0, 0, 0, 0),
        ("postal_address.parent_id", 2, 0, 1, 1),
        ("policy_risk_location_building.policy_risk_location_id", 1, 1, 0, 0),
        ("custom_property.instance_id", 1, 0, 0, 0),
        ("custom_property.custom_property_definition_id", 1, 0, 1, 1),
        ("policy_limit.policy_coverage_part_id", 1, 0, 0, 0),
        ("policy_limit.limit_definition_id", 1, 0, 0, 0),
        ("policy_deductible_sir.policy_coverage_part_id", 2, 0, 2, 2),
    ]
    check("orphan_rows", book, expected)


def test_term_overlap_includes_expiration_date(check):
    book = [
        policy(1, "A", "2024-01-01", "2024-02-01"),
        policy(2, "a ", "2024-02-01 12:00", "2024-03-01"),
        policy(3, "A", "2024-01-31", "2024-02-02"),
        *[
            policy(4, "A", "2024-02-02", "2024-01-31"),
            policy(5, "B"),
            policy(6, "A", "2024-03-02"),
        ],
    ]
    expected = [
        (1, 2, "a", "2024-02-01", "2024-02-01", 1),
        (1, 3, "a", "2024-01-31", "2024-02-01", 2),
        (2, 3, "a", "2024-02-01", "2024-02-02", 2),
    ]
    check("overlapping_policy_terms", book, expected)


def test_excluded_policy_can_be_reported_via_policy_with_same_number(check):
    book = [
        *[
            policy(1, None),
            policy(2, "B", None),
            policy(3, "H", end="2024-05-31"),
            location(3, 3),
        ],
        *[
            policy(4, "D", product=UNLABELLED),
            policy(5, "I", product=SPECIE),
            policy(6, "F"),
        ],
        *[
            policy(7, "G"),
            location(7, 7),
            part(7, 7),
            limit(7, 1, FLOOD, "Policy Limit"),
        ],
        *[policy(8, "H"), location(8, 8, "2024-06-01"), part(8, 8), limit(8, 1)],
        *[policy(9, "I"), location(9, 9), part(9, 9), limit(9, None)],
    ]
    expected = [
        *[(1, "no_number", False), (2, "no_dates", False), (3, "not_in_term", True)],
        *[(4, "no_product", False), (5, "specie", True), (6, "no_location", False)],
        *[(7, "no_policy_limit", False), (8, "all_removed", False), (9, "ok", True)],
    ]
    check("report_exclusion_reasons", book, expected)


def test_limits_flags_and_addresses_cause_fanout_but_insured_names_do_not(check):
    book = [
        *[
            policy(1, "A"),
            part(1, 1),
            limit(1, 100, wording="Policy Limit"),
            limit(1, 300),
        ],
        *[
            limit(1, 1, TRIA),
            limit(1, 1, TRIA, declined=True),
            location(10, 1),
            location(11, 1),
        ],
        *[address(10), address(10), address(10, "ny"), building(10, 1950, 1, 1)],
        *[policy(2, "B"), part(2, 2), limit(2, 5), location(20, 2)],
        *[insured(2, "Acme"), insured(2, "Bolt")],
    ]
    check("report_fanout_audit", book, [(10, 8, 2, 1, 2, 1, 2), (11, 4, 1, 1, 2, 1, 2)])


def test_lexicographic_max_can_mask_larger_or_only_numeric_amount(check):
    book = [
        *[
            policy(1, "A"),
            location(10, 1, "2020-01-01"),
            location(11, 1),
            value(11, "TBD"),
        ],
        *[value(10, "900000"), value(10, "1000000")],
        *[value(10, "TBD", EQ_LIMIT), value(10, "4.5", EQ_LIMIT)],
        *[value(10, "9", WS_LIMIT), value(10, "08", WS_LIMIT)],
        *[value(10, "9", FLOOD_LIMIT), value(10, "10", FLOOD_LIMIT)],
    ]
    expected = [
        (10, "value at risk", "900000", 900_000, 1_000_000),
        (10, "earthquake limit (per location)", "TBD", None, 5),
    ]
    check("text_maximum_gaps", book, expected)


def test_tie_out_assigns_one_outcome_per_ledger_entry(check):
    book = [
        *[
            policy(1, "A"),
            part(1, 1),
            limit(1, 1),
            limit(1, 2),
            location(10, 1),
            location(11, 1),
        ],
        *[policy(2, "B"), part(2, 2), limit(2, 1), location(20, 2)],
        *[policy(3, "C"), part(3, 3), limit(3, 1), location(30, 3, "2024-06-01")],
        *[
            entry("A", 100),
            entry("a ", 100),
            entry("A", 30, kind="add_ded"),
            entry("B", 50),
        ],
        *[
            entry("C", 7),
            entry("D", 6),
            entry(None, 5),
            entry("A", 4, "2024-06-01 00:01"),
        ],
        *[entry("A", 3, None, source=None), entry("A", 2, kind="tax")],
    ]
    expected = [
        ("other_source", 1, 1, 3, 0, 0, 0),
        ("no_date", 0, 0, 0, 0, 0, 0),
        ("after_cutoff", 1, 1, 4, 0, 0, 0),
        ("unknown_policy", 2, 1, 11, 0, 0, 0),
        ("off_report", 1, 1, 7, 0, 0, 0),
        ("without_net", 1, 1, 50, 0, 50, 0),
        ("reported", 3, 1, 200, 30, 200, 170),
    ]
    check("report_premium_tie_out", book, expected)


def test_miskeyed_number_matches_at_edit_distance_one_excluding_transpositions(check):
    policy_numbers = [
        "AB-12",
        "ab-12 ",
        "AB21",
        "X100",
        "X101",
        "Q",
        "",
        "é\U0001f512z",
    ]
    ledger_numbers = [
        "ab12",
        "AB12 ",
        "X1000",
        "X10",
        "X102",
        "BA21",
        "R",
        "éz",
        "X100",
        " ",
        "Z" * 5000,
    ]
    book = [
        *[policy(n, x) for n, x in enumerate(policy_numbers)],
        *[entry(x, 10) for x in ledger_numbers],
    ]
    expected = [
        *[
            ("ab12", 2, 20, 1, "ab-12"),
            ("x1000", 1, 10, 1, "x100"),
            ("x10", 1, 10, 2, None),
        ],
        *[("x102", 1, 10, 2, None), ("ba21", 1, 10, 0, None), ("r", 1, 10, 1, "q")],
        *[("éz", 1, 10, 1, "é\U0001f512z"), ("z" * 5000, 1, 10, 0, None)],
    ]
    check("miskeyed_number_matching", book, expected)
