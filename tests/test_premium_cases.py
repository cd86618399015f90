"""Tests for the premium jobs and ledger streaming jobs against hand-calculated results."""

from decimal import Decimal

from tests.cases import FLOOD, JEWELERS, SPECIE, UNLABELLED, entry, limit, part, policy


def test_assigns_booking_to_latest_started_term_and_breaks_ties_by_highest_id(check):
    book = [
        policy(1, "A", "2022-01-01", "2023-01-01"),
        policy(2, "A", "2023-06-01", "2024-06-01"),
        policy(3, "a ", "2023-06-01 09:00", "2023-12-01"),
        policy(4, "A", "2024-01-01", None),
        entry("A", 1, "2021-12-31"),
        entry("A", 10, "2023-01-01 23:00"),
        entry("A", 100, "2023-03-01"),
        *[entry("A", 1000, "2023-06-01")] * 2,
        entry("A", 10_000, "2024-02-01"),
        entry("A", 7, None),
        entry("B", 5),
    ]
    check(
        "booking_term_assignment", book, [(1, 3, 1, 10, 100), (3, 3, 0, 2000, 10_000)]
    )


def test_monthly_earned_premium_sums_to_total_and_excludes_expiration_date(check):
    book = [
        policy(1, "A", "2024-01-31", "2024-02-01"),
        policy(2, "A", "2024-02-01", "2024-02-03", JEWELERS),
        policy(3, "B", "2024-02-01", "2024-03-01", UNLABELLED),
        policy(4, "C", "2024-02-01", "2024-02-01 23:00"),
        policy(5, "D"),
        *[entry("A", 100, None), entry("B", -29), entry("C", 9), entry("D", None)],
    ]
    expected = [
        ("jewelers block", "2024-01-01", 1, Decimal("33.3333")),
        ("jewelers block", "2024-02-01", 1, Decimal("66.6667")),
        (None, "2024-02-01", 1, -29),
    ]
    check("earned_premium_by_month", book, expected)


def test_unearned_premium_for_active_expired_and_future_terms(check):
    book = [
        policy(1, "A", "2024-05-31", "2024-06-03"),
        policy(2, "B", "2020-01-01", "2021-01-01", SPECIE),
        policy(3, "C", "2025-01-01", "2026-01-01"),
        policy(4, "D", "2024-05-31", "2024-06-02"),
        policy(5, "E"),
        *[entry("A", 100), entry("A", 9, "2024-06-01 00:01"), entry("B", 50)],
        *[entry("C", 70, "2024-06-01"), entry("D", "-0.0001")],
    ]
    expected = [
        ("a", "2024-05-31", "2024-06-03", 100, Decimal("33.3333"), Decimal("66.6667")),
        ("b", "2020-01-01", "2021-01-01", 50, 50, 0),
        ("c", "2025-01-01", "2026-01-01", 70, 0, 70),
        ("d", "2024-05-31", "2024-06-02", Decimal("-0.0001"), Decimal("-0.0001"), 0),
    ]
    check("unearned_premium", book, expected)


def test_limit_profile_rounds_limits_before_banding(check):
    book = [
        *[policy(n, number) for n, number in enumerate("AABCD", 1)],
        *[part(n, n) for n in range(1, 6)],
        *[limit(1, 5), limit(2, "999.5"), limit(2, 20), limit(2, 10**6, FLOOD)],
        *[limit(3, 9999), limit(4, "0.4"), limit(5, "999.4")],
        entry("A", "109.99"),
    ]
    expected = [
        ("fine art", 1000, 2, 10_999, Decimal("109.99"), 0.01),
        ("fine art", 100, 1, 999, 0, 0.0),
    ]
    check("limit_profile", book, expected)


def test_balances_cut_off_at_midnight_and_net_is_null_before_first_deduction(check):
    book = [
        entry("A", 100, "2024-05-15"),
        entry("a ", 20, "2024-06-01"),
        entry("A", 5, "2024-06-01 09:00", "add_ded"),
        entry("A", 3, "2024-07-15", "tax"),
        entry("A", -20, "2024-09-02"),
        entry("B", 4, "2024-01-01", "add_ded"),
    ]
    expected = [
        ("a", "2024-06-01", 120, 120, None),
        ("a", "2024-07-01", None, 120, 115),
        ("a", "2024-10-01", -20, 100, 95),
        ("b", "2024-01-01", None, None, None),
    ]
    check("monthly_premium_balances", book, expected)


def test_development_triangle_fills_gaps_and_counts_early_bookings_at_lag_zero(check):
    book = [
        *[
            policy(1, "A", "2023-02-15"),
            policy(2, "A", "2024-02-15"),
            policy(3, "B", None),
        ],
        *[entry("A", 5, "2022-11-30"), entry("A", 10, "2023-03-31 23:59")],
        *[entry("A", 100, "2023-10-01"), entry("B", 7)],
    ]
    cells = [(0, 2, 15, 15), (1, 0, 0, 15), (2, 0, 0, 15), (3, 1, 100, 115)]
    check(
        "premium_development_triangle", book, [("2023-01-01", *cell) for cell in cells]
    )


def test_restatement_counts_row_as_late_for_cutoffs_before_load_date(check):
    book = [
        entry("A", 100, "2024-10-15", loaded="2024-12-02"),
        entry("a", 20, "2024-11-01", loaded="2024-12-01 23:59"),
        entry("B", 3, "2024-11-01 00:01"),
        entry(None, 999, "2024-10-15"),
    ]
    months = [
        f"{year}-{month:02}-01" for year in range(2020, 2025) for month in range(1, 13)
    ]
    expected = [
        *[(month, 0, 0, 0, 0) for month in months[1:-2]],
        ("2024-11-01", 0, 120, 2, 1),
        ("2024-12-01", 23, 100, 1, 1),
        ("2025-01-01", 123, 0, 0, 0),
    ]
    check("premium_restatement", book, expected)


def test_rollup_counts_policy_number_once_under_latest_policy(check):
    book = [
        *[policy(1, "A"), policy(2, "A", writer=None), policy(3, "B")],
        *[policy(4, "C", product=SPECIE), policy(5, "D", product=JEWELERS, writer=2)],
        *[
            entry("A", 100),
            entry("A", 10, kind="add_ded"),
            entry("B", 50),
            entry("C", 7),
        ],
    ]
    expected = [
        ("underwriter", "fine art", None, 1, 0, 100, 90),
        ("underwriter", "fine art", 1, 1, 1, 50, None),
        ("underwriter", "jewelers block", 2, 1, 1, None, None),
        ("product", "fine art", None, 2, 1, 150, 90),
        ("product", "jewelers block", None, 1, 1, None, None),
        ("total", None, None, 3, 2, 150, 90),
    ]
    check("premium_rollup", book, expected)


def test_streaming_totals_have_no_cutoff_and_net_is_null_if_either_sum_is_null(check):
    book = [
        *[entry("A", 100), entry("a ", 100), entry("A", 30, "2098-01-01", "add_ded")],
        *[
            entry("A", 1, None),
            entry("A", 2, kind="tax"),
            entry("A", 4, source="legacy"),
        ],
        *[entry("B", 50), entry("B", None, kind="add_ded"), entry(None, 9)],
    ]
    expected = [
        ("a", 3, "2098-01-01", 200, 30, 170),
        ("b", 2, "2024-02-01", 50, None, None),
    ]
    check("stream_premium_totals", book, expected)


def test_daily_premium_splits_written_and_returned_under_latest_product(check):
    book = [
        *[policy(1, "A"), policy(2, "A", product=JEWELERS)],
        *[entry("A", 100), entry("A", -30, "2024-02-01 23:59", loaded="2024-09-01")],
        *[
            entry("A", None, "2024-02-02"),
            entry("B", 5),
            entry(None, 6),
            entry("A", 7, None),
        ],
    ]
    expected = [
        ("2024-02-01", "jewelers block", 2, 100, -30),
        ("2024-02-02", "jewelers block", 1, 0, 0),
        ("2024-02-01", None, 2, 11, 0),
    ]
    check("stream_daily_product_premium", book, expected)


def test_duplicate_bookings_match_on_all_columns_except_load_time(check):
    book = [
        entry("A", -10, loaded="2024-02-02"),
        entry("a ", -10, kind="PREMIUM", loaded="2024-12-24 18:00"),
        *[entry("A", -10), entry("A", 10), entry("A", -10, "2024-02-01 00:01")],
        *[entry("B", 3, kind="tax"), entry("B", None)] * 2,
    ]
    expected = [
        ("a", "premium", "2024-02-01", -10, 3, -20, "2024-02-02", "2024-12-24 18:00"),
        ("b", "tax", "2024-02-01", 3, 2, 3, None, None),
    ]
    check("stream_repeated_bookings", book, expected)


def test_suspense_includes_unknown_policies_and_bookings_outside_term(check):
    book = [
        policy(1, "A", "2022-01-01", "2023-01-01"),
        policy(2, "A", "2023-01-03 09:00", "2024-01-01"),
        policy(3, "B", end=None),
        *[entry("a", 1, "2023-01-01 23:59"), entry("A", 3, "2023-01-03")],
        *[entry("a ", 2, "2023-01-02", "Fee")] * 2,
        *[
            entry("A", 4, None),
            entry("B", 5),
            entry(None, 6),
            entry("C", 7, source="manual"),
        ],
    ]
    expected = [
        *[("a ", 2, "2023-01-02", "Fee", "outside_term")] * 2,
        ("A", 4, None, "premium", "outside_term"),
        ("B", 5, "2024-02-01", "premium", "outside_term"),
        (None, 6, "2024-02-01", "premium", "unknown_policy"),
    ]
    check("stream_suspense_bookings", book, expected)
