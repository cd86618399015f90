"""Tests for client grouping and renewals, with hand-computed expected results."""

from tests.cases import JEWELERS, entry, insured, limit, part, policy


def test_groups_link_transitively_by_name_or_policy_number_without_cross_matching(
    check,
):
    book = [
        *[policy(2, "A"), policy(3, "B"), policy(4, "b "), policy(5, "C")],
        *[insured(1, "Acme"), insured(2, "Acme"), insured(3, "ACME ")],
        *[insured(4, "Bolt"), insured(5, "Bolt")],
        *[
            policy(6, "D"),
            policy(7, "E"),
            insured(6, "E"),
            insured(6, ""),
            insured(7, " "),
        ],
        *[policy(8, None), policy(9, None)],
    ]
    expected = [*[(n, 2, 4) for n in (2, 3, 4, 5)], *[(n, n, 1) for n in (6, 7, 8, 9)]]
    check("insured_groups", book, expected)


def test_renewal_chains_use_lowest_predecessor_id_and_allow_branching(check):
    book = [
        policy(1, "A", "2020-01-01", "2021-01-01"),
        policy(2, "B", "2020-06-01", "2021-01-01"),
        policy(3, "C", "2021-01-01 09:00", "2022-01-01"),
        *[policy(4, "D", "2022-01-01"), policy(5, "E", "2022-01-01")],
        *[
            policy(6, "F", "2022-01-01", product=JEWELERS),
            policy(0, "G", None, "2021-01-01"),
        ],
        *[insured(n, "Acme") for n in range(7)],
    ]
    expected = [
        *[
            (1, None, 1, 0, "2020-01-01"),
            (2, None, 2, 0, "2020-06-01"),
            (3, 1, 1, 1, "2020-01-01"),
        ],
        *[(4, 3, 1, 2, "2020-01-01"), (5, 3, 1, 2, "2020-01-01")],
        *[(6, None, 6, 0, "2022-01-01"), (0, None, 0, 0, None)],
    ]
    check("renewal_chains", book, expected)


def test_rate_change_requires_distinct_non_null_policy_numbers(check):
    policy_numbers = enumerate(["A", "B", "b ", None], 1)
    book = [
        *[
            policy(n, number, f"202{n}-01-01", f"202{n + 1}-01-01")
            for n, number in policy_numbers
        ],
        *[row for n in range(1, 5) for row in (insured(n, "Acme"), part(n, n))],
        *[limit(1, 1000), limit(2, 2000), limit(2, 500), limit(3, 100)],
        *[entry("A", 10, None), entry("B", 15), entry("B", 15)],
    ]
    expected = [
        (2, 1, 30, 2000, 10, 1000, 1.5),
        (3, 2, 30, 100, 30, 2000, None),
        (4, 3, None, None, 30, 100, None),
    ]
    check("renewal_rate_change", book, expected)


def test_retention_counts_each_policy_once_and_never_matches_blank_name_or_null_product(
    check,
):
    book = [
        policy(1, "A", "2022-01-15", "2023-01-15"),
        *[policy(n, "B", "2023-01-15 12:00", "2024-06-01") for n in (2, 3)],
        *[insured(n, name) for n in (1, 2, 3, 6, 7) for name in ("Acme", "Bolt")],
        *[policy(4, "C", "2022-01-31", "2023-01-31"), policy(5, "C", "2023-01-31")],
        *[insured(4, " "), insured(5, " ")],
        policy(6, "D", "2022-01-15", "2023-01-15", None),
        policy(7, "D", "2023-01-15", product=None),
    ]
    expected = [("fine art", "2023-01-01", 2, 1, 0.5), (None, "2023-01-01", 1, 0, 0.0)]
    check("renewal_retention", book, expected)
