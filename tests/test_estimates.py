"""Check sketch-based estimates, audit sampling and premium allocation against exact results."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from perilbook import sources_from_relations
from perilbook.plans.exposure.concentrations import (
    QUANTILES,
    approx_contents_quantiles,
    approx_crowded_addresses,
)
from perilbook.plans.premium.earning import (
    location_premium_allocation,
    premium_by_state,
)
from perilbook.plans.quality.ledger_audits import (
    approx_booked_policies,
    ledger_audit_sample,
)
from perilbook.specifications import specification
from tests.books import write_book
from tests.compare import assert_same_rows, query, rows


@pytest.fixture(params=["messy_book", "sample_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("one_block", ["true", "false"])
def test_allocations_are_proportional_and_sum_to_gross_premium(
    spark, book, settings, one_block
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": one_block})
    weights_by_policy = defaultdict(dict)
    for policy_key, gross, location_id, contents in query(
        book,
        f"""SELECT policy_key, booked_premium, location_id, greatest(contents, 0)
            FROM ({specification("live_locations")})
            JOIN ({specification("gross_premiums")}) USING (policy_key)
            WHERE booked_premium IS NOT NULL""",
    ):
        weights_by_policy[policy_key, gross][location_id] = int(contents)

    result = location_premium_allocation(spark, book).collect()
    allocations = {row.location_id: row for row in result}
    assert len(result) == sum(map(len, weights_by_policy.values())) > 0
    for (policy_key, gross), weights in weights_by_policy.items():
        weights = weights if any(weights.values()) else dict.fromkeys(weights, 1)
        assert (
            sum(allocations[location_id].allocated_premium for location_id in weights)
            == gross
        )
        for location_id, weight in weights.items():
            row, exact = allocations[location_id], Fraction(gross) * weight / sum(
                weights.values()
            )
            assert (row.policy_key, row.weight) == (policy_key, weight)
            assert abs(Fraction(row.allocated_premium) - exact) < Fraction(1, 10000)


def test_premium_by_state_counts_every_allocation_once(spark, messy_book):
    states_sql = f"FROM ({specification('location_states')}) WHERE state <> ''"
    state_rows = query(
        messy_book, f"{states_sql} ORDER BY state DESC, country DESC NULLS LAST"
    )
    state_by_location = {
        location_id: (country, state) for location_id, country, state in state_rows
    }
    allocations_by_state = defaultdict(list)
    for location_id, policy_key, _, premium in rows(
        location_premium_allocation(spark, messy_book)
    ):
        allocations_by_state[state_by_location.get(location_id, (None, None))].append(
            (policy_key, premium)
        )
    expected = [
        (
            *state,
            len(dict(allocations)),
            len(allocations),
            sum(premium for _, premium in allocations),
        )
        for state, allocations in allocations_by_state.items()
    ]
    assert_same_rows(rows(premium_by_state(spark, messy_book)), expected)


def test_approx_booked_policy_counts_are_within_tolerance(spark, book):
    exact = query(
        book,
        """SELECT lower(rtrim(data_source, ' ')) s, date_trunc('month', d_book)::DATE m,
                  count(*), count(DISTINCT lower(rtrim(pol_num, ' ')))
           FROM fact_prem WHERE pol_num IS NOT NULL AND d_book IS NOT NULL
           GROUP BY s, ROLLUP (m)""",
    )
    result = rows(approx_booked_policies(spark, book))
    assert_same_rows([row[:3] for row in result], [row[:3] for row in exact])
    estimates = {row[:2]: row[3] for row in result}
    for source, month, _, policy_count in exact:
        assert abs(estimates[source, month] - policy_count) <= max(
            2, 0.03 * policy_count
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, book):
    live_sql = specification("live_locations")
    exact = dict(
        query(
            book,
            f"SELECT product, list(contents) FROM ({live_sql}) WHERE contents > 0 GROUP BY ALL",
        )
    )
    result = approx_contents_quantiles(spark, book).collect()
    assert {row.product: row.locations for row in result} == {
        p: len(v) for p, v in exact.items()
    }
    for row in result:
        values = exact[row.product]
        for name, rank in QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (rank + 0.001) * len(
                values
            )
            assert sum(value <= row[name] for value in values) >= (rank - 0.001) * len(
                values
            )


def test_finds_heavy_hitter_address_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    streets = [f"{number} Long Road" for number in range(30_000)]
    streets[::1000] = ["1 Depot  ROAD", "1 depot road"] * 15
    streets[1::1100] = ["2 Almost Road"] * 28
    addresses = [(None, street, None, None, None, "1 A", None) for street in streets]
    heavy_hitters_df = approx_crowded_addresses(
        spark, write_book(tmp_path, {"postal_address": addresses})
    )
    assert rows(heavy_hitters_df) == [("1depotroad", "1a", 30, 30_000)]


def test_audit_sample_probability_is_proportional_to_amount(spark, book):
    population = Counter(
        query(
            book,
            f"""SELECT pol_num, amt, d_book FROM ({specification("ledger_entries")})
                WHERE entry_type = 'premium' AND amt <> 0 AND d_book <= TIMESTAMP '2024-06-01'""",
        )
    )
    total = sum(abs(entry[1]) * frequency for entry, frequency in population.items())
    inclusion_prob = {
        entry: min(1.0, float(abs(entry[1]) * 1000 / total)) for entry in population
    }

    sample = rows(ledger_audit_sample(spark, book))
    sample_counts = Counter(row[:3] for row in sample)
    assert sample_counts <= population
    assert all(math.isclose(row[3], inclusion_prob[row[:3]]) for row in sample)
    assert all(
        sample_counts[entry] == frequency
        for entry, frequency in population.items()
        if inclusion_prob[entry] == 1
    )
    for year in {entry[2].year for entry in population}:
        expected = sum(
            inclusion_prob[entry]
            for entry in population.elements()
            if entry[2].year == year
        )
        count = sum(row[2].year == year for row in sample)
        assert abs(count - expected) <= 4 * math.sqrt(expected) + 1


def test_audit_sample_draws_duplicates_independently_without_shuffle(
    spark, tmp_path, settings
):
    entries = [("A-1", 10, "2024-01-01", "bus", "premium", None)] * 1000
    entries += [
        (f"B-{n}", -10, "2024-01-01", "bus", "premium", None) for n in range(3000)
    ]
    book, book_copy = (
        write_book(tmp_path / name, {"fact_prem": entries}) for name in ("a", "b")
    )
    sample_df = ledger_audit_sample(spark, book)
    sampled_rows = rows(sample_df)
    assert abs(
        sum(row[1] == Decimal(10) for row in sampled_rows) - 250
    ) < 3 * math.sqrt(250)
    assert (
        "hashpartitioning"
        not in sample_df._jdf.queryExecution().executedPlan().toString()
    )

    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    assert_same_rows(rows(ledger_audit_sample(spark, book_copy)), sampled_rows)
    ledger_df = spark.read.parquet(f"{book}/fact_prem.parquet")
    ledger_df = spark.createDataFrame(rows(ledger_df), ledger_df.schema)
    in_memory_sources = sources_from_relations({"fact_prem": ledger_df})
    assert abs(ledger_audit_sample(spark, in_memory_sources).count() - 1000) < 100
