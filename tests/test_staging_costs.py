"""Tests that staging minimizes shuffles of wide rows, since it processes the entire book."""

import pytest

from perilbook.operators import report
from perilbook.operators.bloom import WORDS_CONFIG_KEY
from perilbook.operators.joins import find_skewed_tables
from perilbook.plans.report.monthly import exposure_staging_table, staging_rows
from perilbook.sources import load_sources
from perilbook.specifications import STATEMENT_DATE, specification
from tests.books import CODES, write_book
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.plans import get_executed_steps


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_shuffle_row_counts(df, column: str) -> list[int]:
    """Return the row count of each shuffle that included ``column`` when ``df`` was collected."""
    shuffles = [step for step in get_executed_steps(df) if step.name == "Exchange"]
    matching_shuffles = [
        step for step in shuffles if column in list(step.node.schema().fieldNames())
    ]
    return [step.metric("shuffleRecordsWritten") for step in matching_shuffles]


def test_report_from_staging_avoids_shuffling_most_rows(spark, sample_book, tmp_path):
    staged_df = exposure_staging_table(spark, sample_book, output_dir=tmp_path)
    report_df = report.build_report_from_staging(staged_df, STATEMENT_DATE)
    count = assert_matches_sql(report_df, sample_book, specification("exposure_report"))
    assert 0 < sum(get_shuffle_row_counts(report_df, "street")) < 0.1 * count


def test_only_tables_with_hot_keys_are_flagged_as_skewed(spark):
    key_exprs = {
        "even": "id % 1000",
        "hot": "least(id, 2000)",
        "unkeyed": "if(id < 1000, id, NULL)",
    }
    tables = {
        name: spark.range(3000).selectExpr(f"{expr} AS id")
        for name, expr in key_exprs.items()
    }
    assert find_skewed_tables({**tables, "empty": spark.range(0)}, "id") == {"hot"}


def test_policy_is_not_reshuffled_per_coverage_part(spark, sample_book, monkeypatch):
    monkeypatch.setattr(report, "materialize", lambda df: df)
    src = load_sources(spark, sample_book)
    coverage_df = report.stored_cover(src)
    policy_count = src.policy.count()
    assert len(coverage_df.collect()) > 2 * policy_count
    assert max(get_shuffle_row_counts(coverage_df, "underwriter")) == policy_count


def test_detail_columns_are_shuffled_at_most_twice(spark, sample_book):
    staged_df = staging_rows(spark, sample_book)
    assert_matches_sql(staged_df, sample_book, specification("exposure_staging_table"))
    for column in (
        "street",
        "year_built",
        "flood_limit",
        "underwriter",
        "policy_deductible",
    ):
        assert 1 <= len(get_shuffle_row_counts(staged_df, column)) <= 2, column


def test_joining_skewed_and_unskewed_tables_keeps_all_row_combinations(spark, tmp_path):
    # Synthetic book. Policies 0 and 1 have many limits and flood limits; of the two, only 0 is in v_bus.
    ids = range(80)
    skewed_amounts = [
        *((n, 1) for n in ids),
        *((n % 2, 2 + n % 14) for n in range(400)),
    ]
    tables = {
        "code_list": CODES,
        "insurance_policy": [
            (n, f"A-{n}", "2024-01-01", "2025-01-01", 0, 1, 1) for n in ids
        ],
        "policy_risk_location": [(n, n, 1, None) for n in ids],
        "postal_address": [
            (n, f"{n} Elm St", None, "Fresno", "CA", None, "US") for n in ids
        ]
        * 2,
        "policy_risk_location_building": [(0, 1900 + n % 3, *[None] * 6) for n in ids],
        "custom_property": [
            (n, 3, str(amount)) for n, amount in skewed_amounts if n != 2
        ],
        "policy_coverage_part": [(n, n) for n in ids],
        "policy_limit": [
            *((n, 0, "Other", amount, None, False) for n, amount in skewed_amounts),
            *((n, 1, "Policy Limit", 1, 4, False) for n in ids[:-1]),
        ],
        "v_bus": [(f"A-{n}",) for n in ids[::2]],
    }
    book = write_book(tmp_path, tables)
    assert_matches_sql(
        staging_rows(spark, book), book, specification("exposure_staging_table")
    )


@pytest.mark.parametrize("words, most_moved", [(1 << 22, 10), (1, 1006)])
def test_merge_shuffles_only_possible_duplicates_and_handles_hash_collisions(
    spark, settings, words, most_moved
):
    settings({WORDS_CONFIG_KEY: str(words)})
    unique_rows = [(str(n), "x", n) for n in range(1000)]
    # Hashing skips nulls, so these two keys collide.
    colliding_rows = [("a", None, 1), (None, "a", 2)]
    duplicate_rows = [(None, None, 3), (None, None, None), ("b", "b", 4), ("b", "b", 5)]
    df = spark.createDataFrame(
        [*unique_rows, *colliding_rows, *duplicate_rows],
        "a string, b string, peril int",
    )
    merged_df = report.merge_peril_rows(df, ["peril"])
    assert_same_rows(
        rows(merged_df), [*unique_rows, *colliding_rows, (None, None, 3), ("b", "b", 5)]
    )
    assert sum(get_shuffle_row_counts(merged_df, "a")) <= most_moved
