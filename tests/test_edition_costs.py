"""Check that report snapshots for multiple dates share a single scan of the source tables."""

from collections import defaultdict
from datetime import date

from perilbook import Rules, load_sources
from perilbook.operators import report
from perilbook.plans.quality import reconciliation
from perilbook.plans.quality.reconciliation import report_differences
from perilbook.rules import DEFAULT_RULES
from perilbook.sources.workspace import materialize
from tests.books import CODES, generate_messy_tables, write_book
from tests.cases import entry, limit, location, part, policy, value
from tests.compare import assert_same_rows, rows


def write_small_book(directory, *table_rows) -> str:
    tables = defaultdict(list, code_list=CODES)
    for table, row in table_rows:
        tables[table].append(row)
    return write_book(directory, tables)


def make_covered_policy_rows(
    policy_id, policy_number, start="2024-01-01", end="2025-01-01", removed=None
) -> list:
    return [
        policy(policy_id, policy_number, start, end),
        location(policy_id, policy_id, removed),
        part(policy_id, policy_id),
        limit(policy_id, 9),
    ]


def test_comparing_two_months_scans_source_tables_once(spark, tmp_path, monkeypatch):
    book = write_small_book(
        tmp_path,
        *make_covered_policy_rows(1, "same"),
        *make_covered_policy_rows(2, "booked"),
        *make_covered_policy_rows(3, "new", start="2024-06-01"),
        *make_covered_policy_rows(4, "expired", end="2024-05-01"),
        *make_covered_policy_rows(5, "removed", removed="2024-06-01"),
        *make_covered_policy_rows(6, "between", "2024-05-02", "2024-05-31"),
        entry("same", 1, "2024-05-01"),
        entry("same", 1, "2024-06-01 00:00:01"),
        entry("same", 1, None),
        entry("booked", 1, "2024-05-01 00:00:01"),
        entry(None, 1, "2024-05-15"),
    )
    materialized_dfs = []
    for module in (report, reconciliation):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )

    assert_same_rows(
        rows(report_differences(spark, book)),
        [
            ("booked", 2, "changed", 1, 1, "Gross_Policy_Premium"),
            ("new", 3, "added", 0, 1, None),
            ("expired", 4, "dropped", 1, 0, None),
            ("removed", 5, "dropped", 1, 0, None),
        ],
    )
    input_files = [file for df in materialized_dfs for file in df.inputFiles()]
    for table in ("fact_prem", "custom_property", "policy_limit"):
        assert (
            sum(file.endswith(f"{table}.parquet") for file in input_files) == 1
        ), table


def test_snapshots_match_standalone_reports_with_nulls_and_duplicate_ids(
    spark, tmp_path
):
    tables = {
        name: [*table, *table[::3]]
        for name, table in generate_messy_tables(seed=1).items()
    }
    src = load_sources(spark, write_book(tmp_path, tables))
    asof_dates = date(2024, 5, 1), date(2024, 6, 15)
    for asof, snapshot_df in zip(
        asof_dates, report.build_report_snapshots(src, *asof_dates, DEFAULT_RULES)
    ):
        expected_df = report.report_rows(src, asof, DEFAULT_RULES)
        assert snapshot_df.dtypes == expected_df.dtypes and not snapshot_df.isEmpty()
        assert_same_rows(rows(snapshot_df), rows(expected_df))


def test_strict_comparison_ignores_invalid_amounts_outside_both_snapshots(
    spark, tmp_path
):
    policy_rows = make_covered_policy_rows(1, "between", "2024-05-02", "2024-05-31")
    book = write_small_book(tmp_path, *policy_rows, value(1, "TBD"))
    assert rows(report_differences(spark, book, rules=Rules(strict=True))) == []


def test_comparison_materializes_once_and_counts_null_keys_and_duplicates(
    spark, monkeypatch
):
    def make_snapshot(*records: tuple):
        df = spark.createDataFrame(
            records, "Policy_Number string, location_ID long, City string"
        )
        missing_columns = [
            name for name in report.REPORT_COLUMNS if name not in df.columns
        ]
        return df.selectExpr(
            "*", *[f"string(NULL) AS `{name}`" for name in missing_columns]
        )

    unchanged = ("same", 1, None)
    dropped = ("old", None, "x")
    added = (None, 2, None)
    before_df = make_snapshot(
        unchanged, dropped, dropped, (None, None, None), ("A", 3, "x"), ("a", 3, "x")
    )
    after_df = make_snapshot(unchanged, added, added, (None, None, ""), ("a ", 3, "x"))
    materialized_dfs = []
    monkeypatch.setattr(
        reconciliation,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    assert_same_rows(
        rows(reconciliation.compare_reports(before_df, after_df)),
        [
            ("old", None, "dropped", 2, 0, None),
            (None, 2, "added", 0, 2, None),
            (None, None, "changed", 1, 1, "City"),
            ("a", 3, "changed", 2, 1, "Policy_Number"),
        ],
    )
    assert len(materialized_dfs) == 1
