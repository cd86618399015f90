"""Tests for the report's invariants, query plan, and output tables and files."""

import random
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from perilbook import SourceError, exposure_report
from perilbook.functions.text import normalize_text
from perilbook.operators.report import REPORT_COLUMNS
from perilbook.plans.quality.reconciliation import report_differences
from perilbook.plans.report import history
from perilbook.plans.report.history import HISTORY_TABLE, exposure_report_history
from perilbook.plans.report.monthly import (
    deliver_report,
    exposure_staging_table,
    publish_report,
    report_from_staging,
    staging_rows,
)
from perilbook.plans.report.unattended import current_month_run
from perilbook.plans.steps.assembly import report_layout
from perilbook.plans.steps.locations import contents_fallback, location_spine
from perilbook.plans.steps.policies import collapse_insureds
from perilbook.report_date import get_current_month_start
from perilbook.sources.sinks import stage_table
from perilbook.specifications import specification
from tests.books import generate_messy_tables, write_book
from tests.compare import assert_matches_sql, assert_same_rows, query, rows

REPORT_SQL = specification("exposure_report")
MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))


def build_report_sql(asof: date) -> str:
    return REPORT_SQL.replace("2024-06-01", asof.isoformat())


def files(directory: Path) -> set[str]:
    return {path.name for path in directory.glob("*.parquet")}


def test_rows_are_sorted_by_policy_number_and_location(spark, messy_book):
    sort_keys = [
        (
            row.Policy_Number.rstrip(" ").lower(),
            row.Location_Number or 0,
            row.location_ID or 0,
        )
        for row in exposure_report(spark, messy_book).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_report_ignores_input_order_duplicates_and_post_cutoff_bookings(
    spark, messy_book, tmp_path
):
    keyed_tables = (
        "insurance_policy",
        "policy_risk_location",
        "policy_coverage_part",
        "code_list",
    )
    tables = dict(generate_messy_tables(seed=1))
    late_entries = [
        (row[0], 5, "2024-06-01 00:00:01", "bus", "premium", None)
        for row in tables["v_bus"]
    ]
    for name, table in tables.items():
        extra_rows = (
            late_entries
            if name == "fact_prem"
            else [] if name in keyed_tables else table
        )
        tables[name] = random.Random(0).sample(
            [*table, *extra_rows], len(table) + len(extra_rows)
        )
    assert_matches_sql(
        exposure_report(spark, write_book(tmp_path, tables)), messy_book, REPORT_SQL
    )


def test_plan_avoids_slow_operators_and_scans_large_tables_once(
    spark, sample_book, capsys
):
    exposure_report(spark, sample_book).explain("formatted")
    plan = capsys.readouterr().out
    for slow_operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert slow_operator not in plan
    assert plan.count("fact_prem.parquet") == plan.count("custom_property.parquet") == 1
    assert "LessThanOrEqual(d_book" in plan and "d_load" not in plan


def test_insured_and_contents_steps_match_report(spark, messy_book):
    report_df = exposure_report(spark, messy_book).withColumn(
        "policy_key", normalize_text("Policy_Number")
    )
    insureds_df = collapse_insureds(spark, messy_book).join(
        report_df, "policy_key", "left_semi"
    )
    contents_df = contents_fallback(spark, messy_book).drop("typed_contents")
    for step_df in (insureds_df, contents_df):
        assert set(rows(step_df)) == set(rows(report_df.select(step_df.columns)))


def test_spine_has_one_row_per_policy_without_locations(spark, tmp_path):
    policies = [(n, f"A-{n % 2}", None, None, None, None, None) for n in range(4)]
    assert (
        location_spine(
            spark, write_book(tmp_path, {"insurance_policy": policies})
        ).count()
        == 4
    )


def test_report_builds_from_staging_table_without_sources(spark, messy_book, tmp_path):
    exposure_staging_table(spark, messy_book, MAY, output_dir=tmp_path)
    for _ in range(2):
        staging_path = tmp_path / "exposure_staging"
        report_from_staging(spark, None, MAY, output_dir=tmp_path, staging=staging_path)
        stored_df = spark.read.parquet(str(tmp_path / "exposure_report"))
        assert_matches_sql(stored_df, messy_book, build_report_sql(MAY))
    with pytest.raises(SourceError, match="lacks the columns Insured_Name"):
        report_from_staging(spark, None, staging=f"{messy_book}/v_bus.parquet")


def test_current_month_run_writes_four_tables_as_of_month_start(
    spark, messy_book, tmp_path
):
    totals = rows(current_month_run(spark, messy_book, output_dir=tmp_path))
    month = get_current_month_start(spark)
    expected = []
    for name, key_col, premium_col in (
        ("location_schedule", "policy_number", "NULL"),
        ("net_premium", "policy_key", "gross_policy_premium"),
        ("policies_in_force", "policy_number", "NULL"),
        ("exposure_report", "Policy_Number", "Gross_Policy_Premium"),
    ):
        sql = specification(name).replace("2024-06-01", month.isoformat())
        row_count = assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)), messy_book, sql
        )
        policies_sql = f"SELECT DISTINCT lower(rtrim({key_col}, ' ')) k, {premium_col} p FROM ({sql})"
        (policy_totals,) = query(
            messy_book, f"SELECT count(k), sum(p) FROM ({policies_sql})"
        )
        expected.append((name, month, row_count, *policy_totals))
    assert_same_rows(totals, expected)


def test_differences_between_two_months(spark, messy_book):
    rows_by_key = defaultdict(lambda: ([], []))
    for side, month in enumerate((MAY, JUNE)):
        for row in query(messy_book, build_report_sql(month)):
            rows_by_key[row[0].rstrip(" ").lower(), row[7]][side].append(row)
    expected = []
    for key, (before, after) in rows_by_key.items():
        if Counter(before) != Counter(after):
            column_values = zip(REPORT_COLUMNS, zip(*before), zip(*after))
            diff_columns = ",".join(
                name for name, old, new in column_values if set(old) != set(new)
            )
            change_type = (
                "changed" if before and after else "added" if after else "dropped"
            )
            changed_columns = diff_columns if change_type == "changed" else None
            expected.append(
                (*key, change_type, len(before), len(after), changed_columns)
            )
    assert {row[2] for row in expected} == {"added", "dropped", "changed"}
    assert_same_rows(rows(report_differences(spark, messy_book)), expected)


def test_stored_report_diff_detects_swapped_values_and_duplicate_rows(spark, tmp_path):
    def write_report(name: str, *records: tuple) -> str:
        columns = dict(zip(("location_ID", "Street", "City"), zip(*records)))
        table = pa.table(
            {c: columns.get(c, ["A-1 "] * len(records)) for c in REPORT_COLUMNS}
        )
        pq.write_table(table, tmp_path / name)
        return str(tmp_path / name)

    unchanged = (3, "a", None)
    duplicate = (None, "a", "x")
    before = write_report(
        "old", (1, "a", "x"), (1, "b", "y"), (2, "a", None), unchanged, duplicate
    )
    after = write_report(
        "new",
        unchanged,
        (1, "a", "y"),
        (1, "b", "x"),
        (2, "A", ""),
        duplicate,
        duplicate,
    )
    assert_same_rows(
        rows(report_differences(spark, None, before=before, after=after)),
        [
            ("a-1", None, "changed", 1, 2, ""),
            ("a-1", 1, "changed", 2, 2, ""),
            ("a-1", 2, "changed", 1, 1, "Street,City"),
        ],
    )
    assert rows(report_differences(spark, None, before=after, after=after)) == []


def test_staged_table_survives_failed_overwrite_and_can_be_rebuilt_from_itself(
    spark, tmp_path
):
    stage_table(spark.range(5), "numbers", tmp_path)
    failing_df = spark.range(9).where("assert_true(id < 8, 'made-up failure') IS NULL")
    with pytest.raises(Exception, match="made-up failure"):
        stage_table(failing_df, "numbers", tmp_path)
    assert spark.table("numbers").count() == 5
    stage_table(spark.table("numbers").where("id > 2"), "numbers", tmp_path)
    assert_same_rows(rows(spark.table("numbers")), [(3,), (4,)])


def test_unsorted_layout_matches_report(spark, messy_book):
    assert_matches_sql(report_layout(spark, messy_book), messy_book, REPORT_SQL)


def test_staging_rows_match_spec_without_being_written(spark, messy_book):
    staging_df = staging_rows(spark, messy_book)
    assert_matches_sql(staging_df, messy_book, specification("exposure_staging_table"))


def test_delivered_csv_round_trips(spark, messy_book, tmp_path):
    delivered_df = deliver_report(spark, messy_book, output_dir=tmp_path)
    assert_matches_sql(delivered_df, messy_book, REPORT_SQL)
    assert list(tmp_path.glob("exposure_report_2024-06-01.csv/*.csv"))


def test_published_report_can_be_queried_by_name(spark, messy_book):
    publish_report(spark, messy_book, name="june_report")
    assert_matches_sql(spark.sql("SELECT * FROM june_report"), messy_book, REPORT_SQL)


def test_staging_overwrites_existing_and_partially_written_tables(
    spark, messy_book, empty_book, tmp_path
):
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "exposure_staging" / "part-00000.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("half a file")
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not the job's")

    exposure_staging_table(spark, messy_book, output_dir=tmp_path)
    staging_df = spark.table("exposure_staging")
    assert_matches_sql(staging_df, messy_book, specification("exposure_staging_table"))

    assert exposure_staging_table(spark, empty_book, output_dir=tmp_path).count() == 0
    assert unrelated_file.exists()


def test_history_resumes_after_interruption_and_reruns_single_months(
    spark, messy_book, empty_book, tmp_path, monkeypatch
):
    table_path = tmp_path / HISTORY_TABLE
    may_partition = table_path / f"as_of_date={MAY}"
    june_partition = table_path / f"as_of_date={JUNE}"
    original_store_table = history.store_table

    def interrupt_june_write(df, folder, name):
        if name != june_partition.name:
            return original_store_table(df, folder, name)
        june_partition.mkdir(parents=True)
        # Simulate a partial file left by the interrupted write.
        (june_partition / "part-00000.parquet").write_text("half a file")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history, "store_table", interrupt_june_write)
        exposure_report_history(spark, messy_book, MAY, JULY, output_dir=tmp_path)
    may_files = files(may_partition)

    totals = rows(
        exposure_report_history(spark, messy_book, MAY, JULY, output_dir=tmp_path)
    )
    assert files(may_partition) == may_files
    history_df = spark.read.parquet(str(table_path))
    expected_totals = []
    for month in (MAY, JUNE, JULY):
        report_df = history_df.where(history_df.as_of_date == month).drop("as_of_date")
        assert_matches_sql(report_df, messy_book, build_report_sql(month))
        expected_totals += query(
            messy_book,
            f"""WITH r AS (SELECT *, lower(rtrim(Policy_Number, ' ')) k FROM ({build_report_sql(month)}))
                SELECT DATE '{month}', count(*), count(DISTINCT k), count(DISTINCT location_ID),
                       sum(Contents),
                       (SELECT sum(g) FROM (SELECT DISTINCT k, Gross_Policy_Premium g FROM r))
                FROM r""",
        )
    assert_same_rows(totals, expected_totals)

    rerun_df = exposure_report_history(
        spark, empty_book, JUNE, JUNE, output_dir=tmp_path, rerun=True
    )
    assert rows(rerun_df) == [(JUNE, 0, 0, 0, None, None)]
    assert files(may_partition) == may_files


def test_history_rejects_reversed_date_range(spark, messy_book):
    with pytest.raises(ValueError, match="after the last"):
        exposure_report_history(spark, messy_book, JULY, MAY)
