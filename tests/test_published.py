"""Tests for catalog reads and publishing, bucketed sources, and refreshing a stored report."""

from datetime import date
from uuid import uuid4

import pytest

from perilbook import (
    SourceError,
    exposure_report,
    load_sources,
    publish_sources,
    sources_from_catalog,
)
from perilbook.cli import main
from perilbook.operators.spine import find_skewed_locations
from perilbook.plans.report.blocks import location_schedule
from perilbook.plans.report.monthly import publish_report, staging_rows
from perilbook.plans.report.published import report_from_catalog, report_premium_refresh
from perilbook.sources import RELATIONS, databases, workspace
from perilbook.sources.databases import publish_table
from perilbook.sources.schemas import FINANCE_TABLES
from perilbook.specifications import specification
from tests.books import generate_messy_tables, write_book, write_table
from tests.compare import assert_matches_sql, assert_same_rows, query, rows
from tests.plans import get_executed_steps

REPORT_SQL = specification("exposure_report")
PREMIUMS_SQL = f"""
    SELECT lower(rtrim(Policy_Number, ' ')), count(*), Gross_Policy_Premium, Net_Policy_Premium
    FROM ({REPORT_SQL}) GROUP BY ALL"""


def create_database(spark) -> str:
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    """Write the messy book with one policy per insured record and one skewed location."""
    tables = dict(generate_messy_tables(seed=1))
    tables["policy_insured"] = [
        (n, *row[1:]) for n, row in enumerate(tables["policy_insured"])
    ]
    book_dir = write_book(tmp_path_factory.mktemp("book"), tables)
    ((skewed_id,),) = query(book_dir, f"SELECT min(location_ID) FROM ({REPORT_SQL})")
    addresses = [
        (skewed_id, f"{n % 50} Quay Road", None, "Åre", "NY", "1", "US")
        for n in range(400)
    ]
    tables["postal_address"] += addresses
    return write_book(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(scope="module")
def bucketed(spark, book) -> tuple[str, str]:
    policy_db = create_database(spark)
    finance_db = create_database(spark)
    publish_sources(
        load_sources(spark, book), policy_db, finance_db, location_buckets=4
    )
    return policy_db, finance_db


@pytest.fixture
def views(spark, bucketed) -> str:
    """Create a database that exposes every source relation as a view."""
    database = create_database(spark)
    for name in RELATIONS:
        source_db = bucketed[name in FINANCE_TABLES]
        spark.sql(f"CREATE VIEW {database}.{name} AS FROM {source_db}.{name}")
    return database


def test_report_publishes_from_views_and_rerun_reads_latest_data(
    spark, book, views, tmp_path
):
    finance_db = create_database(spark)
    for name in FINANCE_TABLES:
        write_table(tmp_path / name / "0.parquet", name, [])
        spark.catalog.createTable(f"{finance_db}.{name}", str(tmp_path / name))
    # Tables with the same name outside the source databases must not be read.
    spark.range(3).createOrReplaceTempView("policy_limit")
    table = f"{finance_db}.report"
    totals_df = report_from_catalog(spark, views, finance_db, table=table)
    assert {row.gross_premium for row in totals_df.collect()} == {None}

    for name in FINANCE_TABLES:
        write_table(
            tmp_path / name / "1.parquet", name, generate_messy_tables(seed=1)[name]
        )
    totals_df = report_from_catalog(spark, views, finance_db, table=table)
    assert_matches_sql(spark.table(table), book, REPORT_SQL)
    expected_sql = f"""
        SELECT lower(rtrim(Policy_Number, ' ')), count(*), count(DISTINCT location_ID),
               Gross_Policy_Premium, Net_Policy_Premium, sum(Contents), sum(Flood_Limit)
        FROM ({REPORT_SQL}) GROUP BY ALL"""
    assert_same_rows(rows(totals_df), query(book, expected_sql))


def test_error_names_missing_database_table_or_column(spark, views, capsys):
    with pytest.raises(SourceError, match="database nowhere is missing"):
        sources_from_catalog(spark, views, "nowhere")
    finance_db = create_database(spark)
    spark.sql(f"CREATE VIEW {finance_db}.fact_prem AS FROM {views}.fact_prem")
    with pytest.raises(SourceError, match=f"table {finance_db}.v_bus is missing"):
        sources_from_catalog(spark, views, finance_db)
    spark.sql(f"CREATE VIEW {finance_db}.v_bus AS SELECT 'A-1' AS number")
    assert main(["report_from_catalog", views, finance_db]) == 1
    assert "table v_bus: column policy_number is missing" in capsys.readouterr().err
    assert main(["net_premium", views, "--finance-database", views]) == 0


def test_publish_table_retains_previous_version_even_if_write_fails(spark):
    database = create_database(spark)
    table = f"{database}.numbers"
    spark.range(5).write.saveAsTable(table)
    failing_df = spark.range(9).where("assert_true(id < 8, 'made-up failure') IS NULL")
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(failing_df, table)
    assert publish_table(spark.table(table).where("id > 2"), table).count() == 2
    table_names = [
        t.name for t in spark.catalog.listTables(database) if not t.isTemporary
    ]
    assert sorted(
        spark.table(f"{database}.{name}").count() for name in table_names
    ) == [2, 5]
    with pytest.raises(ValueError, match="not a table name"):
        publish_table(spark.range(1), f"{database}.a/b")


@pytest.mark.parametrize(
    "job, statement",
    [
        (exposure_report, "exposure_report"),
        (staging_rows, "exposure_staging_table"),
        (location_schedule, "location_schedule"),
    ],
)
def test_bucketed_detail_tables_join_without_shuffle_except_for_skewed_location(
    spark, book, bucketed, settings, job, statement
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    src = sources_from_catalog(spark, *bucketed)
    assert src.location_buckets == 4 and len(find_skewed_locations(src)) == 1
    result_df = job(spark, src)
    assert_matches_sql(result_df, book, specification(statement))

    scans = [
        step for step in get_executed_steps(result_df) if "Bucketed: true" in step.text
    ]
    assert {"address", "policy_risk_location_building"} <= {
        s.name.split(".")[-1] for s in scans
    }
    for scan in scans:
        boundary_ops = ("Exchange", "SortMergeJoin", "ShuffledHashJoin")
        assert (
            next(step.name for step in scan.consumers if step.name in boundary_ops)
            != "Exchange"
        )


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Return the path of a report built from a stale ledger and its premiums by policy number."""
    tables = dict(generate_messy_tables(seed=1))
    policy_numbers = {row[1] for row in tables["insurance_policy"]}
    stale_entries = [
        (number, 0, "2020-01-01", "bus", "premium", None) for number in policy_numbers
    ]
    tables["fact_prem"] = [*tables["fact_prem"][200:], *stale_entries]
    output_dir = tmp_path_factory.mktemp("delivered")
    stale_book = write_book(output_dir, tables)
    publish_report(spark, stale_book, output_dir=output_dir, name="as_delivered")
    return str(output_dir / "as_delivered"), query(stale_book, PREMIUMS_SQL)


@pytest.fixture
def ledger_only(tmp_path) -> str:
    ledger = generate_messy_tables(seed=1)["fact_prem"]
    write_table(tmp_path / "finance" / "fact_prem.parquet", "fact_prem", ledger)
    return str(tmp_path / "finance")


def test_premium_refresh_returns_corrections_and_is_idempotent(
    spark, messy_book, delivered, ledger_only, tmp_path
):
    report_path = tmp_path / "june"
    spark.read.parquet(delivered[0]).write.parquet(str(report_path))
    spark.read.parquet(str(report_path)).createOrReplaceTempView("june")
    current_premiums = {
        key: premiums for key, _, *premiums in query(messy_book, PREMIUMS_SQL)
    }
    expected = [
        (key, count, gross, current_premiums[key][0], net, current_premiums[key][1])
        for key, count, gross, net in delivered[1]
        if [gross, net] != current_premiums[key]
    ]
    assert any(row[2:4] == (0, None) for row in expected) and len(expected) < len(
        current_premiums
    )

    assert_same_rows(
        rows(report_premium_refresh(spark, ledger_only, report_path)), expected
    )
    assert_matches_sql(spark.table("june"), messy_book, REPORT_SQL)
    files = set(report_path.iterdir())
    assert rows(report_premium_refresh(spark, ledger_only, report_path)) == []
    assert set(report_path.iterdir()) == files
    assert (
        rows(report_premium_refresh(spark, ledger_only, report_path, date(2024, 12, 2)))
        != []
    )


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog table"])
def test_premium_refresh_recovers_from_interrupted_swap(
    spark, messy_book, delivered, ledger_only, tmp_path, monkeypatch, in_catalog
):
    writer = spark.read.parquet(delivered[0]).write
    if in_catalog:
        report, module, func_name = (
            f"{create_database(spark)}.june",
            databases,
            "_rename",
        )
        writer.saveAsTable(report)
    else:
        report, module, func_name = str(tmp_path / "june"), workspace, "_move"
        writer.parquet(report)
    original_rename = getattr(module, func_name)

    def interrupt_final_rename(context, source, target):
        if str(target) in ("june", report):
            raise InterruptedError
        original_rename(context, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, func_name, interrupt_final_rename)
        report_premium_refresh(spark, ledger_only, report)
    report_premium_refresh(spark, ledger_only, report)
    refreshed_df = spark.table(report) if in_catalog else spark.read.parquet(report)
    assert_matches_sql(refreshed_df, messy_book, REPORT_SQL)
