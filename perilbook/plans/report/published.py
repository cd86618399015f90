"""Publish the report from catalog tables and apply premium corrections to a published report."""

from os import PathLike, fspath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import sum_whole_amounts
from perilbook.functions.text import normalize_text
from perilbook.operators.joins import skew_join
from perilbook.operators.report import REPORT_COLUMNS, premium_block, report_rows
from perilbook.report_date import AsOf, dated
from perilbook.rules import DEFAULT_RULES, Rules
from perilbook.sources import Book, load_sources, sources_from_catalog
from perilbook.sources.book import read_stored_table, require_columns
from perilbook.sources.databases import (
    finish_publishing,
    publish_table,
    quote_identifier,
    read_catalog_table,
)
from perilbook.sources.sinks import export_report, store_table
from perilbook.sources.workspace import (
    complete_pending_swap,
    resolve_output_folder,
    scratch_scope,
)

_PREMIUM_COLUMNS = {"gross": "Gross_Policy_Premium", "net": "Net_Policy_Premium"}


@dated
def report_from_catalog(
    spark: SparkSession,
    policy_database: str,
    finance_database: str,
    asof: AsOf = None,
    table: str = "exposure_report",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the report as a catalog table, from the tables or views of two databases.

    The ledger and finance's book are read from ``finance_database``, the other fourteen relations
    from ``policy_database``. ``table`` may name its own database, and replaces an earlier one.

    Returns control totals per policy number, from the stored table. The premiums count once, while
    contents and flood limits are summed over all rows.
    """
    src = sources_from_catalog(spark, policy_database, finance_database)
    with scratch_scope():
        published_df = publish_table(report_rows(src, asof, rules), table)
    return published_df.groupBy(
        normalize_text("Policy_Number").alias("policy_key")
    ).agg(
        F.count("*").alias("report_rows"),
        F.count_distinct("location_ID").alias("locations"),
        *[
            F.max(column).alias(f"{premium_type}_premium")
            for premium_type, column in _PREMIUM_COLUMNS.items()
        ],
        sum_whole_amounts("Contents").alias("contents"),
        sum_whole_amounts("Flood_Limit").alias("flood_limit"),
    )


@dated
def report_premium_refresh(
    spark: SparkSession,
    book: Book,
    report: str | PathLike,
    asof: AsOf = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | PathLike | None = None,
) -> DataFrame:
    """Update a stored report's premiums for late-arriving entries and return the corrections.

    ``report`` is a directory path or, if it contains no slash, a catalog table name. ``asof`` is
    its report date. Only the ledger is read from ``book``: limits and properties are not versioned,
    so rebuilding the report would also change their previously delivered values.

    The corrections are written to ``premium_corrections`` first, and the report is then fully
    overwritten, so an interrupted refresh is safe to retry. If there are no corrections, the
    report is left untouched.
    """
    premiums_df = premium_block(load_sources(spark, book), asof, rules)
    report = (
        fspath(report)
        if "/" in fspath(report)
        else finish_publishing(spark, fspath(report))
    )
    report_df = _read_report(spark, report)
    corrections_df = store_table(
        premium_corrections(report_df, premiums_df),
        resolve_output_folder(spark, output_dir),
        "premium_corrections",
    )
    if not corrections_df.isEmpty():
        _overwrite_report(with_corrected_premiums(report_df, corrections_df), report)
    return corrections_df


def premium_corrections(report: DataFrame, premiums_df: DataFrame) -> DataFrame:
    """Return the policy numbers with any report row whose premiums differ from ``premiums_df``.

    A policy number with no ledger entries has null premiums. The comparison is null-safe.
    """
    premium_struct = F.struct(*_PREMIUM_COLUMNS.values())
    premium_ranges_df = report.groupBy(
        normalize_text("Policy_Number").alias("policy_key")
    ).agg(
        F.count("*").alias("report_rows"),
        F.min(premium_struct).alias("least"),
        F.max(premium_struct).alias("greatest"),
    )
    diff_columns = [
        value.alias(f"{premium_type}_{suffix}")
        for premium_type, column in _PREMIUM_COLUMNS.items()
        for suffix, value in {
            "before": F.col("greatest")[column],
            "after": F.col(column),
        }.items()
    ]
    return (
        premium_ranges_df.join(premiums_df, "policy_key", "left")
        .where(
            (F.col("least") != premium_struct) | (F.col("greatest") != premium_struct)
        )
        .select("policy_key", "report_rows", *diff_columns)
    )


def with_corrected_premiums(report: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return the report with updated premiums for the policy numbers in ``corrections_df``."""

    def resolve_premium(premium_type: str) -> Column:
        is_corrected = F.col("report_rows").isNotNull()
        return F.when(is_corrected, F.col(f"{premium_type}_after")).otherwise(
            F.col(_PREMIUM_COLUMNS[premium_type])
        )

    keyed_df = report.withColumn("policy_key", normalize_text("Policy_Number"))
    return (
        skew_join(keyed_df, corrections_df, "policy_key", "left")
        .withColumns(
            {
                column: resolve_premium(premium_type)
                for premium_type, column in _PREMIUM_COLUMNS.items()
            }
        )
        .select(*report.columns)
    )


def _read_report(spark: SparkSession, report: str) -> DataFrame:
    if "/" not in report:
        return require_columns(
            read_catalog_table(spark, report), report, REPORT_COLUMNS
        )
    complete_pending_swap(spark, report)
    return read_stored_table(spark, report, REPORT_COLUMNS)


def _overwrite_report(df: DataFrame, report: str) -> None:
    if "/" not in report:
        publish_table(df, report)
        return
    export_report(df, report, replace=True)
    # ``publish_report`` may have registered this directory as a table; refresh its cached metadata.
    catalog = df.sparkSession.catalog
    table_name = report.rstrip("/").rpartition("/")[2]
    if table_name.isidentifier() and catalog.tableExists(quote_identifier(table_name)):
        catalog.refreshTable(quote_identifier(table_name))
