"""Build the exposure report for a single date, either directly or from a staging table."""

from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import sum_whole_amounts
from perilbook.functions.text import normalize_text
from perilbook.operators import report, spine
from perilbook.operators.columns import round_amounts
from perilbook.operators.filters import (
    active_locations,
    is_in_term,
    is_reported_product,
)
from perilbook.operators.joins import union_all
from perilbook.operators.locations import printed_addresses, printed_buildings
from perilbook.operators.properties import AMOUNT_COLUMNS, stage_amounts
from perilbook.report_date import AsOf, dated
from perilbook.rules import DEFAULT_RULES, Rules
from perilbook.session import run_concurrently
from perilbook.sources import Book, Sources, load_sources
from perilbook.sources.book import read_stored_table
from perilbook.sources.sinks import export_report, read_export, stage_table, store_table
from perilbook.sources.workspace import join_path, resolve_output_folder, scratch_scope


@dated
def exposure_report(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the insured locations of in-force policies with limits, deductibles and premium.

    ``asof`` is the cutoff for policy terms, ledger bookings and location removals, and defaults to
    the first day of the current month. Limits, deductibles and properties are not versioned, so a
    report for a past date shows their current values.

    A location can have multiple rows, and policy-level amounts repeat on every row of the policy,
    so summing the rows double-counts. See ``report_fanout_audit`` and
    ``location_premium_allocation`` for handling both cases.

    The call materializes two small intermediate tables that the result reads from. They are kept
    until the caller's ``scratch_scope`` exits or, without one, until the application ends.
    """
    return report.report_rows(load_sources(spark, book), asof, rules, ordered=True)


@dated
def deliver_report(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | PathLike | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the report to files for finance and return the data read back from those files."""
    path = join_path(
        resolve_output_folder(spark, output_dir),
        f"exposure_report_{asof}.{file_format}",
    )
    with scratch_scope():
        report_df = exposure_report(spark, book, asof, rules)
        export_report(report_df, path, file_format, replace=True)
    return read_export(spark, path, report_df.schema, file_format)


@dated
def publish_report(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | PathLike | None = None,
    name: str = "exposure_report",
) -> DataFrame:
    """Save the report as a named table so it can be queried with SQL without recomputation."""
    src = load_sources(spark, book)
    folder = resolve_output_folder(spark, output_dir)
    with scratch_scope():
        return stage_table(report.report_rows(src, asof, rules), name, folder)


@dated
def staging_rows(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all policies, in force or not, with their active locations and raw measures.

    Unlike in the report, deductibles are not rounded, earthquake and windstorm limits remain
    strings, occupancy is not truncated, contents have no fallback, and each flood limit has its
    own row.

    The result is not materialized, but the policy limits and location amounts are, because each is
    used multiple times. They are kept until the caller's ``scratch_scope`` exits or, without one,
    until the application ends.
    """
    src = load_sources(spark, book).open()

    def build_location_details(part: spine.Part) -> spine.LocationDetails:
        raw_amounts_df, flood_limits_df = stage_amounts(part.src, rules.strict)

        def flood_limits(_: Sources) -> DataFrame:
            return flood_limits_df

        views = [printed_buildings, printed_addresses, flood_limits]
        view_conditions = {flood_limits: F.col("flood_eligible")}
        return spine.prepare_location_details(
            part, views, raw_amounts_df, only_where=view_conditions
        )

    def build_spine() -> DataFrame:
        active_df = active_locations(
            spine.build_location_rows(
                report.select_spine_policies(policy_coverage), src
            ),
            asof,
        )
        return spine.build_location_spine(active_df, location_details)

    policy_coverage, location_details, premiums_df = run_concurrently(
        spark,
        lambda: report.stored_cover(src),
        lambda: list(map(build_location_details, spine.split_skewed_locations(src))),
        lambda: report.premium_block(src, asof, rules),
    )
    build_policy_blocks = partial(
        report.number_blocks, policy_coverage, F.lit(True), premiums_df, src
    )
    exposure_df = report.assemble_exposure(
        *run_concurrently(spark, build_spine, build_policy_blocks), rules
    )
    staging_df = round_amounts(exposure_df, ["contents", "flood_limit"], rules.strict)
    return report.apply_report_layout(
        staging_df, rules.currency, report.STAGING_COLUMNS
    )


@dated
def exposure_staging_table(
    spark: SparkSession,
    book: Book,
    asof: AsOf = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | PathLike | None = None,
    name: str = "exposure_staging",
) -> DataFrame:
    """Rebuild the staging table of all policies as ``name`` and return the stored data.

    Overwrites any existing table of that name, including partial output from an interrupted run.
    """
    folder = resolve_output_folder(spark, output_dir)
    with scratch_scope():
        return stage_table(staging_rows(spark, book, asof, rules), name, folder)


@dated
def report_from_staging(
    spark: SparkSession,
    book: Book | None,
    asof: AsOf = None,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | PathLike | None = None,
    staging: str | PathLike | None = None,
) -> DataFrame:
    """Build and write the report from a staging table, and return control totals per product.

    ``staging`` is the path of a table staged as of the same date, which may have been manually
    corrected since. If it is given, ``book`` is not read; otherwise ``book`` is staged first.

    The totals are computed from the two stored tables. ``kept_rows`` counts the in-force staging
    rows of reportable products before they are merged. Amounts are summed over all report rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    if staging is None:
        staging_df = exposure_staging_table(spark, book, asof, rules, folder)
    else:
        staging_df = read_stored_table(spark, staging, report.STAGING_COLUMNS)
    with scratch_scope():
        report_df = store_table(
            report.build_report_from_staging(staging_df, asof, rules),
            folder,
            "exposure_report",
        )

    product = normalize_text("Product").alias("product")
    is_reportable = is_in_term(asof) & is_reported_product(rules.excluded_products)
    tagged_dfs = [
        staging_df.select(
            product, F.lit(True).alias("staged"), is_reportable.alias("kept")
        ),
        report_df.select(product, F.lit(False).alias("staged"), *AMOUNT_COLUMNS),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("product")
        .agg(
            F.count_if("staged").alias("staging_rows"),
            F.count_if("kept").alias("kept_rows"),
            F.count_if(~F.col("staged")).alias("report_rows"),
            *[sum_whole_amounts(name).alias(name) for name in AMOUNT_COLUMNS],
        )
    )
