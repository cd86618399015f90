"""Pipeline steps that select policies and derive their parties, limits and deductibles."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.operators import columns, coverage, filters, policies, report
from perilbook.report_date import AsOf, dated
from perilbook.rules import DEDUCTIBLE_LABELS, DEFAULT_RULES
from perilbook.sources import Book, load_sources


def term_dates(spark: SparkSession, book: Book) -> DataFrame:
    """Return each policy's effective and expiration timestamps truncated to dates."""
    terms_df = columns.truncate_term_dates(load_sources(spark, book).policy)
    return terms_df.select(
        "policy_id", "policy_number", "effective_date", "expiration_date"
    )


@dated
def in_force(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return the policies in force on the report date."""
    return filters.filter_in_force(term_dates(spark, book), asof)


def exclude_products(spark: SparkSession, book: Book) -> DataFrame:
    """Return the policies whose product is not excluded from the report."""
    src = load_sources(spark, book)
    policies_df = policies.with_product(src.policy, src, folded=False)
    return filters.exclude_products(policies_df).select(
        "policy_id", "policy_number", "product"
    )


def underwriter_name(spark: SparkSession, book: Book) -> DataFrame:
    """Return each policy's underwriter name, formatted for the report."""
    src = load_sources(spark, book)
    return policies.with_underwriter(src.policy, src).select("policy_id", "underwriter")


def policy_parties(spark: SparkSession, book: Book) -> DataFrame:
    """Return each policy's insured name, product and underwriter."""
    src = load_sources(spark, book)
    parties_df = policies.with_policy_parties(src.policy, src)
    return parties_df.select(
        "policy_id", "policy_number", "insured_name", "product", "underwriter"
    )


@dated
def collapse_insureds(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Deduplicate insureds to one reported name per policy number and set of policy details."""
    src = load_sources(spark, book)
    return coverage.get_policy_details(
        report.get_reportable_policies(src, asof, asof, DEFAULT_RULES), src
    )


def policy_limits(spark: SparkSession, book: Book) -> DataFrame:
    """Return all defined limits for each policy."""
    src = load_sources(spark, book)
    limits_df = coverage.get_policy_limits(src).join(src.policy, "policy_id")
    return limits_df.select(
        "policy_id",
        "policy_number",
        "policy_coverage_part_id",
        "definition",
        "description",
        "amount",
        "full_quota_amount",
        "is_not_covered",
    )


def quota_limits(spark: SparkSession, book: Book) -> DataFrame:
    """Return the limits used to compute the insurer's quota share."""
    limits_df = coverage.get_quota_limits(load_sources(spark, book))
    return limits_df.select("policy_id", "policy_key", "amount", "full_quota_amount")


def match_labels(
    spark: SparkSession, book: Book, peril: str = "eq_deductible"
) -> DataFrame:
    """Return the deductibles whose description matches a peril's labels (default: earthquake)."""
    deductibles_df = load_sources(spark, book).policy_deductible_sir
    return filters.filter_by_labels(
        deductibles_df, "description", DEDUCTIBLE_LABELS[peril]
    )


def covered_deductibles(spark: SparkSession, book: Book) -> DataFrame:
    """Return deductibles whose coverage part has a limit, flagged if any such limit is defined."""
    return coverage.get_covered_deductibles(load_sources(spark, book)).select(
        "policy_key",
        "policy_coverage_part_id",
        "description",
        "amount",
        "has_defined_limit",
    )


def flood_eligible_policies(spark: SparkSession, book: Book) -> DataFrame:
    """Return the policies whose locations are eligible to report a flood limit."""
    return coverage.get_flood_eligible_policies(load_sources(spark, book))


def default_flags(spark: SparkSession, book: Book) -> DataFrame:
    """Return Terrorism and TRIA flags per policy number, defaulting to 'N' if no limit matches."""
    src = load_sources(spark, book)
    policy_keys_df = policies.numbered_policies(src).select("policy_key").distinct()
    flags_df = policy_keys_df.join(
        coverage.get_flag_combinations(src), "policy_key", "left"
    )
    return columns.fill_missing_flags(flags_df, list(coverage.FLAG_COLUMNS))
