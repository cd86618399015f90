"""Jobs that return each component of the exposure report as a standalone DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import parse_whole_amount
from perilbook.functions.text import normalize_text
from perilbook.operators import coverage, locations, properties
from perilbook.operators.columns import personal_terror
from perilbook.operators.filters import (
    active_locations,
    exclude_products,
    filter_in_force,
)
from perilbook.operators.policies import (
    numbered_policies,
    with_policy_parties,
    policy_terms,
)
from perilbook.operators.report import premium_block
from perilbook.operators.spine import build_full_spine
from perilbook.report_date import AsOf, dated
from perilbook.rules import DEFAULT_RULES, FLOOD_LIMIT, Rules
from perilbook.sources import Book, load_sources

# Opening a table lists its files and reads a footer, so each job opens its inputs concurrently.
_LOCATION_RELATIONS = ("policy", "policy_risk_location")
_PROPERTY_RELATIONS = (
    *_LOCATION_RELATIONS,
    "custom_property",
    "custom_property_definition",
)
_LIMIT_RELATIONS = ("policy", "policy_coverage_part", "policy_limit")
_DEFINED_LIMIT_RELATIONS = (*_LIMIT_RELATIONS, "limit_definition")


@dated
def location_schedule(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each policy's active locations with address, building classes and terrorism flag.

    A location has one row per distinct combination of address and building. A policy with no
    locations has one row with null location columns; a policy whose locations were all removed is
    dropped.
    """
    src = load_sources(spark, book).open(
        [*_LOCATION_RELATIONS, "address", "policy_risk_location_building"]
    )
    spine_df = build_full_spine(
        src, [locations.printed_buildings, locations.printed_addresses]
    )
    return personal_terror(
        active_locations(spine_df, asof), rules.personal_terror_prefixes
    ).select(
        "policy_number",
        "location_number",
        "location_id",
        *locations.ADDRESS_COLUMNS,
        *locations.BUILDING_COLUMNS,
        "personal_terror",
    )


def policy_details(spark: SparkSession, book: Book) -> DataFrame:
    """Return terms, product, underwriter, limit, excess and one insured name per policy number."""
    src = load_sources(spark, book).open(
        [*_LOCATION_RELATIONS, *_DEFINED_LIMIT_RELATIONS, "insured_names"]
    )
    return coverage.get_policy_details(numbered_policies(src), src)


@dated
def net_premium(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return gross and net premium per policy number, as booked by 00:00 on the report date."""
    return premium_block(load_sources(spark, book), asof, rules)


def peril_deductibles(spark: SparkSession, book: Book) -> DataFrame:
    """Return the maximum policy, earthquake, windstorm and flood deductibles per policy number."""
    src = load_sources(spark, book).open(
        [*_DEFINED_LIMIT_RELATIONS, "policy_deductible_sir"]
    )
    return coverage.aggregate_peril_deductibles(coverage.get_covered_deductibles(src))


def quota_share(spark: SparkSession, book: Book) -> DataFrame:
    """Return the insurer's percentage of each policy limit shared with other insurers."""
    src = load_sources(spark, book).open(_LIMIT_RELATIONS)
    return coverage.quota_share(coverage.get_quota_limits(src))


def coverage_flags(spark: SparkSession, book: Book) -> DataFrame:
    """Return TRIA and Terrorism flags per policy number, keeping both values on a conflict."""
    src = load_sources(spark, book).open(
        [*_LOCATION_RELATIONS, *_DEFINED_LIMIT_RELATIONS]
    )
    return coverage.get_coverage_flags(src)


def location_property_max(
    spark: SparkSession, book: Book, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return raw and parsed contents, earthquake limit and windstorm limit per location.

    If a property has multiple values, the lexicographic maximum is used, even if it is not numeric.
    """
    src = load_sources(spark, book).open(_PROPERTY_RELATIONS)
    raw_aliases = {
        "contents": "contents_text",
        "eq_limit": "eq_text",
        "ws_limit": "ws_text",
    }
    raw_amounts_df = properties.get_amount_texts(src, *raw_aliases)
    return (
        locations.get_policy_locations(src.policy, src)
        .join(raw_amounts_df, "location_id", "left")
        .select(
            "location_id",
            *[F.col(column).alias(alias) for column, alias in raw_aliases.items()],
            *[
                parse_whole_amount(column, rules.strict).alias(column)
                for column in raw_aliases
            ],
        )
    )


def flood_limit_values(
    spark: SparkSession, book: Book, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return location flood limits for policies in the finance book that have a defined limit."""
    src = load_sources(spark, book).open(
        [*_PROPERTY_RELATIONS, *_DEFINED_LIMIT_RELATIONS, "v_bus"]
    )
    eligible_df = locations.get_policy_locations(
        coverage.get_flood_eligible_policies(src), src
    )
    raw_limits_df = properties.get_location_properties(eligible_df, src, FLOOD_LIMIT)
    return properties.get_flood_limit_values(raw_limits_df, rules.strict)


def flood_limit_total(spark: SparkSession, book: Book) -> DataFrame:
    """Return the policy's total flood limit for each location. Not included in the report."""
    src = load_sources(spark, book).open(
        [*_LOCATION_RELATIONS, *_DEFINED_LIMIT_RELATIONS]
    )
    totals_df = src.policy.select("policy_id").join(
        coverage.flood_limit_total(src), "policy_id"
    )
    return locations.get_policy_locations(totals_df, src).select(
        "location_id", "policy_id", "flood_limit_total"
    )


@dated
def policies_in_force(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reportable in-force policies with their parties and active location counts."""
    src = load_sources(spark, book).open(
        [*_LOCATION_RELATIONS, "insured_names", "division"]
    )
    policies_df = with_policy_parties(filter_in_force(policy_terms(src), asof), src)
    insured_counts_df = src.insured_names.groupBy("policy_id").agg(
        F.count_distinct(normalize_text("name")).alias("named_insureds")
    )
    location_counts_df = locations.count_locations(
        active_locations(locations.all_locations(src), asof), "active_locations"
    )
    return (
        exclude_products(policies_df, rules.excluded_products)
        .join(insured_counts_df, "policy_id", "left")
        .join(location_counts_df, "policy_id", "left")
        .fillna(0, ["named_insureds", "active_locations"])
        .select(
            "policy_id",
            "policy_number",
            "effective_date",
            "expiration_date",
            "product",
            "underwriter",
            "insured_name",
            "named_insureds",
            "active_locations",
        )
    )
