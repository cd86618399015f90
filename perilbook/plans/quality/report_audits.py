"""Audits of the exclusions, duplicate rows and understated amounts caused by the report's rules."""

from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import parse_whole_amount
from perilbook.functions.text import normalize_text, matches_label
from perilbook.operators import coverage, locations
from perilbook.operators.filters import active_locations, is_active, is_in_term
from perilbook.operators.joins import skew_join
from perilbook.operators.policies import numbered_policies, policy_terms, with_product
from perilbook.operators.properties import get_property_values
from perilbook.operators.report import get_reportable_policies
from perilbook.report_date import AsOf, dated
from perilbook.rules import (
    DEDUCTIBLE_LABELS,
    DEFAULT_RULES,
    EARTHQUAKE_LIMIT,
    POLICY_LIMIT,
    VALUE_AT_RISK,
    WINDSTORM_LIMIT,
    Rules,
)
from perilbook.sources import Book, load_sources


@dated
def report_exclusion_reasons(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explain why each policy is included in or excluded from the report.

    ``reason`` is the first report condition that the policy fails, or 'ok'. For an excluded
    product it is the product name. ``on_report`` can be true despite a failed condition, because
    the report joins a policy's locations to the details of any qualifying policy with the same
    number.
    """
    sources = load_sources(spark, book)
    location_status = sources.policy_risk_location.groupBy("policy_id").agg(
        F.bool_or(is_active(asof)).alias("any_active")
    )
    policies_with_limit = (
        coverage.get_policy_limits(sources, POLICY_LIMIT).select("policy_id").distinct()
    )
    any_active = F.col("any_active")
    reason = (
        F.when(F.col("policy_number").isNull(), "no_number")
        .when(
            F.col("effective_date").isNull() | F.col("expiration_date").isNull(),
            "no_dates",
        )
        .when(~is_in_term(asof), "not_in_term")
        .when(F.col("product").isNull(), "no_product")
        .when(matches_label("product", *rules.excluded_products), F.col("product"))
        .when(any_active.isNull(), "no_location")
        .when(F.col("has_limit").isNull(), "no_policy_limit")
        .when(~any_active, "all_removed")
        .otherwise("ok")
    )
    policy_reasons = (
        with_product(policy_terms(sources), sources)
        .join(location_status, "policy_id", "left")
        .join(
            policies_with_limit.withColumn("has_limit", F.lit(True)),
            "policy_id",
            "left",
        )
        .select("policy_id", "policy_key", "any_active", reason.alias("reason"))
    )
    details_status = policy_reasons.groupBy("policy_key").agg(
        F.bool_or(F.col("reason").isin("ok", "all_removed")).alias("has_details")
    )
    on_report = F.col("has_details").eqNullSafe(True) & ~any_active.eqNullSafe(False)
    return skew_join(policy_reasons, details_status, "policy_key", "left").select(
        "policy_id", "reason", on_report.alias("on_report")
    )


@dated
def report_fanout_audit(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find locations that appear more than once in the report, with their join fan-out factors.

    A location's rows are the Cartesian product of its addresses and buildings and its policy
    number's details, shares and flags. Multiplying those five counts gives the row count without
    building the rows, so the audit stays cheap even when fan-out makes the report expensive.
    """
    sources = load_sources(spark, book)

    def count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
        return df.groupBy(key).agg(F.count("*").alias(count_column))

    details = coverage.get_policy_details(
        get_reportable_policies(sources, asof, asof, rules), sources
    )
    shares = coverage.quota_share(coverage.get_quota_limits(sources))
    counts_by_policy_key = (
        count_by_key(details, "policy_key", "details")
        .join(count_by_key(shares, "policy_key", "shares"), "policy_key", "left")
        .join(
            count_by_key(
                coverage.get_flag_combinations(sources), "policy_key", "flags"
            ),
            "policy_key",
            "left",
        )
    )
    policies = skew_join(numbered_policies(sources), counts_by_policy_key, "policy_key")
    addresses = locations.printed_addresses(sources).distinct()
    buildings = locations.printed_buildings(sources, rules.occupancy_width).distinct()
    factor_columns = ["addresses", "buildings", "details", "shares", "flags"]
    return (
        active_locations(locations.get_policy_locations(policies, sources), asof)
        .join(
            count_by_key(addresses, "location_id", "addresses"), "location_id", "left"
        )
        .join(
            count_by_key(buildings, "location_id", "buildings"), "location_id", "left"
        )
        .fillna(1, factor_columns)
        .select(
            "location_id",
            prod(map(F.col, factor_columns)).alias("report_rows"),
            *factor_columns
        )
        .where(F.col("report_rows") > 1)
    )


def text_maximum_gaps(spark: SparkSession, book: Book) -> DataFrame:
    """Find amounts understated by taking the lexicographic maximum instead of the numeric one."""
    sources = load_sources(spark, book)
    property_values = get_property_values(
        sources, VALUE_AT_RISK, EARTHQUAKE_LIMIT, WINDSTORM_LIMIT
    )
    reported_amount = F.col("reported_amount")
    max_amount = F.col("greatest_amount")
    return (
        property_values.groupBy("location_id", "property")
        .agg(
            F.max("property_value").alias("reported_text"),
            F.max(parse_whole_amount("property_value")).alias("greatest_amount"),
        )
        .withColumn("reported_amount", parse_whole_amount("reported_text"))
        .where(max_amount.isNotNull() & ~reported_amount.eqNullSafe(max_amount))
        .join(locations.all_locations(sources), "location_id")
        .select("location_id", "property", "reported_text", reported_amount, max_amount)
    )


def ignored_deductibles(spark: SparkSession, book: Book) -> DataFrame:
    """Count the deductibles that the report includes or ignores, by label and reason."""
    sources = load_sources(spark, book)
    coverage_parts = sources.policy_coverage_part.join(
        numbered_policies(sources), "policy_id", "left_semi"
    )
    coverage_parts = coverage_parts.join(
        coverage.limited_parts(sources), coverage.PART_ID, "left"
    )
    known_labels = [label for labels in DEDUCTIBLE_LABELS.values() for label in labels]
    outcome = (
        F.when(F.col("policy_id").isNull(), "no_policy")
        .when(
            ~matches_label("description", *known_labels).eqNullSafe(True), "other_label"
        )
        .when(F.col("has_defined_limit").isNull(), "no_limit")
        .when(~coverage.deductible_has_limit(), "no_defined_limit")
        .otherwise("counted")
    )
    return (
        skew_join(
            sources.policy_deductible_sir, coverage_parts, coverage.PART_ID, "left"
        )
        .groupBy(normalize_text("description").alias("label"), outcome.alias("outcome"))
        .agg(
            F.count("*").alias("deductibles"), F.max("amount").alias("greatest_amount")
        )
    )


def limit_label_conflicts(spark: SparkSession, book: Book) -> DataFrame:
    """Find policies whose reported limit and reported share come from different limit rows.

    The report looks up the limit by its definition, but the share by the limit's own description.
    """
    sources = load_sources(spark, book)
    matches_definition = F.col("definition").eqNullSafe(POLICY_LIMIT)
    matches_description = normalize_text("description").eqNullSafe(POLICY_LIMIT)
    definition_flag = F.col("defined")
    description_flag = F.col("worded")
    return (
        coverage.labelled_limits(sources)
        .select(
            coverage.PART_ID,
            matches_definition.alias("defined"),
            matches_description.alias("worded"),
        )
        .where(definition_flag | description_flag)
        .join(sources.policy_coverage_part, coverage.PART_ID)
        .groupBy("policy_id")
        .agg(
            F.count_if(definition_flag & description_flag).alias("both_ways"),
            F.count_if(~description_flag).alias("definition_only"),
            F.count_if(~definition_flag).alias("wording_only"),
        )
        .where(F.col("definition_only") + F.col("wording_only") > 0)
        .join(sources.policy, "policy_id")
        .select(
            "policy_id", "policy_number", "both_ways", "definition_only", "wording_only"
        )
    )
