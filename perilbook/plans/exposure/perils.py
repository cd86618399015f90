"""Geographic accumulations for earthquake, windstorm, flood and terrorism."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import (
    WHOLE_AMOUNT_TYPE,
    null_to_zero,
    sum_whole_amounts,
)
from perilbook.functions.text import matches_label
from perilbook.operators import coverage
from perilbook.operators.filters import active_locations
from perilbook.operators.joins import skew_join
from perilbook.operators.locations import (
    live_locations,
    get_policy_locations,
    with_geography,
)
from perilbook.operators.policies import (
    filter_located_policies,
    numbered_policies,
    policy_terms,
    with_product,
)
from perilbook.operators.properties import AMOUNT_COLUMNS, with_amounts
from perilbook.operators.report import (
    get_reportable_policies,
    mask_ineligible_flood_limit,
)
from perilbook.operators.sieve import prefilter_active_book
from perilbook.operators.subtotals import expand_grouping_levels, with_placeholder_row
from perilbook.report_date import AsOf, dated
from perilbook.rules import COVER_NAMES, DEFAULT_RULES, Rules
from perilbook.sources import Book, Sources, load_sources

# Maps each peril to the prefix of its limit and deductible columns.
PERILS = {"earthquake": "eq", "windstorm": "ws", "flood": "flood"}


@dated
def peril_accumulation(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Roll up live contents and earthquake and windstorm limits by postal code, state and country.

    A grand total row is included. A location counts once in each group that any of its addresses
    belongs to, so the rows of one level can sum to more than the level above.
    """
    src = prefilter_active_book(load_sources(spark, book), asof)
    amount_cols = ["contents", "eq_limit", "ws_limit"]
    geo_cols = ["country", "state", "postal_code"]
    grouping_sets = {
        "postal_code": geo_cols,
        "state": geo_cols[:2],
        "country": geo_cols[:1],
        "total": [],
    }
    exposure_df = with_amounts(live_locations(src, asof), src, *amount_cols).select(
        "location_id", *amount_cols
    )
    expanded_df = expand_grouping_levels(
        with_geography(exposure_df, src, "postal_code"), grouping_sets
    ).distinct()
    return (
        with_placeholder_row(expanded_df, level="total")
        .groupBy("level", *geo_cols)
        .agg(
            F.count("location_id").alias("locations"),
            *[sum_whole_amounts(name).alias(name) for name in amount_cols],
        )
    )


@dated
def flood_accumulation(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Aggregate live flood limits by state, split into reported and omitted amounts.

    The report omits a flood limit if the policy is outside finance's book or has no defined limit.
    """
    src = prefilter_active_book(load_sources(spark, book), asof)
    locations_df = live_locations(
        src, asof, coverage.with_flood_eligibility(policy_terms(src), src)
    )
    limit = F.col("flood_limit")
    is_eligible = F.col("flood_eligible")
    return (
        with_geography(
            with_amounts(locations_df, src, "flood_limit").where(limit > 0), src
        )
        .groupBy("country", "state")
        .agg(
            F.count("*").alias("locations"),
            null_to_zero(sum_whole_amounts(F.when(is_eligible, limit))).alias(
                "reported_limit"
            ),
            null_to_zero(sum_whole_amounts(F.when(~is_eligible, limit))).alias(
                "omitted_limit"
            ),
        )
    )


@dated
def terrorism_accumulation(
    spark: SparkSession, book: Book, asof: AsOf = None
) -> DataFrame:
    """Aggregate live contents by city, with subtotals for TRIA and Terrorism cover."""
    src = prefilter_active_book(load_sources(spark, book), asof)
    cover_flags_df = (
        coverage.get_policy_limits(src, *COVER_NAMES)
        .where(coverage.is_covered())
        .groupBy("policy_id")
        .agg(
            *[
                F.bool_or(F.col("definition") == cover).alias(cover)
                for cover in COVER_NAMES
            ]
        )
    )
    locations_df = live_locations(
        src, asof, policy_terms(src).join(cover_flags_df, "policy_id", "left")
    )
    return (
        with_geography(with_amounts(locations_df, src, "contents"), src, "city")
        .groupBy("country", "state", "city")
        .agg(
            F.count("*").alias("locations"),
            sum_whole_amounts("contents").alias("contents"),
            *[
                sum_whole_amounts(F.when(F.col(cover), F.col("contents"))).alias(
                    f"{cover}_contents"
                )
                for cover in COVER_NAMES
            ],
        )
    )


@dated
def peril_total_loss(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the insured loss per peril and state, assuming a total loss of all reported locations.

    A location's damage is its contents, capped at its limit for the peril. Per policy number, the
    deductible and excess are subtracted, the insurer's share is applied, and the result is capped at
    the policy limit. Where the report has multiple values for any of these, the maximum is used. It
    is computed from the report's component DataFrames, which avoids the report's join fan-out.
    """
    src = load_sources(spark, book)
    terms_df = _aggregate_max_terms(src, asof, rules)
    policies_df = skew_join(
        coverage.with_flood_eligibility(numbered_policies(src), src),
        terms_df,
        "policy_key",
    )
    locations_df = active_locations(get_policy_locations(policies_df, src), asof)
    contents = F.coalesce(F.nullifzero("contents"), "fallback_limit")
    exposure_df = mask_ineligible_flood_limit(
        with_amounts(locations_df, src, *AMOUNT_COLUMNS, strict=rules.strict)
    )
    policy_damage_df = (
        with_geography(exposure_df.withColumn("contents", contents), src)
        .groupBy("country", "state", *terms_df.columns)
        .agg(
            *[
                F.sum(_damage(prefix)).alias(f"{prefix}_damage")
                for prefix in PERILS.values()
            ]
        )
    )
    scenarios = [
        F.struct(
            F.lit(peril).alias("peril"),
            F.col(f"{prefix}_damage").alias("damage"),
            F.col(f"{prefix}_deductible").cast(WHOLE_AMOUNT_TYPE).alias("deductible"),
        )
        for peril, prefix in PERILS.items()
    ]
    return (
        policy_damage_df.select("*", F.inline(F.array(*scenarios)))
        .where(F.col("damage").isNotNull())
        .groupBy("peril", "country", "state")
        .agg(
            F.count("*").alias("policies"),
            sum_whole_amounts("damage").alias("damage"),
            F.sum(_insured_loss()).alias("insured_loss"),
        )
    )


def _aggregate_max_terms(src: Sources, asof: date, rules: Rules) -> DataFrame:
    """Return the maximum terms per reported policy number. ``fallback_limit`` replaces missing contents."""
    policies_df = filter_located_policies(
        get_reportable_policies(src, asof, asof, rules), src
    )
    limit = F.col("limit_amount").cast(WHOLE_AMOUNT_TYPE)
    is_fallback_product = matches_label("product", rules.fallback_product)
    grouped_quotas = coverage.get_quota_limits(src).groupBy("policy_key")
    return (
        with_product(policies_df, src)
        .join(coverage.get_max_policy_limit(src), "policy_id")
        .groupBy("policy_key")
        .agg(
            F.max("attachment_point").alias("excess"),
            F.max(limit).alias("policy_limit"),
            F.max(F.when(is_fallback_product, limit)).alias("fallback_limit"),
        )
        .join(
            grouped_quotas.agg(F.max(coverage.share()).alias("part_of_limit")),
            "policy_key",
            "left",
        )
        .join(
            coverage.aggregate_peril_deductibles(coverage.get_covered_deductibles(src)),
            "policy_key",
            "left",
        )
    )


def _damage(prefix: str) -> Column:
    contents = F.col("contents")
    limit = F.col(f"{prefix}_limit")
    return F.when((contents > 0) & (limit > 0), F.least(contents, limit))


def _insured_loss() -> Column:
    """Compute the insurer's loss. A missing or non-positive share defaults to 100%."""
    share_pct = F.when(F.col("part_of_limit") > 0, F.col("part_of_limit")).otherwise(
        100
    )
    claim = F.col("damage") - null_to_zero("deductible") - null_to_zero("excess")
    insurer_loss = claim.cast("double") * share_pct.cast("double") / 100
    return F.greatest(
        F.least(insurer_loss, F.col("policy_limit").cast("double")), F.lit(0.0)
    )
