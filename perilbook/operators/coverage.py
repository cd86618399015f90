"""Limits and deductibles, which are joined to policies through coverage parts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.functions.amounts import WHOLE_AMOUNT_TYPE, null_to_zero, percentage
from perilbook.functions.text import normalize_text, matches_label, to_yn_flag
from perilbook.operators.filters import filter_by_labels
from perilbook.operators.joins import (
    broadcast_if_small,
    skew_left_join,
    skew_join,
    union_all,
)
from perilbook.operators.policies import (
    get_book_policy_keys,
    deduplicate_insureds,
    filter_located_policies,
    numbered_policies,
    with_policy_parties,
)
from perilbook.rules import (
    COVER_NAMES,
    DEDUCTIBLE_LABELS,
    FLOOD,
    POLICY_LIMIT,
    TERRORISM,
    TRIA,
)
from perilbook.sources import Sources, shared_view

PART_ID = "policy_coverage_part_id"

# Maps each report flag column to the limit definition it is derived from.
FLAG_COLUMNS = {"include_terror": TERRORISM, "include_tria": TRIA}


@shared_view
def labelled_limits(src: Sources) -> DataFrame:
    """Return all limits with their normalized ``definition`` and an ``is_defined`` flag.

    A limit is defined if its definition row exists, even when the label is null.
    """
    definitions = src.limit_definition.select(
        "code_id", normalize_text("label").alias("definition")
    )
    limits = src.policy_limit.join(
        broadcast_if_small(definitions),
        F.col("limit_definition_id") == F.col("code_id"),
        "left",
    )
    return limits.withColumn("is_defined", F.col("code_id").isNotNull()).drop("code_id")


def get_policy_limits(src: Sources, *definitions: str) -> DataFrame:
    """Return defined limits with their ``policy_id``, optionally filtered to ``definitions``."""
    condition = (
        F.col("definition").isin(*definitions) if definitions else F.col("is_defined")
    )
    return skew_join(
        labelled_limits(src).where(condition), src.policy_coverage_part, PART_ID
    )


def get_max_policy_limit(src: Sources) -> DataFrame:
    """Return the maximum policy limit per ``policy_id`` as an unrounded ``limit_amount``."""
    limits = get_policy_limits(src, POLICY_LIMIT)
    return limits.groupBy("policy_id").agg(F.max("amount").alias("limit_amount"))


def get_policy_details(policies: DataFrame, src: Sources) -> DataFrame:
    """Return the distinct terms, parties, policy limit and excess for each policy number.

    Only policies with a location and a policy limit are included. A policy number has multiple rows
    if its policies or their limits differ.
    """
    parties = with_policy_parties(filter_located_policies(policies, src), src)
    return distinct_details(
        skew_join(get_policy_limits(src, POLICY_LIMIT), parties, "policy_id")
    )


def distinct_details(limits: DataFrame) -> DataFrame:
    """Build the ``get_policy_details`` result from limits already joined to terms and parties."""
    return deduplicate_insureds(
        limits.where(F.col("definition") == POLICY_LIMIT).select(
            "policy_key",
            "insured_name",
            "effective_date",
            "expiration_date",
            "product",
            "underwriter",
            F.col("amount").cast(WHOLE_AMOUNT_TYPE).alias("policy_limit"),
            F.col("attachment_point").alias("excess"),
        )
    )


def with_limits(policies: DataFrame, src: Sources) -> DataFrame:
    """Return one row per limit, plus one extra row per policy with null limit columns.

    Policies are joined last, so their wide rows are shuffled once rather than once per coverage part.
    """
    limits = skew_join(get_reported_limits(src), src.policy_coverage_part, PART_ID)
    return skew_join(
        union_all([limits, src.policy.select("policy_id")]), policies, "policy_id"
    )


def get_reported_limits(src: Sources) -> DataFrame:
    """Return all limits, nulling out the columns the report does not use for each limit type.

    ``is_share`` flags limits whose description matches the policy limit label.
    """
    is_share = matches_label("description", POLICY_LIMIT)
    is_policy_limit = F.col("definition") == POLICY_LIMIT
    is_flag_coverage = F.col("definition").isin(*FLAG_COLUMNS.values())
    column_conditions = {
        "definition": is_policy_limit | is_flag_coverage,
        "is_not_covered": is_flag_coverage,
        "amount": is_policy_limit | is_share,
        "full_quota_amount": is_share,
    }
    masked_cols = [
        F.when(is_used, F.col(name)).alias(name)
        for name, is_used in column_conditions.items()
    ]
    return labelled_limits(src).select(
        PART_ID, "is_defined", is_share.alias("is_share"), *masked_cols
    )


@shared_view
def limited_parts(src: Sources) -> DataFrame:
    """Return the coverage parts that have a limit, with a ``has_defined_limit`` flag."""
    by_part = labelled_limits(src).groupBy(PART_ID)
    return by_part.agg(F.bool_or("is_defined").alias("has_defined_limit"))


def get_covered_deductibles(src: Sources, parts: DataFrame | None = None) -> DataFrame:
    """Return the deductibles whose coverage part has a limit, with their ``policy_key``.

    Pass ``parts`` to reuse a ``limited_parts`` result that already includes ``policy_key``.
    """
    if parts is None:
        parts = _with_policy_key(
            limited_parts(src).join(src.policy_coverage_part, PART_ID), src
        )
    return skew_join(src.policy_deductible_sir, parts, PART_ID)


def deductible_has_limit(description_col: str = "description") -> Column:
    """Check that a deductible's coverage part has a defined limit, or any limit for earthquake."""
    return F.col("has_defined_limit") | matches_label(
        description_col, *DEDUCTIBLE_LABELS["eq_deductible"]
    )


def get_applicable_deductibles(
    deductibles: DataFrame,
    peril_labels: Mapping[str, Sequence[str]] = DEDUCTIBLE_LABELS,
) -> DataFrame:
    """Return the applicable deductibles, with each amount in the column for its peril."""
    peril_deductibles = filter_by_labels(
        deductibles,
        "description",
        [label for labels in peril_labels.values() for label in labels],
    )
    amount_cols = [
        F.when(matches_label("description", *labels), F.col("amount")).alias(name)
        for name, labels in peril_labels.items()
    ]
    return peril_deductibles.where(deductible_has_limit()).select(
        "policy_key", *amount_cols
    )


def aggregate_peril_deductibles(
    deductibles: DataFrame,
    peril_labels: Mapping[str, Sequence[str]] = DEDUCTIBLE_LABELS,
) -> DataFrame:
    """Compute the maximum deductible of each peril per policy number in a single aggregation."""
    by_policy_key = get_applicable_deductibles(deductibles, peril_labels).groupBy(
        "policy_key"
    )
    return by_policy_key.agg(*[F.max(name).alias(name) for name in peril_labels])


def get_quota_limits(src: Sources) -> DataFrame:
    """Return limits whose description matches the policy limit label, regardless of definition."""
    quota_limits = filter_by_labels(src.policy_limit, "description", [POLICY_LIMIT])
    return _with_policy_key(
        skew_join(quota_limits, src.policy_coverage_part, PART_ID), src
    )


def share() -> Column:
    """Return the insurer's percentage share of a limit, or 0 if the full quota is null or zero."""
    has_no_quota = null_to_zero("full_quota_amount") == 0
    return F.when(has_no_quota, 0).otherwise(percentage("amount", "full_quota_amount"))


def quota_share(limits: DataFrame) -> DataFrame:
    """Return the distinct quota share percentages for each policy number."""
    return limits.select("policy_key", share().alias("part_of_limit")).distinct()


def is_covered() -> Column:
    """Check that a limit is not explicitly marked as not covered. Null counts as covered."""
    return ~F.col("is_not_covered").eqNullSafe(True)


def get_coverage_flags(
    src: Sources, coverage_names: Mapping[str, str] = COVER_NAMES
) -> DataFrame:
    """Return distinct 'Y'/'N' flags per policy number and coverage, keeping both on conflict."""
    coverage = F.coalesce(
        *[
            F.when(F.col("definition") == key, name)
            for key, name in coverage_names.items()
        ]
    )
    limits = _get_cover_limits(src, *coverage_names)
    return limits.select(
        "policy_key", coverage.alias("coverage"), to_yn_flag(is_covered()).alias("flag")
    ).distinct()


def get_flag_combinations(src: Sources) -> DataFrame:
    """Pivot coverage flags to columns: up to four rows per policy number, null for missing flags."""
    return aggregate_flag_combinations(
        _get_cover_limits(src, *FLAG_COLUMNS.values()), F.lit(True)
    )


def aggregate_flag_combinations(
    limits: DataFrame, condition: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute flag combinations from the limits matching ``condition``, plus ``extra_aggs``."""

    def collect_flags(definition: str) -> Column:
        covered = F.when(condition & (F.col("definition") == definition), is_covered())
        return F.array_compact(
            F.array(F.when(F.max(covered), "Y"), F.when(~F.min(covered), "N"))
        )

    flag_aggs = [
        collect_flags(definition).alias(name)
        for name, definition in FLAG_COLUMNS.items()
    ]
    flags = limits.groupBy("policy_key").agg(*flag_aggs, *extra_aggs)
    for name in FLAG_COLUMNS:
        flags = flags.withColumn(name, F.explode_outer(name))
    return flags


def with_flood_eligibility(policies: DataFrame, src: Sources) -> DataFrame:
    """Add ``flood_eligible``, true if the policy is in finance's book and has a defined limit.

    The report shows location flood limits only for eligible policies.
    """
    defined_parts = (
        limited_parts(src)
        .where("has_defined_limit")
        .join(src.policy_coverage_part, PART_ID)
    )
    ids_with_limit = (
        defined_parts.select("policy_id").distinct().withColumn("_limited", F.lit(True))
    )
    book_keys = get_book_policy_keys(src).withColumn("_listed", F.lit(True))
    flagged = skew_join(
        policies.join(ids_with_limit, "policy_id", "left"),
        book_keys,
        "policy_key",
        "left",
    )
    is_eligible = F.col("_limited").isNotNull() & F.col("_listed").isNotNull()
    return flagged.withColumn("flood_eligible", is_eligible).drop("_limited", "_listed")


def get_flood_eligible_policies(src: Sources) -> DataFrame:
    """Return the ids of the policies that are eligible for flood limits."""
    policies = with_flood_eligibility(numbered_policies(src), src)
    return policies.where("flood_eligible").select("policy_id")


def flood_limit_total(src: Sources) -> DataFrame:
    """Sum the limits defined as flood per ``policy_id``, rounding only the total."""
    by_policy = get_policy_limits(src, FLOOD).groupBy("policy_id")
    return by_policy.agg(
        F.sum("amount").cast(WHOLE_AMOUNT_TYPE).alias("flood_limit_total")
    )


def _get_cover_limits(src: Sources, *definitions: str) -> DataFrame:
    policies = filter_located_policies(numbered_policies(src), src).select(
        "policy_id", "policy_key"
    )
    return skew_join(get_policy_limits(src, *definitions), policies, "policy_id")


def _with_policy_key(df: DataFrame, src: Sources) -> DataFrame:
    return df.join(
        numbered_policies(src).select("policy_id", "policy_key"), "policy_id"
    )
