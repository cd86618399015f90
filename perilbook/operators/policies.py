"""Policies and their parties: product, underwriter and insured names.

Each policy has an id, but the ledger and the report identify policies by number, and several ids
can share a number. ``policy_key`` is the normalized policy number used as the join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilbook.functions.text import normalize_text
from perilbook.operators.columns import truncate_term_dates, merge_underwriter_name
from perilbook.operators.joins import broadcast_if_small
from perilbook.sources import Sources, shared_view


@shared_view
def policy_terms(src: Sources) -> DataFrame:
    """Return all policies with their ``policy_key`` and term timestamps truncated to dates."""
    return truncate_term_dates(src.policy).withColumn(
        "policy_key", normalize_text("policy_number")
    )


@shared_view
def numbered_policies(src: Sources) -> DataFrame:
    """Return the policies that have a policy number and can therefore be joined to the ledger."""
    return policy_terms(src).where(F.col("policy_number").isNotNull())


def filter_located_policies(policies: DataFrame, src: Sources) -> DataFrame:
    """Keep the policies that have a location, even a removed one."""
    located_ids = src.policy_risk_location.select("policy_id").distinct()
    return policies.join(located_ids, "policy_id", "left_semi")


def with_located_flag(policies: DataFrame, src: Sources) -> DataFrame:
    """Add ``located``, true if the policy has a location, even a removed one."""
    located_ids = src.policy_risk_location.select("policy_id").distinct()
    flagged = policies.join(
        located_ids.withColumn("located", F.lit(True)), "policy_id", "left"
    )
    return flagged.fillna(False, "located")


def with_product(policies: DataFrame, src: Sources, folded: bool = True) -> DataFrame:
    """Add the label of each policy's division as ``product``, or null if it has none.

    Analyses group by the normalized label (``folded=True``); the report uses the raw label.
    """
    label = normalize_text("label") if folded else F.col("label")
    divisions = src.division.select(
        F.col("code_id").alias("division_id"), label.alias("product")
    )
    return policies.join(broadcast_if_small(divisions), "division_id", "left")


def with_underwriter(policies: DataFrame, src: Sources) -> DataFrame:
    """Add the name of each policy's underwriter."""
    employees = src.underwriting_employee.withColumnRenamed("code_id", "underwriter_id")
    return merge_underwriter_name(
        policies.join(broadcast_if_small(employees), "underwriter_id", "left")
    )


def deduplicate_insureds(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``insured_name``, keeping the alphabetically last name.

    Names are compared by normalized value, with the raw value as a deterministic tiebreaker.
    """
    group_keys = [column for column in df.columns if column != "insured_name"]
    max_name = F.max(F.struct(normalize_text("insured_name"), "insured_name"))[
        "insured_name"
    ]
    return (
        df.groupBy(*group_keys).agg(max_name.alias("insured_name")).select(*df.columns)
    )


def with_policy_parties(policies: DataFrame, src: Sources) -> DataFrame:
    """Add product, underwriter and one insured name to each policy. Any of them may be missing."""
    insured_names = deduplicate_insureds(
        src.insured_names.withColumnRenamed("name", "insured_name")
    )
    joined = policies.join(insured_names, "policy_id", "left")
    return with_underwriter(with_product(joined, src, folded=False), src)


def get_latest_per_policy_key(policies: DataFrame, *columns: str) -> DataFrame:
    """Return the highest ``policy_id`` per ``policy_key``, with that policy's ``columns``."""
    return policies.groupBy("policy_key").agg(
        F.max("policy_id").alias("policy_id"),
        *[F.max_by(column, "policy_id").alias(column) for column in columns],
    )


def get_book_policy_keys(src: Sources) -> DataFrame:
    """Return the distinct ``policy_key`` values in finance's book of business."""
    book_policies = src.v_bus.where(F.col("policy_number").isNotNull())
    return book_policies.select(
        normalize_text("policy_number").alias("policy_key")
    ).distinct()
