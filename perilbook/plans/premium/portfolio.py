"""In-force premium summaries for management and reinsurers, deduplicated by policy number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import (
    WHOLE_AMOUNT_TYPE,
    sum_money,
    null_to_zero,
    sum_whole_amounts,
)
from perilbook.operators.coverage import get_max_policy_limit
from perilbook.operators.filters import filter_booked_entries, filter_in_force
from perilbook.operators.ledger import (
    amount_for_type,
    gross_premiums,
    get_keyed_entries,
)
from perilbook.operators.policies import (
    get_latest_per_policy_key,
    numbered_policies,
    with_product,
)
from perilbook.operators.report import get_reportable_policies
from perilbook.operators.subtotals import expand_grouping_levels, with_placeholder_row
from perilbook.report_date import AsOf, dated
from perilbook.rules import DEDUCTION, DEFAULT_RULES, PREMIUM, Rules
from perilbook.sources import Book, load_sources


@dated
def premium_rollup(
    spark: SparkSession, book: Book, asof: AsOf = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate in-force premium by product and underwriter, with subtotals and a grand total.

    ``without_net`` counts the policy numbers excluded from the net total because their premium or
    deduction is missing.
    """
    sources = load_sources(spark, book)
    latest_policies = get_latest_per_policy_key(
        get_reportable_policies(sources, asof, asof, rules),
        "division_id",
        "underwriter_id",
    )
    gross = F.sum(amount_for_type(PREMIUM))
    deductions = F.sum(amount_for_type(DEDUCTION))
    premiums = (
        get_keyed_entries(
            filter_booked_entries(sources.ledger, asof, rules.ledger_source)
        )
        .groupBy("policy_key")
        .agg(gross.alias("gross"), (gross - deductions).alias("net"))
    )
    policy_premiums = with_product(latest_policies, sources).join(
        premiums, "policy_key", "left"
    )
    levels = {
        "underwriter": ["product", "underwriter_id"],
        "product": ["product"],
        "total": [],
    }
    return (
        with_placeholder_row(
            expand_grouping_levels(policy_premiums, levels), level="total"
        )
        .groupBy("level", "product", "underwriter_id")
        .agg(
            F.count("policy_key").alias("policies"),
            (F.count("policy_key") - F.count("net")).alias("without_net"),
            sum_money("gross").alias("gross_premium"),
            sum_money("net").alias("net_premium"),
        )
    )


@dated
def limit_profile(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Summarize policies, limits, premium and rate on line by product and power-of-ten limit band.

    Reinsurers use this table to price excess-of-loss treaties.
    """
    sources = load_sources(spark, book)
    latest_policies = get_latest_per_policy_key(
        filter_in_force(numbered_policies(sources), asof), "division_id"
    )
    limit = F.col("limit_amount").cast(WHOLE_AMOUNT_TYPE)
    band_floor = F.rpad(F.lit("1"), F.length(limit.cast("string")), "0").cast(
        WHOLE_AMOUNT_TYPE
    )
    rate_on_line = F.col("gross_premium").cast("double") / F.col("total_limit").cast(
        "double"
    )
    return (
        with_product(latest_policies, sources)
        .join(gross_premiums(sources.ledger, asof), "policy_key", "left")
        .join(get_max_policy_limit(sources).where(limit >= 1), "policy_id")
        .groupBy("product", band_floor.alias("band_floor"))
        .agg(
            F.count("*").alias("policies"),
            sum_whole_amounts(limit).alias("total_limit"),
            null_to_zero(sum_money("gross_premium")).alias("gross_premium"),
        )
        .withColumn("rate_on_line", rate_on_line)
    )
