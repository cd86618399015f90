"""Retention, rate change and tenure, derived from the links between terms and their renewals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.dates import truncate_to_month
from perilbook.operators.coverage import get_max_policy_limit
from perilbook.operators.filters import has_duration
from perilbook.operators.graph import find_roots
from perilbook.operators.joins import skew_join
from perilbook.operators.ledger import gross_premiums
from perilbook.operators.policies import policy_terms, with_product
from perilbook.operators.renewals import find_predecessors, with_renewed_flag
from perilbook.report_date import AsOf, dated
from perilbook.sources import Book, load_sources


@dated
def renewal_retention(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Compute the retention rate of policies that expired before ``asof``, by product and month."""
    src = load_sources(spark, book)
    expired_df = policy_terms(src).where(
        has_duration() & (F.col("expiration_date") < asof)
    )
    return (
        with_renewed_flag(with_product(expired_df, src), src)
        .groupBy("product", truncate_to_month("expiration_date").alias("month"))
        .agg(F.count("*").alias("expiring"), F.count_if("renewed").alias("renewed"))
        .withColumn("retention", F.col("renewed") / F.col("expiring"))
    )


def renewal_rate_change(spark: SparkSession, book: Book) -> DataFrame:
    """Compute each renewal's premium per unit of limit, relative to that of the previous term.

    ``rate_ratio`` is null unless both premiums and both limits are positive. It is also null when
    the two terms share a policy number, because the ledger cannot split the premium between them.
    """
    src = load_sources(spark, book)
    limits_df = policy_terms(src).join(get_max_policy_limit(src), "policy_id", "left")
    pricing_df = skew_join(
        limits_df, gross_premiums(src.fact_prem), "policy_key", "left"
    ).select(
        "policy_id",
        "policy_key",
        F.col("gross_premium").alias("premium"),
        "limit_amount",
    )
    previous_df = pricing_df.toDF(
        "predecessor_id", "previous_key", "previous_premium", "previous_limit"
    )
    measure_cols = ["premium", "limit_amount", "previous_premium", "previous_limit"]
    premium, limit, previous_premium, previous_limit = (
        F.when(F.col(name) > 0, F.col(name).cast("double")) for name in measure_cols
    )
    rate_ratio = F.when(
        F.col("policy_key") != F.col("previous_key"),
        (premium / limit) / (previous_premium / previous_limit),
    )
    renewals_df = find_predecessors(src).join(pricing_df, "policy_id")
    return skew_join(renewals_df, previous_df, "predecessor_id").select(
        "policy_id", "predecessor_id", *measure_cols, rate_ratio.alias("rate_ratio")
    )


def renewal_chains(spark: SparkSession, book: Book) -> DataFrame:
    """Trace each policy's renewal chain back to its first term to determine client tenure."""
    src = load_sources(spark, book)
    roots_df = find_roots(find_predecessors(src).toDF("node", "parent"))
    chains_df = src.policy.join(
        roots_df, F.col("policy_id") == F.col("node"), "left"
    ).select(
        "policy_id",
        F.col("parent").alias("predecessor_id"),
        F.coalesce("root", "policy_id").alias("first_policy_id"),
        F.zeroifnull("steps").cast("int").alias("renewals"),
    )
    first_terms_df = policy_terms(src).select(
        F.col("policy_id").alias("first_policy_id"),
        F.col("effective_date").alias("client_since"),
    )
    return skew_join(chains_df, first_terms_df, "first_policy_id").select(
        *chains_df.columns, "client_since"
    )
