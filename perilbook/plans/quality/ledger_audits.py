"""Audit checks on the premium ledger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import sum_money
from perilbook.functions.dates import truncate_to_month
from perilbook.functions.text import normalize_text
from perilbook.operators.filters import filter_booked_entries
from perilbook.operators.joins import skew_join, union_all
from perilbook.operators.ledger import (
    amount_for_type,
    filter_complete_entries,
    get_keyed_entries,
)
from perilbook.operators.running import with_running_totals
from perilbook.report_date import AsOf, dated
from perilbook.rules import PREMIUM
from perilbook.sources import Book, load_sources
from perilbook.sources.book import row_position


@dated
def ledger_policy_reconciliation(
    spark: SparkSession, book: Book, asof: AsOf = None
) -> DataFrame:
    """Reconcile policy numbers across the policy system, the ledger and finance's book of business.

    The three sources are unioned and aggregated once, so duplicate numbers cause no join fan-out.
    """
    sources = load_sources(spark, book)
    policy_key = normalize_text("policy_number").alias("policy_key")
    is_present = F.lit(True)
    entries = get_keyed_entries(filter_booked_entries(sources.ledger, asof, types=None))
    combined_df = union_all(
        [
            sources.policy.select(policy_key, is_present.alias("policy")),
            sources.v_bus.select(policy_key, is_present.alias("listing")),
            entries.select(
                "policy_key",
                is_present.alias("entry"),
                amount_for_type(PREMIUM).alias("amt"),
            ),
        ]
    )
    status = (
        F.when(F.col("policy_ids") == 0, "no_policy")
        .when(F.col("ledger_rows") == 0, "no_ledger")
        .when(~F.col("in_book"), "not_in_book")
        .otherwise("matched")
    )
    return (
        combined_df.where(F.col("policy_key").isNotNull())
        .groupBy("policy_key")
        .agg(
            F.count("policy").alias("policy_ids"),
            (F.count("listing") > 0).alias("in_book"),
            F.count("entry").alias("ledger_rows"),
            sum_money("amt").alias("gross_premium"),
        )
        .withColumn("status", status)
    )


def ledger_reversal_matching(
    spark: SparkSession, book: Book, num_buckets: int = 1 << 16
) -> DataFrame:
    """Match each negative ledger entry one-to-one with the positive entry that it reverses.

    Among entries with the same policy number, type and absolute amount, the n-th negative by
    booking time reverses the n-th positive. To avoid sorting a whole group in one task, entries are
    counted per timestamp and running totals convert the counts into ranges of sequence numbers. The
    ranges are spread over ``num_buckets`` salt buckets before they are exploded and paired.
    """
    group_keys = ["policy_key", "amt_type", "amount"]
    ledger = filter_complete_entries(
        filter_booked_entries(load_sources(spark, book).fact_prem, types=None)
    )
    entries = ledger.where(F.col("amt_type").isNotNull()).withColumns(
        {
            "amt_type": normalize_text("amt_type"),
            "amount": F.abs("amt"),
            "negative": F.col("amt") < 0,
        }
    )
    groups_with_reversals = entries.where("negative").select(*group_keys).distinct()
    counts_by_timestamp = (
        skew_join(entries, groups_with_reversals, group_keys, "left_semi")
        .groupBy(*group_keys, "d_book")
        .agg(
            F.count_if("negative").alias("reversals"),
            F.count_if(~F.col("negative")).alias("originals"),
        )
    )
    count_columns = ["reversals", "originals"]
    running_totals = with_running_totals(
        counts_by_timestamp, group_keys, "d_book", count_columns
    )

    def build_sequence_range(count_column: str) -> Column:
        prior_count = F.col(f"{count_column}_before")
        return F.struct(
            F.lit(count_column == "reversals").alias("negative"),
            (prior_count + 1).alias("first"),
            F.least(prior_count + F.col(count_column), "reversals_total").alias("last"),
        )

    first, last = F.col("first"), F.col("last")
    return (
        running_totals.select(
            *group_keys,
            "d_book",
            F.inline(F.array(*map(build_sequence_range, count_columns))),
        )
        .where(first <= last)
        .withColumn(
            "first",
            F.explode(F.sequence(first, F.least(last, first + num_buckets - 1))),
        )
        .withColumn("lane", first % num_buckets)
        .repartition(*group_keys, "lane")
        .withColumn(
            "pair_number", F.explode(F.sequence(first, last, F.lit(num_buckets)))
        )
        .groupBy(*group_keys, "lane", "pair_number")
        .agg(
            F.max(F.when(F.col("negative"), F.col("d_book"))).alias("reversed_at"),
            F.max(F.when(~F.col("negative"), F.col("d_book"))).alias("original_at"),
        )
        .drop("lane")
    )


@dated
def ledger_audit_sample(
    spark: SparkSession, book: Book, asof: AsOf = None, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw an audit sample of about ``size`` premium entries, weighted by absolute amount.

    Each row's random value is a hash of ``seed``, its column values and its position in its file.
    Duplicate rows are therefore sampled independently, reruns on the same files are deterministic,
    and only the total requires a shuffle.
    """
    ledger = filter_booked_entries(
        load_sources(spark, book).ledger, asof, types=[PREMIUM]
    )
    entry_columns = ["pol_num", "amt", "d_book"]
    row_hash = F.xxhash64(F.lit(seed), *entry_columns, row_position(ledger))
    uniform = (F.shiftrightunsigned(row_hash, 11) / float(1 << 53)).alias("uniform")
    population = ledger.where(F.col("amt") != 0)
    total = population.agg(F.sum(F.abs("amt")).cast("double")).scalar()
    probability = F.least(F.abs("amt").cast("double") * size / total, F.lit(1.0))
    return (
        population.select(*entry_columns, probability.alias("probability"), uniform)
        .where(F.col("uniform") < F.col("probability"))
        .drop("uniform")
    )


def approx_booked_policies(
    spark: SparkSession, book: Book, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct policy numbers with bookings, per source and month and across all months.

    One HyperLogLog sketch per source and month is shuffled instead of the policy numbers. The
    sketches are then merged for the all-months row (null ``booking_month``). The standard error is
    0.8% at the default precision.
    """
    entries = get_keyed_entries(load_sources(spark, book).fact_prem).where(
        F.col("d_book").isNotNull()
    )
    monthly_sketches = entries.groupBy(
        normalize_text("data_source").alias("source"),
        truncate_to_month("d_book").alias("month"),
    ).agg(
        F.count("*").alias("entries"),
        F.hll_sketch_agg(F.xxhash64("policy_key"), precision_bits).alias("sketch"),
    )
    return (
        monthly_sketches.withColumn(
            "booking_month", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy("source", "booking_month")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("policies"),
        )
    )
