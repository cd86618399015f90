"""Allocate premium over time and across locations so that rounded amounts sum exactly."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import (
    MONEY_OPERAND_TYPE,
    MONEY_QUANTUM,
    WHOLE_AMOUNT_TYPE,
    subtract_money,
    prorate,
)
from perilbook.functions.dates import month_range
from perilbook.functions.text import normalize_text
from perilbook.operators.filters import has_duration
from perilbook.operators.joins import skew_join
from perilbook.operators.ledger import gross_premiums
from perilbook.operators.locations import addresses, live_locations
from perilbook.operators.policies import numbered_policies, with_product
from perilbook.operators.properties import with_amounts
from perilbook.operators.running import with_running_totals
from perilbook.operators.sieve import prefilter_active_book
from perilbook.report_date import AsOf, dated
from perilbook.sources import Book, Sources, load_sources


@dated
def unearned_premium(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Split each policy number's booked premium into earned premium and the unearned reserve."""
    term_days = F.datediff("term_end", "term_start")
    earned = prorate("gross_premium", _term_days_before(F.lit(asof)), term_days)
    return _get_terms_with_premium(load_sources(spark, book), asof).select(
        "policy_key",
        "term_start",
        "term_end",
        "gross_premium",
        earned.alias("earned"),
        subtract_money("gross_premium", earned).alias("unearned"),
    )


def earned_premium_by_month(spark: SparkSession, book: Book) -> DataFrame:
    """Compute earned premium per product and calendar month, prorated daily over each term.

    Each month's amount is the difference between two rounded running totals, so the months of a
    term sum exactly to its premium. To avoid a decimal division per month, the premium is split
    once into an exact daily amount and a remainder of less than 0.0001 per day. Only the remainder
    needs rounding.
    """
    sources = load_sources(spark, book)
    month = F.col("month")
    term_days = F.datediff("term_end", "term_start")
    remainder = F.col("gross_premium") % (term_days * MONEY_QUANTUM)
    start_offset = _term_days_before(month)
    end_offset = _term_days_before(F.add_months(month, 1))

    def prorate_remainder(days: Column) -> Column:
        units = F.floor(F.abs("rest_units") * days / term_days + 0.5)
        return F.when(F.col("rest_units") < 0, -units).otherwise(units)

    base_earned = F.sum(F.col("daily") * (end_offset - start_offset)).cast(
        MONEY_OPERAND_TYPE
    )
    earned = (
        base_earned
        + F.sum(prorate_remainder(end_offset) - prorate_remainder(start_offset))
        * MONEY_QUANTUM
    )
    return (
        with_product(_get_terms_with_premium(sources), sources)
        .withColumn(
            "daily",
            prorate(subtract_money("gross_premium", remainder), F.lit(1), term_days),
        )
        .withColumn("rest_units", (remainder / MONEY_QUANTUM).cast("long"))
        .withColumn(
            "month", F.explode(month_range("term_start", F.date_sub("term_end", 1)))
        )
        .groupBy("product", month)
        .agg(F.count("*").alias("policies"), earned.alias("earned"))
    )


@dated
def location_premium_allocation(
    spark: SparkSession, book: Book, asof: AsOf = None
) -> DataFrame:
    """Allocate each policy number's premium to its active locations, weighted by contents value.

    Unlike the report, which repeats the premium on each row, the result can be aggregated
    geographically. Each allocation is the difference between two rounded running totals, so the
    allocations sum exactly to the premium. If no location has contents, all are weighted equally.
    """
    sources = prefilter_active_book(load_sources(spark, book), asof)
    policy_premiums = skew_join(
        numbered_policies(sources), gross_premiums(sources.ledger, asof), "policy_key"
    )
    location_values = with_amounts(
        live_locations(sources, asof, policy_premiums), sources, "contents"
    ).select(
        "location_id",
        "policy_key",
        "gross_premium",
        F.greatest("contents", F.lit(0)).alias("value"),
        F.lit(1).alias("count"),
    )
    running_totals = with_running_totals(
        location_values, ["policy_key"], "location_id", ["value", "count"]
    )

    weight, prior_weight, total_weight = (
        F.when(F.col("value_total") > 0, F.col(f"value{suffix}")).otherwise(
            F.col(f"count{suffix}")
        )
        for suffix in ("", "_before", "_total")
    )
    allocated_premium = subtract_money(
        prorate("gross_premium", prior_weight + weight, total_weight),
        prorate("gross_premium", prior_weight, total_weight),
    )
    return running_totals.select(
        "location_id",
        "policy_key",
        weight.cast(WHOLE_AMOUNT_TYPE).alias("weight"),
        allocated_premium.alias("allocated_premium"),
    )


@dated
def premium_by_state(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Aggregate in-force premium by the state of the risk location, the basis for premium tax.

    A location with addresses in several states is assigned to the first alphabetically, and one
    without a state is grouped under null, so the state totals sum exactly to the allocated premium.
    """
    sources = load_sources(spark, book)
    jurisdiction = F.struct(
        normalize_text("state").alias("state"),
        normalize_text("country_code").alias("country"),
    )
    location_states = (
        addresses(prefilter_active_book(sources, asof))
        .where(F.rtrim("state") != "")
        .groupBy("location_id")
        .agg(F.min(jurisdiction).alias("home"))
    )
    return (
        location_premium_allocation(spark, sources, asof)
        .join(location_states.select("location_id", "home.*"), "location_id", "left")
        .groupBy("country", "state")
        .agg(
            F.count_distinct("policy_key").alias("policies"),
            F.count("*").alias("locations"),
            F.sum("allocated_premium").alias("premium"),
        )
    )


def _get_terms_with_premium(sources: Sources, asof: date | None = None) -> DataFrame:
    """Return the premium, overall term and latest division for each policy number.

    Terms are merged because the ledger cannot distinguish policies that share a number.
    """
    terms = (
        numbered_policies(sources)
        .where(has_duration())
        .groupBy("policy_key")
        .agg(
            F.min("effective_date").alias("term_start"),
            F.max("expiration_date").alias("term_end"),
            F.max_by("division_id", "policy_id").alias("division_id"),
        )
    )
    return terms.join(gross_premiums(sources.ledger, asof), "policy_key")


def _term_days_before(day: Column) -> Column:
    """Return the number of term days before ``day``. The term's end date is exclusive."""
    return F.greatest(F.datediff(F.least(day, "term_end"), "term_start"), F.lit(0))
