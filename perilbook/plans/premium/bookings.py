"""Booked premium by cutoff, load date, policy term and development quarter."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilbook.functions.amounts import subtract_money, sum_money, null_to_zero
from perilbook.functions.dates import (
    truncate_to_day,
    start_of_day,
    calendar_months_between,
    month_range,
    list_month_starts,
    next_monthly_cutoff,
)
from perilbook.operators.calendar import build_date_spine
from perilbook.operators.filters import filter_booked_entries
from perilbook.operators.joins import union_all
from perilbook.operators.ledger import (
    amount_for_type,
    filter_complete_entries,
    get_keyed_entries,
)
from perilbook.operators.policies import numbered_policies
from perilbook.rules import DEDUCTION, PREMIUM
from perilbook.sources import Book, load_sources


def monthly_premium_balances(spark: SparkSession, book: Book) -> DataFrame:
    """Compute each policy number's premium movement and running balances at the monthly cutoffs.

    The balances are the gross and net premium that a report as of that cutoff would show. The
    window runs over monthly totals, so each partition has at most one row per month regardless of
    how many entries a policy number has.
    """
    ledger_df = get_keyed_entries(
        filter_booked_entries(load_sources(spark, book).fact_prem)
    )
    cumulative_window = Window.partitionBy("policy_key").orderBy("cutoff")
    return (
        ledger_df.where(F.col("d_book").isNotNull())
        .groupBy("policy_key", next_monthly_cutoff("d_book").alias("cutoff"))
        .agg(
            sum_money(amount_for_type(PREMIUM)).alias("premium_movement"),
            sum_money(amount_for_type(DEDUCTION)).alias("deducted"),
        )
        .withColumn("gross_balance", F.sum("premium_movement").over(cumulative_window))
        .withColumn("deducted", F.sum("deducted").over(cumulative_window))
        .withColumn("net_balance", subtract_money("gross_balance", "deducted"))
        .drop("deducted")
    )


def premium_restatement(
    spark: SparkSession,
    book: Book,
    first_month: date = date(2020, 2, 1),
    last_month: date = date(2025, 1, 1),
) -> DataFrame:
    """Compute how much each monthly report's premium was restated by late-arriving entries.

    An entry is due from the first cutoff after its booking, and known from the first cutoff on or
    after its load date; in between it is late. The ledger is pre-aggregated by those two cutoffs
    before being exploded into months, and only late entries retain their policy number.
    """
    cutoffs = list_month_starts(first_month, last_month)
    first_cutoff = F.lit(cutoffs[0])
    last_cutoff = F.lit(cutoffs[-1])
    due_cutoff = F.col("due")
    known_cutoff = F.col("known")
    cutoff = F.col("cutoff")
    spans_df = (
        _get_premium_entries(load_sources(spark, book).ledger_arrivals)
        .where(F.col("d_book") <= start_of_day(cutoffs[-1]))
        .withColumn("due", F.greatest(next_monthly_cutoff("d_book"), first_cutoff))
        .withColumn(
            "known",
            F.greatest(next_monthly_cutoff(truncate_to_day("d_load")), due_cutoff),
        )
        .groupBy(
            due_cutoff,
            known_cutoff,
            F.when(known_cutoff > due_cutoff, F.col("policy_key")).alias("policy_key"),
        )
        .agg(F.sum("amt").alias("amt"), F.count("*").alias("rows"))
    )

    def value_if_late(column: str) -> Column:
        return F.when(cutoff < known_cutoff, F.col(column))

    monthly_df = (
        spans_df.withColumn(
            "cutoff",
            F.explode(month_range(due_cutoff, F.least(known_cutoff, last_cutoff))),
        )
        .groupBy(cutoff.alias("month"))
        .agg(
            F.sum(F.when(cutoff == known_cutoff, F.col("amt"))).alias("arrived"),
            F.sum(value_if_late("amt")).alias("late_premium"),
            F.sum(value_if_late("rows")).alias("late_rows"),
            F.count_distinct(value_if_late("policy_key")).alias("policies_restated"),
        )
    )
    carried_forward_df = monthly_df.withColumn(
        "cutoff", F.explode(month_range("month", last_cutoff))
    )
    late_measures = [
        null_to_zero(F.sum(F.when(F.col("month") == cutoff, F.col(name)))).alias(name)
        for name in ("late_premium", "late_rows", "policies_restated")
    ]
    return (
        union_all([carried_forward_df, build_date_spine(spark, cutoffs, "cutoff")])
        .groupBy("cutoff")
        .agg(null_to_zero(sum_money("arrived")).alias("known_premium"), *late_measures)
    )


def booking_term_assignment(spark: SparkSession, book: Book) -> DataFrame:
    """Assign each premium booking to a policy term and total the amounts before, in and after it.

    A booking is assigned to the latest term of its policy number that had started, falling back to
    the first term. This as-of join is a window over the union of term starts and daily booking
    totals. Both have at most one row per policy number and day, which bounds the partition size.
    """
    src = load_sources(spark, book)
    start_date = F.col("effective_date")
    end_date = F.col("expiration_date")
    day = F.col("day")
    term_starts_df = (
        numbered_policies(src)
        .where(start_date.isNotNull() & end_date.isNotNull())
        .groupBy("policy_key", start_date)
        .agg(
            F.max("policy_id").alias("policy_id"),
            F.max_by(end_date, "policy_id").alias("end"),
        )
        .select(
            "policy_key",
            start_date.alias("day"),
            F.struct("policy_id", start_date.alias("start"), "end").alias("term"),
        )
    )
    bookings_df = (
        _get_premium_entries(src.fact_prem)
        .groupBy("policy_key", truncate_to_day("d_book").alias("day"))
        .agg(F.count("*").alias("entries"), F.sum("amt").alias("amt"))
    )

    timeline_window = Window.partitionBy("policy_key").orderBy(
        day, F.col("term").isNull()
    )
    preceding_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    assigned_term = F.coalesce(
        F.last("term", True).over(preceding_window),
        F.first("term", True).over(full_window),
    )
    is_early = day < F.col("term.start")
    is_late = day > F.col("term.end")
    period_conditions = {
        "before_term": is_early,
        "in_term": ~is_early & ~is_late,
        "after_term": ~is_early & is_late,
    }
    return (
        union_all([term_starts_df, bookings_df])
        .withColumn("term", assigned_term)
        .where(F.col("entries").isNotNull() & F.col("term").isNotNull())
        .groupBy(F.col("term.policy_id").alias("policy_id"))
        .agg(
            F.sum("entries").alias("entries"),
            *[
                null_to_zero(sum_money(F.when(condition, F.col("amt")))).alias(name)
                for name, condition in period_conditions.items()
            ],
        )
    )


def premium_development_triangle(spark: SparkSession, book: Book) -> DataFrame:
    """Build the development triangle of booked premium by origin quarter and quarterly lag.

    A policy number's origin is the quarter of its earliest effective date. Bookings before the
    origin count at lag 0, and quarters without bookings are zero-filled.
    """
    src = load_sources(spark, book)
    origins_df = (
        numbered_policies(src)
        .where(F.col("effective_date").isNotNull())
        .groupBy("policy_key")
        .agg(F.trunc(F.min("effective_date"), "quarter").alias("origin_quarter"))
    )
    quarterly_df = (
        _get_premium_entries(src.fact_prem)
        .groupBy(
            "policy_key", F.trunc(truncate_to_day("d_book"), "quarter").alias("quarter")
        )
        .agg(F.count("*").alias("entries"), F.sum("amt").alias("premium"))
    )
    lag = F.greatest(
        (calendar_months_between("origin_quarter", "quarter") / 3).cast("int"), F.lit(0)
    )
    lag_window = Window.partitionBy("origin_quarter").orderBy("lag")
    has_bookings = F.col("quarter_lag") == F.col("lag")
    premium = null_to_zero(F.when(has_bookings, F.col("premium")))
    return (
        quarterly_df.join(origins_df, "policy_key")
        .groupBy("origin_quarter", lag.alias("lag"))
        .agg(F.sum("entries").alias("entries"), sum_money("premium").alias("premium"))
        .withColumn("gap_start", F.lag("lag", default=-1).over(lag_window) + 1)
        .withColumn("quarter_lag", F.explode(F.sequence("gap_start", "lag")))
        .select(
            "origin_quarter",
            "quarter_lag",
            null_to_zero(F.when(has_bookings, F.col("entries"))).alias("entries"),
            premium.alias("premium"),
            F.sum(premium)
            .over(lag_window.orderBy("quarter_lag"))
            .alias("cumulative_premium"),
        )
    )


def _get_premium_entries(ledger_df: DataFrame) -> DataFrame:
    return filter_complete_entries(filter_booked_entries(ledger_df, types=[PREMIUM]))
