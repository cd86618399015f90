"""Aggregations over the premium ledger.

All totals are partially aggregated before the shuffle, so a heavily skewed policy number shuffles
one row per task rather than one per entry.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.functions.amounts import MONEY_TYPE, sum_money
from perilbook.functions.dates import start_of_day
from perilbook.functions.text import normalize_text, matches_label
from perilbook.operators.filters import filter_booked_entries
from perilbook.rules import DEDUCTION, PREMIUM


def get_keyed_entries(ledger: DataFrame) -> DataFrame:
    """Keep the entries that have a policy number and add their ``policy_key``."""
    return ledger.where(F.col("pol_num").isNotNull()).withColumn(
        "policy_key", normalize_text("pol_num")
    )


def filter_complete_entries(ledger: DataFrame) -> DataFrame:
    """Keep the entries that have a policy number, a booking time and an amount."""
    return get_keyed_entries(ledger).where(
        F.col("d_book").isNotNull() & F.col("amt").isNotNull()
    )


def amount_for_type(entry_type: str) -> Column:
    """Return an entry's amount if it is of the given type, otherwise null."""
    return F.when(matches_label("amt_type", entry_type), F.col("amt"))


def premium_totals(ledger: DataFrame, earlier: date | None = None) -> DataFrame:
    """Sum premiums and deductions per policy number. A total is null if it has no entries.

    If an ``earlier`` cutoff is given, the same aggregation also computes each total as of that date,
    in a column prefixed with ``earlier_``.
    """
    amounts = {
        "gross_policy_premium": amount_for_type(PREMIUM),
        "add_ded": amount_for_type(DEDUCTION),
    }
    if earlier is not None:
        is_booked = F.col("d_book") <= start_of_day(earlier)
        amounts |= {
            f"earlier_{name}": F.when(is_booked, amount)
            for name, amount in amounts.items()
        }
    by_policy_key = get_keyed_entries(ledger).groupBy("policy_key")
    return by_policy_key.agg(
        *[
            F.sum(amount).cast(MONEY_TYPE).alias(name)
            for name, amount in amounts.items()
        ]
    )


def gross_premiums(ledger: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Sum non-null premiums per policy number as ``gross_premium``, up to ``cutoff`` if given."""
    entries = get_keyed_entries(filter_booked_entries(ledger, cutoff, types=[PREMIUM]))
    by_policy_key = entries.where(F.col("amt").isNotNull()).groupBy("policy_key")
    return by_policy_key.agg(sum_money("amt").alias("gross_premium"))
