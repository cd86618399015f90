"""Row filters for the report and their underlying predicates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.functions.dates import truncate_to_day, start_of_day
from perilbook.functions.text import matches_label, label_pushdown_filter
from perilbook.rules import DEDUCTION, DEFAULT_RULES, LEDGER_SOURCE, PREMIUM
from perilbook.sources.schemas import BOOKING_MONTH


def is_active(asof: date) -> Column:
    """Check that a location was not removed at or before 00:00 on ``asof``."""
    removed_date = F.col("removed_from_policy_date")
    return removed_date.isNull() | (removed_date > start_of_day(asof))


def is_in_term(asof: date, until: date | None = None) -> Column:
    """Check that a term overlaps ``asof`` (through ``until``, if given), inclusive and by date only."""
    return (truncate_to_day("effective_date") <= (until or asof)) & (
        truncate_to_day("expiration_date") >= asof
    )


def has_duration() -> Column:
    """Check that a term's effective date is before its expiration date, ignoring time of day."""
    return truncate_to_day("effective_date") < truncate_to_day("expiration_date")


def is_reported_product(excluded_products: Sequence[str]) -> Column:
    """Check that the product is not null and not in ``excluded_products``."""
    return F.col("product").isNotNull() & ~matches_label("product", *excluded_products)


def is_populated() -> Column:
    """Check that a property value is neither null nor the default '0'. '0.00' counts as populated."""
    return F.rtrim("property_value") != "0"


def active_locations(df: DataFrame, asof: date) -> DataFrame:
    """Drop the locations that had been removed by the start of ``asof``."""
    return df.where(is_active(asof))


def filter_in_force(df: DataFrame, asof: date, until: date | None = None) -> DataFrame:
    """Keep the policies in force on ``asof``, or on any day from ``asof`` through ``until``."""
    return df.where(is_in_term(asof, until))


def filter_by_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Keep the rows where ``column`` matches one of ``labels``, ignoring case and trailing spaces.

    The normalized comparison cannot be pushed down to the scan, so it is combined with a looser
    predicate on the raw column.
    """
    return df.where(
        matches_label(column, *labels) & label_pushdown_filter(column, *labels)
    )


def exclude_products(
    df: DataFrame, products: Sequence[str] = DEFAULT_RULES.excluded_products
) -> DataFrame:
    """Drop the rows whose product is null or in ``products``."""
    return df.where(is_reported_product(products))


def filter_populated_properties(df: DataFrame) -> DataFrame:
    """Keep the properties that have a non-null, non-default value."""
    return df.where(is_populated())


def filter_booked_entries(
    ledger: DataFrame,
    cutoff: date | None = None,
    data_source: str = LEDGER_SOURCE,
    types: Sequence[str] | None = (PREMIUM, DEDUCTION),
) -> DataFrame:
    """Keep the ``data_source`` entries of the given types that were booked by 00:00 on ``cutoff``.

    Pass ``None`` for ``cutoff`` or ``types`` to disable that filter. If the ledger is partitioned by
    ``booking_month``, partitions after the cutoff are pruned.
    """
    if cutoff is not None:
        ledger = ledger.where(F.col("d_book") <= start_of_day(cutoff))
        if BOOKING_MONTH in ledger.columns:
            ledger = ledger.where(
                F.col(BOOKING_MONTH).isNull() | (F.col(BOOKING_MONTH) <= cutoff)
            )
    if types is not None:
        ledger = filter_by_labels(ledger, "amt_type", types)
    return filter_by_labels(ledger, "data_source", [data_source]).drop(BOOKING_MONTH)
