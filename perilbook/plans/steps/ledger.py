"""Pipeline steps that aggregate ledger entries into premiums per policy number."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.operators import columns, filters, ledger
from perilbook.report_date import AsOf, dated
from perilbook.sources import Book, load_sources


@dated
def booked_ledger(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return the premium and deduction entries included in the report."""
    return filters.filter_booked_entries(load_sources(spark, book).ledger, asof)


@dated
def premium_totals(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return total premium and total deductions per policy number."""
    return ledger.premium_totals(booked_ledger(spark, book, asof))


def month_start(spark: SparkSession, book: Book) -> DataFrame:
    """Return each ledger entry with the first day of its booking month."""
    return columns.month_start(
        load_sources(spark, book).fact_prem, "d_book", "booking_month"
    )
