"""Pipeline steps that turn the joined report components into the final report."""

from pyspark.sql import DataFrame, SparkSession

from perilbook.operators import report
from perilbook.plans.report.monthly import exposure_report, staging_rows
from perilbook.report_date import AsOf, dated
from perilbook.rules import DEFAULT_RULES
from perilbook.sources import Book, load_sources

_ROW_KEYS = ("Policy_Number", "Location_Number", "location_ID")


@dated
def collapse_perils(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return the peril amounts after merging the in-force staging rows."""
    merged_df = report.build_report_from_staging(staging_rows(spark, book, asof), asof)
    return merged_df.select(*_ROW_KEYS, "EQ_Limit", "EQ_Deductible", "Flood_Limit")


@dated
def report_layout(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return the unsorted 35-column report, for consumers that do not depend on row order."""
    return report.report_rows(load_sources(spark, book), asof, DEFAULT_RULES)


@dated
def report_order(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return the policy number and location of each report row, in the report's sort order."""
    return exposure_report(spark, book, asof).select(*_ROW_KEYS)
