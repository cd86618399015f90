"""Pipeline steps that select locations and derive their addresses, buildings and amounts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.operators import columns, filters, locations, properties, report
from perilbook.operators.spine import build_full_spine
from perilbook.report_date import AsOf, dated
from perilbook.rules import AMOUNT_PROPERTIES, DEFAULT_RULES
from perilbook.sources import Book, load_sources

_DETAIL_VIEWS = (locations.buildings, locations.addresses)
_SPINE_COLUMNS = (
    "policy_number",
    "location_number",
    "suite",
    *locations.ADDRESS_COLUMNS,
    "year_built",
    "number_of_stories",
    "description",
    "construction_code",
    "construction_text",
    "occupancy_code",
    "occupancy_text",
)


@dated
def active_locations(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return the locations that had not been removed by the start of the report date."""
    return filters.active_locations(
        locations.all_locations(load_sources(spark, book)), asof
    )


def location_spine(spark: SparkSession, book: Book) -> DataFrame:
    """Return each policy with its raw locations, addresses and buildings, including duplicates."""
    spine_df = build_full_spine(
        load_sources(spark, book), _DETAIL_VIEWS, keep_repeats=True
    )
    return spine_df.select("location_id", *_SPINE_COLUMNS, "removed_from_policy_date")


@dated
def distinct_locations(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return the spine of active locations with addresses and buildings deduplicated."""
    spine_df = build_full_spine(load_sources(spark, book), _DETAIL_VIEWS)
    return filters.active_locations(spine_df, asof).select(
        "location_id", *_SPINE_COLUMNS
    )


def street_line(spark: SparkSession, book: Book) -> DataFrame:
    """Return each address's street and suite concatenated into one column."""
    addresses_df = columns.merge_street_and_suite(
        locations.addresses(load_sources(spark, book))
    )
    return addresses_df.select("location_id", "street")


def occupancy_type(spark: SparkSession, book: Book) -> DataFrame:
    """Return each building's occupancy code and class name."""
    buildings_df = columns.occupancy_type(
        locations.buildings(load_sources(spark, book))
    )
    return buildings_df.select("location_id", "occupancy_code", "occupancy_type")


def construction_type(spark: SparkSession, book: Book) -> DataFrame:
    """Return each building's construction code and class name."""
    buildings_df = columns.construction_type(
        locations.buildings(load_sources(spark, book))
    )
    return buildings_df.select("location_id", "construction_code", "construction_type")


def clip_text(spark: SparkSession, book: Book) -> DataFrame:
    """Return each building's occupancy class, truncated to the report's column width."""
    return columns.truncate_text(occupancy_type(spark, book), "occupancy_type")


def personal_terror(spark: SparkSession, book: Book) -> DataFrame:
    """Return each policy's personal terrorism coverage flag, derived from its policy number."""
    flagged_df = columns.personal_terror(load_sources(spark, book).policy)
    return flagged_df.select("policy_id", "policy_number", "personal_terror")


def location_properties(spark: SparkSession, book: Book) -> DataFrame:
    """Return the raw amounts entered for locations of existing policies, by property name."""
    src = load_sources(spark, book)
    locations_df = locations.get_policy_locations(src.policy, src)
    return properties.get_location_properties(locations_df, src, *AMOUNT_PROPERTIES)


def populated_properties(spark: SparkSession, book: Book) -> DataFrame:
    """Return the raw amounts that differ from the default '0'."""
    return filters.filter_populated_properties(location_properties(spark, book))


def whole_amounts(spark: SparkSession, book: Book) -> DataFrame:
    """Return each raw amount with the whole number that the report parses from it."""
    raw_amounts_df = location_properties(spark, book).withColumn(
        "amount", F.col("property_value")
    )
    return columns.round_amounts(raw_amounts_df, ["amount"])


@dated
def contents_fallback(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Return each reported location's contents before and after the fallback, per policy limit."""
    src = load_sources(spark, book).open()
    build_premiums = partial(report.premium_block, asof=asof, rules=DEFAULT_RULES)
    unrounded_df = report.build_unrounded_rows(
        src, asof, asof, build_premiums, DEFAULT_RULES
    )
    contents_df = columns.round_amounts(unrounded_df, ["contents"]).selectExpr(
        "location_id",
        "product",
        "policy_limit",
        "contents AS typed_contents",
        "contents",
    )
    return columns.apply_contents_fallback(contents_df.distinct())
