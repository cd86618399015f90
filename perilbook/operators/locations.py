"""Insured locations with their addresses and buildings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.functions.text import normalize_text, normalize_without_spaces
from perilbook.operators.columns import (
    truncate_text,
    construction_type,
    occupancy_type,
    merge_street_and_suite,
)
from perilbook.operators.filters import active_locations, filter_in_force
from perilbook.operators.joins import pad_missing_children, skew_join
from perilbook.operators.policies import policy_terms
from perilbook.rules import EARLIEST_YEAR_BUILT
from perilbook.sources import Sources, shared_view

ADDRESS_COLUMNS = ("street", "city", "state", "postal_code", "country_code")
BUILDING_COLUMNS = (
    "year_built",
    "number_of_stories",
    "occupancy_type",
    "construction_type",
    "construction_type_code",
)


@shared_view
def all_locations(src: Sources) -> DataFrame:
    """Return all locations keyed by ``location_id``, including those with no matching policy."""
    return src.policy_risk_location.withColumnsRenamed(
        {"policy_risk_location_id": "location_id", "sequence": "location_number"}
    )


def addresses(src: Sources) -> DataFrame:
    """Return all addresses. A ``parent_id`` matching a location id is assumed to be that location."""
    return src.address.withColumnsRenamed(
        {"parent_id": "location_id", "state_abbreviation": "state"}
    )


def buildings(src: Sources) -> DataFrame:
    """Return all buildings, with shorter names for the class code and custom description columns."""
    return src.policy_risk_location_building.withColumnsRenamed(
        {
            "policy_risk_location_id": "location_id",
            "construction_class_type_id": "construction_code",
            "construction_class_custom_description": "construction_text",
            "occupancy_class_type_id": "occupancy_code",
            "occupancy_class_custom_description": "occupancy_text",
        }
    )


def valid_year_built(asof: date) -> Column:
    """Return ``year_built``, or null if it is before ``EARLIEST_YEAR_BUILT`` or after ``asof``."""
    year = F.col("year_built")
    return F.when(year.between(EARLIEST_YEAR_BUILT, asof.year), year)


def get_policy_locations(policies: DataFrame, src: Sources) -> DataFrame:
    """Join the given policies to their locations, including removed locations."""
    return skew_join(all_locations(src), policies, "policy_id")


def live_locations(
    src: Sources, asof: date, policies: DataFrame | None = None
) -> DataFrame:
    """Return the locations that are active and belong to an in-force policy on ``asof``."""
    policies = policy_terms(src) if policies is None else policies
    return active_locations(
        get_policy_locations(filter_in_force(policies, asof), src), asof
    )


def count_locations(locations: DataFrame, output_col: str = "locations") -> DataFrame:
    """Count the locations per ``policy_id``."""
    return locations.groupBy("policy_id").agg(F.count("*").alias(output_col))


def with_geography(
    locations: DataFrame, src: Sources, *extra_columns: str
) -> DataFrame:
    """Return one row per location and distinct normalized country, state and ``extra_columns``.

    A location without an address keeps one row with null address columns.
    """
    geography = addresses(src).select(
        "location_id",
        normalize_text("country_code").alias("country"),
        *[normalize_text(column).alias(column) for column in ("state", *extra_columns)],
    )
    padded = pad_missing_children(
        geography.distinct(), all_locations(src), "location_id"
    )
    return skew_join(locations, padded, "location_id")


def get_address_keys(src: Sources) -> DataFrame:
    """Return case- and space-insensitive street and postal code keys for addresses that have both."""
    keys = addresses(src).select(
        "location_id",
        normalize_without_spaces("street").alias("street_key"),
        normalize_without_spaces("postal_code").alias("postal_key"),
    )
    return keys.where((F.col("street_key") != "") & (F.col("postal_key") != ""))


def printed_addresses(src: Sources) -> DataFrame:
    """Return all addresses formatted for the report."""
    return merge_street_and_suite(addresses(src)).select(
        "location_id", *ADDRESS_COLUMNS
    )


def printed_buildings(src: Sources, occupancy_width: int | None = None) -> DataFrame:
    """Return all buildings formatted for the report."""
    decoded = construction_type(occupancy_type(buildings(src)))
    if occupancy_width is not None:
        decoded = truncate_text(decoded, "occupancy_type", occupancy_width)
    renamed = decoded.withColumnRenamed("construction_code", "construction_type_code")
    return renamed.select("location_id", *BUILDING_COLUMNS)
