"""Location properties: named values that underwriters enter as free text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.functions.amounts import parse_whole_amount
from perilbook.functions.text import normalize_text
from perilbook.operators.columns import round_amounts
from perilbook.operators.filters import (
    is_populated,
    filter_by_labels,
    filter_populated_properties,
)
from perilbook.operators.joins import broadcast_if_small, skew_join
from perilbook.rules import (
    EARTHQUAKE_LIMIT,
    FLOOD_LIMIT,
    VALUE_AT_RISK,
    WINDSTORM_LIMIT,
)
from perilbook.sources import Sources
from perilbook.sources.workspace import materialize

# Maps each location amount column to the label of its source property.
AMOUNT_COLUMNS = {
    "contents": VALUE_AT_RISK,
    "eq_limit": EARTHQUAKE_LIMIT,
    "ws_limit": WINDSTORM_LIMIT,
    "flood_limit": FLOOD_LIMIT,
}


def select_properties_by_label(
    properties: DataFrame, src: Sources, labels: Sequence[str]
) -> DataFrame:
    """Filter ``properties`` to the given ``labels`` and add the normalized label as ``property``."""
    definitions = filter_by_labels(
        src.custom_property_definition, "label", labels
    ).select(
        F.col("code_id").alias("custom_property_definition_id"),
        normalize_text("label").alias("property"),
    )
    labelled = properties.join(
        broadcast_if_small(definitions), "custom_property_definition_id"
    )
    return labelled.select(*properties.columns, "property")


def get_property_values(src: Sources, *labels: str) -> DataFrame:
    """Return the non-null values of the given properties with their ``location_id``."""
    labelled = select_properties_by_label(src.custom_property, src, labels)
    return labelled.where(F.col("property_value").isNotNull()).select(
        F.col("instance_id").alias("location_id"), "property", "property_value"
    )


def get_location_properties(
    locations: DataFrame, src: Sources, *labels: str
) -> DataFrame:
    """Return ``get_property_values`` filtered to the given locations."""
    location_ids = locations.select("location_id")
    return skew_join(
        get_property_values(src, *labels), location_ids, "location_id", "left_semi"
    )


def aggregate_location_property_max(
    properties: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Select the maximum raw value of each amount column per location in a single aggregation.

    Contents, earthquake and windstorm use the *lexicographic* maximum to match the policy system, so
    '900000' ranks above '1000000'. Flood uses the *numeric* maximum of the populated values.
    """
    max_aggs = [
        _max_property_text(AMOUNT_COLUMNS[name], strict).alias(name) for name in columns
    ]
    return properties.groupBy("location_id").agg(*max_aggs)


def get_amount_texts(src: Sources, *columns: str, strict: bool = False) -> DataFrame:
    """Apply ``aggregate_location_property_max``, reading only the properties ``columns`` require."""
    properties = get_property_values(src, *[AMOUNT_COLUMNS[name] for name in columns])
    return aggregate_location_property_max(properties, columns, strict)


def with_amounts(
    locations: DataFrame, src: Sources, *columns: str, strict: bool = False
) -> DataFrame:
    """Add the amount ``columns`` to distinct locations, with null for missing or unparseable values."""
    raw_amounts = get_amount_texts(src, *columns, strict=strict)
    return round_amounts(
        locations.join(raw_amounts, "location_id", "left"), columns, strict
    )


def get_flood_limit_values(properties: DataFrame, strict: bool = False) -> DataFrame:
    """Return the distinct populated flood limits for each location, parsed as whole numbers."""
    populated = filter_populated_properties(
        properties.where(F.col("property") == FLOOD_LIMIT)
    )
    limits = populated.select(
        "location_id", parse_whole_amount("property_value", strict).alias("flood_limit")
    )
    return limits.where(F.col("flood_limit").isNotNull()).distinct()


def stage_amounts(src: Sources, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Return each location's maximum raw non-flood amounts, and its flood limits with duplicates.

    Both come from one materialized scan of the properties. Flood limits are whole numbers cast to
    strings. In ``strict`` mode, unparseable values are also kept as is.
    """
    non_flood_columns = [name for name in AMOUNT_COLUMNS if name != "flood_limit"]
    parsed = parse_whole_amount("property_value").cast("string")
    flood_limit = F.when(
        is_populated(), F.coalesce(parsed, "property_value") if strict else parsed
    )
    is_flood = F.col("property") == FLOOD_LIMIT
    staged_value = F.when(is_flood, flood_limit).otherwise(F.col("property_value"))
    staged = materialize(
        get_property_values(src, *AMOUNT_COLUMNS.values()).withColumn(
            "property_value", staged_value
        )
    )
    flood_limits = staged.where(is_flood).selectExpr(
        "location_id", "property_value AS flood_limit"
    )
    return (
        aggregate_location_property_max(
            staged.where(~is_flood), non_flood_columns, strict
        ),
        flood_limits.dropna(),
    )


def _max_property_text(label: str, strict: bool) -> Column:
    is_property = F.col("property") == label
    if label != FLOOD_LIMIT:
        return F.max(F.when(is_property, F.col("property_value")))
    sort_key = parse_whole_amount("property_value").cast("long")
    if strict:
        # Rank unparseable values above all valid amounts so they raise an error if they reach the report.
        sort_key = F.coalesce(sort_key, F.lit(10**18))
    return F.max_by("property_value", F.when(is_property & is_populated(), sort_key))
