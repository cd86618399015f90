"""Policy-level and location-level attributes used to build model features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.models.training import build_log_features
from perilbook.operators.coverage import labelled_limits
from perilbook.operators.locations import (
    all_locations,
    buildings,
    count_locations,
    valid_year_built,
)
from perilbook.operators.policies import policy_terms, with_product
from perilbook.rules import CONSTRUCTION_CLASSES, OCCUPANCY_CLASSES, POLICY_LIMIT
from perilbook.sources import Sources

# Story counts above this are treated as data entry errors.
MAX_STORIES = 200

LIMIT_COLUMNS = ("limit_amount", "full_quota", "greatest_limit", "attachment_point")


def build_policy_profiles(src: Sources) -> DataFrame:
    """Return one row per policy with its product, term length, limits and location count."""
    is_policy_limit = F.col("definition") == POLICY_LIMIT
    limits = (
        labelled_limits(src)
        .join(src.policy_coverage_part, "policy_coverage_part_id")
        .groupBy("policy_id")
        .agg(
            F.max(F.when(is_policy_limit, F.col("amount"))).alias("limit_amount"),
            F.max(F.when(is_policy_limit, F.col("full_quota_amount"))).alias(
                "full_quota"
            ),
            F.max("amount").alias("greatest_limit"),
        )
    )
    return (
        with_product(policy_terms(src), src)
        .join(limits, "policy_id", "left")
        .join(count_locations(all_locations(src)), "policy_id", "left")
        .withColumn("term_days", F.datediff("expiration_date", "effective_date"))
    )


def build_limit_features() -> list[Column]:
    """Build log features for the policy limit and layer, with the greatest limit as a fallback."""
    limit = F.when(F.col("limit_amount") > 0, F.col("limit_amount").cast("double"))
    amounts = [
        limit,
        F.when(limit.isNull(), F.col("greatest_limit")),
        F.col("full_quota") / limit,
        F.col("attachment_point") / limit,
    ]
    return [feature for amount in amounts for feature in build_log_features(amount)]


def building_feature_aggregates(asof: date) -> list[Column]:
    """Return aggregate expressions for a location's buildings, ignoring invalid values."""
    stories = F.col("number_of_stories")
    occupancy = F.col("occupancy_code")
    construction = F.when(
        F.col("construction_code").isin(*CONSTRUCTION_CLASSES),
        F.col("construction_code"),
    )
    unique_construction = F.when(
        F.min(construction) == F.max(construction), F.min(construction)
    )
    return [
        F.min(valid_year_built(asof)).alias("year_built"),
        F.max(F.when(stories.between(1, MAX_STORIES), stories)).alias("stories"),
        F.min(F.when(occupancy.isin(*OCCUPANCY_CLASSES), occupancy)).alias(
            "occupancy_code"
        ),
        unique_construction.alias("construction_code"),
    ]


def with_building_features(locations: DataFrame, src: Sources, asof: date) -> DataFrame:
    """Add ``building_feature_aggregates`` to distinct locations; null if there is no building."""
    building_features = (
        buildings(src).groupBy("location_id").agg(*building_feature_aggregates(asof))
    )
    return locations.join(building_features, "location_id", "left")
