"""Changes to a policy's schedule of locations at renewal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.amounts import parse_whole_amount
from perilbook.functions.text import normalize_text
from perilbook.operators.joins import skew_join
from perilbook.operators.locations import addresses, get_policy_locations
from perilbook.operators.matching import find_greedy_matches
from perilbook.operators.policies import policy_terms
from perilbook.operators.properties import get_amount_texts
from perilbook.operators.renewals import find_predecessors
from perilbook.sources import Book, Sources, load_sources
from perilbook.sources.workspace import materialize


def renewal_schedule_changes(
    spark: SparkSession, book: Book, threshold: float = 0.5
) -> DataFrame:
    """Classify locations as kept, added or dropped between each expiring term and its renewal.

    A renewal gets new location ids and its streets are re-entered, so locations are greedily matched
    one-to-one by street trigram similarity, highest first, down to ``threshold``. Ties are broken by
    the lower previous id, then the lower new id. Both schedules are taken as of the renewal's
    effective date. Current and previous contents are both returned to show revaluations.
    """
    src = load_sources(spark, book)
    items_df = materialize(_build_schedule_items(src))
    streets_df = (
        addresses(src)
        .select("location_id", normalize_text("street"))
        .toDF("item", "text")
    )
    matches_df = find_greedy_matches(skew_join(items_df, streets_df, "item"), threshold)

    # Group each matched old location under its new location id, so a matched pair becomes one row.
    old_to_new_df = matches_df.withColumnRenamed("old_item", "item").withColumn(
        "is_old", F.lit(True)
    )
    is_old = F.col("is_old")
    matched_id = F.col("new_item")
    grouped_locations = items_df.join(
        old_to_new_df, ["group", "is_old", "item"], "left"
    ).groupBy(
        F.col("group").alias("policy_id"),
        "predecessor_id",
        F.when(is_old, matched_id).otherwise(F.col("item")).alias("location_id"),
        F.when(is_old & matched_id.isNull(), F.col("item")).alias("dropped_id"),
    )
    movement = (
        F.when(F.count("similarity") > 0, "kept")
        .when(F.max(is_old), "dropped")
        .otherwise("added")
    )
    return grouped_locations.agg(
        F.max(F.when(is_old, F.col("item"))).alias("previous_location_id"),
        movement.alias("movement"),
        F.max("similarity").alias("similarity"),
        F.max(F.when(~is_old, F.col("contents"))).alias("contents"),
        F.max(F.when(is_old, F.col("contents"))).alias("previous_contents"),
    ).drop("dropped_id")


def _build_schedule_items(src: Sources) -> DataFrame:
    """Return one ``item`` row per location of each renewal (``group``) and of its expiring term."""
    start_dates_df = policy_terms(src).select("policy_id", "effective_date")
    renewals_df = (
        find_predecessors(src)
        .join(start_dates_df, "policy_id")
        .withColumnRenamed("policy_id", "group")
    )
    terms_df = renewals_df.selectExpr(
        "*", "stack(2, false, group, true, predecessor_id) AS (is_old, policy_id)"
    )
    removed_at = F.col("removed_from_policy_date")
    is_scheduled = removed_at.isNull() | (
        removed_at > F.col("effective_date").cast("timestamp_ntz")
    )
    locations_df = get_policy_locations(terms_df, src).where(is_scheduled)
    return skew_join(
        locations_df, get_amount_texts(src, "contents"), "location_id", "left"
    ).select(
        "group",
        "predecessor_id",
        "is_old",
        F.col("location_id").alias("item"),
        parse_whole_amount("contents").alias("contents"),
    )
