"""Concentrations of insured value by location, premises and building class."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilbook.functions.amounts import WHOLE_AMOUNT_TYPE, sum_whole_amounts
from perilbook.operators.coverage import get_max_policy_limit
from perilbook.operators.joins import skew_join
from perilbook.operators.locations import (
    get_address_keys,
    buildings,
    live_locations,
    valid_year_built,
    with_geography,
)
from perilbook.operators.policies import policy_terms, with_product
from perilbook.operators.properties import with_amounts
from perilbook.operators.sieve import prefilter_active_book
from perilbook.operators.subtotals import expand_grouping_levels
from perilbook.report_date import AsOf, dated
from perilbook.sources import Book, load_sources
from perilbook.sources.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Minimum share accepted by approx_crowded_addresses. Its inverse bounds the broadcast row count.
MIN_ADDRESS_SHARE = 1e-4
_COUNTERS_PER_SHARE = 16


@dated
def top_locations_by_state(
    spark: SparkSession, book: Book, asof: AsOf = None, count: int = 10
) -> DataFrame:
    """Return each state's top live locations by contents, breaking ties by lower location id.

    Spark keeps only each task's top ``count`` rows per state before the shuffle, so a heavily
    skewed state is never sorted in full.
    """
    src = prefilter_active_book(load_sources(spark, book), asof)
    exposure_df = with_amounts(live_locations(src, asof), src, "contents")
    rank_window = Window.partitionBy("country", "state").orderBy(
        F.desc("contents"), "location_id"
    )
    return (
        with_geography(exposure_df.where(F.col("contents").isNotNull()), src)
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= count)
        .select(
            "country", "state", "position", "location_id", "policy_number", "contents"
        )
    )


@dated
def shared_address_clash(
    spark: SparkSession, book: Book, asof: AsOf = None
) -> DataFrame:
    """Find street addresses, such as art depots, where a single loss would affect multiple policies."""
    src = prefilter_active_book(load_sources(spark, book), asof)
    exposure_df = with_amounts(live_locations(src, asof), src, "contents")
    return (
        skew_join(get_address_keys(src).distinct(), exposure_df, "location_id")
        .groupBy("street_key", "postal_key")
        .agg(
            F.count_distinct("policy_id").alias("policies"),
            F.count("*").alias("locations"),
            sum_whole_amounts("contents").alias("contents"),
            F.max("contents").alias("largest_contents"),
        )
        .where(F.col("policies") > 1)
    )


def approx_crowded_addresses(
    spark: SparkSession, book: Book, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: street addresses that make up at least ``share`` of all address records.

    The first pass counts addresses in a fixed number of hash buckets. A heavy hitter's bucket must
    also meet the threshold, so the second pass counts only the addresses in those buckets. This
    avoids shuffling the long tail of addresses that occur once, and the result is exact.
    """
    if not MIN_ADDRESS_SHARE <= share <= 1:
        raise ValueError(f"share must be from {MIN_ADDRESS_SHARE} to 1, not {share}")
    key_cols = ["street_key", "postal_key"]
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(round(_COUNTERS_PER_SHARE / share)))
    addresses_df = get_address_keys(load_sources(spark, book)).withColumn(
        "counter", bucket
    )
    bucket_counts_df = materialize(
        addresses_df.groupBy("counter").agg(F.count("*").alias("occurrences"))
    )
    total_rows = bucket_counts_df.agg(F.sum("occurrences")).scalar()
    is_frequent = F.col("occurrences") / F.col("total_rows") >= share
    frequent_buckets_df = (
        bucket_counts_df.withColumn("total_rows", total_rows)
        .where(is_frequent)
        .drop("occurrences")
    )
    return (
        addresses_df.join(F.broadcast(frequent_buckets_df), "counter")
        .groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"), F.max("total_rows").alias("total_rows"))
        .where(is_frequent)
    )


@dated
def building_class_cube(
    spark: SparkSession, book: Book, asof: AsOf = None
) -> DataFrame:
    """Aggregate live locations and contents by construction class, occupancy class and decade built.

    ``dimensions`` identifies a row's grouping set, such as 'cod', 'c-d' or '---'. A location with
    multiple buildings counts once in each group that any of its buildings belongs to.
    """
    src = prefilter_active_book(load_sources(spark, book), asof)
    dimension_cols = {"c": "construction_code", "o": "occupancy_code", "d": "decade"}
    grouping_sets = {
        "".join(combination): [
            dimension_cols[code] for code in combination if code != "-"
        ]
        for combination in product(*[(code, "-") for code in dimension_cols])
    }
    year_built = valid_year_built(asof)
    buildings_df = buildings(src).withColumn("decade", year_built - year_built % 10)
    exposure_df = with_amounts(live_locations(src, asof), src, "contents")
    classified_df = exposure_df.select("location_id", "contents").join(
        buildings_df.select("location_id", *dimension_cols.values()).distinct(),
        "location_id",
        "left",
    )
    return (
        expand_grouping_levels(classified_df, grouping_sets, "dimensions")
        .distinct()
        .groupBy("dimensions", *dimension_cols.values())
        .agg(
            F.count("*").alias("locations"),
            sum_whole_amounts("contents").alias("contents"),
        )
    )


@dated
def limit_adequacy(spark: SparkSession, book: Book, asof: AsOf = None) -> DataFrame:
    """Compare each policy's limit with the contents of its live locations to detect underinsurance."""
    src = prefilter_active_book(load_sources(spark, book), asof)
    policies_df = policy_terms(src).join(get_max_policy_limit(src), "policy_id", "left")
    limit = F.col("limit_amount").cast(WHOLE_AMOUNT_TYPE)
    over_limit_count = F.when(
        F.max(limit).isNotNull(), F.count_if(F.col("contents") > limit)
    )
    return (
        with_amounts(live_locations(src, asof, policies_df), src, "contents")
        .groupBy("policy_id")
        .agg(
            F.count("*").alias("locations"),
            sum_whole_amounts("contents").alias("total_contents"),
            F.max("contents").alias("largest_contents"),
            F.max(limit).alias("policy_limit"),
            over_limit_count.alias("locations_over_limit"),
        )
    )


@dated
def approx_contents_quantiles(
    spark: SparkSession, book: Book, asof: AsOf = None, sketch_size: int = 1 << 14
) -> DataFrame:
    """Estimate the median and upper quantiles of live locations' positive contents per product.

    A mergeable integer KLL sketch avoids a sort and returns actual input values with no loss of
    precision. At the default size its rank error is about 0.02%.
    """
    src = prefilter_active_book(load_sources(spark, book), asof)
    locations_df = live_locations(src, asof, with_product(policy_terms(src), src))
    return (
        with_amounts(locations_df, src, "contents")
        .where(F.col("contents") > 0)
        .groupBy("product")
        .agg(
            F.count("*").alias("locations"),
            F.kll_sketch_agg_bigint(F.col("contents").cast("long"), sketch_size).alias(
                "sketch"
            ),
        )
        .select(
            "product",
            "locations",
            *[
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
                .cast(WHOLE_AMOUNT_TYPE)
                .alias(name)
                for name, rank in QUANTILES.items()
            ],
        )
    )
