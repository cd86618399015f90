"""Entity resolution that maps address variants to one id per building.

Addresses are never compared pairwise. Every rule is an aggregate that is joined back, so the cost
of a depot referenced by many policies depends only on its number of distinct spellings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.addresses import (
    normalize_postal_code,
    normalize_street,
    standard_words,
)
from perilbook.functions.amounts import sum_whole_amounts
from perilbook.functions.text import empty_to_null
from perilbook.operators.joins import broadcast_if_small, skew_join
from perilbook.operators.locations import (
    ADDRESS_COLUMNS,
    addresses,
    all_locations,
    live_locations,
)
from perilbook.operators.properties import with_amounts
from perilbook.report_date import AsOf, dated
from perilbook.sources import Book, Sources, load_sources
from perilbook.sources.workspace import materialize


def premises_resolution(
    spark: SparkSession, book: Book, min_frequency_ratio: int = 10
) -> DataFrame:
    """Resolve each distinct address of a location to the ``premises_id`` of its building.

    Premises are identified by normalized street, postal code and country; suites are ignored. The
    id is a hash of those fields, so it is stable across runs. ``matched_by`` records the match rule:

    - 'as_written': matched after normalizing case, accents, spacing, abbreviations and delivery notes;
    - 'inferred_postal_code': the postal code is missing, but the street has only one in that city;
    - 'corrected_street': the street is one typo away from a street with the same house number and
      postal code that occurs at least ``min_frequency_ratio`` times as often;
    - 'city_only': no postal code could be inferred, so the city is used instead;
    - 'unresolved': the address is too incomplete to match, so its id is unique to the location.
    """
    repaired_df = _repair_addresses(
        _standardise_addresses(load_sources(spark, book)), min_frequency_ratio
    )
    is_postal_missing = F.col("postal_key") == ""
    is_unresolved = (F.col("street_key") == "") | (
        is_postal_missing & (F.col("city_key") == "")
    )
    premises_key = F.concat_ws(
        "|",
        "street_key",
        "postal_key",
        "country_key",
        F.when(is_postal_missing, F.array("city_key", "state_key")),
        F.when(is_unresolved, F.col("location_id").cast("string")),
    )
    matched_by = (
        F.when(is_unresolved, "unresolved")
        .when(is_postal_missing, "city_only")
        .when(F.col("correction").isNotNull(), "corrected_street")
        .when(F.col("written_postal") == "", "inferred_postal_code")
        .otherwise("as_written")
    )
    return repaired_df.select(
        "location_id",
        *ADDRESS_COLUMNS,
        F.md5(premises_key).alias("premises_id"),
        empty_to_null("street_key").alias("premises_street"),
        empty_to_null("postal_key").alias("premises_postal_code"),
        matched_by.alias("matched_by"),
    )


@dated
def premises_accumulation(
    spark: SparkSession, book: Book, asof: AsOf = None
) -> DataFrame:
    """Aggregate live policies, locations and contents per building, across address variants."""
    src = load_sources(spark, book)
    premises_cols = ["premises_id", "premises_street", "premises_postal_code"]
    premises_df = (
        premises_resolution(spark, src).select("location_id", *premises_cols).distinct()
    )
    return (
        skew_join(
            premises_df,
            with_amounts(live_locations(src, asof), src, "contents"),
            "location_id",
        )
        .groupBy(*premises_cols)
        .agg(
            F.count_distinct("policy_id").alias("policies"),
            F.count("*").alias("locations"),
            sum_whole_amounts("contents").alias("contents"),
        )
    )


def _standardise_addresses(src: Sources) -> DataFrame:
    """Return each location's distinct addresses with a normalized key for every component."""
    raw_df = addresses(src).select("location_id", *ADDRESS_COLUMNS).distinct()
    normalized_cols = {
        "street_key": normalize_street("street"),
        "written_postal": normalize_postal_code("postal_code"),
        "city_key": standard_words("city"),
        "state_key": standard_words("state"),
        "country_key": standard_words("country_code"),
    }
    location_addresses_df = skew_join(
        raw_df, all_locations(src), "location_id", "left_semi"
    )
    normalized_df = materialize(location_addresses_df.withColumns(normalized_cols))
    return normalized_df.withColumn("postal_key", F.col("written_postal"))


def _repair_addresses(df: DataFrame, min_frequency_ratio: int) -> DataFrame:
    """Correct typos and impute missing components, using addresses with a postal code as reference."""
    reference_df = materialize(
        df.where((F.col("street_key") != "") & (F.col("postal_key") != ""))
        .groupBy("street_key", "postal_key", "city_key", "state_key", "country_key")
        .count()
    )
    typos_df = broadcast_if_small(
        materialize(_find_typo_corrections(reference_df, min_frequency_ratio))
    )
    corrected_df = skew_join(
        df, typos_df, ["street_key", "postal_key"], "left"
    ).withColumn("street_key", F.coalesce("correction", "street_key"))
    is_complete = (F.col("postal_key") != "") & (F.col("country_key") != "")
    incomplete_df = corrected_df.where(~is_complete)
    incomplete_df = _impute_address_parts(
        incomplete_df,
        reference_df,
        "city_key",
        ["postal_key", "state_key", "country_key"],
    )
    incomplete_df = _impute_address_parts(
        incomplete_df, reference_df, "postal_key", ["country_key"]
    )
    return corrected_df.where(is_complete).unionByName(incomplete_df)


def _impute_address_parts(
    df: DataFrame, reference_df: DataFrame, area_col: str, target_cols: Sequence[str]
) -> DataFrame:
    """Impute empty ``target_cols`` from reference addresses with the same street and ``area_col``.

    A value is imputed only if all non-empty reference values agree. A row that conflicts with the
    agreed value in any target column is left unchanged.
    """
    join_keys = ["street_key", area_col]
    nullable_cols = {name: empty_to_null(name) for name in target_cols}
    consensus_df = (
        reference_df.where(F.col(area_col) != "")
        .groupBy(*join_keys)
        .agg(
            *[
                F.when(F.min(value) == F.max(value), F.min(value)).alias(
                    f"agreed_{name}"
                )
                for name, value in nullable_cols.items()
            ]
        )
    )
    has_conflict = F.array_contains(
        F.array(
            *[value != F.col(f"agreed_{name}") for name, value in nullable_cols.items()]
        ),
        True,
    )
    imputed_cols = {
        name: F.when(has_conflict, F.col(name)).otherwise(
            F.coalesce(value, f"agreed_{name}", name)
        )
        for name, value in nullable_cols.items()
    }
    return (
        skew_join(df, consensus_df, join_keys, "left")
        .withColumns(imputed_cols)
        .select(*df.columns)
    )


def _find_typo_corrections(
    reference_df: DataFrame, min_frequency_ratio: int
) -> DataFrame:
    """Return a ``correction`` for each rare spelling that is one typo from a much more frequent one.

    A typo inserts, deletes, substitutes or moves one letter, so deleting at most one letter from
    each spelling makes them equal (symmetric delete matching). Only letters of longer words are
    deleted, which prevents matching '12a' with '12b' or 'dr' with 'rd'.
    """
    street = F.col("street_key")
    counts_df = reference_df.groupBy("postal_key", street).agg(
        F.sum("count").alias("count")
    )
    counts_df = counts_df.withColumn("house", F.substring_index(street, " ", 1))
    frequent_df = counts_df.where(F.col("count") >= min_frequency_ratio)
    candidates_df = skew_join(
        counts_df,
        frequent_df.select("postal_key", "house").distinct(),
        ["postal_key", "house"],
        "left_semi",
    )

    deletable_positions = F.filter(
        F.sequence(F.lit(1), F.length(street)),
        lambda pos: F.substring(F.concat(F.lit("  "), street), pos, 5).rlike(
            r"\p{L}{3}"
        ),
    )
    deletion_variants = F.transform(
        deletable_positions, lambda pos: F.overlay(street, F.lit(""), pos, 1)
    )
    variant = F.explode(F.array_append(deletion_variants, street))
    most_frequent_df = (
        frequent_df.withColumn("variant", variant)
        .groupBy("postal_key", "variant")
        .agg(F.max(F.struct("count", street)).alias("best"))
    )
    spellings = street, F.col("best.street_key")
    sorted_chars, best_sorted_chars = (
        F.sort_array(F.split(spelling, "")) for spelling in spellings
    )
    return (
        candidates_df.withColumn("variant", variant)
        .join(most_frequent_df, ["postal_key", "variant"])
        .where(F.col("best.count") >= F.col("count") * min_frequency_ratio)
        .where((F.levenshtein(*spellings) == 1) | (sorted_chars == best_sorted_chars))
        .groupBy("postal_key", street)
        .agg(F.max("best")["street_key"].alias("correction"))
    )
