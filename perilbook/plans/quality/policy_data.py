"""Data quality checks on the policy system's data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.operators.joins import skew_join
from perilbook.operators.locations import (
    addresses,
    buildings,
    live_locations,
    valid_year_built,
)
from perilbook.operators.policies import numbered_policies
from perilbook.operators.properties import with_amounts
from perilbook.operators.sieve import prefilter_active_book
from perilbook.report_date import AsOf, dated
from perilbook.rules import CONSTRUCTION_CLASSES, CUSTOM_CLASS, OCCUPANCY_CLASSES
from perilbook.sources import Book, load_sources


def overlapping_policy_terms(
    spark: SparkSession, book: Book, bucket_size: int = 256
) -> DataFrame:
    """Find pairs of policies with the same number and overlapping terms.

    The report cross joins the details of such policies.

    Two terms overlap if and only if one starts within the other. Each term is therefore exploded to
    the distinct start dates it contains for its policy number (at most one per calendar day) and
    joined only to policies that start on those dates, so non-overlapping terms are never paired.
    Policies with the same number and start date are salted into buckets of about ``bucket_size``
    to spread their pairs across tasks.
    """
    start = F.col("effective_date")
    end = F.col("expiration_date")
    terms = (
        numbered_policies(load_sources(spark, book))
        .where(start <= end)
        .select("policy_key", "policy_id", start, end)
    )
    start_info = F.struct(
        start.alias("day"), F.ceil(F.col("count") / bucket_size).alias("lanes")
    )
    duplicate_keys = (
        terms.groupBy("policy_key", start)
        .count()
        .groupBy("policy_key")
        .agg(
            F.collect_list(start_info).alias("starts"), F.sum("count").alias("policies")
        )
        .where(F.col("policies") > 1)
    )
    starts_in_term = F.filter("starts", lambda x: x["day"].between(start, end))
    exploded_terms = skew_join(terms, duplicate_keys, "policy_key").select(
        *terms.columns, F.inline(starts_in_term)
    )

    replicated_terms = exploded_terms.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    salted_starts = exploded_terms.where(F.col("day") == start).select(
        "policy_key",
        "day",
        F.pmod(F.xxhash64("policy_id"), "lanes").alias("lane"),
        F.col("policy_id").alias("later_id"),
        end.alias("later_end"),
    )
    overlap_end = F.least(end, "later_end")
    return (
        replicated_terms.join(
            salted_starts.hint("merge"), ["policy_key", "day", "lane"]
        )
        .where((start < F.col("day")) | (F.col("policy_id") < F.col("later_id")))
        .select(
            F.least("policy_id", "later_id").alias("first_policy_id"),
            F.greatest("policy_id", "later_id").alias("second_policy_id"),
            "policy_key",
            F.col("day").alias("overlap_start"),
            overlap_end.alias("overlap_end"),
            (F.datediff(overlap_end, "day") + 1).alias("overlap_days"),
        )
    )


@dated
def location_data_completeness(
    spark: SparkSession, book: Book, asof: AsOf = None
) -> DataFrame:
    """Count active locations with a usable address, building data and contents, per underwriter.

    Catastrophe models fall back on conservative defaults when these fields are missing.
    """
    sources = prefilter_active_book(load_sources(spark, book), asof)
    address_checks = {
        "with_address": (F.trim("street") != "") & (F.trim("postal_code") != "")
    }
    building_checks = {
        "with_year": valid_year_built(asof).isNotNull(),
        "with_construction": _is_classified("construction", CONSTRUCTION_CLASSES),
        "with_occupancy": _is_classified("occupancy", OCCUPANCY_CLASSES),
    }
    return (
        with_amounts(live_locations(sources, asof), sources, "contents")
        .join(
            _aggregate_checks_by_location(addresses(sources), address_checks),
            "location_id",
            "left",
        )
        .join(
            _aggregate_checks_by_location(buildings(sources), building_checks),
            "location_id",
            "left",
        )
        .groupBy("underwriter_id")
        .agg(
            F.count("*").alias("locations"),
            *[
                F.count_if(name).alias(name)
                for name in (*address_checks, *building_checks)
            ],
            F.count_if(F.col("contents") > 0).alias("with_contents"),
        )
    )


def _is_classified(column_prefix: str, classes: Mapping[int, str]) -> Column:
    code = F.col(f"{column_prefix}_code")
    text = F.col(f"{column_prefix}_text")
    return code.isin(*classes) | ((code == CUSTOM_CLASS) & text.isNotNull())


def _aggregate_checks_by_location(
    df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    agg_exprs = [F.bool_or(check).alias(name) for name, check in checks.items()]
    return df.groupBy("location_id").agg(*agg_exprs)
