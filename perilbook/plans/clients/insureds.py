"""Identify policies and insured names that belong to the same client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilbook.functions.text import normalize_text
from perilbook.operators.graph import connected_components
from perilbook.operators.joins import skew_join, union_all
from perilbook.operators.policies import policy_terms
from perilbook.operators.renewals import with_name_keys
from perilbook.operators.similarity import find_similar_texts
from perilbook.sources import Book, load_sources
from perilbook.sources.workspace import materialize


def insured_groups(spark: SparkSession, book: Book) -> DataFrame:
    """Group policies into connected components linked by a shared insured name or policy number.

    ``group_id`` is the lowest policy ID in the group. An unlinked policy forms its own group.
    """
    src = load_sources(spark, book)
    policies = policy_terms(src)
    edges = [
        _build_star_edges(with_name_keys(policies, src), "name_key"),
        _build_star_edges(policies.where(F.col("policy_key") != ""), "policy_key"),
    ]
    components = materialize(connected_components(union_all(edges)))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    node_groups = skew_join(components, groups, "component")
    return policies.join(
        node_groups, F.col("policy_id") == F.col("node"), "left"
    ).select(
        "policy_id",
        F.coalesce("group_id", "policy_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def similar_insured_names(
    spark: SparkSession, book: Book, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of near-duplicate insured names, which likely refer to the same client.

    ``similarity`` is the Jaccard similarity of the normalized names' trigrams.
    """
    names = load_sources(spark, book).insured_names.select(
        normalize_text("name").alias("text")
    )
    return find_similar_texts(names, threshold).toDF("name_a", "name_b", "similarity")


def _build_star_edges(policies: DataFrame, key: str) -> DataFrame:
    """Link policies that share ``key`` to their lowest policy ID, giving n - 1 edges, not n^2."""
    hubs = policies.groupBy(key).agg(
        F.min("policy_id").alias("a"), F.count("*").alias("rows")
    )
    edges = skew_join(policies, hubs.where(F.col("rows") > 1), key)
    return edges.select("a", F.col("policy_id").alias("b")).where(
        F.col("a") != F.col("b")
    )
