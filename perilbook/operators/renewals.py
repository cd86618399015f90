"""Link each policy to the term it renews. The source data has no column for this relationship.

A renewal has the same division and an insured name in common with an earlier term, and starts on
the day that term expires. The lookup side is reduced to one row per division, name and day before
the join, so a name shared by many policies does not cause a many-to-many join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilbook.functions.text import normalize_text
from perilbook.operators.filters import has_duration
from perilbook.operators.joins import skew_join
from perilbook.operators.policies import policy_terms
from perilbook.sources import Sources

_RENEWAL_JOIN_KEYS = ["division_id", "name_key", "day"]


def get_name_keys(src: Sources) -> DataFrame:
    """Return each non-empty insured name, normalized as ``name_key``, with its ``policy_id``."""
    names = src.insured_names.select(
        "policy_id", normalize_text("name").alias("name_key")
    )
    return names.where(F.col("name_key") != "")


def with_name_keys(policies: DataFrame, src: Sources) -> DataFrame:
    """Add ``name_key`` to the policies, returning one row per policy and insured name."""
    return skew_join(get_name_keys(src), policies, "policy_id")


def find_predecessors(src: Sources) -> DataFrame:
    """Return the ``predecessor_id`` of each renewal policy, using the lowest if several match."""
    starts, ends = _get_term_starts_and_ends(src)
    predecessors = ends.groupBy(*_RENEWAL_JOIN_KEYS).agg(
        F.min("policy_id").alias("predecessor_id")
    )
    renewals = skew_join(starts, predecessors, _RENEWAL_JOIN_KEYS).groupBy("policy_id")
    return renewals.agg(F.min("predecessor_id").alias("predecessor_id"))


def with_renewed_flag(policies: DataFrame, src: Sources) -> DataFrame:
    """Add a ``renewed`` flag that is true if a renewal starts on the policy's expiration date."""
    starts, ends = _get_term_starts_and_ends(src)
    renewed_terms = skew_join(
        ends,
        starts.select(*_RENEWAL_JOIN_KEYS).distinct(),
        _RENEWAL_JOIN_KEYS,
        "left_semi",
    )
    renewed_flags = (
        renewed_terms.select("policy_id").distinct().withColumn("renewed", F.lit(True))
    )
    return policies.join(renewed_flags, "policy_id", "left").fillna({"renewed": False})


def _get_term_starts_and_ends(src: Sources) -> tuple[DataFrame, DataFrame]:
    terms = with_name_keys(policy_terms(src), src)
    return (
        terms.withColumn("day", F.col("effective_date")),
        terms.where(has_duration()).withColumn("day", F.col("expiration_date")),
    )
