"""Prefilter the source tables by policy number with Bloom filters, before they are shuffled.

A report covers only policies in force, while the sources hold every policy ever written. Only the
ledger and the finance table (``v_bus``) carry the policy number; the other tables reference it
through one or two foreign keys. The filter is therefore propagated along those keys, with each
level's Bloom filter applied to the rows used to build the next. This technique is predicate
transfer (Yang, Zhao, Yu and Koutris, 2024).
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from perilbook.functions.text import normalize_text
from perilbook.operators.bloom import BloomFilter, materialize_filters
from perilbook.operators.coverage import PART_ID
from perilbook.operators.filters import active_locations, filter_in_force
from perilbook.operators.joins import union_all
from perilbook.operators.ledger import get_keyed_entries
from perilbook.operators.locations import all_locations
from perilbook.operators.policies import numbered_policies, policy_terms
from perilbook.sources import Sources

_POLICY_KEYED_RELATIONS = (
    "policy",
    "policy_risk_location",
    "policy_coverage_part",
    "insured_names",
)
_PART_KEYED_RELATIONS = ("policy_limit", "policy_deductible_sir")


@dataclass(frozen=True)
class Sieve:
    """Bloom filters for policy ``numbers`` and their ``policies``, ``parts`` and ``locations``.

    False positives are dropped by the downstream joins, so prefiltering never changes the result.
    """

    numbers: BloomFilter
    policies: BloomFilter
    parts: BloomFilter
    locations: BloomFilter

    @classmethod
    def of(cls, src: Sources, policy_keys: DataFrame, asof: date) -> "Sieve":
        """Build and materialize filters for ``policy_keys``, shuffling only their bitmap words."""
        number_filter = BloomFilter.of(policy_keys, "policy_key")
        policy_filter = BloomFilter.of(
            number_filter.sift(numbered_policies(src), "policy_key"), "policy_id"
        )
        part_ids = src.policy_coverage_part.selectExpr(
            "policy_id", f"{PART_ID} id", "true is_part"
        )
        active_df = active_locations(all_locations(src), asof)
        location_ids = active_df.selectExpr(
            "policy_id", "location_id id", "false is_part"
        )
        child_ids = policy_filter.sift(union_all([part_ids, location_ids]), "policy_id")
        child_filter = BloomFilter.of(child_ids, "id", "is_part")
        number_filter, policy_filter, child_filter = materialize_filters(
            number_filter, policy_filter, child_filter
        )
        return cls(
            number_filter,
            policy_filter,
            child_filter.where("is_part"),
            child_filter.where("NOT is_part"),
        )

    def cover(self, src: Sources) -> Sources:
        """Return the sources with policies, parties, limits and deductibles prefiltered.

        Removed locations are kept because they determine whether a policy's details are reported.
        """

        def filter_by_policy_number(df: DataFrame) -> DataFrame:
            keyed_df = df.withColumn("policy_key", normalize_text("policy_number"))
            return self.numbers.sift(keyed_df, "policy_key").drop("policy_key")

        return src.changed(
            v_bus=filter_by_policy_number,
            **dict.fromkeys(
                _POLICY_KEYED_RELATIONS, partial(self.policies.sift, key="policy_id")
            ),
            **dict.fromkeys(
                _PART_KEYED_RELATIONS, partial(self.parts.sift, key=PART_ID)
            ),
        )

    def schedule(self, src: Sources) -> Sources:
        """Return the sources with the ledger, locations and location details prefiltered."""
        return src.with_locations(self.locations.sift).changed(
            ledger=lambda entries: self.numbers.sift(
                get_keyed_entries(entries), "policy_key"
            )
        )


def prefilter_active_book(src: Sources, asof: date) -> Sources:
    """Filter out most locations that are not at risk on ``asof``, along with their details.

    Any job that starts from ``live_locations`` gets the same result as with the full sources.
    Nothing is materialized: the filter is part of the job's plan, and all scans share one broadcast.
    """
    policy_filter = BloomFilter.of(
        filter_in_force(policy_terms(src), asof), "policy_id"
    )
    active_df = policy_filter.sift(
        active_locations(all_locations(src), asof), "policy_id"
    )
    return src.with_locations(BloomFilter.of(active_df, "location_id").sift)
