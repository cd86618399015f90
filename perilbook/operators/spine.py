"""Join locations to their addresses, buildings and amounts with minimal shuffling.

These are the widest source tables. Rows for locations that will not be reported are filtered out at
scan time. Tables bucketed by location are joined without a shuffle, and the others are shuffled
once into a shared partitioning. Only a table with a skewed location key gets a separate join, whose
partitions are split by adaptive query execution.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.operators.bloom import BloomFilter
from perilbook.operators.joins import find_skewed_tables, skew_left_join, union_all
from perilbook.operators.locations import all_locations
from perilbook.operators.policies import policy_terms, with_located_flag
from perilbook.session import map_concurrently
from perilbook.sources import Sources
from perilbook.sources.schemas import LOCATION_DETAILS, LOCATION_KEYS
from perilbook.sources.workspace import materialize

# Reads rows keyed by ``location_id`` from the given sources, which may be a subset.
View = Callable[[Sources], DataFrame]


@dataclass(frozen=True)
class Part:
    """The source tables restricted to locations that match the ``holds`` predicate.

    ``in_place`` is true if the tables are bucketed and can be joined without a shuffle.
    """

    src: Sources
    holds: Column
    in_place: bool = False

    def sifted(self, location_filter: BloomFilter) -> "Part":
        """Return a copy prefiltered by ``location_filter``. Some false positives may remain."""
        return replace(self, src=self.src.with_locations(location_filter.sift))


@dataclass(frozen=True)
class LocationDetails:
    """The detail tables to join to the locations of one ``Part``.

    Tables in ``joined`` share one partitioning. Tables in ``split`` are skewed and joined
    separately; each is keyed by the flag column in ``joined`` that indicates whether a location has
    rows in it. A table with an entry in ``shown`` is joined only where that condition is true.
    """

    holds: Column
    joined: dict[str, DataFrame]
    split: dict[str, DataFrame]
    shown: dict[str, Column]


def find_skewed_locations(src: Sources) -> list[int]:
    """Return the IDs of locations with more rows than an average bucket.

    The result is small: each table contributes fewer IDs than it has buckets.
    """

    def find_skewed_ids(table_name: str) -> list[int]:
        ids = (
            src[table_name]
            .select(F.col(LOCATION_KEYS[table_name]).alias("id"))
            .dropna()
        )
        row_counts = ids.groupBy("id").count()
        skewed_df = row_counts.where(
            F.col("count") > ids.count() / src.location_buckets
        )
        return [row.id for row in skewed_df.collect()]

    return sorted(
        set().union(
            *map_concurrently(
                src.policy.sparkSession, find_skewed_ids, LOCATION_DETAILS
            )
        )
    )


def split_skewed_locations(src: Sources) -> list[Part]:
    """Split bucketed sources into non-skewed and skewed parts; return one part if not needed."""
    skewed_ids = find_skewed_locations(src) if src.location_buckets else []
    if not skewed_ids:
        return [Part(src, F.lit(True), in_place=src.location_buckets > 0)]
    non_skewed_src = src.with_locations(
        lambda df, key: df.where(~F.col(key).isin(skewed_ids))
    )
    # An unbucketed copy is read in normal splits, whereas a join would read each bucket in one task.
    skewed_src = src.with_locations(
        lambda df, key: materialize(df.where(F.col(key).isin(skewed_ids)))
    )
    is_skewed = F.col("location_id").isin(skewed_ids).eqNullSafe(True)
    return [
        Part(non_skewed_src, ~is_skewed, in_place=True),
        Part(skewed_src, is_skewed),
    ]


def get_distinct_locations(details: DataFrame) -> DataFrame:
    """Deduplicate location detail rows."""
    return details.distinct()


def prepare_location_details(
    part: Part,
    views: Sequence[View],
    measures: DataFrame | None = None,
    keep_repeats: bool = False,
    only_where: Mapping[View, Column] | None = None,
) -> LocationDetails:
    """Prepare ``views`` (any number of rows per location) and ``measures`` (at most one) to join.

    Unless ``keep_repeats`` is set, views are deduplicated first so that the joins do not multiply
    duplicates. ``only_where`` maps a view to a condition that a location must meet to be joined to
    it; other locations get one row of nulls.
    """
    flag_by_view = {view: f"_has_detail_{index}" for index, view in enumerate(views)}
    detail_tables = {flag: view(part.src) for view, flag in flag_by_view.items()}
    skewed_flags = (
        set() if part.in_place else find_skewed_tables(detail_tables, "location_id")
    )
    copartitioned_tables = {} if measures is None else {"measures": measures}
    skewed_tables = {}
    for flag, df in detail_tables.items():
        if not (keep_repeats or part.in_place or flag in skewed_flags):
            # Repartition so that deduplication and the join share one shuffle.
            df = df.dropna(subset="location_id").repartition("location_id")
        target_tables = skewed_tables if flag in skewed_flags else copartitioned_tables
        target_tables[flag] = df if keep_repeats else get_distinct_locations(df)
    if part.in_place and measures is not None:
        # Join the measures last: the first join sets the partitioning, and they may not be bucketed.
        copartitioned_tables["measures"] = copartitioned_tables.pop("measures")
    if skewed_tables:
        flagged_ids = union_all(
            detail_tables[flag].selectExpr("location_id", f"true AS {flag}")
            for flag in skewed_tables
        )
        flag_aggs = [F.max(flag).alias(flag) for flag in skewed_tables]
        copartitioned_tables["present"] = flagged_ids.groupBy("location_id").agg(
            *flag_aggs
        )
    join_conditions = {
        flag_by_view[view]: condition for view, condition in (only_where or {}).items()
    }
    return LocationDetails(
        part.holds, copartitioned_tables, skewed_tables, join_conditions
    )


def get_spine_policies(src: Sources) -> DataFrame:
    """Return all policies with only the columns that ``build_location_rows`` needs."""
    policies = with_located_flag(policy_terms(src), src)
    return policies.select(policy_id_if_located(), "policy_number", "policy_key")


def policy_id_if_located() -> Column:
    """Return ``policy_id`` if the policy is ``located``, otherwise null.

    With a null ID, policies that share a policy number become duplicates.
    """
    return F.when(F.col("located"), F.col("policy_id")).alias("policy_id")


def build_location_rows(policies: DataFrame, src: Sources) -> DataFrame:
    """Left join policies to their locations. A null ``policy_id`` yields one row of nulls."""
    has_locations = F.col("policy_id").isNotNull()
    return skew_left_join(
        policies, all_locations(src), "policy_id", has_locations
    ).drop("policy_id")


def build_location_spine(
    locations: DataFrame, details: Sequence[LocationDetails]
) -> DataFrame:
    """Left join the output of ``build_location_rows`` to every combination of its detail rows."""
    if len(details) > 1:
        locations = materialize(locations)
    return union_all(
        _join_details(locations.where(part_details.holds), part_details)
        for part_details in details
    )


def build_full_spine(
    src: Sources, views: Sequence[View], keep_repeats: bool = False
) -> DataFrame:
    """Build the location spine for all policies."""
    policies = (
        get_spine_policies(src) if keep_repeats else get_spine_policies(src).distinct()
    )
    details = [
        prepare_location_details(part, views, None, keep_repeats)
        for part in split_skewed_locations(src)
    ]
    return build_location_spine(build_location_rows(policies, src), details)


def _join_details(locations: DataFrame, details: LocationDetails) -> DataFrame:
    # Salt null location IDs. They never match, and would otherwise all be shuffled to the same
    # task.
    salted_key = F.coalesce("location_id", F.xxhash64("policy_number"))
    join_condition = (F.col("_spread") == F.col("_id")) & F.col(
        "location_id"
    ).isNotNull()

    spine = locations.withColumn("_spread", salted_key)
    for name, table in details.joined.items():
        renamed_df = table.withColumnRenamed("location_id", "_id")
        spine = spine.join(
            renamed_df, join_condition & details.shown.get(name, True), "left"
        ).drop("_id")
    for flag, table in details.split.items():
        has_match = F.col(flag) & details.shown.get(flag, True)
        spine = skew_left_join(spine, table, "location_id", has_match)
    return spine.drop("_spread", *details.split)
