"""Join utilities for data with skewed keys."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 8 << 20
SKEW_FACTOR = 2


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint only if the estimated size of ``df`` is at most ``max_bytes``."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets a hot key in ``left`` be split across multiple tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Joining to a per-key
    aggregate, or reusing the key downstream, prevents this and leaves the hot key in one task.
    Adding a second join column derived from the key gives the join its own partitioning, so both
    conditions always hold. No rows are replicated, and a small side is still broadcast.

    Inner joins can be split on either side; other join types only on the ``left`` side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    derived_key = F.hash(*join_keys) < 0
    joined = left.withColumn("_route", derived_key).join(
        right.withColumn("_route", derived_key), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def skew_left_join(
    left: DataFrame, right: DataFrame, key: str, has_match: Column
) -> DataFrame:
    """Perform a left join whose skewed partitions can be split on either side.

    ``has_match`` must indicate which ``left`` rows have a match. The join runs as an inner join in
    which unmatched rows join to one extra all-null row. As in ``skew_join``, joining on a derived
    key gives it its own partitioning.
    """
    null_row = left.sparkSession.range(1, numPartitions=1).drop("id")
    padded = union_all(
        [right.dropna(subset=key).withColumnRenamed(key, "_match"), null_row]
    )
    return left.join(
        padded, F.when(has_match, F.col(key)).eqNullSafe(F.col("_match"))
    ).drop("_match")


def find_skewed_tables(tables: Mapping[str, DataFrame], key: str) -> set[str]:
    """Return the names of the tables that would have skewed partitions if shuffled by ``key``.

    Only these need a skew join, which reshuffles both sides; the rest can be co-partitioned. The
    check does not shuffle the source rows and collects only per-partition counts to the driver.
    """
    keys_df = union_all(
        df.select(F.lit(name).alias("name"), key) for name, df in tables.items()
    )
    return _find_skewed_names(keys_df, key)


def find_skewed_subsets(
    df: DataFrame, subsets: Mapping[str, Column], key: str
) -> set[str]:
    """Like ``find_skewed_tables``, but for possibly overlapping subsets of ``df``, in one scan."""
    subset_names = F.array(
        *[F.when(condition, name) for name, condition in subsets.items()]
    )
    filtered = df.where(reduce(or_, subsets.values()))
    return _find_skewed_names(
        filtered.select(F.explode(subset_names).alias("name"), key), key
    )


def pad_missing_children(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Add a null-padded row for every parent that has no children.

    An inner join to the result keeps every parent, as a left join would, but can also be split when
    the children are skewed towards one parent.
    """
    missing_keys = parents.select(key).join(
        children.select(key).distinct(), key, "left_anti"
    )
    return children.unionByName(missing_keys, allowMissingColumns=True)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _find_skewed_names(keys_df: DataFrame, key: str) -> set[str]:
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        keys_df.dropna()
        .groupBy("name", F.pmod(F.hash(key), F.lit(num_partitions)))
        .count()
    )
    partition_sizes = defaultdict(list)
    for name, _, count in counts.collect():
        partition_sizes[name].append(count)
    mean_sizes = {
        name: sum(partition_sizes[name]) / num_partitions for name in partition_sizes
    }
    return {
        name
        for name in partition_sizes
        if max(partition_sizes[name]) > SKEW_FACTOR * mean_sizes[name]
    }


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
