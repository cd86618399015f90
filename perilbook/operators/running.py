"""Compute running totals within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from perilbook.sources.workspace import materialize


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str]
) -> DataFrame:
    """For each measure ``m``, add ``m_before`` (sum of preceding rows) and ``m_total`` per group.

    A window over an entire group would run in a single task. Instead, rows are range-partitioned
    evenly regardless of skew, and the window runs within each partition. Only the first and last
    group of a partition can cross its boundaries, so at most two rows of totals are carried over
    per partition. ``order_col`` must be unique within a group, and the inputs must not be null.
    """
    # Materialize because the range bounds are sampled and must not change between passes.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_block"]
    group_key = F.struct(*keys)
    boundary_groups = (
        partitioned_df.groupBy("_block")
        .agg(F.array(F.min(group_key), F.max(group_key)).alias("edges"))
        .select("_block", F.inline("edges"))
    )
    boundary_totals = (
        partitioned_df.join(F.broadcast(boundary_groups), partition_keys, "left_semi")
        .groupBy(*partition_keys)
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .withColumns(
            _build_window_totals(Window.partitionBy(*keys).orderBy("_block"), measures)
        )
        .drop(*measures)
    )
    totals = _build_window_totals(
        Window.partitionBy(*partition_keys).orderBy(order_col), measures
    )
    for measure in measures:
        totals[f"{measure}_before"] += F.zeroifnull(f"{measure}_before")
        totals[f"{measure}_total"] = F.coalesce(
            f"{measure}_total", totals[f"{measure}_total"]
        )
    return (
        partitioned_df.join(F.broadcast(boundary_totals), partition_keys, "left")
        .withColumns(totals)
        .drop("_block")
    )


def _build_window_totals(
    window: WindowSpec, measures: Sequence[str]
) -> dict[str, Column]:
    frame_ends = {"before": -1, "total": Window.unboundedFollowing}
    return {
        f"{measure}_{suffix}": F.zeroifnull(
            F.sum(measure).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
        )
        for measure in measures
        for suffix, frame_end in frame_ends.items()
    }
