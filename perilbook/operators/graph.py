"""Connected components and root finding in a logarithmic number of iterations.

Each iteration is materialized in the shared checkpoint directory, which truncates lineage and limits
recomputation after an executor failure to one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.operators.joins import skew_join, union_all
from perilbook.sources.workspace import (
    IterationCheckpoint,
    materialize,
    materialize_with_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected ``component`` id to every ``node`` in the edge list ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the minimum of its neighbourhood under a new ordering, which shrinks the graph by a constant
    factor regardless of topology. Converged components drop out, and the edge count never grows.
    """
    mappings = []
    checkpoint = IterationCheckpoint(edges.sparkSession)
    edges, edge_count = checkpoint.replace(edges.select("a", "b"))
    while edge_count or not mappings:
        mapping = materialize(_find_merge_targets(edges, order_seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            targets = mapping.withColumnRenamed("node", endpoint)
            joined = skew_join(edges, targets, endpoint, "left")
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        cross_edges = edges.where(F.col("a") != F.col("b"))
        edges, edge_count = checkpoint.replace(
            cross_edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        next_mapping = components.toDF("component", "merged_into")
        components = skew_join(mapping, next_mapping, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def find_roots(edges: DataFrame) -> DataFrame:
    """For each ``(node, parent)`` edge, add the node's ``root`` and its distance in ``steps``.

    Uses pointer jumping: each iteration doubles the distance covered and rewrites only unresolved
    nodes. Each node must have at most one parent; a cycle raises ``ValueError``.
    """
    initial = edges.select(
        "node",
        "parent",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("arrived"),
    )
    current, node_count = materialize_with_count(initial)
    resolved_dfs, unresolved_count = [], node_count
    for iteration in count():
        all_nodes = union_all([*resolved_dfs, current])
        if not unresolved_count:
            return all_nodes.drop("arrived")
        if 2**iteration > 2 * node_count:
            raise ValueError("the links contain a cycle")
        next_hops = all_nodes.select("node", "root", "steps", "arrived").toDF(
            "root", "next_root", "next_steps", "next_arrived"
        )
        updated = skew_join(
            current.where(~F.col("arrived")), next_hops, "root", "left"
        ).select(
            "node",
            "parent",
            F.coalesce("next_root", "root").alias("root"),
            (F.col("steps") + F.zeroifnull("next_steps")).alias("steps"),
            F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
        )
        resolved_dfs.append(current.where("arrived"))
        current, unresolved_count = materialize_with_count(updated, ~F.col("arrived"))


def _find_merge_targets(edges: DataFrame, order_seed: int) -> DataFrame:
    """Map each node to the minimum node among itself and its neighbours.

    The first iteration orders by id, which collapses a star centred on its lowest node in one step.
    Later iterations order by hash, so a long path of ascending ids shrinks as fast as any other.
    """

    def sort_key(node_col: str) -> Column:
        return (
            F.xxhash64(F.lit(order_seed), node_col) if order_seed else F.col(node_col)
        )

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("neighbour", sort_key("neighbour")).alias("neighbour")
    )
    target = F.when(
        sort_key("neighbour") < sort_key("node"), F.col("neighbour")
    ).otherwise(F.col("node"))
    return min_neighbours.select("node", target.alias("component"))
