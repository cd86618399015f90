"""Approximate nearest neighbour search using a kd-tree over Gaussian projections (Sun et al., 2014).

Gaussian projections are 2-stable: with m projections, a pair's projected squared distance is its
true squared distance times a chi-square variable with m degrees of freedom. A search can therefore
visit points in order of projected distance, compute exact distances on the original vectors, and
terminate early once any point closer than the current k-th neighbour would have been seen with the
chosen confidence.

The top levels of the tree are fitted on a sample and partition the rows into cells. Each task
builds the subtree for its own cell. A query searches its home cell first, followed by only the
cells that the early termination condition cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perilbook.llm.batches import lengths_to_offsets, expand_ranges
from perilbook.llm.kdtree import KdTree, squared_box_distances
from perilbook.llm.sampling import sample_rows
from perilbook.llm.vectors import (
    as_matrix,
    is_valid_vector,
    group_indices_by_dimension,
    project,
    squared_norms,
    choose_rows_per_task,
)
from perilbook.operators.joins import broadcast_if_small, skew_join, union_all
from perilbook.sources.workspace import materialize

PROJECTIONS = 12
CONFIDENCE = 0.97
SHARD_ROWS = 32_768
SAMPLE_VALUES = 1 << 22
QUERY_BLOCK_ROWS = 16_384

_LEAF_ROWS = 32
_QUERY_BATCH_SIZE = 256
_ROUTE_BATCH_SIZE = 1 << 16
_ROUNDING_TOLERANCE = 1e-20
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    confidence: float = CONFIDENCE,
    projections: int = PROJECTIONS,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    sample_values: int = SAMPLE_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Return the ``k`` nearest candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must have ``vec_id`` and ``embedding`` columns; other columns are ignored. The score
    is the exact Euclidean distance, ties are broken by the smaller ``vec_id``, and a query never
    matches its own id. Each true neighbour is found with probability at least ``confidence``. All
    candidates are indexed; only the cell boundaries are fitted on a sample, which has at most
    ``sample_values`` projected components. A task holds up to roughly ``shard_rows`` candidates and
    ``query_block_rows`` queries, even when many vectors are similar.

    A query only matches candidates of the same dimension. All dimensions share one tree and one
    query plan. Rows with a null id, or with a null, zero or non-finite vector, are dropped. A
    duplicate candidate id is counted once, at its minimum distance. A duplicate query id is searched
    once, using its minimum vector among those whose dimension matches some candidate. Empty inputs
    produce an empty result.
    """
    if not 0 < confidence < 1 or projections % 2 or min(k, projections) < 1:
        raise ValueError(
            "confidence must lie in (0, 1), projections be even, and k be positive"
        )
    spark = candidates.sparkSession
    candidates = _select_valid_vectors(candidates)
    dim_col = F.size("vector").alias("size")
    dim_counts = materialize(candidates.groupBy(dim_col).count())
    stats = dim_counts.selectExpr("sum(count)", "sum(count * size)", "max(size)")
    num_candidates, num_values, max_dim = stats.first()
    if not num_candidates:
        return _top_k_per_query(spark.createDataFrame([], _MATCH_SCHEMA), k)
    queries = _select_valid_vectors(queries).select("*", dim_col)
    queries = skew_join(queries, broadcast_if_small(dim_counts), "size", "left_semi")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    rows_per_task = choose_rows_per_task(spark, num_candidates, shard_rows)
    matrix = np.random.default_rng(seed).standard_normal((max_dim, projections))
    sample_df = sample_rows(
        candidates, sample_values // max(num_values // num_candidates, projections)
    )
    sample_points = _collect_projected_sample(sample_df, matrix)
    top_tree, _ = KdTree.build(
        sample_points, len(sample_points) * rows_per_task / num_candidates
    )
    radius_factor = chi_square_quantile(confidence, projections)
    search = _Search(matrix, top_tree, k, radius_factor, query_block_rows)
    return _top_k_per_query(
        _search_cells(search, queries, candidates, rows_per_task), k
    )


def _collect_projected_sample(sample_df: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Project the sample before collecting it, so driver memory is independent of vector dimension."""

    @F.arrow_udf("array<double>")
    def project_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(list(project(vectors, matrix)), pa.list_(pa.float64()))

    return as_matrix(sample_df.select(project_udf("vector")).toArrow()[0]).reshape(
        -1, matrix.shape[1]
    )


def _search_cells(
    search: "_Search", queries: DataFrame, candidates: DataFrame, shard_rows: int
) -> DataFrame:
    """Return matches from each query's home shard and from other shards within its search radius."""
    indexed = materialize(search.add_cell(candidates))
    shard_counts = np.ones(1 << search.top.depth, np.int64)
    for cell, count in indexed.groupBy("cell").count().collect():
        shard_counts[cell] = max(1, round(count / shard_rows))
    cell = F.col("cell")
    shard = F.lit(lengths_to_offsets(shard_counts))[cell] + F.pmod(
        F.xxhash64("vec_id"), F.lit(shard_counts)[cell]
    )
    columns = [shard.alias("shard"), "vec_id", "vector"]
    indexed = indexed.select(columns)
    queries = materialize(search.add_cell(queries).select(columns))

    unbounded = queries.withColumn("bound", F.lit(math.inf))
    home_matches = materialize(_search_shards(search, unbounded, indexed))
    kth = (
        _top_k_per_query(home_matches, search.k)
        .where(F.col("rank") == search.k)
        .select("query_id", "score")
    )
    bounded = queries.join(kth.toDF("vec_id", "bound"), "vec_id", "left").fillna(
        math.inf, "bound"
    )
    other_matches = _search_shards(
        search, search.send_onward(materialize(bounded), shard_counts), indexed
    )
    return home_matches.union(other_matches)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection, for even degrees of freedom."""

    def tail_probability(value: float) -> float:
        terms = ((value / 2) ** n / math.factorial(n) for n in range(degrees // 2))
        return math.exp(-value / 2) * sum(terms)

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if tail_probability(middle) > 1 - probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class _Search:
    """Search configuration: projection matrix, top-level kd-tree and early termination condition.

    A search continues while the projected squared distance is at most ``stretch`` times the true
    squared distance to the current k-th neighbour.
    """

    matrix: np.ndarray
    top: KdTree
    k: int
    stretch: float
    block_rows: int

    def add_cell(self, vectors: DataFrame) -> DataFrame:
        @F.arrow_udf("long")
        def cell_udf(batch: pa.Array) -> pa.Array:
            return pa.array(self.top.leaf_of(project(batch, self.matrix)))

        return vectors.withColumn("cell", cell_udf("vector"))

    def send_onward(self, queries: DataFrame, shard_counts: np.ndarray) -> DataFrame:
        """Replicate each query to every other shard whose cell is within its search radius."""
        chunk_size = max(1, _ROUTE_BATCH_SIZE // int(shard_counts.sum()))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.Table.from_batches([batch]).to_batches(chunk_size):
                    points = project(chunk["vector"], self.matrix)
                    sq_radii = self._reach(points, chunk["bound"].to_numpy())
                    query_idx, cells = self.top.leaves_within(points, sq_radii)
                    pair_idx, targets = expand_ranges(
                        lengths_to_offsets(shard_counts)[cells], shard_counts[cells]
                    )
                    is_other_shard = (
                        targets != chunk["shard"].to_numpy()[query_idx[pair_idx]]
                    )
                    routed = chunk.take(query_idx[pair_idx[is_other_shard]])
                    shard_col_idx = routed.schema.get_field_index("shard")
                    yield routed.set_column(
                        shard_col_idx, "shard", pa.array(targets[is_other_shard])
                    )

        return queries.mapInArrow(route_queries, queries.schema)

    def _reach(self, points: np.ndarray, kth_distances: np.ndarray) -> np.ndarray:
        return self.stretch * kth_distances**2 + _ROUNDING_TOLERANCE * squared_norms(
            points
        )

    def search_shard(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's top-k matches in one shard, up to a distance of its ``bound``."""
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        candidates_by_dim = group_indices_by_dimension(shard["vector"])
        for dim, query_idx in group_indices_by_dimension(queries["vector"]).items():
            if dim not in candidates_by_dim:
                continue
            leaves = _Leaves(
                shard.take(candidates_by_dim[dim]).sort_by("vec_id"), self.matrix[:dim]
            )
            batches = (
                queries.take(query_idx).combine_chunks().to_batches(_QUERY_BATCH_SIZE)
            )
            matches += [self._search_leaves(batch, leaves) for batch in batches]
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )

    def _search_leaves(
        self, queries: pa.RecordBatch, leaves: "_Leaves"
    ) -> tuple[np.ndarray, ...]:
        """Scan the leaves for each query, nearest first, until its termination condition is met."""
        ids = queries["vec_id"].to_numpy()
        bounds = queries["bound"].to_numpy()
        vectors = as_matrix(queries["vector"])
        points = vectors @ self.matrix[: vectors.shape[1]]
        box_dists = squared_box_distances(
            points, leaves.points.min(axis=1), leaves.points.max(axis=1)
        )
        best_dists = np.full((len(ids), self.k), np.inf)
        best_ids = np.zeros(best_dists.shape, np.int64)
        for next_leaves in np.argsort(box_dists, axis=1, kind="stable").T:
            sq_radii = self._reach(points, np.minimum(bounds, best_dists[:, -1]))
            active = np.flatnonzero(
                box_dists[np.arange(len(ids)), next_leaves] <= sq_radii
            )
            if not len(active):
                break
            leaf = next_leaves[active]
            in_radius = (
                squared_norms(leaves.points[leaf] - points[active, None])
                <= sq_radii[active, None]
            )
            row, col = np.nonzero(in_radius & (leaves.ids[leaf] != ids[active, None]))
            exact_dists = np.full(in_radius.shape, np.inf)
            differences = leaves.vectors[leaf[row], col] - vectors[active[row]]
            exact_dists[row, col] = np.sqrt(squared_norms(differences))
            can_improve = (
                exact_dists.min(axis=1) <= np.minimum(bounds, best_dists[:, -1])[active]
            )
            active = active[can_improve]
            leaf = leaf[can_improve]
            exact_dists = exact_dists[can_improve]
            merged_dists = np.hstack([best_dists[active], exact_dists])
            merged_ids = np.hstack([best_ids[active], leaves.ids[leaf]])
            best_dists[active], best_ids[active] = _top_k_per_row(
                merged_dists, merged_ids, self.k
            )
        row, col = np.nonzero(np.isfinite(best_dists) & (best_dists <= bounds[:, None]))
        return ids[row], best_ids[row, col], best_dists[row, col]


class _Leaves:
    """A shard's rows grouped by kd-tree leaf. Leaves are padded to equal size by repeating rows."""

    def __init__(self, shard: pa.Table, matrix: np.ndarray):
        vectors = as_matrix(shard["vector"])
        points = vectors @ matrix
        _, leaves = KdTree.build(points, _LEAF_ROWS)
        row_idx = np.array([np.resize(leaf, max(map(len, leaves))) for leaf in leaves])
        self.ids = shard["vec_id"].to_numpy()[row_idx]
        self.vectors = vectors[row_idx]
        self.points = points[row_idx]


def _search_shards(
    search: _Search, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Search each shard for the queries routed to it, splitting a hot shard's queries into blocks."""
    num_blocks = F.ceil(F.count("*") / search.block_rows).alias("blocks")
    block_counts = broadcast_if_small(
        materialize(queries.groupBy("shard").agg(num_blocks))
    )
    query_block = F.pmod(F.hash("vec_id"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = (
        skew_join(queries, block_counts, "shard")
        .withColumn("block", query_block)
        .drop("blocks")
    )
    candidates = (
        skew_join(candidates, block_counts, "shard")
        .withColumn("block", all_blocks)
        .drop("blocks")
    )
    cogrouped = queries.groupBy("shard", "block").cogroup(
        candidates.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        lambda query_table, shard: search.search_shard(query_table, shard),
        _MATCH_SCHEMA,
    )


def _top_k_per_row(
    distances: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and ids of each row's ``k`` nearest distinct ids; smaller ids win ties."""
    rows = np.arange(len(ids))[:, None]
    id_order = np.lexsort((distances, ids))
    distances = distances[rows, id_order]
    ids = ids[rows, id_order]
    distances[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return distances[rows, nearest], ids[rows, nearest]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    return vectors.where(F.col("vec_id").isNotNull() & is_valid_vector("vector"))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
