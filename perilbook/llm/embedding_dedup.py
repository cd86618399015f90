"""Detect near-duplicate embeddings with an inverted multi-index and exact cosine verification."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from perilbook.llm.batches import lengths_to_offsets
from perilbook.llm.cliques import NO_CLIQUE, Cliques
from perilbook.llm.components import find_component_roots, linked_groups
from perilbook.llm.multi_index import MultiIndex, l2_normalize
from perilbook.llm.sampling import sample_by_stratum
from perilbook.llm.sketches import least_sketch_cosine, sketch
from perilbook.llm.vectors import as_matrix, is_valid_vector, choose_rows_per_task
from perilbook.operators.bloom import (
    BloomFilter,
    split_possible_duplicates,
    materialize_filters,
)
from perilbook.operators.joins import broadcast_if_small, skew_join, union_all
from perilbook.sources.workspace import materialize

TARGET_RECALL = 0.995
CELL_ROWS = 32
REGION_ROWS = 65_536
SAMPLE_VALUES = 1 << 21

_LEAST_CODES, _SAMPLE_ROWS_PER_CODE = 2, 8
_VECTOR_BATCH_SIZE = 1024
_CLIQUE_ROWS = 16_384
# Cap on vector elements per region, so high-dimensional vectors get fewer rows per region.
_REGION_VALUES = 1 << 22
_REGION_KEYS = ["label", "size", "region"]
_JOIN_SIDES = ("visitor", "resident")
_ROUTE_SCHEMA = "clique int, sketch array<byte>, visits array<struct<region long, cells array<int>>>"
_VERIFIED_SCHEMA = "node long, links long, root long, region long"


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float,
    target_recall: float = TARGET_RECALL,
    cell_rows: int = CELL_ROWS,
    region_rows: int = REGION_ROWS,
    sample_values: int = SAMPLE_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates among ``(vec_id, embedding, label)`` rows.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``. Rows with the same label are
    linked if their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` is
    the number of other rows linked directly, ``component_id`` is the minimum ``vec_id`` in the
    connected component, and ``kept`` flags the rows with that id.

    Codebooks are trained on a sample of at most ``sample_values`` vector elements, and sized so the
    largest label has about ``cell_rows`` vectors per cell. Every vector is indexed and probes enough
    cells to reach ``target_recall`` for pairs at exactly ``min_cosine``. Identical vectors are
    deduplicated first, and links within large ``Cliques`` of near-duplicates are counted without
    pairwise comparison. Cells are grouped into regions of up to about ``region_rows`` vectors, and
    each vector is shuffled once to every region it probes. Regions over twice that size are
    compared in blocks, and tasks emit link counts and star-graph edges rather than all pairs.

    Sketches, quantized to one byte per dimension, are shuffled first. The full vector is sent for
    exact verification only to regions where its sketch has a candidate match. This prefilter has no
    false negatives.

    Cosine similarity requires equal dimensions, so each dimension gets a separate index. A row has
    no links if its label is null or its vector is null, zero or non-finite. The output has one row
    per input row, so empty input yields an empty result, and duplicate rows link to each other. A
    null ``vec_id`` never identifies a component and is not kept. Extra columns are ignored.
    """
    rows_df = embeddings_df.select(
        "vec_id", "label", F.col("embedding").alias("vector")
    )
    is_valid = F.col("label").isNotNull() & is_valid_vector("vector")
    # Use two 64-bit hashes as the join key, so rows rejoin their node without shuffling the vector.
    digest = F.struct(
        F.xxhash64("label", "vector"), F.xxhash64(F.lit(1), "vector", "label")
    )
    rows_df = rows_df.withColumn("digest", F.when(is_valid, digest))
    valid_df = rows_df.where(is_valid).withColumn("size", F.size("vector"))
    # Approximate counts are enough: they are only used to size the index and the tasks.
    distinct_count = F.approx_count_distinct("digest", 0.02).alias("count")
    label_counts_df = materialize(valid_df.groupBy("label", "size").agg(distinct_count))
    dim_stats = sorted(
        label_counts_df.groupBy("size").agg(F.sum("count"), F.max("count")).collect()
    )
    max_region_rows = min(
        [region_rows, *(_REGION_VALUES // dim + 1 for dim, _, _ in dim_stats)]
    )
    region_rows = choose_rows_per_task(
        rows_df.sparkSession, sum(total for _, total, _ in dim_stats), max_region_rows
    )

    def index_and_route(dim: int, total: int, max_label_count: int) -> DataFrame:
        same_dim_df = valid_df.where(F.col("size") == dim)
        rng = np.random.default_rng(seed)
        vectors_df = same_dim_df.select("size", "label", "vector")
        sample_df = sample_by_stratum(
            vectors_df, "size", {dim: total}, sample_values // dim
        )
        sample = as_matrix(sample_df.toArrow()["vector"])
        cliques = Cliques.find(
            sample, min_cosine, min(region_rows, _CLIQUE_ROWS) / total
        )
        sample = cliques.thinned(sample)
        num_codes = min(
            math.isqrt(max_label_count // cell_rows),
            len(sample) // _SAMPLE_ROWS_PER_CODE,
        )
        index = MultiIndex.fit(sample, max(num_codes + 1, _LEAST_CODES), rng)
        num_probes = index.probes_for_recall(sample, min_cosine, target_recall, rng)
        region_counts_df = label_counts_df.withColumn(
            "regions", F.ceil(F.col("count") / region_rows)
        )
        joined_df = skew_join(
            same_dim_df, broadcast_if_small(region_counts_df), ["label", "size"]
        )
        return _route(joined_df, cliques, index, num_probes)

    components_df = valid_df.selectExpr(
        "digest", "0L AS n_links", "vec_id AS component_id"
    )
    if dim_stats:
        routed_df = union_all(index_and_route(*stats) for stats in dim_stats)
        nodes_df = _collapse_identical_vectors(
            materialize(routed_df.withColumn("node", F.monotonically_increasing_id()))
        )
        candidates_df = _prefilter_by_sketch(nodes_df, min_cosine, 2 * region_rows)
        verified_df = _verify_candidates(
            candidates_df, lambda dim: min_cosine, 2 * region_rows
        ).drop("region")
        components_df = _summarize_components(
            nodes_df, materialize(verified_df.union(_link_clique_members(nodes_df)))
        )

    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(
        rows_df.select("vec_id", "digest"), components_df, "digest", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _route(
    rows_df: DataFrame, cliques: Cliques, index: MultiIndex, num_probes: int
) -> DataFrame:
    """Add each row's ``clique``, ``sketch`` and ``visits`` (probed cells, grouped by region).

    For two vectors in different cells, only the one in the lower-numbered cell probes the other, so
    each pair is compared only once. A vector's home cell is therefore always listed first.
    """

    @F.arrow_udf(_ROUTE_SCHEMA)
    def compute_routes(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, region_counts in batches:
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
                chunk = slice(start, start + _VECTOR_BATCH_SIZE)
                matrix = as_matrix(vectors[chunk])
                nearest_cells = np.column_stack(
                    [*islice(index.nearest_cells(matrix), num_probes)]
                )
                probes = _group_cells_by_region(
                    nearest_cells, region_counts[chunk].to_numpy(), index.cells
                )
                route = [cliques.of(matrix), sketch(matrix), probes]
                yield pa.StructArray.from_arrays(route, ["clique", "sketch", "visits"])

    routed_df = rows_df.withColumn("route", compute_routes("vector", "regions"))
    first_id = F.col("vec_id").alias("first_id")
    return routed_df.select("digest", first_id, "label", "size", "vector", "route.*")


def _collapse_identical_vectors(routed_df: DataFrame) -> DataFrame:
    """Merge identical vectors into one node with a ``copies`` count. Unique rows skip the shuffle."""
    unique_df, possible_duplicates_df = split_possible_duplicates(routed_df, "digest")
    deduplicated_df = possible_duplicates_df.groupBy(
        "digest", "label", "size", "vector"
    ).agg(
        F.count("*").alias("copies"),
        *[F.min(name).alias(name) for name in ("first_id", "node")],
        *[
            F.min_by(name, "node").alias(name)
            for name in ("clique", "sketch", "visits")
        ],
    )
    return union_all(
        [
            unique_df.withColumn("copies", F.lit(1).cast("long")),
            materialize(deduplicated_df),
        ]
    )


def _explode_region_probes(nodes_df: DataFrame, vector_col: str) -> DataFrame:
    """Return one row per node and probed ``region``, with ``cells`` and a ``resident`` flag.

    ``resident`` is true for the region that contains the node's home cell.
    """
    probes_df = nodes_df.select("*", F.posexplode("visits").alias("turn", "visit"))
    columns = [
        "label",
        "size",
        "node",
        "copies",
        F.col(vector_col).alias("vector"),
        "clique",
    ]
    return probes_df.select(*columns, "visit.*", (F.col("turn") == 0).alias("resident"))


def _prefilter_by_sketch(
    nodes_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the region probes, with full vectors, whose sketch has a candidate match."""
    matches_df = _verify_candidates(
        _explode_region_probes(nodes_df, "sketch"),
        partial(least_sketch_cosine, min_cosine),
        block_rows,
    )
    probe_key = F.struct("node", "region")
    (bloom_filter,) = materialize_filters(
        BloomFilter.of(matches_df.withColumn("visit", probe_key), "visit")
    )
    return bloom_filter.sift(
        _explode_region_probes(nodes_df, "vector").withColumn("visit", probe_key),
        "visit",
    )


def _link_clique_members(nodes_df: DataFrame) -> DataFrame:
    """Link each clique member to all other members with the same label."""
    clique_keys = ["label", "size", "clique"]
    members_df = nodes_df.where(F.col("clique") != NO_CLIQUE).select(
        *clique_keys, "node", "copies"
    )
    totals_df = members_df.groupBy(clique_keys).agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return skew_join(members_df, totals_df, clique_keys).select(
        "node", link_count, "root"
    )


def _group_cells_by_region(
    nearest_cells: np.ndarray, region_counts: np.ndarray, num_cells: int
) -> pa.Array:
    """Group each row's cells into equal-sized regions, skipping ids below its home cell."""
    sorted_cells = np.sort(nearest_cells, axis=1)
    row_idx, col_idx = np.nonzero(sorted_cells >= nearest_cells[:, :1])
    cells = sorted_cells[row_idx, col_idx]
    region_ids = cells * region_counts[row_idx] // num_cells
    starts = np.flatnonzero(
        (np.diff(row_idx, prepend=-1) > 0) | (np.diff(region_ids, prepend=-1) > 0)
    )
    cell_lists = pa.ListArray.from_arrays(
        np.append(starts, len(cells)), cells.astype(np.int32)
    )
    probes = pa.StructArray.from_arrays(
        [region_ids[starts], cell_lists], ["region", "cells"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_idx[starts])), probes
    )


def _verify_candidates(
    probes_df: DataFrame, threshold_fn: Callable[[int], float], block_rows: int
) -> DataFrame:
    """Compare each region's probes with its indexed vectors, salting skewed regions into blocks.

    The indexed (``resident``) rows are a subset of the probe (``visitor``) rows, so they are
    shuffled a second time only for skewed regions. Blocks in the same clique's bucket (``lane``)
    are never paired, so per-member replication does not increase as the clique grows.
    ``threshold_fn`` maps a vector dimension to its minimum cosine similarity.
    """
    skewed_regions_df = materialize(_find_skewed_regions(probes_df, block_rows))
    single_block = F.create_map(F.lit(NO_CLIQUE), F.lit(1).cast("long"))
    probes_df = skew_join(
        probes_df, broadcast_if_small(skewed_regions_df), _REGION_KEYS, "left"
    ).withColumns(
        {
            f"{side}_blocks": F.coalesce(f"{side}_blocks", single_block)
            for side in _JOIN_SIDES
        }
        | {"crowded": F.col("visitor_blocks").isNotNull()}
    )

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_counts = F.col(f"{side}_blocks")
        clique = F.col("clique")
        bucket = F.when(F.map_contains_key(block_counts, clique), clique).otherwise(
            NO_CLIQUE
        )
        # Both sides derive from one DataFrame, so re-alias the columns to avoid ambiguous references.
        columns = (
            *_REGION_KEYS,
            "node",
            "copies",
            "vector",
            "clique",
            "cells",
            "resident",
            "crowded",
        )
        salted_df = df.select(
            *[F.col(name).alias(name) for name in columns],
            bucket.alias(f"{side}_lane"),
            (F.pmod(F.xxhash64("node"), block_counts[bucket]) + 1).alias(
                f"{side}_block"
            ),
            F.explode(f"{other_side}_blocks").alias(f"{other_side}_lane", "blocks"),
        )
        probe_bucket = F.col("visitor_lane")
        indexed_bucket = F.col("resident_lane")
        return (
            salted_df.where(
                (probe_bucket != indexed_bucket) | (probe_bucket == NO_CLIQUE)
            )
            .where(F.col("blocks") > 0)
            .withColumn(
                f"{other_side}_block",
                F.explode(F.sequence(F.lit(1).cast("long"), "blocks")),
            )
            .groupBy(
                *_REGION_KEYS,
                "visitor_lane",
                "visitor_block",
                "resident_lane",
                "resident_block",
            )
        )

    def compare_blocks(
        key: tuple[pa.Scalar, ...], probes: pa.Table, indexed: pa.Table
    ) -> pa.Table:
        _, dim, region, *_ = key
        linked_nodes = _link_block(probes, indexed, threshold_fn(dim.as_py()))
        return linked_nodes.append_column(
            "region", pa.repeat(region, len(linked_nodes))
        )

    indexed_df = probes_df.where("resident AND crowded").withColumn(
        "cells", F.slice("cells", 1, 1)
    )
    return (
        group_by_block_pair(probes_df, "visitor", "resident")
        .cogroup(group_by_block_pair(indexed_df, "resident", "visitor"))
        .applyInArrow(compare_blocks, _VERIFIED_SCHEMA)
    )


def _find_skewed_regions(probes_df: DataFrame, block_rows: int) -> DataFrame:
    """Return regions too large for one task, with a bucket-to-block-count map per join side.

    A clique with more than ``block_rows`` probes in a region gets its own bucket (``lane``). All
    other rows share the ``NO_CLIQUE`` bucket.
    """
    counts_df = probes_df.groupBy(*_REGION_KEYS, "clique").agg(
        F.count("*").alias("visitor"), F.count_if("resident").alias("resident")
    )
    bucket = F.when(F.col("visitor") > block_rows, F.col("clique")).otherwise(NO_CLIQUE)
    buckets_df = counts_df.groupBy(*_REGION_KEYS, bucket.alias("lane")).agg(
        *[F.ceil(F.sum(side) / block_rows).alias(side) for side in _JOIN_SIDES]
    )
    block_count_maps = [
        F.map_from_entries(F.collect_list(F.struct("lane", side))).alias(
            f"{side}_blocks"
        )
        for side in _JOIN_SIDES
    ]
    regions_df = buckets_df.groupBy(*_REGION_KEYS).agg(
        *block_count_maps, F.sum("visitor").alias("all_blocks")
    )
    return regions_df.where(F.col("all_blocks") > 1).drop("all_blocks")


def _link_block(probes: pa.Table, indexed: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node's link count and root in a block, excluding intra-clique links."""
    if len(probes) and not probes["crowded"][0].as_py():
        indexed = probes.filter(probes["resident"])
    columns = ["node", "copies", "vector", "clique"]
    combined = pa.concat_tables([probes.select(columns), indexed.select(columns)])
    nodes, first_idx, inverse_idx = np.unique(
        combined["node"], return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_idx]
    vectors = l2_normalize(as_matrix(combined["vector"])[first_idx])
    cliques = combined["clique"].to_numpy()[first_idx]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for probe_rows, indexed_rows, is_home_cell in _iter_cell_blocks(probes, indexed):
        a = inverse_idx[probe_rows]
        b = inverse_idx[len(probes) + indexed_rows]
        is_linked = (vectors[a] @ vectors[b].T >= min_cosine) & (
            ~is_home_cell[:, None] | (a[:, None] < b)
        )
        if is_linked.any():
            is_linked &= (cliques[a][:, None] != cliques[b]) | (cliques[b] == NO_CLIQUE)
            link_counts[a] += is_linked @ copies[b]
            link_counts[b] += copies[a] @ is_linked
            i, j = np.nonzero(is_linked & (roots[a][:, None] != roots[b]))
            roots = find_component_roots(len(nodes), roots[a[i]], roots[b[j]])[roots]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _iter_cell_blocks(
    probes: pa.Table, indexed: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches per cell: probe rows, indexed rows and the probes' home-cell mask."""
    home_cells = np.asarray(pc.list_element(indexed["cells"], 0))
    probed_cells = np.asarray(pc.list_flatten(probes["cells"]))
    parent_rows = np.asarray(pc.list_parent_indices(probes["cells"]))
    is_home_cell = np.asarray(probes["resident"])[parent_rows] & (
        np.diff(parent_rows, prepend=-1) > 0
    )
    probe_batches_by_cell = dict(_iter_batches_by_cell(probed_cells))
    for cell, indexed_batches in _iter_batches_by_cell(home_cells):
        for probe_batch, indexed_batch in product(
            probe_batches_by_cell.get(cell, ()), indexed_batches
        ):
            yield parent_rows[probe_batch], indexed_batch, is_home_cell[probe_batch]


def _iter_batches_by_cell(cells: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    order = np.argsort(cells)
    unique_cells, starts = np.unique(cells[order], return_index=True)
    for cell, indices in zip(unique_cells.tolist(), np.split(order, starts[1:])):
        yield cell, np.array_split(indices, 1 + len(indices) // _VECTOR_BATCH_SIZE)


def _summarize_components(nodes_df: DataFrame, verified_df: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``digest``."""
    edges_df = (
        verified_df.where(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = materialize(
        nodes_df.join(link_counts_df, "node", "left")
        .join(linked_groups(edges_df), "node", "left")
        .select(
            "digest",
            "first_id",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(components_df, component_ids_df, "component").select(
        "digest", "n_links", "component_id"
    )
