"""Greedy one-to-one matching of old and new items by text similarity.

The result is equivalent to sorting all pairs by descending similarity and ascending ids, then
accepting each pair whose items are both unmatched. Item pairs are never enumerated, however: items
are grouped by distinct text, and candidate edges are built only between texts.

When two texts have no other candidates, their items are paired by rank. This resolves nearly all
items, first for exact matches and then for fuzzy matches among the remainder. Only texts that
compete for the same items are processed sequentially, each connected component in a single task.
"""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilbook.operators.graph import connected_components
from perilbook.operators.joins import skew_join, union_all
from perilbook.operators.running import with_running_totals
from perilbook.operators.similarity import find_similar_texts, extract_trigrams
from perilbook.sources.workspace import materialize

_ITEM_KEYS = ["group", "is_old", "item"]
_TEXT_KEYS = ["group", "is_old", "text"]
_MATCH_SCHEMA = "group long, old_item long, new_item long, similarity double"


def find_greedy_matches(items: DataFrame, threshold: float) -> DataFrame:
    """Return the matches ``(group, old_item, new_item, similarity)`` within each group.

    ``items`` has one row ``(group, is_old, item, text)`` per item text, with integer group and item
    ids. The similarity of two items is the highest trigram similarity between their texts, and must
    be at least ``threshold`` to match. Ties are broken by lowest old item id, then lowest new item id.
    """
    items = materialize(
        items.select(*_ITEM_KEYS, "text").where(F.length("text") >= 3).distinct()
    )
    exact_matches = materialize(_pair_by_rank(_find_unambiguous_exact_matches(items)))
    matched = exact_matches.selectExpr(
        "group", "stack(2, true, old_item, false, new_item) AS (is_old, item)"
    )
    unmatched = materialize(
        _filter_keys_on_both_sides(
            skew_join(items, matched, _ITEM_KEYS, "left_anti"), ["group"]
        )
    )
    return union_all([exact_matches, *_match_similar(unmatched, threshold)])


def _filter_keys_on_both_sides(items: DataFrame, keys: list[str]) -> DataFrame:
    key_flags = items.groupBy(keys).agg(
        (F.min("is_old") < F.max("is_old")).alias("both")
    )
    return skew_join(items, key_flags.where(F.col("both")), keys, "left_semi")


def _find_unambiguous_exact_matches(items: DataFrame) -> DataFrame:
    """Block items by identical trigrams, dropping any ``block`` that shares an item with another."""
    block_keys = ["group", "block"]
    blocked = items.select(
        *_ITEM_KEYS,
        F.array_join(F.sort_array(extract_trigrams("text")), "").alias("block"),
    )
    members = materialize(_filter_keys_on_both_sides(blocked.distinct(), block_keys))
    multi_block_items = members.groupBy(_ITEM_KEYS).count().where(F.col("count") > 1)
    ambiguous_blocks = (
        skew_join(members, multi_block_items, _ITEM_KEYS, "left_semi")
        .select(block_keys)
        .distinct()
    )
    return skew_join(members, ambiguous_blocks, block_keys, "left_anti").withColumn(
        "similarity", F.lit(1.0)
    )


def _pair_by_rank(members: DataFrame) -> DataFrame:
    """Within each ``block``, match the n-th old item with the n-th new one."""
    counted = members.select(
        *_ITEM_KEYS, "block", "similarity", F.lit(1).alias("items")
    )
    ranked = with_running_totals(
        counted, ["group", "block", "is_old"], "item", ["items"]
    )
    pairs = ranked.groupBy("group", "block", "similarity", "items_before").agg(
        F.max(F.when(F.col("is_old"), F.col("item"))).alias("old_item"),
        F.max(F.when(~F.col("is_old"), F.col("item"))).alias("new_item"),
    )
    return pairs.select("group", "old_item", "new_item", "similarity").dropna()


def _match_similar(items: DataFrame, threshold: float) -> list[DataFrame]:
    """Split candidate texts into connected components that share no items, and match each one."""
    distinct_texts = items.select(_TEXT_KEYS).distinct()
    texts = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    links = materialize(_links(texts, threshold))
    linked_nodes = links.selectExpr("stack(2, old_node, new_node) AS node").distinct()
    members = materialize(
        skew_join(items, texts.join(linked_nodes, "node"), _TEXT_KEYS).drop("text")
    )
    same_item_edges = skew_join(
        members, members.groupBy(_ITEM_KEYS).agg(F.min("node").alias("a")), _ITEM_KEYS
    )
    edges = [
        links.selectExpr("old_node AS a", "new_node AS b"),
        same_item_edges.selectExpr("a", "node AS b"),
    ]
    blocks = materialize(connected_components(union_all(edges)).toDF("node", "block"))

    members = skew_join(members, blocks, "node")
    links = skew_join(links, blocks.toDF("old_node", "block"), "old_node")
    single_link_blocks = (
        links.groupBy("block")
        .agg(F.count("*").alias("links"), F.max("similarity").alias("similarity"))
        .where(F.col("links") == 1)
    )
    ambiguous_dfs = [
        skew_join(df, single_link_blocks, "block", "left_anti")
        for df in (members, links)
    ]
    return [
        _pair_by_rank(skew_join(members, single_link_blocks, "block")),
        _match_components_greedily(*ambiguous_dfs),
    ]


def _links(texts: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(old_node, new_node)`` pairs in each group whose texts are equal or similar."""
    symmetric_pairs_expr = (
        "stack(2, text_a, text_b, text_b, text_a) AS (old_text, new_text)"
    )
    similar_pairs = find_similar_texts(texts, threshold, within=["group"])
    old_texts = texts.where(F.col("is_old"))
    new_texts = texts.where(~F.col("is_old"))
    pairs = union_all(
        [
            similar_pairs.selectExpr("group", symmetric_pairs_expr, "similarity"),
            old_texts.selectExpr(
                "group", "text AS old_text", "text AS new_text", "1D AS similarity"
            ),
        ]
    )
    for side, side_texts in {"old": old_texts, "new": new_texts}.items():
        nodes = side_texts.selectExpr(
            "group", f"text AS {side}_text", f"node AS {side}_node"
        )
        pairs = skew_join(pairs, nodes, ["group", f"{side}_text"])
    return pairs.select("old_node", "new_node", "similarity")


def _match_components_greedily(members: DataFrame, links: DataFrame) -> DataFrame:
    """Match each component by ids alone, in a single task because each match affects the next."""

    def match_component(component: pa.Table) -> pa.Table:
        def get_sorted_rows(*columns: str) -> list[tuple]:
            rows = zip(*component.select(columns).drop_null().to_pydict().values())
            return sorted(rows, reverse=True)

        items_by_node = defaultdict(list)
        matched_old = set()
        matched_new = set()
        matches = []
        for item, node in get_sorted_rows("item", "node"):
            items_by_node[node].append(item)

        def peek_unmatched(node: int) -> list[int]:
            while items_by_node[node] and items_by_node[node][-1] in matched_new:
                items_by_node[node].pop()
            return items_by_node[node][-1:]

        for similarity, tied_links in groupby(
            get_sorted_rows("similarity", "old_node", "new_node"), itemgetter(0)
        ):
            adjacency = defaultdict(list)
            for _, old_node, new_node in tied_links:
                adjacency[old_node].append(new_node)
            old_item_nodes = sorted(
                (item, node) for node in adjacency for item in items_by_node[node]
            )
            for old_item, item_nodes in groupby(old_item_nodes, itemgetter(0)):
                candidates = [
                    item
                    for _, node in item_nodes
                    for dst in adjacency[node]
                    for item in peek_unmatched(dst)
                ]
                if candidates and old_item not in matched_old:
                    matched_old.add(old_item)
                    matched_new.add(min(candidates))
                    matches.append((old_item, min(candidates), similarity))
        group_ids = pa.repeat(component["group"].drop_null()[0], len(matches))
        column_names = ["group", "old_item", "new_item", "similarity"]
        return pa.table([group_ids, *map(pa.array, zip(*matches))], column_names)

    return (
        union_all([members, links])
        .groupBy("block")
        .applyInArrow(match_component, _MATCH_SCHEMA)
    )
