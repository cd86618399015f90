"""Main text extraction for web pages, by removing boilerplate shared across a host's pages.

Each page is tokenized into a stream of tags and words. A suffix array over a host's concatenated
streams finds long substrings shared by many distinct pages. Blocks covered by those substrings are
removed as the host's template, and unique content is kept.

Large hosts are partitioned into shards, each with its own suffix array. A substring that occurs in
a given fraction of a host's pages occurs in at least that fraction of some shard's pages (Savasere,
Omiecinski and Navathe, 1995). Each shard therefore emits only its locally frequent repeats as
candidates, which are then counted across the whole host.

Repetition cannot detect adverts or comments that differ on every page, or the template of a
single-page host, so unique content is also removed if ``page_layout`` puts it outside the article.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from perilbook.llm.batches import iter_text_batches
from perilbook.llm.page_layout import OUTSIDE
from perilbook.llm.page_templates import (
    PARSED_PAGE_TYPE,
    BlockEvidence,
    Streams,
    TemplateRule,
    parse_page,
)
from perilbook.operators.joins import broadcast_if_small, skew_join, union_all
from perilbook.sources.workspace import materialize

SHARD_PAGES = 256
SHARD_BYTES = 8 << 20

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#]*@)?([^/?#:]*)"
_SHARD_KEYS = ["host", "shard"]
_SUMMARY_SCHEMA = pa.schema(
    {"host": pa.string(), "shard": pa.int64()}
    | {
        name: PARSED_PAGE_TYPE.field(name).type
        for name in ("digest", "article", "notices")
    }
)


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_pages: int = SHARD_PAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract the main text of each ``(page_id, url, html)`` row.

    Returns ``page_id``, ``url``, ``text`` and ``template_blocks``. ``text`` contains the retained
    blocks in page order, one per line, and ``template_blocks`` counts the blocks detected as
    repeats. Pages are parsed first and then shuffled once. Large hosts are hash-partitioned into
    shards of about ``shard_pages`` pages or ``shard_bytes``. All counts are aggregated per host, so
    the result does not depend on the sharding.

    Null, empty and textless pages produce empty text. Pages are never truncated. Each input row
    produces one output row, even with a null or duplicate id, so empty input gives empty output.
    Pages with identical token streams count as one page, and ties for the longest block go to the
    first. Pages without a host are grouped as one host. Other columns are ignored.
    """
    iter_slices = partial(
        Streams.in_slices, width=rule.min_tokens, max_bytes=2 * shard_bytes
    )

    def find_candidates(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        unique_pages = _deduplicate_shard_pages(shard, metadata)
        candidates = [np.empty(0, np.int64)]
        for streams in iter_slices(unique_pages):
            num_pages = len(streams.pages)
            is_whole_host = (
                num_pages == len(unique_pages) and not shard["shards"][0].is_valid
            )
            min_support = (
                rule.least_pages(num_pages)
                if is_whole_host
                else rule.page_share * num_pages
            )
            candidates.append(streams.repeats(min_support))
        return _build_host_table(shard, window=np.concatenate(candidates))

    def count_candidates(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        unique_pages = _deduplicate_shard_pages(shard, metadata)
        windows = _listed(metadata, "windows")
        counts = np.zeros(len(windows), np.int64)
        for streams in iter_slices(unique_pages) if len(windows) else ():
            counts += streams.pages_with(windows)
        return _build_host_table(
            shard,
            window=windows,
            pages=counts,
            of=np.full(len(windows), len(unique_pages)),
        )

    def remove_template(shard: pa.Table, metadata: pa.Table) -> pa.Table:
        rows = [
            row
            for streams in iter_slices(shard)
            for row in _strip_template_blocks(streams, metadata, rule)
        ]
        columns = [shard["page_id"], shard["url"], *map(pa.array, zip(*rows))]
        return pa.table(columns, output_schema.names)

    pages_by_shard = _parse_and_shard_pages(pages, rule, shard_pages, shard_bytes)
    # Derive the summaries from the grouped pages so that Spark reuses the shuffle and parses each
    # page only once.
    summaries_df = pages_by_shard.applyInArrow(
        lambda shard: shard.select(_SUMMARY_SCHEMA.names),
        from_arrow_schema(_SUMMARY_SCHEMA),
    )
    shards_df = summaries_df.select(_SHARD_KEYS).distinct()
    duplicates_df = _find_cross_shard_duplicates(summaries_df)

    def cogroup_with(*metadata_dfs: DataFrame):
        return pages_by_shard.cogroup(union_all(metadata_dfs).groupBy(_SHARD_KEYS))

    candidates_by_host = (
        cogroup_with(duplicates_df)
        .applyInArrow(find_candidates, "host string, window long")
        .groupBy("host")
    )
    candidates_df = candidates_by_host.agg(
        F.sort_array(F.collect_set("window")).alias("windows")
    )
    counts_df = cogroup_with(
        duplicates_df, skew_join(shards_df, candidates_df, "host")
    ).applyInArrow(count_candidates, "host string, window long, pages long, of long")
    added_fields = StructType.fromDDL("text string, template_blocks long")
    output_schema = StructType([*pages.select("page_id", "url").schema, *added_fields])
    templates_df = skew_join(shards_df, _find_host_templates(counts_df, rule), "host")
    return cogroup_with(
        templates_df, _find_repeated_notices(summaries_df, rule)
    ).applyInArrow(remove_template, output_schema)


def _parse_and_shard_pages(
    pages: DataFrame, rule: TemplateRule, shard_pages: int, shard_bytes: int
) -> GroupedData:
    """Parse pages and group them by host and shard. ``shards`` is null for single-shard hosts."""

    @F.arrow_udf(from_arrow_type(PARSED_PAGE_TYPE))
    def parse(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_batches(arrays):
            yield pa.array(
                [parse_page(html, rule) for html in batch.to_pylist()], PARSED_PAGE_TYPE
            )

    host = F.regexp_extract(
        F.lower(F.trim(F.coalesce("url", F.lit("")))), _HOST_PATTERN, 1
    )
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    required_shards = F.greatest(
        F.count("*") / shard_pages, F.sum(F.octet_length("html")) / shard_bytes
    )
    shard_counts_df = pages.groupBy("host").agg(F.ceil(required_shards).alias("shards"))
    large_hosts_df = broadcast_if_small(
        materialize(shard_counts_df.where(F.col("shards") > 1))
    )
    page_hash = F.xxhash64("page_id", "url", "html").alias("draw")
    parsed_df = pages.select(
        "page_id", "url", "host", page_hash, parse("html").alias("parsed")
    )
    shard = F.zeroifnull(F.pmod("draw", "shards")).alias("shard")
    return (
        skew_join(parsed_df, large_hosts_df, "host", "left")
        .select("host", shard, "shards", "page_id", "url", "parsed.*")
        .groupBy(_SHARD_KEYS)
    )


def _find_cross_shard_duplicates(summaries_df: DataFrame) -> DataFrame:
    """Return, as ``copies``, each shard's digests already counted by an earlier shard of its host."""
    shard_ranges_df = summaries_df.groupBy("host", "digest").agg(
        F.min("shard").alias("first"), F.max("shard").alias("last")
    )
    cross_shard_df = skew_join(
        summaries_df, shard_ranges_df.where("first < last"), ["host", "digest"]
    )
    duplicates_by_shard = cross_shard_df.where("shard > first").groupBy(_SHARD_KEYS)
    return duplicates_by_shard.agg(F.collect_set("digest").alias("copies"))


def _find_host_templates(counts_df: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each host's frequent ``windows`` in ascending order.

    The ``page_share`` threshold limits the result to a few pages' worth of windows per host.
    """
    totals_df = counts_df.groupBy("host", "window").agg(
        F.sum("pages").alias("pages"), F.sum("of").alias("host_pages")
    )
    return (
        totals_df.where(F.col("pages") >= F.col("host_pages") * rule.page_share)
        .groupBy("host", "host_pages")
        .agg(F.sort_array(F.collect_list(F.struct("window", "pages"))).alias("repeats"))
        .selectExpr("host", "host_pages", "repeats.window AS windows", "repeats.pages")
    )


def _find_repeated_notices(summaries_df: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each shard's notices that occur with ``min_pages`` or more of its host's articles."""
    notices_df = summaries_df.select(
        *_SHARD_KEYS, "article", F.explode("notices.key").alias("notice")
    )
    counts_df = notices_df.groupBy("host", "notice").agg(
        F.count_distinct("article").alias("articles")
    )
    repeated_df = skew_join(
        notices_df,
        counts_df.where(F.col("articles") >= rule.min_pages),
        ["host", "notice"],
    )
    return repeated_df.groupBy(_SHARD_KEYS).agg(
        F.collect_set("notice").alias("notices")
    )


def _listed(metadata: pa.Table, column: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(metadata[column]), np.int64)


def _deduplicate_shard_pages(shard: pa.Table, metadata: pa.Table) -> pa.Table:
    """Deduplicate the shard's pages by digest, excluding those counted by an earlier shard."""
    digests, first_indices = np.unique(shard["digest"], return_index=True)
    return shard.take(first_indices[~np.isin(digests, _listed(metadata, "copies"))])


def _build_host_table(shard: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {"host": pa.repeat(shard["host"][0], len(columns["window"])), **columns}
    )


def _strip_template_blocks(
    streams: Streams, metadata: pa.Table, rule: TemplateRule
) -> Iterator[tuple[str, int]]:
    """Yield each page's retained text and its number of template blocks."""
    repeated_notices = set(_listed(metadata, "notices").tolist())
    host_pages = pc.max(metadata["host_pages"]).as_py()
    block_stats = streams.blocks(
        _listed(metadata, "windows"), _listed(metadata, "pages")
    )
    layout_columns = (
        streams.pages[column].to_pylist() for column in ("places", "notices")
    )
    for (texts, words, page_counts), regions, notices in zip(
        block_stats, *layout_columns
    ):
        notice_indices = {
            i
            for x in notices
            if x["key"] in repeated_notices
            for i in range(x["first"], x["end"])
        }
        blocks = [
            BlockEvidence(*fields, i in notice_indices)
            for i, fields in enumerate(zip(words, regions, page_counts))
        ]
        template_mask = rule.template(blocks, host_pages or 0)
        main_texts = (
            text
            for text, region, is_template in zip(texts, regions, template_mask)
            if region != OUTSIDE and not is_template
        )
        yield "\n".join(main_texts), sum(template_mask)
