"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from perilbook.llm.batches import iter_text_batches
from perilbook.llm.components import linked_groups
from perilbook.llm.pigeonring import find_hamming_links
from perilbook.operators.bloom import (
    BloomFilter,
    get_filter_capacity,
    materialize_filters,
)
from perilbook.operators.joins import skew_join
from perilbook.sources.workspace import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the minimum ``doc_id`` in the connected component. Fingerprints are
    deduplicated before the search, so a set of exact duplicates costs the same as one document.

    Null texts and texts with no words get fingerprint 0. Long texts are not truncated. Each input
    row produces one output row, including duplicates, so empty input gives an empty result.
    ``component_id`` is null only if every ``doc_id`` in the component is null. Other columns are
    ignored.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(docs.select("doc_id", fingerprint))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = linked_groups(find_hamming_links(distinct_df, max_distance)).toDF(
        "fingerprint", "component"
    )
    membership_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    component_ids_df = membership_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = skew_join(membership_df, component_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprints_df, lookup_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the minimum ``doc_id`` is kept, with nulls last. Ties are broken by a hash of the
    text; among rows with the same id and text, an arbitrary one is kept.

    A Bloom filter of the dropped or duplicated row keys lets nearly all other rows skip the
    shuffle. If those keys exceed the filter's capacity, all texts are shuffled instead, with the
    same result.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    ).alias("doc_id")
    groups_df = find_near_duplicate_groups(
        docs.select(row_key, "text"), shingle_words, max_distance
    )
    should_drop = F.bool_and(F.col("doc_id") != F.col("component_id")).alias("goes")
    key_status_df = groups_df.groupBy("doc_id").agg(
        should_drop, F.count("*").alias("copies")
    )
    duplicate_keys_df, n_duplicate_keys = materialize_with_count(
        key_status_df.where("goes OR copies > 1")
    )
    # The window and the join can share a shuffle only if their keys have the same nullability.
    row_key = row_key.cast(duplicate_keys_df.schema["doc_id"].dataType).alias("doc_id")
    keyed_df = docs.select(row_key, F.struct("*").alias("row"))
    if n_duplicate_keys > get_filter_capacity(docs.sparkSession):
        return _drop_duplicate_rows(keyed_df, duplicate_keys_df)
    (bloom_filter,) = materialize_filters(BloomFilter.of(duplicate_keys_df, "doc_id"))
    passthrough_df = bloom_filter.others(keyed_df, "doc_id").select("row.*")
    return passthrough_df.union(
        _drop_duplicate_rows(bloom_filter.sift(keyed_df, "doc_id"), duplicate_keys_df)
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is
    ``shingle_words`` consecutive words joined by spaces, or all the words if there are fewer. A bit
    is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    """

    @F.arrow_udf("long")
    def fingerprints(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(arrays):
            encoded = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [_compute_fingerprint(text, shingle_words) for text in encoded],
                pa.int64(),
            )

    return fingerprints(text)


def _drop_duplicate_rows(
    keyed_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Keep one row per key, excluding the keys flagged for removal.

    Ranking before the join lets each task drop its duplicate rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).where(F.col("copy") == 1)
    return deduplicated_df.join(
        duplicate_keys_df.where("goes"), "doc_id", "left_anti"
    ).select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
