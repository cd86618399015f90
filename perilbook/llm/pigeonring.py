"""Exact Hamming distance search over 64-bit fingerprints using the pigeonring principle.

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, 2018). For d = 3 and m = 8, these thresholds are 0, 0, 1, 1, 1, 2, 2.

Short chains serve as bucket keys: with a threshold of one bit, at most one of their segments can
differ, so each choice of segment to exclude gives a 32-bit key. Within a bucket, candidate pairs
are pruned by chains of increasing length, and the remaining pairs get the full Hamming check.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.llm.components import StarForest
from perilbook.operators.joins import broadcast_if_small, skew_join, union_all
from perilbook.sources.workspace import materialize_with_count

BUCKET_ROWS = 4096
_FINGERPRINT_BITS = 64
_BUCKET_KEYS = ["start", "mask", "key"]


class Ring:
    """Segments and chain thresholds for a maximum distance. Bit sets are signed 64-bit masks."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.segments = _split_bits(~0, 2 * (max_distance + 1))

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return ``(mask, threshold)`` for each chain from ``start``, ending with the full ring."""
        rotated = self.segments[start:] + self.segments[:start]
        lengths = range(1, len(rotated) + 1)
        return [
            (sum(rotated[:n]), n * self.max_distance // len(rotated)) for n in lengths
        ]

    def key_masks(self, start: int) -> list[int]:
        """Return the bucket key masks for the chains from ``start``.

        Two fingerprints within all of those chains' thresholds match under at least one mask.
        """
        exact_mask, near_mask = (
            [bits for bits, threshold in self.chains(start) if threshold <= limit][-1]
            for limit in (0, 1)
        )
        return [
            near_mask & ~bits
            for bits in self.segments
            if bits & near_mask & ~exact_mask
        ] or [exact_mask]

    def finer_masks(self, mask: int) -> list[int]:
        """Return wider masks for splitting a bucket.

        Fingerprints within ``max_distance`` that match under ``mask`` match under at least one.
        """
        return [mask | bits for bits in _split_bits(~mask, self.max_distance + 1)]


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` that connect fingerprints within ``max_distance`` bits.

    The edges give the same connected components as the full set of matching pairs.

    ``fingerprints`` must be materialized, with distinct values in a ``fingerprint`` column. Buckets
    larger than ``bucket_rows`` are repeatedly split on additional bits without losing any pair.
    This caps the rows compared per bucket, and each bucket emits fewer edges than it has rows.
    """
    if max_distance < 0 or 2**max_distance > bucket_rows:
        raise ValueError("max_distance must lie between 0 and log2(bucket_rows)")
    ring = Ring(max_distance)
    initial_masks = [
        F.struct(F.lit(start).alias("start"), _long_lit(mask).alias("mask"))
        for start in range(len(ring.segments))
        for mask in ring.key_masks(start)
    ]
    pending_df = fingerprints.select("fingerprint", F.inline(F.array(*initial_masks)))
    finalized_dfs = []
    while True:
        pending_df = pending_df.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_df = (
            pending_df.groupBy(*_BUCKET_KEYS)
            .count()
            .where(F.col("count") > bucket_rows)
        )
        oversized_df, n_oversized = materialize_with_count(oversized_df.drop("count"))
        if not n_oversized:
            break
        # Safe to collect: the number of distinct masks depends only on the distance.
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        finer_mask_map = F.map_from_arrays(
            F.array(*map(_long_lit, masks)),
            F.array(
                *[F.array(*map(_long_lit, ring.finer_masks(mask))) for mask in masks]
            ),
        )
        oversized_df = broadcast_if_small(oversized_df)
        finalized_dfs.append(
            skew_join(pending_df, oversized_df, _BUCKET_KEYS, "left_anti")
        )
        pending_df = skew_join(
            pending_df, oversized_df, _BUCKET_KEYS, "left_semi"
        ).select(
            "fingerprint",
            "start",
            F.explode(finer_mask_map[F.col("mask")]).alias("mask"),
        )

    # A hash collision merges buckets, which only adds candidate pairs.
    bucket = F.xxhash64(*_BUCKET_KEYS).alias("bucket")
    return (
        union_all([*finalized_dfs, pending_df])
        .select("start", bucket, "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_search_buckets, ring), "a long, b long")
    )


def _search_buckets(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_bucket(batches):
        starts, buckets, fingerprints = (column.to_numpy() for column in table.columns)
        forest = StarForest()
        for start in range(len(ring.segments)):
            row_mask = starts == start
            for a, b in find_close_pairs(
                buckets[row_mask], fingerprints[row_mask], ring.chains(start)
            ):
                forest.add(a, b)
        yield forest.batch()


def find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, chains: list[tuple[int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-bucket fingerprint pairs within every chain threshold.

    ``buckets`` must be sorted.
    """
    row_indices = np.arange(len(buckets))
    remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - row_indices - 1
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        row_indices = row_indices[remaining_in_bucket[row_indices] >= offset]
        left = fingerprints[row_indices]
        diff_bits = left ^ fingerprints[row_indices + offset]
        for mask, threshold in chains:
            within_threshold = (
                np.bitwise_count((diff_bits & mask).view(np.uint64)) <= threshold
            )
            left = left[within_threshold]
            diff_bits = diff_bits[within_threshold]
        yield left, left ^ diff_bits


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no bucket spans a batch boundary."""
    carryover = []
    for batch in batches:
        table = pa.Table.from_batches([*carryover, batch])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        carryover = table[last_bucket_start:].to_batches()
        yield table[:last_bucket_start]
    if carryover:
        yield pa.Table.from_batches(carryover)


def _split_bits(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of ``mask``, in order, into ``n_parts`` masks of nearly equal size."""
    bits = np.int64(1) << np.arange(_FINGERPRINT_BITS)
    return [int(part.sum()) for part in np.array_split(bits[bits & mask != 0], n_parts)]


def _long_lit(value: int) -> Column:
    return F.lit(value).cast("long")
