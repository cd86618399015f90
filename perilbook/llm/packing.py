"""Pack documents into fixed-capacity training sequences, splitting only those that do not fit."""

import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilbook.llm.batches import lengths_to_offsets, expand_ranges, iter_text_batches
from perilbook.llm.byte_pairs import validate_bpe_tokenizer, build_text_encoder
from perilbook.llm.chunks import CHUNK_BATCH_BYTES, read_tokenizer
from perilbook.llm.packing_plan import Pattern, plan_sequences
from perilbook.sources.workspace import materialize

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids array<int>"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "first_offset",
)
_SALTS_PER_PARTITION = 16


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int = 1024,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row, append ``end_id`` and bin-pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (within the document),
    ``length``, ``ids_crc32`` (over little-endian 32-bit ids), ``ids`` (if ``with_ids`` is set),
    ``sequence_id`` and ``offset`` (within the sequence, contiguous from 0). Only documents longer
    than ``capacity`` are split; the first piece may be shorter, and the rest are full length.

    A null or empty text produces one piece containing only ``end_id``. Rows with a null or duplicate
    ``doc_id`` are packed normally, pieces of equal length are interchangeable, and other columns are
    ignored. Empty input produces an empty result.
    """
    pieces = split_into_pieces(docs, tokenizer_file, end_id, capacity, with_ids)
    return assign_pieces_to_sequences(materialize(pieces), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int,
    with_ids: bool,
) -> DataFrame:
    """Tokenize the documents and split them into pieces without a shuffle."""
    tokenizer_json = read_tokenizer(tokenizer_file).decode()
    validate_bpe_tokenizer(tokenizer_json)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(tokenizer_json)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches([batch["text"]], CHUNK_BATCH_BYTES):
                pieces = _build_piece_batch(doc_ids, encode(texts), end_id, capacity)
                doc_ids = doc_ids[len(texts) :]
                yield pieces if with_ids else pieces.drop_columns("ids")

    texts = docs.select("doc_id", "text")
    fields = [texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]
    return texts.mapInArrow(
        tokenize_and_split, StructType(fields if with_ids else fields[:-1])
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized pieces, which are scanned three times.

    The packing plan is computed from the length histogram, which has at most ``capacity`` rows.
    Pieces are then ranked within each length, and the n-th piece is assigned to the plan's n-th slot
    for that length.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    # The plan's size is bounded by the capacity and the number of pricing rounds.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, histogram, capacity)
        .join(F.broadcast(slots), "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            *pieces.columns,
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + relative_rank % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    doc_offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), doc_offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx, piece_idx = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    piece_offsets = lengths_to_offsets(ends - starts)
    checksums = [
        zlib.crc32(tokens[start:end]) for start, end in pairwise(piece_offsets.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": pa.ListArray.from_arrays(piece_offsets, tokens),
        }
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` to the pieces of each length.

    To avoid skew, each length is salted into buckets (the ``lane`` column) in proportion to its
    piece count. A piece's rank is its position within its bucket plus the size of all earlier buckets.
    """
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = 1 + sum(histogram.values()) // (
        _SALTS_PER_PARTITION * num_partitions
    )
    num_salts = np.array(
        [
            1 + histogram.get(length, 0) // rows_per_salt
            for length in range(capacity + 1)
        ]
    )
    # The row index in the materialized file is stable and distinguishes even identical pieces.
    row_index = F.col("_metadata.row_index")
    row_hash = F.xxhash64("doc_id", "piece", row_index)
    salted = pieces.withColumn(
        "lane", F.pmod(row_hash, F.lit(num_salts)[F.col("length")])
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_sizes = salted.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length", "lane", preceding_rows.alias("lane_start")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    rank = F.col("lane_start") + F.row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn("rank", rank)


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build one row per (pattern, length), mapping a range of ranks to sequence ids and offsets."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * num_sequences
            rows.append(
                (length, first_rank, next_rank[length], first_sequence, copies, offset)
            )
            offset += copies * length
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
