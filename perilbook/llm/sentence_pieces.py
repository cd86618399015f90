"""SentencePiece encoding and decoding, with a corpus-wide cache of encoded words."""

import os
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from perilbook.llm.batches import iter_text_batches
from perilbook.llm.chunks import (
    CHUNK_BATCH_BYTES,
    ChunkCache,
    split_into_chunks,
    to_token_id_array,
    encode_with_cache,
    read_tokenizer,
)
from perilbook.sources.workspace import materialize

WHITESPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
SHARED_CACHE_BYTES = 24 << 20


def encode_texts(
    docs: DataFrame,
    model_file: str | os.PathLike,
    text_col: str = "text",
    with_decoded: bool = False,
    shared_table_bytes: int = SHARED_CACHE_BYTES,
) -> DataFrame:
    """Add an ``ids`` column with each text's exact SentencePiece encoding, without BOS or EOS ids.

    Pieces never cross word boundaries, so a text's ids are the concatenated ids of its normalized
    words. ``encode_frequent_chunks`` encodes each frequent word once for the whole corpus, and each
    task joins that lookup table to its texts by position. The table is broadcast and capped at
    ``shared_table_bytes``; cache misses are encoded locally by each task, with the same result.
    Texts are never shuffled. ``with_decoded`` also adds ``decoded``, as ``decode_ids`` would.

    All rows are preserved, including duplicates, and empty input gives an empty result. Long texts
    are not truncated. Null or empty texts have no ids. Existing columns with the output names are
    overwritten. Raises ``ValueError`` if the model cannot be applied word by word.
    """
    model = read_tokenizer(model_file)
    _Segmenter(model).require_separate_words()
    shared_table = encode_frequent_chunks(
        docs.select(text_col), model, shared_table_bytes
    ).toArrow()

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = _Segmenter(model)
        cache = ChunkCache(
            segmenter.segment, shared_table.rename_columns(["chunk", "value"])
        )
        for texts in iter_text_batches(arrays, CHUNK_BATCH_BYTES):
            ids = encode_with_cache(segmenter.mark(texts), cache, before=b" ")
            decoded = (
                segmenter.decode(ids)
                if with_decoded
                else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded = encode(text_col)
    output_cols = ["ids", "decoded"] if with_decoded else ["ids"]
    return docs.withColumns({name: encoded[name] for name in output_cols})


def decode_ids(
    df: DataFrame, model_file: str | os.PathLike, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, overwriting it if present.

    Null arrays decode to an empty string, and null ids are skipped.
    """
    model = read_tokenizer(model_file)

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Segmenter(model).decode, arrays)

    ids = F.coalesce(F.array_compact(ids_col), F.array()).cast("array<int>")
    return df.withColumn("decoded", decode(ids))


def encode_frequent_chunks(texts: DataFrame, model: bytes, max_bytes: int) -> DataFrame:
    """Return each normalized word (``chunk``) that occurs in multiple batches, with its ``ids``.

    The most frequent words are selected first, while their worst-case size fits in ``max_bytes``.
    """

    def extract_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(model)
        for batch in iter_text_batches(
            (batch[0] for batch in batches), 2 * CHUNK_BATCH_BYTES
        ):
            chunks, _ = split_into_chunks(segmenter.mark(batch), before=b" ")
            yield pa.record_batch({"chunk": chunks.unique().cast(pa.string())})

    @F.arrow_udf("array<int>")
    def encode_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = _Segmenter(model)
        for chunks in arrays:
            yield segmenter.segment(chunks.to_pylist())

    counts_df = (
        texts.mapInArrow(extract_distinct_chunks, "chunk string")
        .groupBy("chunk")
        .count()
    )
    # Bin counts on a log scale with four levels per doubling, giving fewer than 256 levels.
    level = F.floor(4 * F.log2("count")).alias("level")
    frequent_df = materialize(
        counts_df.where(F.col("count") > 1).select("chunk", level)
    )
    # Worst-case entry size: two offsets, the chunk's bytes, and one token id per byte.
    size_bound = F.sum(8 + 5 * F.octet_length("chunk").cast("long"))
    selected_levels, remaining_bytes = [], max_bytes
    for level, level_bytes in sorted(
        frequent_df.groupBy("level").agg(size_bound).collect(), reverse=True
    ):
        remaining_bytes -= level_bytes
        if remaining_bytes >= 0:
            selected_levels.append(level)
    return frequent_df.where(F.col("level").isin(selected_levels)).select(
        "chunk", encode_chunks("chunk").alias("ids")
    )


class _Segmenter:
    """Apply a model word by word. Normalized text uses a space for the whitespace marker."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model, num_threads=1)

    def require_separate_words(self) -> None:
        processor = self._processor
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        if any(
            WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                "the model has pieces that reach from one word into the next"
            )
        if processor.normalize("a") != f"{WHITESPACE_MARKER}a":
            raise ValueError("the model does not mark the first word of a text")

    def mark(self, texts: pa.Array) -> pa.Array:
        normalized = (self._processor.normalize(text) for text in texts.to_pylist())
        return pa.array(
            [text.replace(WHITESPACE_MARKER, " ") for text in normalized],
            pa.large_string(),
        )

    def segment(self, chunks: list[str]) -> pa.ListArray:
        # SentencePiece re-adds the leading whitespace marker, except for empty input.
        marker_only_ids = [self._processor.piece_to_id(WHITESPACE_MARKER)]
        encoded = self._processor.encode([chunk[1:] for chunk in chunks])
        return to_token_id_array([ids or marker_only_ids for ids in encoded])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy()
        bounds = pairwise(ids.offsets.to_pylist())
        texts = [
            self._processor.decode(values[start:end].tolist()) for start, end in bounds
        ]
        return pa.array(texts, pa.string())
