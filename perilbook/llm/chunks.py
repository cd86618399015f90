"""Split texts into chunks at token boundaries, so results can be cached per distinct chunk.

A chunk is a run of whitespace plus the following word. Concatenating the chunks restores the text.
"""

import os
from collections.abc import Callable, Sequence
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from perilbook.llm.batches import lengths_to_offsets, get_utf8_buffers

CHUNK_BATCH_BYTES = 3 << 20
MAX_CACHE_BYTES = 32 << 20

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:], "big") for space in _UNICODE_SPACES
]


def read_tokenizer(file: str | os.PathLike) -> bytes:
    """Read a tokenizer file from the given path, falling back to ``$TOKENIZER_DIR``."""
    path = Path(file)
    if not path.exists() and "TOKENIZER_DIR" in os.environ:
        path = os.environ["TOKENIZER_DIR"] / path
    return path.read_bytes()


def byte_level_alphabet() -> list[str]:
    """Return the character representing each of the 256 bytes in a byte-level vocabulary.

    Printable non-space bytes map to themselves; the rest map to consecutive code points from 256.
    """
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def split_into_chunks(
    texts: pa.LargeStringArray, before: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each delimiter byte in ``before``, unless whitespace precedes it.

    Returns the chunks of all texts in order, and each text's offsets into those chunks.
    """
    data, offsets = get_utf8_buffers(texts)
    positions = np.flatnonzero(
        np.logical_or.reduce([data == delimiter for delimiter in before])
    )
    prev_byte = data.take(positions - 1, mode="clip")
    prev_two_bytes = (
        data.take(positions - 2, mode="clip").astype(np.uint16) << 8 | prev_byte
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        positions[
            (prev_byte > ord(" ")) & ~np.isin(prev_two_bytes, _UNICODE_SPACE_SUFFIXES)
        ]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Per-task cache of one value per distinct chunk, populated on cache misses.

    It is seeded from ``initial_entries`` (columns ``chunk``, ``value``) and resets to those entries
    whenever it has grown by more than ``max_bytes``.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        initial_entries: pa.Table | None = None,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._known = self._rows(pa.array([], pa.large_string()))
        if initial_entries is not None:
            self._known = initial_entries.cast(self._known.schema)
        self._table = self._known
        self._max_bytes = self._known.nbytes + max_bytes

    def lookup(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's value in input order, computing and caching any misses."""
        if self._table.nbytes > self._max_bytes:
            self._table = self._known
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary
        matches = pc.index_in(self._table["chunk"], distinct).fill_null(-1).to_numpy()
        row_indices = np.full(len(distinct), -1)
        row_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._table) + np.arange(len(misses))
        self._table = pa.concat_tables([self._table, self._rows(distinct.take(misses))])
        return (
            self._table["value"]
            .combine_chunks()
            .take(row_indices)
            .take(encoded.indices)
        )

    def _rows(self, chunks: pa.Array) -> pa.Table:
        return pa.table({"chunk": chunks, "value": self._compute(chunks.to_pylist())})


def to_token_id_array(id_lists: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert lists of token ids to an Arrow list array."""
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), np.int32)
    )


def encode_with_cache(
    texts: pa.LargeStringArray, cache: ChunkCache, before: bytes
) -> pa.ListArray:
    """Encode each text by concatenating the cached token ids of its chunks."""
    chunks, offsets = split_into_chunks(texts, before)
    token_ids = cache.lookup(chunks)
    return pa.ListArray.from_arrays(token_ids.offsets.take(offsets), token_ids.values)
