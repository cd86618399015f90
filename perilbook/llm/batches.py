"""Helpers for size-bounded Arrow batches and vectorized operations on ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def iter_text_batches(
    arrays: Iterable[pa.Array], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in order, in batches that exceed ``max_bytes`` by at most one text.

    Nulls become empty strings. Spark strings may contain invalid UTF-8 bytes, which are converted
    to replacement characters.
    """
    for array in arrays:
        for row_slice in slices_by_size(
            pc.binary_length(array).fill_null(0).to_numpy(), max_bytes
        ):
            yield _sanitize_utf8(array[row_slice].cast(pa.large_string()).fill_null(""))
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each totaling less than ``limit`` plus its last item."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return [
        slice(*bounds)
        for bounds in zip(starts.tolist(), [*starts[1:].tolist(), len(sizes)])
    ]


def get_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and each text's byte offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges, returning each element's range index and value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _sanitize_utf8(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in encoded], texts.type)
    return texts
