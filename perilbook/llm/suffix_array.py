"""Find substrings repeated across documents with a suffix array over their concatenated tokens."""

import numpy as np
import pyarrow as pa

from perilbook.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    segment_sums,
    get_utf8_buffers,
)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``depth`` tokens, and each entry's interval ID.

    An interval is a contiguous range of suffixes that share a prefix of ``depth`` tokens.
    Uses prefix doubling (Manber and Myers, 1993), stopping at that depth.
    """
    suffix_array, interval_ids = _argsort_with_ranks(tokens.astype(np.int64))
    sorted_depth = 1
    while sorted_depth < depth:
        shift = min(sorted_depth, depth - sorted_depth)
        ranks = np.zeros(len(tokens) + shift, np.int64)
        ranks[suffix_array] = interval_ids + 1
        suffix_array, interval_ids = _argsort_with_ranks(
            ranks[:-shift] * (len(tokens) + 1) + ranks[shift:]
        )
        sorted_depth += shift
    return suffix_array, interval_ids


def compute_window_doc_frequencies(
    tokens: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the document frequency of the ``width``-token window starting at each token.

    ``tokens`` concatenates documents of the given ``lengths``. Any longer repeat is fully covered
    by its ``width``-token windows, so suffixes only need to be sorted to that depth.
    """
    doc_ends = lengths_to_offsets(lengths)[1:]
    # Append a unique sentinel to each document so that matches cannot cross document boundaries.
    delimited = np.insert(
        tokens.astype(np.int64), doc_ends, -1 - np.arange(len(lengths))
    )
    doc_indices = np.repeat(np.arange(len(lengths)), lengths + 1)
    suffix_array, interval_ids = build_suffix_array(delimited, width)

    pairs = np.sort(interval_ids * len(lengths) + doc_indices[suffix_array])
    distinct_pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    docs_per_interval = np.bincount(
        distinct_pairs // len(lengths), minlength=len(delimited)
    )
    doc_frequencies = np.empty(len(delimited), np.int32)
    doc_frequencies[suffix_array] = docs_per_interval[interval_ids]
    return doc_frequencies[delimited >= 0]


def max_over_covering_windows(window_values: np.ndarray, width: int) -> np.ndarray:
    """Return, for each token, the maximum value over the ``width``-token windows that cover it."""
    rolling_max = window_values.copy()
    for shift in range(1, width):
        np.maximum(rolling_max[shift:], window_values[:-shift], out=rolling_max[shift:])
    return rolling_max


def compute_window_hashes(
    tokens: pa.DictionaryArray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and content hash of every ``width``-token window within a document.

    Unlike interval IDs, these hashes are comparable across suffix arrays.
    """
    data, offsets = get_utf8_buffers(tokens.dictionary.cast(pa.large_string()))
    _, byte_positions = expand_ranges(
        np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
    )
    token_hashes = segment_sums(
        _splitmix64_finalize((byte_positions + 1) * 256 + data), offsets
    )[tokens.indices.to_numpy()]
    _, starts = expand_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0)
    )
    hashes = np.zeros(len(starts), np.int64)
    for shift in range(width):
        hashes = _splitmix64_finalize(hashes + token_hashes[starts + shift] + 1)
    return starts, hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on every input bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def _argsort_with_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    return order, np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:1]) > 0)
