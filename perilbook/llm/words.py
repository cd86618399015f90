"""Tokenize texts into lowercase words, and hash words and their substrings to 64-bit keys."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from perilbook.llm.batches import lengths_to_offsets, expand_ranges

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, where a word is a run of letters and combining marks.

    ``points`` holds the code points of all texts, each followed by a newline, and ``text_starts``
    holds the offset of each text. Word ``i`` starts at ``starts[i]``, belongs to the text at index
    ``texts[i]`` and has the lowercase form ``vocabulary[ids[i]]``.
    """

    points: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        code_points = _to_code_points("\n".join([*texts.to_pylist(), ""]))
        normalized = map_characters(code_points, _normalize_character, np.uint32)
        in_word = normalized != ord(" ")
        starts = np.flatnonzero(np.diff(in_word, prepend=False) & in_word)
        joined_text = pa.array(
            [normalized.tobytes().decode("utf-32-le").strip(" ")], pa.large_string()
        )
        encoded = (
            pc.ascii_split_whitespace(joined_text)
            .flatten()[: len(starts)]
            .dictionary_encode()
        )
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        return cls(
            code_points,
            text_starts,
            starts,
            text_indices,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


class SubstringHasher:
    """Hashes substrings of vocabulary words, each padded with a space on both sides.

    Keys are polynomial hashes, so any substring can be hashed in O(1) after one prefix-sum pass.
    """

    def __init__(self, vocabulary: pa.Array):
        self.lengths = pc.utf8_length(vocabulary).to_numpy() + 2
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        code_points = _to_code_points(f" {'  '.join(vocabulary.to_pylist())} ")
        self._inverse_powers = _compute_powers(
            pow(_HASH_BASE, -1, 1 << 64), len(code_points)
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * _compute_powers(_HASH_BASE, len(code_points)),
            out=self._sums[1:],
        )

    def keys(
        self, word_ids: np.ndarray, offset: ArrayLike, size: ArrayLike
    ) -> np.ndarray:
        """Return the hash key of the ``size`` characters at ``offset`` in each padded word."""
        starts = self._starts[word_ids] + offset
        hashes = (
            self._sums[starts + size] - self._sums[starts]
        ) * self._inverse_powers[starts]
        return (hashes * np.uint64(_HASH_BASE)).view(np.int64)

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ID and whole-word hash key of every word."""
        word_ids = np.arange(len(self.lengths))
        return word_ids, self.keys(word_ids, 0, self.lengths)

    def ngrams(self, word_ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ID and key of each ``size``-character n-gram, except padding unigrams."""
        margin = int(size == 1)
        counts = np.maximum(self.lengths[word_ids] - size + 1 - 2 * margin, 0)
        parent_indices, offsets = expand_ranges(np.full_like(counts, margin), counts)
        return word_ids[parent_indices], self.keys(
            word_ids[parent_indices], offsets, size
        )


def find_key_indices(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in the ascending ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    order = np.argsort(keys)
    indices = np.empty_like(order)
    indices[order] = np.searchsorted(sorted_keys, keys[order])
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters, calling it only once per distinct character."""
    lookup = np.zeros(code_points.max(initial=0) + 1, dtype)
    lookup[code_points] = 1
    distinct_points = np.flatnonzero(lookup)
    lookup[distinct_points] = [func(chr(code_point)) for code_point in distinct_points]
    return lookup[code_points]


def _normalize_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
