"""Tokenize pages into streams of tags and words, and detect a host's template from repeated text."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from perilbook.llm.batches import slices_by_size
from perilbook.llm.html_blocks import Block, parse_blocks
from perilbook.llm.page_layout import INSIDE, OUTSIDE, UNSURE, classify_blocks
from perilbook.llm.suffix_array import (
    max_over_covering_windows,
    compute_window_hashes,
    compute_window_doc_frequencies,
)
from perilbook.llm.words import find_key_indices

# Schema of a parsed page. ``stream`` holds compressed, alternating lines of tags and text, and
# ``size`` is its uncompressed size in bytes.
PARSED_PAGE_TYPE = pa.struct(
    {
        "stream": pa.binary(),
        "size": pa.int64(),
        "digest": pa.int64(),
        "article": pa.int64(),
        "places": pa.list_(pa.int8()),
        "notices": pa.list_(
            pa.struct({"key": pa.int64(), "first": pa.int32(), "end": pa.int32()})
        ),
    }
)
_DIGITS_PATTERN = re.compile("[0-9]+")


class BlockEvidence(NamedTuple):
    """Per-block features for template detection.

    More than half of the block's ``words`` are covered by repeats found on at least ``spread`` pages.
    """

    words: int
    place: int
    spread: int
    is_notice: bool


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for flagging a block as template text: repeats must cover over half of its words.

    A repeat is a sequence of at least ``min_tokens`` tags and words. It must occur on ``page_share``
    of the host's distinct pages and on at least ``min_pages`` pages. On hosts with fewer pages, it
    must occur on all of them, with a minimum of two. Inside a declared article it must also meet the
    ``article_pages`` and ``article_share`` thresholds.

    A less frequent repeat may be a quotation, so it is removed only if it is a notice: a block of up
    to ``notice_words`` words, or a run of very short blocks, at the start or end of text that has no
    article markup. Ignoring digits, it must appear with ``min_pages`` distinct articles, each
    identified by its longest block.

    A page that would lose that block and most of its words is treated as a duplicate of another
    page. Only blocks with a higher page frequency than that block are then removed, so repetition
    never empties a page.
    """

    min_tokens: int = 8
    min_pages: int = 3
    page_share: float = 0.5
    article_pages: int = 8
    article_share: float = 0.9
    notice_words: int = 50

    def least_pages(self, host_pages: int, place: int = UNSURE) -> float:
        """Return the minimum number of a host's pages on which a repeat must occur."""
        threshold = max(
            2, min(self.min_pages, host_pages), self.page_share * host_pages
        )
        article_threshold = max(
            threshold, self.article_pages, self.article_share * host_pages
        )
        return article_threshold if place == INSIDE else threshold

    def template(self, blocks: Sequence[BlockEvidence], host_pages: int) -> list[bool]:
        """Return a mask of the page's blocks that belong to the host's template."""
        thresholds = {
            place: self.least_pages(host_pages, place)
            for place in (OUTSIDE, UNSURE, INSIDE)
        }
        is_template = [block.spread >= thresholds[block.place] for block in blocks]
        eligible = [
            index for index, block in enumerate(blocks) if block.place != OUTSIDE
        ]
        for scan_order in (eligible, reversed(eligible)):
            for index in scan_order:
                is_template[index] |= blocks[index].is_notice
                if not is_template[index]:
                    break
        removed_words, kept_words = (
            sum(blocks[i].words for i in eligible if is_template[i] == flag)
            for flag in (1, 0)
        )
        if (
            removed_words > kept_words
            and is_template[
                main_idx := _find_main_block([block[:2] for block in blocks])
            ]
        ):
            return [
                flag and b.spread > blocks[main_idx].spread
                for flag, b in zip(is_template, blocks)
            ]
        return is_template


def parse_page(html: str, rule: TemplateRule) -> tuple:
    """Parse HTML into a ``PARSED_PAGE_TYPE`` row with page, article and candidate notice hashes."""
    blocks, trailing_tags, regions = parse_blocks(html)
    places = classify_blocks(blocks, regions)
    block_stats = [
        (block.text.count(" ") + 1, place) for block, place in zip(blocks, places)
    ]
    notices = list(_iter_notice_candidates(blocks, block_stats, rule))
    article_key = (
        _hash_key(blocks[_find_main_block(block_stats)].text) if notices else None
    )
    stream = "\n".join(
        [*(line for block in blocks for line in block[:2]), trailing_tags]
    ).encode()
    compressed = pa.compress(stream, "zstd", asbytes=True)
    return compressed, len(stream), _hash_key(stream), article_key, places, notices


class Streams:
    """Concatenated token streams of parsed ``pages``, with a hash for each sliding window."""

    def __init__(self, pages: pa.Table, width: int):
        compressed = zip(pages["stream"].to_pylist(), pages["size"].to_pylist())
        streams = [
            pa.decompress(stream, size, "zstd", asbytes=True)
            for stream, size in compressed
        ]
        self.pages, self._width = pages, width
        self._lines = pc.split_pattern(pa.array(streams, pa.large_string()), "\n")
        line_tokens = pc.split_pattern(self._lines.flatten(), " ")
        self._line_starts = line_tokens.offsets.to_numpy()
        self._lengths = np.diff(self._line_starts[self._lines.offsets.to_numpy()])
        self._tokens = line_tokens.flatten().dictionary_encode()
        self._starts, self._hashes = compute_window_hashes(
            self._tokens, self._lengths, width
        )

    @classmethod
    def in_slices(
        cls, pages: pa.Table, width: int, max_bytes: int
    ) -> Iterator["Streams"]:
        """Yield the pages in order, in batches of about ``max_bytes`` uncompressed bytes."""
        for rows in slices_by_size(pages["size"].to_numpy(), max_bytes):
            yield cls(pages[rows], width)

    def repeats(self, min_pages: float) -> np.ndarray:
        """Return the hashes of windows found on at least ``min_pages`` pages, using a suffix array."""
        doc_freqs = compute_window_doc_frequencies(
            self._tokens.indices.to_numpy(), self._lengths, self._width
        )
        return np.unique(self._hashes[doc_freqs[self._starts] >= min_pages])

    def pages_with(self, window_hashes: np.ndarray) -> np.ndarray:
        """Count the pages containing each of ``window_hashes``, which must be sorted ascending."""
        starts, window_idx = self._find(window_hashes)
        page_idx = np.searchsorted(np.cumsum(self._lengths), starts, side="right")
        occurrences = np.unique(window_idx * len(self.pages) + page_idx) // len(
            self.pages
        )
        return np.bincount(occurrences, minlength=len(window_hashes))

    def blocks(
        self, window_hashes: np.ndarray, page_counts: np.ndarray
    ) -> Iterator[tuple[list, list, list]]:
        """Yield each page's block texts, word counts and spreads, given per-window ``page_counts``."""
        starts, window_idx = self._find(window_hashes)
        counts_by_start = np.zeros(len(self._tokens), np.int64)
        counts_by_start[starts] = page_counts[window_idx]
        word_counts = np.diff(self._line_starts)
        stride = page_counts.max(initial=0) + 1
        line_idx = np.repeat(np.arange(len(word_counts)), word_counts)
        sorted_keys = np.sort(
            line_idx * stride + max_over_covering_windows(counts_by_start, self._width)
        )
        spreads = sorted_keys[self._line_starts[:-1] + (word_counts - 1) // 2] % stride
        for first_line, page_lines in zip(
            self._lines.offsets.to_pylist(), self._lines.to_pylist()
        ):
            text_slice = slice(first_line + 1, first_line + len(page_lines), 2)
            yield page_lines[1::2], word_counts[text_slice].tolist(), spreads[
                text_slice
            ].tolist()

    def _find(self, window_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hits = np.flatnonzero(pc.is_in(self._hashes, pa.array(window_hashes)))
        return self._starts[hits], find_key_indices(self._hashes[hits], window_hashes)


def _iter_notice_candidates(
    blocks: Sequence[Block], block_stats: Sequence[tuple[int, int]], rule: TemplateRule
) -> Iterator[tuple[int, int, int]]:
    """Yield the key and bounds of the shortest run from each block that reaches ``min_tokens``."""
    for first in range(len(blocks)):
        lines = []
        for last in range(first, len(blocks)):
            word_count, place = block_stats[last]
            if place != UNSURE or word_count > rule.notice_words:
                break
            lines += [blocks[last].tags, blocks[last].text]
            if (run := " ".join(lines[1:])).count(" ") + 1 >= rule.min_tokens:
                yield _hash_key(_DIGITS_PATTERN.sub("", run)), first, last + 1
                break


def _find_main_block(block_stats: Sequence[tuple[int, int]]) -> int:
    """Return the index of the first longest block with the highest place, given (words, place) pairs."""
    return max(range(len(block_stats)), key=lambda index: block_stats[index][::-1])


def _hash_key(text: str | bytes) -> int:
    return xxh64_intdigest(text) >> 1
