"""Count byte-pair encoding (BPE) tokens without materializing token IDs."""

import json
import os
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from perilbook.llm.batches import segment_sums, iter_text_batches
from perilbook.llm.chunks import (
    CHUNK_BATCH_BYTES,
    ChunkCache,
    byte_level_alphabet,
    split_into_chunks,
    read_tokenizer,
)

_WORD_CACHE_SIZE = 400_000
# Code points below the first combining mark are already NFC and stable across Unicode versions.
_FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def count_tokens(
    docs: DataFrame, tokenizer_file: str | os.PathLike, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, matching the ``tokenizers`` library.

    ``tokenizer_file`` is a byte-level BPE in that library's JSON format, with or without an
    end-of-word suffix. Its tokens must not span a word and the following whitespace. A special
    token in the text counts as one token, and none are added. No shuffle is needed, and each task
    caches the token count of every distinct word.

    All rows are preserved, including duplicates, and empty input gives empty output. Texts are
    never truncated. Null or empty texts count as zero. Existing output columns are overwritten.
    """
    source = read_tokenizer(tokenizer_file).decode()
    _require_byte_level_bpe(json.loads(source))

    @F.arrow_udf("long")
    def n_tokens(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache(_ChunkTokenCounter(source))
        for texts in iter_text_batches(arrays, CHUNK_BATCH_BYTES):
            chunks, offsets = split_into_chunks(texts, before=b" \n")
            yield pa.array(segment_sums(cache.lookup(chunks).to_numpy(), offsets))

    n_bytes = F.zeroifnull(F.octet_length(text_col)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens(text_col)})


def count_bpe_tokens(
    symbols: Sequence[int],
    ranks: Sequence[Mapping[int, int]],
    merged_ids: Sequence[int],
) -> int:
    """Return the number of symbols left in a word after applying BPE merges, in O(n log n).

    ``ranks[left][right]`` is a pair's merge rank, and ``merged_ids[rank]`` is the resulting symbol.
    Symbols are kept in a doubly linked list, and a heap yields the lowest-ranked adjacent pair,
    leftmost first. A heap entry is stale if the pair at its position now has a different rank.
    """
    size = len(symbols)
    symbols = [*symbols, None]
    pair_rank = [ranks[left].get(right) for left, right in zip(symbols, symbols[1:])]
    heap = [rank * size + pos for pos, rank in enumerate(pair_rank) if rank is not None]
    heapify(heap)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    n_merges = 0
    while heap:
        rank, pos = divmod(heappop(heap), size)
        if pair_rank[pos] != rank:
            continue
        n_merges += 1
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[pos] = next_pos[removed]
        prev_pos[right] = pos
        pair_rank[removed] = None
        symbol = symbols[pos] = merged_ids[rank]
        rank = pair_rank[pos] = ranks[symbol].get(symbols[right])
        if rank is not None:
            heappush(heap, rank * size + pos)
        if left >= 0:
            rank = pair_rank[left] = ranks[symbols[left]].get(symbol)
            if rank is not None:
                heappush(heap, rank * size + left)
    return size - n_merges


class _ChunkTokenCounter:
    """Counts tokens per chunk: one for each special token, plus the BPE length of each word."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self._vocabulary = vocabulary = spec["model"]["vocab"]
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        self._ranks = [{} for _ in range(max(vocabulary.values()) + 1)]
        self._products = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
            self._products.append(vocabulary[left + right])

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), reverse=True
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._special_starts = {token[0] for token in special_tokens}
        self._plain_word = _get_lowercase_word_pattern(spec)
        self._alphabet = byte_level_alphabet()
        self._library = Tokenizer.from_str(source)
        self._lengths = {}

    def __call__(self, chunks: list[str]) -> pa.Array:
        if len(self._lengths) > _WORD_CACHE_SIZE:
            self._lengths.clear()
        return pa.array([self._count(chunk) for chunk in chunks], pa.int32())

    def _count(self, chunk: str) -> int:
        parts = (
            [chunk]
            if self._special_starts.isdisjoint(chunk)
            else self._special.split(chunk)
        )
        total = len(parts) - 1
        for part in parts:
            for word in self._words(part):
                total += self._lengths.get(word) or self._merge(word)
        return total

    def _words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into words encoded in the byte-level alphabet."""
        if self._plain_word and (text.isascii() or max(text) < _FIRST_COMBINING_MARK):
            return [
                word.encode().decode("latin-1").translate(self._alphabet)
                for word in self._plain_word.findall(text.lower())
            ]
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _merge(self, word: str) -> int:
        symbols = [self._vocabulary[char] for char in word]
        symbols[-1] = self._vocabulary[word[-1] + self._word_end]
        length = self._lengths[word] = count_bpe_tokens(
            symbols, self._ranks, self._products
        )
        return length


def _get_pretokenizers(spec: dict) -> list[dict]:
    pretokenizer = spec["pre_tokenizer"] or {"type": None}
    return pretokenizer.get("pretokenizers", [pretokenizer])


def _require_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    last_step = _get_pretokenizers(spec)[-1]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (model["type"], last_step["type"]) != ("BPE", "ByteLevel"):
        raise ValueError("the tokenizer is not a byte-level BPE")
    if last_step["add_prefix_space"] or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError(
            f"the tokenizer may not set add_prefix_space, {', '.join(unsupported_options)}"
        )


def _get_lowercase_word_pattern(spec: dict) -> "regex.Pattern | None":
    """Return the word regex if the tokenizer only lowercases text and extracts words, else None."""
    first, *rest = _get_pretokenizers(spec)
    extracts_words = first.get("behavior") == "Removed" and first.get("invert")
    lowercases = (spec["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
    if lowercases and extracts_words and len(rest) == 1 and not rest[0]["use_regex"]:
        return regex.compile(first["pattern"]["Regex"])
    return None
