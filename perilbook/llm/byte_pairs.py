"""Byte-level BPE tokenization, with token ids cached per distinct chunk within a task."""

import json
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from perilbook.llm.chunks import (
    ChunkCache,
    byte_level_alphabet,
    to_token_id_array,
    encode_with_cache,
)

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_FAST_PATH_CHUNK_LENGTH = 100
_MAX_FAST_PATH_CHAR = "\N{CYRILLIC SMALL LETTER HA WITH STROKE}"


def validate_bpe_tokenizer(tokenizer_json: str) -> None:
    """Raise ``ValueError`` unless the tokenizer supports per-chunk, rank-based encoding."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    has_standard_split = (
        pre_tokenizer.get("use_regex") and not pre_tokenizer["add_prefix_space"]
    )
    if model["type"] != "BPE" or spec["normalizer"] or not has_standard_split:
        raise ValueError(
            "the tokenizer is not a byte-level BPE that leaves the text as it is"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")


def build_text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.LargeStringArray], pa.ListArray]:
    """Build an encoder that returns the same ids as ``tokenizers``, without adding special tokens.

    Short words in European scripts use ``tiktoken`` with the same vocabulary, which is several
    times faster on single words. The two libraries can differ only on chunks outside this fast path.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_first_chars = {token[0] for token in special_tokens}
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_level_alphabet())}
    ranks = {
        token.translate(char_to_byte).encode("latin-1"): rank
        for token, rank in tokenizer.get_vocab().items()
        if token not in special_tokens
    }
    fast_encoder = tiktoken.Encoding(
        "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(chunk: str) -> list[int]:
        is_supported = chunk.isascii() or max(chunk) <= _MAX_FAST_PATH_CHAR
        if (
            is_supported
            and len(chunk) <= _MAX_FAST_PATH_CHUNK_LENGTH
            and special_first_chars.isdisjoint(chunk)
        ):
            return fast_encoder.encode_ordinary(chunk)
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    cache = ChunkCache(
        lambda chunks: to_token_id_array([encode(chunk) for chunk in chunks])
    )
    return lambda texts: encode_with_cache(texts, cache, before=b" \n")
