"""Check token counts, SentencePiece ids and BPE ids against the reference tokenizer libraries."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from perilbook.llm import queries
from perilbook.llm.batches import iter_text_batches
from perilbook.llm.byte_pairs import validate_bpe_tokenizer, build_text_encoder
from perilbook.llm.chunks import ChunkCache, split_into_chunks, read_tokenizer
from perilbook.llm.sentence_pieces import (
    decode_ids,
    encode_texts,
    encode_frequent_chunks,
)
from perilbook.llm.token_counts import count_tokens, count_bpe_tokens
from tests.llm.samples import (
    AWKWARD_TEXTS,
    documents,
    get_executed_plan,
    read_column_mapping,
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name).decode())


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=read_tokenizer(queries.SENTENCEPIECE_MODEL)
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return edge-case texts, a text covering every code point below U+0600, and random strings."""
    rng = random.Random(1)
    parts = [*"ab AB   \n\n\t\r.,'1é ▁中", "'s", "the", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500)
    ]
    all_chars_text = "".join(
        f"a{chr(code)}b {chr(code)} 1{chr(code)}! " for code in range(0x600)
    )
    return [*AWKWARD_TEXTS, all_chars_text, *random_texts]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_token_counts_match_reference(spark, texts, name):
    tokenizer = load_reference_tokenizer(name)
    docs = documents(spark, texts, n_tokens=["stale"] * len(texts))
    counts_df = count_tokens(docs, name)
    assert counts_df.columns == ["doc_id", "text", "n_tokens", "n_bytes"]
    assert "Exchange" not in get_executed_plan(counts_df)
    assert [(row.n_bytes, row.n_tokens) for row in sorted(counts_df.collect())] == [
        (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for text in (text or "" for text in texts)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.randoms())
def test_heap_based_bpe_matches_naive_merging(symbols, rng):
    ranks = [{} for _ in range(20)]
    merged_ids = list(range(3, 20))
    for rank, merged_id in enumerate(merged_ids):
        ranks[rng.randrange(merged_id)].setdefault(rng.randrange(merged_id), rank)
    word = list(symbols)
    while pairs := [
        (ranks[a][b], index)
        for index, (a, b) in enumerate(zip(word, word[1:]))
        if b in ranks[a]
    ]:
        rank, index = min(pairs)
        word[index : index + 2] = [merged_ids[rank]]
    assert count_bpe_tokens(symbols, ranks, merged_ids) == len(word)


def test_bpe_ids_match_reference(texts):
    tokenizer = load_reference_tokenizer(queries.PACKING_TOKENIZER)
    encode = build_text_encoder(read_tokenizer(queries.PACKING_TOKENIZER).decode())
    batches = iter_text_batches([pa.array(texts)], max_bytes=2000)
    assert [ids for batch in batches for ids in encode(batch).to_pylist()] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_rejects_normalising_tokenizer_for_packing():
    with pytest.raises(ValueError, match="leaves the text as it is"):
        validate_bpe_tokenizer(read_tokenizer(queries.COUNTING_TOKENIZER).decode())


@pytest.mark.parametrize("table_bytes", [0, 1 << 20])
def test_sentencepiece_matches_reference_regardless_of_shared_table_size(
    spark, processor, texts, table_bytes
):
    docs = documents(spark, texts, decoded=list(range(len(texts))))
    encoded_df = encode_texts(
        docs,
        queries.SENTENCEPIECE_MODEL,
        with_decoded=True,
        shared_table_bytes=table_bytes,
    )
    expected = processor.encode([text or "" for text in texts])
    rows = sorted(encoded_df.collect())
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [processor.decode(ids) for ids in expected]
    assert "Exchange" not in get_executed_plan(encoded_df)


def test_shared_table_contains_each_frequent_chunk_once(spark, processor):
    docs = documents(spark, ["one two", "one  three", "one two four"])
    texts_df = docs.repartitionByRange(3, "doc_id").select("text")
    model = read_tokenizer(queries.SENTENCEPIECE_MODEL)
    assert sorted(
        map(tuple, encode_frequent_chunks(texts_df, model, 1000).collect())
    ) == [
        (" one", processor.encode("one")),
        (" two", processor.encode("two")),
    ]
    assert [
        row.chunk for row in encode_frequent_chunks(texts_df, model, 30).collect()
    ] == [" one"]


def test_decode_ids_handles_nulls_and_control_tokens(spark, processor):
    ids = processor.encode("Grüße \U0001f600")
    rows = [(0, ids), (1, None), (2, []), (3, [1, None, *ids, 2])]
    df = spark.createDataFrame(rows, "n int, ids array<long>")
    decoded_df = decode_ids(df, queries.SENTENCEPIECE_MODEL)
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        "Grüße \U0001f600",
        "",
        "",
        "Grüße \U0001f600",
    ]


def test_chunk_cache_computes_each_chunk_once_until_full():
    cache_misses = []

    def compute_lengths(chunks):
        cache_misses.extend(chunks)
        return pa.array(map(len, chunks), pa.int32())

    chunks, offsets = split_into_chunks(
        pa.array(["a bb  a bb", "", "a"], pa.large_string()), b" "
    )
    assert offsets.tolist() == [0, 4, 4, 5]
    for max_bytes, misses_per_chunk in ((1000, 1), (0, 2)):
        cache_misses.clear()
        cache = ChunkCache(compute_lengths, max_bytes=max_bytes)
        assert (
            cache.lookup(chunks)
            == cache.lookup(chunks)
            == pa.array([1, 3, 3, 3, 1], pa.int32())
        )
        assert cache_misses == ["a", " bb", "  a"] * misses_per_chunk


@pytest.mark.parametrize(
    "texts", [[], [None], ["", ""]], ids=["no rows", "null", "empty"]
)
def test_null_or_empty_input_produces_no_tokens(spark, texts):
    docs = documents(spark, texts, ids=[None] * len(texts))
    count_rows = count_tokens(docs, queries.COUNTING_TOKENIZER).collect()
    encoded_rows = encode_texts(docs, queries.SENTENCEPIECE_MODEL).collect()
    assert [row.n_tokens for row in count_rows] == [0] * len(texts)
    assert [row.ids for row in encoded_rows] == [[]] * len(texts)


def test_corpus_token_counts_match_reference(spark, corpus):
    tokenizer = load_reference_tokenizer(queries.COUNTING_TOKENIZER)
    expected = []
    for doc_id, text in read_column_mapping(
        corpus, "documents", "doc_id", "text"
    ).items():
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert sorted(queries.token_counts(spark, corpus).collect()) == sorted(expected)


def test_corpus_sentencepiece_digests_match_reference(spark, corpus, processor):
    expected = []
    for doc_id, text in read_column_mapping(
        corpus, "documents", "doc_id", "text"
    ).items():
        ids = processor.encode(text)
        hash_inputs = (",".join(map(str, ids)), processor.decode(ids))
        expected.append(
            (doc_id, len(ids), *[sha256(x.encode()).hexdigest() for x in hash_inputs])
        )
    assert sorted(queries.sentencepiece_digests(spark, corpus).collect()) == sorted(
        expected
    )
