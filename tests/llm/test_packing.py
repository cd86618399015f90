"""Tests that sequence packing preserves every token, respects capacity, and is near-optimal."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from perilbook.llm import queries
from perilbook.llm.chunks import read_tokenizer
from perilbook.llm.packing import assemble_sequences, pack_documents
from perilbook.llm.packing_plan import (
    best_fit_decreasing,
    find_best_patterns,
    plan_sequences,
    solve_configuration_lp,
)
from tests.llm.samples import AWKWARD_TEXTS, documents, read_column_mapping


def expected_pieces(docs, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.PACKING_TOKENIZER).decode())
    pieces = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
            pieces[doc_id, piece_index, start, end - start, checksum] += 1
    return pieces


def sequence_lengths(rows):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def test_packs_edge_case_and_duplicate_rows(spark):
    texts = [*AWKWARD_TEXTS, *["the same row"] * 300]
    ids = [None, *range(1, len(AWKWARD_TEXTS)), *[99] * 300]
    docs = documents(spark, texts, ids, length=ids, offset=ids)
    packed = pack_documents(docs, queries.PACKING_TOKENIZER, end_id=2, capacity=32)
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == expected_pieces(zip(ids, texts), 32)
    assert max(sequence_lengths(rows)) == 32

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[row.offset : row.offset + row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), queries.PACKING_TOKENIZER, 2).collect()
        == []
    )


def test_corpus_sequence_count_is_near_lower_bound(spark, corpus):
    rows = queries.packed_sequences(spark, corpus).collect()
    texts = read_column_mapping(corpus, "documents", "doc_id", "text")
    assert Counter(row[:5] for row in rows) == expected_pieces(texts.items(), 1024)
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 1024
    assert len(lengths) <= sum(lengths) / 1024 + 2


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**12) | st.integers(1, 5)))
def test_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, num_sequences in plan_sequences(histogram, 24).items():
        assert 0 < sum(pattern) <= 24
        for length in pattern:
            packed_counts[length] += num_sequences
    assert packed_counts == histogram


def test_linear_program_solves_best_fit_worst_case():
    """On the classic worst case, best-fit decreasing uses 11 sequences for every 9 in the optimum."""
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert best_fit_decreasing(histogram, 100, {}).total() == 11_000
    assert sum(solve_configuration_lp(histogram, 100).values()) == pytest.approx(
        9000, rel=0.005
    )
    assert plan_sequences(histogram, 100).total() <= 9020


def test_pricing_matches_brute_force():
    rng = random.Random(2)
    lengths = np.array([3, 5, 7, 11, 16])
    for _ in range(20):
        prices = np.array([rng.random() * length for length in lengths])
        price_by_length = dict(zip(lengths, prices))
        for longest, pattern in enumerate(
            find_best_patterns(lengths, np.full(5, 3), prices, 30)
        ):
            candidates = np.array(list(product(range(4), repeat=longest + 1)))
            feasible = candidates[
                candidates @ lengths[: longest + 1] <= 30 - lengths[longest]
            ]
            best_price = prices[longest] + (feasible @ prices[: longest + 1]).max()
            assert sum(map(price_by_length.get, pattern)) == pytest.approx(best_price)
