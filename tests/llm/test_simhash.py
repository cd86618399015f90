"""Check SimHash groups against a brute-force pairwise comparison of reference fingerprints."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from perilbook.llm import components as linking
from perilbook.llm import queries
from perilbook.llm.pigeonring import Ring, find_close_pairs, find_hamming_links
from perilbook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from perilbook.operators.bloom import DEFAULT_WORDS, WORDS_CONFIG_KEY
from tests.llm.samples import (
    AWKWARD_TEXTS,
    connected_components,
    documents,
    get_executed_plan,
    generate_prose,
    read_column_mapping,
)
from tests.plans import get_executed_steps

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def group_by_hamming_distance(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    return connected_components(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def test_groups_match_reference_for_edge_cases_and_successive_edits(spark):
    rng = random.Random(10)
    words = generate_prose(rng, 400).split()
    edited_texts = []
    for _ in range(40):
        words[rng.randrange(len(words))] = "Changed"
        edited_texts.append(" ".join(words))
    texts = [
        *AWKWARD_TEXTS,
        "two words",
        "TWO\twords",
        "one tie of four",
        "a b c " * 30_000,
    ]
    texts += edited_texts
    rows = sorted(
        find_near_duplicate_groups(documents(spark, texts, fingerprint=texts)).collect()
    )
    expected = list(map(fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == group_by_hamming_distance(expected)


def test_corpus_groups_match_reference(spark, corpus):
    texts = read_column_mapping(corpus, "documents", "doc_id", "text")
    ids = sorted(texts)
    expected = [fingerprint(texts[doc_id]) for doc_id in ids]
    assert sorted(queries.simhash_groups(spark, corpus).collect()) == [
        (doc_id, f"{value:016x}", ids[root_index])
        for doc_id, value, root_index in zip(
            ids, expected, group_by_hamming_distance(expected)
        )
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_key_masks_and_chain_filters_have_no_false_negatives(distance):
    ring = Ring(distance)
    bit_sets = (
        bits for size in range(distance + 1) for bits in combinations(range(64), size)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    )
    found = np.zeros(len(differences), bool)
    for start in range(len(ring.segments)):
        key_matches = [
            differences & (mask % 2**64) == 0 for mask in ring.key_masks(start)
        ]
        within_limit = [
            np.bitwise_count(differences & (b % 2**64)) <= n
            for b, n in ring.chains(start)
        ]
        found |= np.any(key_matches, axis=0) & np.all(within_limit, axis=0)
    assert found.all()


def test_prunes_candidate_exceeding_chain_threshold():
    chains = Ring(3).chains(0)
    assert [threshold for _, threshold in chains] == [0, 0, 1, 1, 1, 2, 2, 3]
    for difference, should_match in ((0b11 << 16, False), (1 << 16 | 1 << 40, True)):
        ((left_indices, _),) = find_close_pairs(
            np.zeros(2), np.array([0, difference]), chains
        )
        assert len(left_indices) == should_match


def test_splitting_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 500)
    rng = random.Random(11)
    centre = rng.getrandbits(64) | 1 << 63
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(1200)
    }
    values = np.array(
        sorted(cluster | {rng.getrandbits(64) for _ in range(300)}), np.uint64
    )
    df = spark.createDataFrame(pa.table({"fingerprint": values.view(np.int64)}))
    component_ids = dict(
        linking.linked_groups(find_hamming_links(df, 3, bucket_rows=40)).collect()
    )
    labels = [
        component_ids.get(value, value) for value in values.view(np.int64).tolist()
    ]
    assert len(component_ids) > 100
    assert [labels.index(label) for label in labels] == group_by_hamming_distance(
        values
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(12)
    a, b, c, d = (generate_prose(rng, 50) for _ in range(4))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (6, a.upper()),
        (5, b),
        (None, c),
        (None, c),
        (9, d),
        (5, d),
    ]
    rows += [(8, None), (7, "")]
    ids, texts = zip(*rows)
    extra_columns = {
        name: ["x"] * len(rows) for name in ("row", "copy", "component_id", "a.b")
    }
    docs = documents(spark, texts, ids, **extra_columns)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.text, row.doc_id) for row in deduplicated_df.collect()
    ) == sorted([(a, 5), (b, 5), (c, None), (d, 5), ("", 7)])


def test_texts_are_shuffled_once_when_bloom_filter_is_over_capacity(
    spark, corpus, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", WORDS_CONFIG_KEY: "1"})
    plan = get_executed_plan(
        drop_near_duplicates(queries.read_table(spark, corpus, "documents"))
    )
    assert plan.partition("FileScan")[0].count("Exchange") == 1
    assert "Broadcast" not in plan


@pytest.mark.parametrize("words, most_moved", [(DEFAULT_WORDS, 0.12), (8, 0.4), (1, 1)])
def test_bloom_filter_limits_shuffled_rows_without_changing_results(
    spark, corpus, settings, words, most_moved
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", WORDS_CONFIG_KEY: str(words)}
    )
    docs = queries.read_table(spark, corpus, "documents")
    expected_ids = {
        row.component_id for row in find_near_duplicate_groups(docs).collect()
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        expected_ids
    )
    scans = [
        step
        for step in get_executed_steps(deduplicated_df)
        if "documents.parquet" in step.text
    ]
    shuffles = [
        step for scan in scans for step in scan.consumers if step.name == "Exchange"
    ]
    shuffled_records = sum(step.metric("shuffleRecordsWritten") for step in shuffles)
    assert 0 < shuffled_records <= most_moved * docs.count()


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
