"""Tests for training the toxicity model on document labels and attributing scores to sentences."""

import math
import random
import re
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from perilbook.llm import queries
from perilbook.llm.noisy_or import Bags, log_likelihood
from perilbook.llm.toxicity import (
    drop_toxic,
    sample_labelled_texts,
    score_toxicity,
    train_toxicity_model,
)
from perilbook.llm.words import SubstringHasher
from tests.llm.samples import (
    AWKWARD_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
    read_column_mapping,
)

# Made-up words that stand in for insults. The last three share a stem.
INSULTS = ["grux", "blarf", "wozzle", "dreckish", "dreckard", "dreckery"]


def example(rng, toxic):
    words = generate_prose(rng, rng.randint(20, 150)).split()
    for insult in rng.choices(INSULTS, k=3 * toxic):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words), toxic


def train(spark, examples):
    texts = [text for text, _ in examples]
    labels = [label for _, label in examples]
    return train_toxicity_model(
        documents(spark, texts, toxic=pa.array(labels, pa.int32()))
    )


def score(spark, model, texts):
    docs = documents(
        spark, texts, toxicity=pa.array(["stale"] * len(texts), pa.string())
    )
    return sorted(score_toxicity(docs, model).collect())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    examples = [example(rng, int(i % 6 == 0)) for i in range(600)]
    base_text = f"{generate_prose(rng, 300)} The harmless quince. You grux."
    near_duplicates = [(f"{base_text} {generate_prose(rng, 1)}", 1) for _ in range(40)]
    return train(
        spark,
        [*examples, *near_duplicates, (None, 1), ("", 1), ("123", 1), ("grux", None)],
    )


def test_classifies_unseen_documents_accurately(spark, model):
    rng = random.Random(9)
    examples = [example(rng, i % 2) for i in range(200)]
    rows = score(spark, model, [text for text, _ in examples])
    is_correct = [
        (row.toxicity >= 0.7) == toxic for row, (_, toxic) in zip(rows, examples)
    ]
    assert sum(is_correct) >= 196


def test_learns_all_insults_without_overfitting_to_near_duplicates(spark, model):
    rows = score(spark, model, [*INSULTS, "DRECKLING", "The harmless quince."])
    assert [row.toxicity >= 0.7 for row in rows] == [True] * 7 + [False]


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = "Café \U0001f600 ka. Lo grux mi! Tu 3.5 ven\n  Sa, blarf\nJo kki."
    (row,) = score(spark, model, [text])
    flagged_sentences = [text[start:end] for start, end, _ in row.toxic_sentences]
    assert flagged_sentences == ["Lo grux mi!", "Sa, blarf"]
    clean_prob = math.prod(1 - sentence.score for sentence in row.toxic_sentences)
    assert row.toxicity == pytest.approx(1 - clean_prob)


def test_scores_match_reference_noisy_or_over_word_stem_and_context_features(
    spark, model
):
    def hash_prefix(word, size):
        return int(SubstringHasher(pa.array([word])).keys(np.array([0]), 0, size)[0])

    weights = dict(zip(model.keys.tolist(), model.weights))
    rng = random.Random(10)
    texts = [example(rng, 1)[0] for _ in range(20)] + [
        "Grux blarf! Ka dreckling. grux",
        "ka",
    ]
    for text, row in zip(texts, score(spark, model, texts)):
        clean_prob = 1
        for words in filter(None, map(str.split, re.split("[.!]", text.lower()))):
            logit = model.bias
            for index, word in enumerate(words):
                stems = [
                    hash_prefix(word, size + 1) for size in range(3, min(len(word), 9))
                ]
                if markers := [
                    k
                    for k in [hash_prefix(word, len(word) + 2), *stems]
                    if k in model.markers
                ]:
                    neighbours = words[:index][-1:] + words[index + 1 :][:1]
                    context = [
                        ~hash_prefix(other, len(other) + 2) for other in neighbours
                    ]
                    logit += sum(weights.get(k, 0) for k in markers + context)
            clean_prob /= 1 + math.exp(logit)
        assert row.toxicity == pytest.approx(1 - clean_prob)


def test_log_likelihood_and_gradient_match_reference():
    rng = np.random.default_rng(11)
    counts = rng.integers(0, 3, (12, 3))
    bag_ids = rng.integers(0, 5, 12)
    labels = np.array([True, False, True, False, False])
    featureless_counts = np.array([0, 4, 9, 0, 1])
    bags = Bags(
        labels, featureless_counts, bag_ids, *np.nonzero(counts), counts[counts > 0]
    )

    def reference_log_likelihood(bias, *weights):
        total = 0
        for bag, label in enumerate(labels):
            logits = [bias] * featureless_counts[bag] + [
                bias + row @ weights for row in counts[bag_ids == bag]
            ]
            clean_prob = 0.999 * math.prod(
                1 / (1 + math.exp(logit)) for logit in logits
            )
            total += (
                math.log(1 - clean_prob)
                if label
                else 2.5 * 3 / 4 * math.log(clean_prob + 0.01)
            )
        return total

    params = np.array([-3, 1.5, -0.7, 0.4])
    value, gradient = log_likelihood(bags, params[0], params[1:])
    assert value == pytest.approx(reference_log_likelihood(*params))
    numerical_gradient = [
        (reference_log_likelihood(*(params + step)) - value) / 1e-7
        for step in 1e-7 * np.eye(4)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_benign_context_word_lowers_marker_score(spark):
    rng = random.Random(12)
    examples = [
        (f"{generate_prose(rng, 30)} Grux {generate_prose(rng, 30)}", 1)
        for _ in range(100)
    ]
    examples += [(generate_prose(rng, 60), 0) for _ in range(300)]
    benign_examples = [
        (f"{generate_prose(rng, 30)} Grux pie {generate_prose(rng, 30)}", 0)
        for _ in range(25)
    ]
    toxic, benign = score(
        spark, train(spark, examples + benign_examples), ["Grux mi.", "Grux pie."]
    )
    assert benign.toxicity < 0.3 < 0.7 < toxic.toxicity


def test_toxic_label_takes_precedence_and_null_labels_are_ignored(spark):
    label_rows = [
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (3, None),
        (3, 1),
        (None, 1),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    labelled_df = sample_labelled_texts(
        documents(spark, list("abcde"), toxic=list("vwxyz")), labels_df
    )
    assert sorted(labelled_df.collect()) == [(0, "a", 0), (1, "b", 1), (3, "d", 1)]


def test_long_documents_cause_no_false_positives_or_negatives(spark, model):
    long_text = "Ka lo mi. " * 300_000
    clean, toxic = score(spark, model, [long_text, long_text + "Grux."])
    assert clean.toxicity < 0.2 < 0.7 < toxic.toxicity
    assert toxic.toxic_sentences[0].start == len(long_text)


def test_edge_case_texts_are_not_toxic(spark, model):
    rows = score(spark, model, AWKWARD_TEXTS)
    assert [row.toxicity for row in rows[:4]] == [0, 0, 0, 0]
    assert all(0 < row.toxicity < 0.1 and not row.toxic_sentences for row in rows[4:])


def test_drop_toxic_preserves_clean_rows_without_shuffle(spark, model):
    docs = documents(
        spark, ["ka", "ka", None, "grux"], [1, 1, None, 2], toxicity=list("aabc")
    )
    filtered_df = drop_toxic(docs, model, 0.7)
    assert filtered_df.collect() == [(1, "ka", "a"), (1, "ka", "a"), (None, None, "b")]
    assert "Exchange" not in get_executed_plan(filtered_df)


@pytest.mark.parametrize("examples", [[], [("ka lo", 0)], [("ka lo", 1)]])
def test_insufficient_training_data_gives_near_zero_scores(spark, examples):
    model = train(spark, examples)
    assert score(spark, model, []) == []
    assert score(spark, model, ["ka lo"])[0].toxicity < 0.001


def test_corpus_held_out_accuracy_without_label_leakage(spark, corpus, tmp_path):
    true_labels = read_column_mapping(corpus, "labels", "doc_id", "toxic")
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    # Flip the held-out labels so that leaking them into training would fail the accuracy checks.
    labels = [
        1 - toxic if doc_id in held_out else toxic
        for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{corpus}/documents.parquet", tmp_path)

    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
    }
    assert (
        rows.keys() == read_column_mapping(corpus, "documents", "doc_id", "lang").keys()
    )
    assert {doc_id for doc_id in true_labels if rows[doc_id].held_out} == held_out
    toxic_preds, clean_preds = (
        [rows[i].predicted for i in held_out if true_labels[i] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.75 * len(toxic_preds)
    assert sum(clean_preds) <= 0.03 * len(clean_preds)
