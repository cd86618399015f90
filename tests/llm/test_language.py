"""Tests for language identification, using held-out documents and a reference implementation."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from perilbook.llm import queries
from perilbook.llm.language import (
    identify_languages,
    filter_by_language_fit,
    train_language_model,
)
from perilbook.llm.sampling import sample_by_class
from tests.llm.samples import (
    AWKWARD_TEXTS,
    FOREIGN_TEXTS,
    SYLLABLES,
    documents,
    get_executed_plan,
    generate_prose,
    read_column_mapping,
)

RNG = random.Random(3)
TRAINING_DATA = [
    (generate_prose(RNG, 60, language), language)
    for language in SYLLABLES
    for _ in range(10)
]


def train(spark, examples):
    texts, languages = zip(*examples)
    return train_language_model(documents(spark, texts, lang=languages))


def predict(spark, model, texts):
    docs = documents(spark, texts, lang_pred=list(range(len(texts))))
    rows = sorted(identify_languages(docs, model).collect())
    return [(row.lang_pred, row.lang_score) for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    return train(
        spark,
        [*TRAINING_DATA, *TRAINING_DATA[:5], (None, "north"), ("unlabelled", None)],
    )


def features(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def test_scores_match_reference_ngram_backoff(spark, model):
    counts = {
        size: {language: Counter() for language in SYLLABLES}
        for size in (0, 5, 4, 3, 2, 1)
    }
    for text, language in TRAINING_DATA:
        for word in text.replace(".", "").split():
            for size in counts:
                counts[size][language].update(features(word, size))

    def score_word(word, language):
        for size, tables in counts.items():
            unseen_prob = 0.5 / max(table.total() for table in tables.values())
            freqs = tables[language]
            if known := [
                x for x in features(word, size) if any(x in t for t in tables.values())
            ]:
                return sum(
                    math.log(freqs[x] / freqs.total() or unseen_prob) for x in known
                ) / len(known)
        return 0

    rng = random.Random(4)
    language_pairs = product(SYLLABLES, repeat=2)
    texts = [
        f"{generate_prose(rng, 3, a)} kazéxq qq {generate_prose(rng, 2, b)}"
        for a, b in language_pairs
    ]
    for text, (language, score) in zip(texts, predict(spark, model, texts)):
        words = text.replace(".", "").split()
        likelihoods = {
            name: math.exp(sum(score_word(word, name) for word in words) / len(words))
            for name in SYLLABLES
        }
        assert language == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[language] / sum(likelihoods.values()), rel=1e-4
        )


def test_classifies_unseen_words_and_scores_full_text(spark, model):
    rng = random.Random(5)
    long_text = (
        generate_prose(rng, 3000, "south") + " " + generate_prose(rng, 300_000, "east")
    )
    predictions = predict(
        spark, model, ["KAVENKKINENLOMI", "guadelñaçozéez", long_text]
    )
    assert [language for language, _ in predictions] == ["north", "south", "east"]


def test_handles_edge_case_texts(spark, model):
    texts = [*AWKWARD_TEXTS, "123 !? ́"]
    for text, (language, score) in zip(
        texts, predict(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_tie_resolves_to_first_language(spark, model):
    assert predict(spark, model, ["中文"]) == [("east", pytest.approx(1 / 3))]


def test_filter_keeps_rows_unchanged(spark, model):
    texts = [generate_prose(random.Random(6), 5), None, "42", "中文"]
    filtered_df = filter_by_language_fit(
        documents(spark, texts, lang_score=list("abcd")), model
    )
    assert filtered_df.collect() == [(0, texts[0], "a")]
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert predict(spark, model, []) == []
    untrained = train(spark, [("no label", None), (None, "north")])
    assert predict(spark, untrained, ["word", None]) == [("und", 0), ("und", 0)]


def test_sample_is_bounded_and_covers_every_label(spark):
    rng = random.Random(7)
    texts = [
        *(generate_prose(rng, 20) for _ in range(500)),
        *["one text"] * 5000,
        "rare",
    ]
    docs = documents(
        spark, texts, label=["common"] * 500 + ["copied"] * 5000 + ["rare"]
    )
    sizes = Counter()
    for text, label in sample_by_class(docs, 9000).collect():
        sizes[label] += len(text)
    assert (sizes["copied"], sizes["rare"]) == (8, 4)
    assert 3000 <= sizes["common"] < 3000 + max(map(len, texts))


@pytest.mark.parametrize(
    "learned", [["de"], ["en", "fr"], ["de", "en", "es", "fr"]], ids=len
)
def test_filter_drops_unknown_languages_for_any_number_of_trained_languages(
    spark, corpus, learned
):
    docs = queries.read_table(spark, corpus, "documents")
    docs = docs.where(docs.lang.isin(learned))
    model = train_language_model(docs.where("doc_id % 2 = 0"))
    test_df = docs.where("doc_id % 2 = 1")
    assert (
        filter_by_language_fit(documents(spark, FOREIGN_TEXTS), model).collect() == []
    )
    assert filter_by_language_fit(test_df, model).count() >= 0.99 * test_df.count()


def test_held_out_accuracy_on_corpus_without_label_leakage(spark, corpus, tmp_path):
    true_labels, texts = (
        read_column_mapping(corpus, "documents", "doc_id", name)
        for name in ("lang", "text")
    )
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    # Give held-out rows a fake language, which would be predicted if they leaked into training.
    labels = [
        "xx" if doc_id in held_out else language
        for doc_id, language in true_labels.items()
    ]
    table = pa.table(
        {"doc_id": list(true_labels), "text": list(texts.values()), "lang": labels}
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert "xx" not in {row.lang_pred for row in rows}
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    correct = [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
    assert len(correct) > 200
    assert sum(correct) >= 0.98 * len(correct)
