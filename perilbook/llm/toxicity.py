"""Toxicity classifier that learns sentence scores from document labels (multiple-instance learning).

A logistic model predicts the probability that each sentence is toxic from its words and stems.
A document is toxic if any of its sentences is, so its score is their noisy-OR. Training maximises
the likelihood of the document labels under that model and needs no sentence-level labels.

A sparse fit first selects the markers: words and stems that indicate a toxic sentence. Gradient
ascent then refines their weights and the bias, and learns context weights for the adjacent words,
which can raise or lower the score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.llm.batches import lengths_to_offsets, expand_ranges, iter_text_batches
from perilbook.llm.noisy_or import (
    Bags,
    fit_noisy_or,
    hazard,
    probability,
    refine_noisy_or,
)
from perilbook.llm.sampling import sample_by_class, sample_rows
from perilbook.llm.words import SubstringHasher, Words, find_key_indices, map_characters
from perilbook.sources.workspace import materialize

SAMPLE_LABELS = 50_000
SAMPLE_BYTES = 32 << 20
STEM_LENGTHS = range(3, 9)

# Terminators end a sentence only when followed by whitespace; hard breaks always end one.
_SENTENCE_TERMINATORS = ".!?…"
_HARD_SENTENCE_BREAKS = "\n\r。！？।؟"
_OTHER, _STOP, _SPACE, _BREAK = range(4)

_LEAST_TOXIC_DOCS = 2
_LEAST_TOXIC_USES = 5
_LEAST_LIFT = 3
_SHINGLE_SIZE = 5

_PREDICTION_SCHEMA = (
    "toxicity double, toxic_sentences array<struct<start long, end long, score double>>"
)
_SENTENCE_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)

# Parallel arrays of sentence indices, feature keys and occurrence counts.
FeatureOccurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Sentences:
    """The sentences in a batch that contain at least one word.

    ``of_word`` maps each word to its sentence index. ``texts``, ``starts`` and ``ends`` hold each
    sentence's text index and its span within that text.
    """

    words: Words
    of_word: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        words = Words.of(texts)
        char_classes = map_characters(words.points, _classify_character, np.uint8)
        is_end = char_classes == _BREAK
        is_end[1:] |= (char_classes[1:] == _SPACE) & (char_classes[:-1] == _STOP)
        ends = np.flatnonzero(is_end)
        first_words = np.searchsorted(words.starts, np.append(0, ends))
        sizes = np.diff(first_words)
        first_words = first_words[:-1][sizes > 0]
        ends = ends[sizes > 0]
        sizes = sizes[sizes > 0]
        text_indices = words.texts[first_words]
        text_starts = words.text_starts[text_indices]
        word_to_sentence = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            words,
            word_to_sentence,
            text_indices,
            words.starts[first_words] - text_starts,
            ends - text_starts,
        )

    def markers(self, keys: np.ndarray) -> FeatureOccurrences:
        """Count occurrences per sentence of the words and stems with the given sorted ``keys``."""
        sentence_indices, key_indices, counts = _count_occurrences(
            self.words, self.of_word, keys
        )
        return sentence_indices, keys[key_indices], counts

    def markers_in_context(self, keys: np.ndarray) -> FeatureOccurrences:
        """Return marker occurrences plus the adjacent words in the same sentence.

        Context keys are bitwise-inverted to distinguish them from marker keys.
        """
        word_indices, key_indices, _ = _count_occurrences(
            self.words, np.arange(len(self.of_word)), keys
        )
        positions = np.unique(word_indices)
        centers = np.tile(positions, 2)
        neighbors = np.append(positions - 1, positions + 1)
        neighbors = neighbors[
            np.append(self.of_word, -1)[neighbors] == self.of_word[centers]
        ]
        _, context_keys = SubstringHasher(
            self.words.vocabulary.take(self.words.ids[neighbors])
        ).whole()
        sentence_indices = self.of_word[np.append(word_indices, neighbors)]
        return (
            sentence_indices,
            np.append(keys[key_indices], ~context_keys),
            np.ones(len(sentence_indices), np.int64),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level logistic model with ``weights`` for its ``markers`` and their context words.

    ``markers`` and ``keys`` are sorted in ascending order.
    """

    markers: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        """Return each text's score and its sentences that score at least ``sentence_threshold``."""
        sentences = _Sentences.of(texts)
        sentence_indices, keys, counts = sentences.markers_in_context(self.markers)
        logit_terms = (
            np.append(self.weights, 0)[find_key_indices(keys, self.keys)] * counts
        )
        hazards = hazard(
            self.bias + np.bincount(sentence_indices, logit_terms, len(sentences.texts))
        )
        scores = probability(hazards)
        is_toxic = scores >= sentence_threshold
        spans = [sentences.starts[is_toxic], sentences.ends[is_toxic], scores[is_toxic]]
        toxic_sentences = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(sentences.texts[is_toxic], minlength=len(texts))
            ),
            pa.StructArray.from_arrays(spans, fields=list(_SENTENCE_TYPE)),
        )
        toxicity = probability(np.bincount(sentences.texts, hazards, len(texts)))
        return pa.StructArray.from_arrays(
            [toxicity, toxic_sentences], ["toxicity", "toxic_sentences"]
        )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, sample_labels: int = SAMPLE_LABELS
) -> DataFrame:
    """Sample up to ``sample_labels`` documents per ``toxic`` class, joining ``text`` on ``doc_id``.

    Labels are sampled first and broadcast, so texts are never shuffled regardless of the number of
    labels. A document with multiple labels is toxic if any of them is toxic.
    """
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        sample_rows(doc_labels.where(F.col("toxic") == label), sample_labels)
        for label in (0, 1)
    )
    return docs.select("doc_id", "text").join(F.broadcast(clean.union(toxic)), "doc_id")


def train_toxicity_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit the sentence model to a sample of documents labelled 1 (toxic) or 0.

    Whole texts are sampled up to ``sample_bytes``, split evenly between the classes, plus at most
    one extra text per class. This bounds the training cost and the size of the model, which is sent
    to every task. Exact and near duplicates count once, and unlabelled rows are ignored. Without
    toxic examples, the model has no markers.
    """
    labelled = docs.select(text_col, F.col(label_col).cast("boolean")).toDF(
        "text", "label"
    )
    sample = materialize(_drop_near_duplicates(sample_by_class(labelled, sample_bytes)))
    candidates = _select_candidate_features(sample)
    keys, bags = _build_sentence_bags(
        sample, lambda sentences: sentences.markers(candidates)
    )
    sparse_weights = fit_noisy_or(bags, len(keys))
    markers = keys[sparse_weights > 0]
    marker_weights = sparse_weights[sparse_weights > 0]
    keys, bags = _build_sentence_bags(
        sample, lambda sentences: sentences.markers_in_context(markers)
    )
    bias, weights = refine_noisy_or(
        bags, np.append(marker_weights, 0)[find_key_indices(keys, markers)]
    )
    return ToxicityModel(markers, keys, weights, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences``, using only the text and without a shuffle.

    ``toxic_sentences`` lists sentences scoring at least ``sentence_threshold``, each with its
    ``score`` and span in code points: ``start`` is at its first word, and ``end`` is just past its
    terminator. Null texts and texts without words score 0. All rows are preserved, including
    duplicates, and empty input gives empty output. Texts are never truncated. Existing output
    columns are overwritten.
    """
    prediction = _predict_toxicity(text_col, model, sentence_threshold)
    return docs.withColumns(
        {name: prediction[name] for name in ("toxicity", "toxic_sentences")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, without adding columns."""
    return docs.where(
        _predict_toxicity(text_col, model, threshold)["toxicity"] < threshold
    )


def _predict_toxicity(
    text_col: str, model: ToxicityModel, sentence_threshold: float
) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(arrays):
            yield model.predict(texts, sentence_threshold)

    return predict(text_col)


def _classify_character(character: str) -> int:
    if character in _HARD_SENTENCE_BREAKS:
        return _BREAK
    return (
        _STOP
        if character in _SENTENCE_TERMINATORS
        else _SPACE if character.isspace() else _OTHER
    )


def _extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word IDs and feature keys for each whole word and each of its stems (prefixes).

    Stems are strictly shorter than their word, so a benign word does not lower the score of longer
    words that start with it.
    """
    hasher = SubstringHasher(vocabulary)
    features = [hasher.whole()]
    for length in STEM_LENGTHS:
        word_ids = np.flatnonzero(hasher.lengths > length + 2)
        features.append((word_ids, hasher.keys(word_ids, 0, length + 1)))
    return tuple(map(np.concatenate, zip(*features)))


def _count_occurrences(
    words: Words, group_ids: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count each of ``keys`` per group of words, returning group IDs, key indices and counts."""
    word_ids, word_keys = _extract_word_features(words.vocabulary)
    key_indices = find_key_indices(word_keys, keys)
    word_ids = word_ids[key_indices >= 0]
    key_indices = key_indices[key_indices >= 0]
    key_indices = key_indices[np.argsort(word_ids)]
    keys_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    word_indices, entries = expand_ranges(
        lengths_to_offsets(keys_per_word)[words.ids], keys_per_word[words.ids]
    )
    pairs, counts = np.unique(
        group_ids[word_indices] * len(keys) + key_indices[entries], return_counts=True
    )
    return (*np.divmod(pairs, max(len(keys), 1)), counts)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one text per shingle MinHash and label, so duplicates don't make their words look toxic."""

    @F.arrow_udf("long")
    def minhash(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(arrays):
            words = Words.of(texts)
            keys = SubstringHasher(words.vocabulary).whole()[1][words.ids]
            shingles = keys.copy()
            positions = np.arange(len(keys))
            last_words = np.searchsorted(words.texts, words.texts, "right") - 1
            for shift in range(1, _SHINGLE_SIZE):
                shingles = (
                    31 * shingles + keys[np.minimum(positions + shift, last_words)]
                )
            is_first = np.diff(words.texts, prepend=-1) > 0
            is_shingle_start = is_first | (positions + _SHINGLE_SIZE <= last_words + 1)
            min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
            np.minimum.at(
                min_hashes, words.texts[is_shingle_start], shingles[is_shingle_start]
            )
            yield pa.array(min_hashes)

    duplicate_groups = sample.withColumn("family", minhash("text")).groupBy(
        "family", "label"
    )
    return duplicate_groups.agg(F.min("text").alias("text")).drop("family")


def _iter_labelled_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        labels = np.asarray(batch["label"])
        for texts in iter_text_batches([batch["text"]]):
            yield texts, labels[: len(texts)]
            labels = labels[len(texts) :]


def _select_candidate_features(sample: DataFrame) -> np.ndarray:
    """Return the keys of words and stems several times more frequent in toxic than clean documents.

    Only these can be markers, since every sentence in a clean document is clean.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in _iter_labelled_batches(batches):
            words = Words.of(texts)
            keys = np.unique(_extract_word_features(words.vocabulary)[1])
            doc_indices, key_indices, counts = _count_occurrences(
                words, words.texts, keys
            )
            is_toxic = labels[doc_indices]
            toxic_df = np.bincount(key_indices[is_toxic], minlength=len(keys))
            clean_df = np.bincount(key_indices[~is_toxic], minlength=len(keys))
            toxic_occurrences = np.bincount(
                key_indices, counts * is_toxic, len(keys)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "key": keys,
                    "toxic": toxic_df,
                    "clean": clean_df,
                    "uses": toxic_occurrences,
                }
            )

    class_counts = dict(sample.groupBy("label").count().collect())
    toxic_doc_freq = F.col("toxic")
    clean_doc_freq = F.col("clean")
    candidates = (
        sample.mapInArrow(
            count_documents, "key long, toxic long, clean long, uses long"
        )
        .groupBy("key")
        .agg(*[F.sum(name).alias(name) for name in ("toxic", "clean", "uses")])
        .where(
            (toxic_doc_freq >= _LEAST_TOXIC_DOCS) & (F.col("uses") >= _LEAST_TOXIC_USES)
        )
        .where(
            toxic_doc_freq * class_counts.get(False, 0)
            >= _LEAST_LIFT * clean_doc_freq * class_counts.get(True, 0)
        )
    )
    return np.sort(candidates.select("key").toArrow()["key"].to_numpy())


def _build_sentence_bags(
    sample: DataFrame, extract_features: Callable[[_Sentences], FeatureOccurrences]
) -> tuple[np.ndarray, Bags]:
    """Return the observed feature keys and the sample as bags of sentences, featurized on executors."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in _iter_labelled_batches(batches):
            sentences = _Sentences.of(texts)
            sentence_indices, *feature_arrays = extract_features(sentences)
            marked, sizes = np.unique(sentence_indices, return_counts=True)
            entries = pa.StructArray.from_arrays(
                feature_arrays, ["feature", "count"]
            ).take(sentence_indices.argsort())
            feature_lists = pa.ListArray.from_arrays(lengths_to_offsets(sizes), entries)
            marked_per_text = np.bincount(sentences.texts[marked], minlength=len(texts))
            yield pa.record_batch(
                {
                    "label": labels,
                    "plain": np.bincount(sentences.texts, minlength=len(texts))
                    - marked_per_text,
                    "marked": pa.ListArray.from_arrays(
                        lengths_to_offsets(marked_per_text), feature_lists
                    ),
                }
            )

    schema = "label boolean, plain long, marked array<array<struct<feature long, count long>>>"
    docs = sample.mapInArrow(featurize, schema).toArrow()
    marked = docs["marked"].combine_chunks()
    sentences = marked.flatten()
    columns = [
        docs["label"],
        docs["plain"],
        *map(pc.list_parent_indices, (marked, sentences)),
    ]
    bags = Bags(*map(np.asarray, [*columns, *sentences.flatten().flatten()]))
    keys, feature_indices = np.unique(bags.features, return_inverse=True)
    return keys, replace(bags, features=feature_indices)
