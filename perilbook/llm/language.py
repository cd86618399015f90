"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

Implements the method of Jauhiainen, Lindén and Jauhiainen (2016). A word seen in any training
language is scored by its log frequency in each language. An out-of-vocabulary word gets the mean
score of its known n-grams, backing off from the longest size to shorter ones. A text's score is the
mean of its word scores.

The classifier always picks one of the trained languages. To detect text in none of them, the
fraction of its longest n-grams that are known is compared with the fraction expected for held-out
text in the predicted language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilbook.llm.batches import BATCH_BYTES, expand_ranges, iter_text_batches
from perilbook.llm.sampling import sample_by_class
from perilbook.llm.words import SubstringHasher, Words, find_key_indices

UNDETERMINED = "und"
SAMPLE_BYTES = 16 << 20
MAX_NGRAM_SIZE = 5
MIN_FIT = 0.5
_PREDICTION_COLUMNS = ("lang_pred", "lang_score", "lang_fit")
_WHOLE_WORD_NGRAM_SIZE = 0
# A batch holds one score per word and language, so reduce the batch size from this many languages.
_FEW_LANGUAGES_THRESHOLD = 32


@dataclass(frozen=True)
class _Frequencies:
    """Sparse table of per-language log frequencies for words, or for n-grams of one size.

    Entries ``offsets[i]`` to ``offsets[i + 1]`` belong to ``keys[i]``. ``gains`` holds each log
    frequency minus the default for unseen keys, so missing entries count as zero. ``coverage`` is
    the leave-one-out fraction of a language's occurrences with a known key, which estimates the
    coverage of new text (Good, 1953).
    """

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    coverage: np.ndarray

    @classmethod
    def from_counts(cls, counts: pa.Table, language_count: int) -> "_Frequencies":
        counts = counts.sort_by([("key", "ascending"), ("language", "ascending")])
        languages = counts["language"].to_numpy()
        occurrences = counts["count"].to_numpy()
        totals = np.bincount(languages, occurrences, language_count)
        coverage = (
            np.bincount(languages, occurrences * (occurrences > 1), language_count) + 1
        ) / (totals + 1)
        unseen_frequency = 0.5 / totals.max(initial=1)
        gains = np.log(occurrences / totals[languages] / unseen_frequency).astype(
            np.float32
        )
        keys, starts = np.unique(counts["key"].to_numpy(), return_index=True)
        return cls(keys, np.append(starts, len(counts)), languages, gains, coverage)

    def add_means(
        self, scores: np.ndarray, word_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean gain over its known keys to ``scores``; return the key counts."""
        key_indices = find_key_indices(keys, self.keys)
        word_ids = word_ids[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        known_counts = np.bincount(word_ids, minlength=scores.shape[1])
        starts = self.offsets[key_indices]
        match_indices, entries = expand_ranges(
            starts, self.offsets[key_indices + 1] - starts
        )
        word_ids = word_ids[match_indices]
        np.add.at(
            scores,
            (self.languages[entries], word_ids),
            self.gains[entries] / known_counts[word_ids],
        )
        return known_counts


@dataclass(frozen=True)
class LanguageModel:
    """Trained ``languages`` and frequency tables indexed by n-gram size, with whole words at 0."""

    languages: tuple[str, ...]
    frequencies: tuple[_Frequencies, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its normalized likelihood and its fit."""
        best, (score, fit) = np.zeros(len(texts), int), np.zeros((2, len(texts)))
        if self.languages:
            means, known_fraction = self._measure(texts)
            best = means.argmax(axis=0)
            score = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
            fit = np.minimum(known_fraction / self.frequencies[-1].coverage[best], 1)
        no_letter = [not any(map(str.isalpha, text)) for text in texts.to_pylist()]
        best[no_letter], score[no_letter], fit[no_letter] = len(self.languages), 0, 0
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score), pa.array(fit)], _PREDICTION_COLUMNS
        )

    def _measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean score per language and known fraction of its longest n-grams."""
        words = Words.of(texts)
        hasher = SubstringHasher(words.vocabulary)
        max_ngram_size = len(self.frequencies) - 1
        scores = np.zeros((len(self.languages), len(words.vocabulary)))
        is_scored = (
            self.frequencies[_WHOLE_WORD_NGRAM_SIZE].add_means(scores, *hasher.whole())
            > 0
        )
        ngram_counts = np.maximum(hasher.lengths - max_ngram_size + 1, 1)
        known_counts = ngram_counts * is_scored
        for size in range(max_ngram_size, 0, -1):
            ngrams = hasher.ngrams(np.flatnonzero(~is_scored), size)
            match_counts = self.frequencies[size].add_means(scores, *ngrams)
            known_counts += match_counts * (size == max_ngram_size)
            is_scored |= match_counts > 0

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.texts, word_values[words.ids], len(texts))

        word_counts = np.maximum(np.bincount(words.texts, minlength=len(texts)), 1)
        known_fraction = sum_per_text(known_counts) / np.maximum(
            sum_per_text(ngram_counts), 1
        )
        return np.array(list(map(sum_per_text, scores))) / word_counts, known_fraction


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_bytes: int = SAMPLE_BYTES,
    max_ngram_size: int = MAX_NGRAM_SIZE,
) -> LanguageModel:
    """Train a model from the word and n-gram counts of a sample of labelled texts.

    The sample contains whole texts: ``sample_bytes`` in total, split equally among the languages,
    plus at most one extra text per language. This bounds the size of the model, which is sent to
    every task. Duplicate texts count once. Without labelled text, the model has no languages.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for texts in iter_text_batches(
                    [batch["text"].filter(pc.equal(batch["label"], label))]
                ):
                    for counts in _count_features(texts, max_ngram_size):
                        yield counts.append_column(
                            "label", pa.repeat(label, len(counts))
                        )

    labelled_df = docs.select(text_col, F.col(lang_col).cast("string")).toDF(
        "text", "label"
    )
    counts = (
        sample_by_class(labelled_df, sample_bytes)
        .mapInArrow(count_features, "size byte, key long, count long, label string")
        .groupBy("size", "key", "label")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["label"].unique().sort()
    counts = counts.append_column("language", pc.index_in(counts["label"], languages))
    counts_by_size = (
        counts.filter(pc.field("size") == size) for size in range(max_ngram_size + 1)
    )
    frequencies = tuple(
        _Frequencies.from_counts(table, len(languages)) for table in counts_by_size
    )
    return LanguageModel(tuple(languages.to_pylist()), frequencies)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_fit`` using only the text, without a shuffle.

    The score is the predicted language's normalized likelihood for an average word: near 1 for
    monolingual text, and as low as one over the number of languages for mixed text. The fit is near
    1 for text typical of the predicted language, and near 0 for text in no trained language.

    Null texts and texts without letters get ``und`` and zeros, as do all texts if the model has no
    languages. Ties go to the language that sorts first. All rows are preserved, including
    duplicates, and empty input gives empty output. Texts are never truncated. Existing columns with
    any of the three output names are overwritten.
    """
    prediction = _predict_language(text_col, model)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_COLUMNS})


def filter_by_language_fit(
    docs: DataFrame,
    model: LanguageModel,
    min_fit: float = MIN_FIT,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose fit from ``identify_languages`` exceeds ``min_fit``."""
    return docs.where(_predict_language(text_col, model)["lang_fit"] > min_fit)


def _predict_language(text_col: str, model: LanguageModel) -> Column:
    batch_bytes = BATCH_BYTES // (1 + len(model.languages) // _FEW_LANGUAGES_THRESHOLD)

    @F.arrow_udf("lang_pred string, lang_score double, lang_fit double")
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.predict, iter_text_batches(arrays, batch_bytes))

    return predict(text_col)


def _count_features(texts: pa.Array, max_ngram_size: int) -> Iterator[pa.RecordBatch]:
    words = Words.of(texts)
    hasher = SubstringHasher(words.vocabulary)
    word_counts = np.bincount(words.ids)
    all_word_ids, word_keys = hasher.whole()
    for size in range(max_ngram_size + 1):
        word_ids, keys = (
            hasher.ngrams(all_word_ids, size) if size else (all_word_ids, word_keys)
        )
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(key_indices, word_counts[word_ids]).astype(np.int64)
        sizes = np.full(len(unique_keys), size, np.int8)
        yield pa.record_batch({"size": sizes, "key": unique_keys, "count": counts})
