"""Detect and mask personal data using weak supervision.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation estimates
each labeler's reliability from their agreement, which converts the votes into soft labels. A
classifier over a span's votes, shape, words and context is trained on those labels, so it also
generalises to spans that no labeler covers.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from perilbook.llm.batches import iter_text_batches
from perilbook.llm.sampling import sample_by_stratum
from perilbook.llm.span_candidates import HIGH_CONFIDENCE_FINDERS, Span, find_spans
from perilbook.llm.span_labelers import LABELING_FUNCTIONS, Labeler
from perilbook.llm.weak_supervision import (
    estimate_reliabilities,
    fit_soft_labels,
    compute_log_odds,
    logistic,
)
from perilbook.llm.words import find_key_indices
from perilbook.sources.workspace import materialize

SAMPLE_SPANS = 24_000
MIN_PROBABILITY = 0.5

# When all labelers abstain, the candidate is probably negative but gets a low training weight.
_ABSTAIN_WEIGHT = 0.1
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        [
            *_SPAN_FIELDS,
            ("voters", pa.list_(pa.int32())),
            ("features", pa.list_(pa.int64())),
        ]
    )
)
_SPANS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("probability", pa.float64())]))


@dataclass(frozen=True)
class SpanModel:
    """The ``labelers`` with their ``reliabilities``, and the classifier's feature ``weights``."""

    labelers: Sequence[Labeler]
    reliabilities: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def choose(
        self, candidates: pa.ListArray, min_probability: float
    ) -> list[list[dict]]:
        """Select each text's high-confidence spans and non-overlapping spans over the threshold."""
        flattened = candidates.flatten()
        span_indices, features = _add_vote_features(
            flattened.field("features"), flattened.field("voters")
        )
        weights = np.append(self.weights, 0)[find_key_indices(features, self.features)]
        vote_log_odds = compute_log_odds(
            _build_vote_matrix(flattened.field("voters"), self.labelers),
            self.reliabilities,
        )
        probabilities = logistic(
            vote_log_odds + np.bincount(span_indices, weights, len(flattened))
        )
        probabilities[
            np.asarray(
                pc.is_in(flattened.field("kind"), pa.array(HIGH_CONFIDENCE_FINDERS))
            )
        ] = 1
        columns = [
            *(flattened.field(name) for name, _ in _SPAN_FIELDS),
            pa.array(probabilities),
        ]
        is_selected = (probabilities > min_probability) | (probabilities == 1)
        spans = pa.StructArray.from_arrays(columns, type=_SPANS_TYPE.value_type).filter(
            is_selected
        )
        spans_by_text = [[] for _ in range(len(candidates))]
        for text_index, span in zip(
            _list_parent_indices(candidates)[is_selected], spans.to_pylist()
        ):
            spans_by_text[text_index].append(span)
        return list(map(_drop_overlapping_spans, spans_by_text))


def find_personal_data(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELING_FUNCTIONS,
    min_probability: float = MIN_PROBABILITY,
    sample_spans: int = SAMPLE_SPANS,
) -> DataFrame:
    """Detect personal data in ``(doc_id, text)`` rows.

    Returns ``doc_id`` and ``spans``, an array of ``(kind, start, end, probability)`` ordered by
    kind and then start. Offsets are in code points, and the end is exclusive. The four
    high-confidence kinds (email, ip, card, phone) are always included with probability 1, even when
    they overlap each other. Any other span is included if the classifier, trained on these same
    documents, scores it above ``min_probability`` and it overlaps no higher-scoring span. Ties go
    to the longer span, then to the one listed first. Texts are read once and never shuffled.

    Null or empty texts have no spans, and long texts are not truncated. Each input row produces one
    output row, even with a null or duplicate id, so empty input gives an empty result. Other
    columns are ignored.
    """
    candidates_df = _materialize_candidates(docs, labelers)
    model = _fit_span_model(candidates_df, labelers, sample_spans)

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def select_spans(candidates: pa.Array) -> pa.Array:
        return pa.array(model.choose(candidates, min_probability), _SPANS_TYPE)

    return candidates_df.select("doc_id", select_spans("candidates").alias("spans"))


def train_span_model(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELING_FUNCTIONS,
    sample_spans: int = SAMPLE_SPANS,
) -> SpanModel:
    """Train a personal data span classifier on unlabelled ``(doc_id, text)`` rows.

    Labeler reliabilities are estimated from the vote pattern counts of all candidates. The
    classifier is trained on at most ``sample_spans`` distinct candidates, stratified equally by
    kind. If there are no candidates, all labelers get the same reliability.
    """
    return _fit_span_model(
        _materialize_candidates(docs, labelers), labelers, sample_spans
    )


def mask_personal_data(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each detected span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All other content, including null texts, is
    unchanged.
    """

    @F.arrow_udf("string")
    def mask(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(arrays):
            spans_by_text = model.choose(
                _extract_candidates(texts, model.labelers), min_probability
            )
            yield pa.array(
                map(_mask_spans, texts.to_pylist(), spans_by_text), pa.string()
            )

    return docs.withColumn("text", F.when(F.col("text").isNotNull(), mask("text")))


def is_checked(span: Column) -> Column:
    """Return whether a span is of a high-confidence kind, which is validated by format alone."""
    return span["kind"].isin(*HIGH_CONFIDENCE_FINDERS)


def _materialize_candidates(docs: DataFrame, labelers: Sequence[Labeler]) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def extract_candidates(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            _extract_candidates(texts, labelers) for texts in iter_text_batches(arrays)
        )

    return materialize(
        docs.select("doc_id", extract_candidates("text").alias("candidates"))
    )


def _extract_candidates(texts: pa.Array, labelers: Sequence[Labeler]) -> pa.ListArray:
    def build_candidate(span: Span) -> tuple:
        voters = [
            index
            for index, labeler in enumerate(labelers)
            if span.kind in labeler.kinds and labeler.applies(span)
        ]
        return span.kind, span.start, span.end, voters, _hash_span_features(span)

    return pa.array(
        [list(map(build_candidate, spans)) for spans in find_spans(texts)],
        _CANDIDATES_TYPE,
    )


def _hash_span_features(span: Span) -> list[int]:
    """Hash a span's bias, shape, word and context features, each namespaced by its kind."""
    shape = re.sub("[0-9]", "9", re.sub(r"\w*[^\W\d]\w*", "a", span.text[:64]))
    feature_names = [
        "unvoted",
        f"shape {shape}",
        *(f"word {word}" for word in span.text.lower().split() if word.isalpha()),
        *(f"before {word}" for word in re.findall(r"[^\W\d_]+", span.before)[-2:]),
        *(f"after {word}" for word in re.findall(r"[^\W\d_]+", span.after)[:1]),
    ]
    return [crc32(f"{span.kind} {name}".encode()) for name in feature_names]


def _fit_span_model(
    candidates_df: DataFrame, labelers: Sequence[Labeler], sample_spans: int
) -> SpanModel:
    exploded_df = candidates_df.select(F.inline("candidates")).select(
        "kind", "voters", "features"
    )
    vote_patterns = exploded_df.groupBy("kind", "voters").count().toArrow()
    reliabilities = estimate_reliabilities(
        _build_vote_matrix(vote_patterns["voters"], labelers),
        vote_patterns["count"].to_numpy(),
    )
    kind_totals = (
        vote_patterns.group_by("kind").aggregate([("count", "sum")]).to_pydict()
    )
    stratum_sizes = dict(zip(kind_totals["kind"], kind_totals["count_sum"]))
    sample = sample_by_stratum(
        exploded_df, "kind", stratum_sizes, sample_spans
    ).toArrow()

    votes = _build_vote_matrix(sample["voters"], labelers)
    has_votes = votes.any(axis=1)
    vote_log_odds = compute_log_odds(votes, reliabilities)
    # Add a copy of each span without its votes, so the other features must predict the label too.
    span_indices, features = _add_vote_features(sample["features"], sample["voters"])
    fitted_params = fit_soft_labels(
        np.concatenate(
            [span_indices, _list_parent_indices(sample["features"]) + len(sample)]
        ),
        np.concatenate([features, _flatten_lists(sample["features"])]),
        offsets=np.concatenate([vote_log_odds, np.zeros(len(sample))]),
        targets=np.tile(np.where(has_votes, logistic(vote_log_odds), 0), 2),
        importance=np.tile(np.where(has_votes, 1, _ABSTAIN_WEIGHT), 2),
    )
    return SpanModel(labelers, reliabilities, *fitted_params)


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def _flatten_lists(lists: pa.Array) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists), np.int64)


def _build_vote_matrix(voters: pa.Array, labelers: Sequence[Labeler]) -> np.ndarray:
    vote_mask = np.zeros((len(voters), len(labelers)), np.int8)
    vote_mask[_list_parent_indices(voters), _flatten_lists(voters)] = 1
    return vote_mask * np.array([labeler.vote for labeler in labelers], np.int8)


def _add_vote_features(
    features: pa.Array, voters: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span index and key of every feature, including vote features.

    Votes are encoded as features with negative keys. They replace a span's first feature, the bias
    term that models the prior for its kind when all labelers abstain.
    """
    span_indices = _list_parent_indices(features)
    voted_span_indices = _list_parent_indices(voters)
    keep_mask = (np.diff(span_indices, prepend=-1) == 0) | ~np.isin(
        span_indices, voted_span_indices
    )
    keys = np.concatenate(
        [_flatten_lists(features)[keep_mask], -1 - _flatten_lists(voters)]
    )
    return np.concatenate([span_indices[keep_mask], voted_span_indices]), keys


def _drop_overlapping_spans(spans: list[dict]) -> list[dict]:
    def priority_key(index: int) -> tuple:
        span = spans[index]
        return (
            span["kind"] not in HIGH_CONFIDENCE_FINDERS,
            -span["probability"],
            span["start"] - span["end"],
        )

    covered = np.zeros(max((span["end"] for span in spans), default=0), bool)
    selected_indices = []
    for index in sorted(range(len(spans)), key=priority_key):
        span_slice = slice(spans[index]["start"], spans[index]["end"])
        if (
            spans[index]["kind"] in HIGH_CONFIDENCE_FINDERS
            or not covered[span_slice].any()
        ):
            covered[span_slice] = True
            selected_indices.append(index)
    return [spans[index] for index in sorted(selected_indices)]


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
