"""Tests for personal data (PII) detection against reference regexes and injected spans.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from perilbook.llm import queries
from perilbook.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    train_span_model,
)
from perilbook.llm.span_candidates import HIGH_CONFIDENCE_FINDERS, find_spans
from perilbook.llm.span_labelers import (
    GIVEN_NAMES,
    LABELING_FUNCTIONS,
    PERSONAL,
    SURNAMES,
    Labeler,
    matches_pattern,
)
from perilbook.llm.weak_supervision import estimate_reliabilities, compute_log_odds
from tests.compare import assert_same_rows, rows
from tests.llm.samples import (
    AWKWARD_TEXTS,
    documents,
    generate_prose,
    read_column_mapping,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn_check(digits):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 16 <= len(extract_digits(x)) <= 19
        and passes_luhn_check(extract_digits(x)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"@.-+ (a1é0",
    "a@b.c",
    "255.",
    "256",
    "4111 1111 ",
    "1111 1111",
    "+1 555",
    "1.2.",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_high_confidence_spans_match_reference_patterns(text):
    (spans,) = find_spans(pa.array([text]))
    assert [
        span[:3] for span in spans if span.kind in HIGH_CONFIDENCE_FINDERS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "1.", "a.", "a@", "+1", "Ab ", "a1", "AB12 "]
)
def test_scans_repetitive_input_in_linear_time(piece):
    start_time = time.process_time()
    find_spans(pa.array([piece * 100_000 + "x @b.c 1.2.3.4 +1 dot Ab Cd 1 Ab 1999-"]))
    assert time.process_time() - start_time < 3


def test_corpus_lists_high_confidence_spans_first_and_ignores_plain_prose(
    spark, corpus
):
    texts = read_column_mapping(corpus, "documents", "doc_id", "text")
    result = queries.personal_data_spans(spark, corpus).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        text = texts[row.doc_id]
        base_spans = reference_spans(text)
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        assert re.search("[0-9@]", text) or row.spans == ""
        for secret in re.finditer('token = "([0-9a-f]+)"', text):
            assert "secret:{}:{}".format(*secret.span(1)) in row.spans


def generate_labeled_texts(rng, count):
    """Yield (text, expected spans) pairs with one injected value per text.

    The set of expected spans is empty when the value is not personal data.
    """

    def make_unknown_name():
        return " ".join(
            generate_prose(rng, 1).strip(".").capitalize() for _ in range(2)
        )

    def make_known_name():
        return f"{rng.choice(GIVEN_NAMES)} {rng.choice(SURNAMES)}"

    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randint(1, 5)), template)

    for _ in range(count):
        kind, context, value = rng.choice(
            [
                ("name", "our tenant", make_known_name()),
                (
                    "name",
                    "our tenant",
                    rng.choice([make_known_name, make_unknown_name])(),
                ),
                ("name", "ask Dr.", make_unknown_name()),
                (None, "we toured", f"{make_unknown_name()} Museum"),
                (None, "we toured", make_unknown_name()),
                (
                    "address",
                    "who lives at",
                    f"{fill_digits('##')} {make_unknown_name()} Street",
                ),
                ("birth_date", "born on", fill_digits("19##-0#-1#")),
                (None, "published on", fill_digits("20##-0#-1#")),
                ("national_id", "SSN:", fill_digits("###-##-####")),
                ("local_phone", "call us on", fill_digits("(2##) 555-01##")),
                (None, "order", fill_digits("########")),
                ("account", "card", fill_digits("#### #### #### ###")),
                ("secret", "api_key =", f"{rng.getrandbits(120):030x}a1"),
                (None, "commit", f"{rng.getrandbits(120):030x}a1"),
                (
                    "masked_email",
                    "write to",
                    f"{make_unknown_name().split()[0]} [at] example [dot] org",
                ),
            ]
        )
        prefix = f"{generate_prose(rng, 8)} {context} "
        span = (kind, len(prefix), len(prefix) + len(value))
        yield f"{prefix}{value} {generate_prose(rng, 8)}", {span} if kind else set()


def test_detects_injected_spans_even_when_all_labelers_abstain(spark):
    texts, expected_spans = zip(*generate_labeled_texts(random.Random(3), 900))
    result = sorted(
        find_personal_data(documents(spark, texts), sample_spans=600).collect()
    )
    correct = [
        {span[:3] for span in row.spans} == expected
        for row, expected in zip(result, expected_spans)
    ]
    assert np.mean(correct) >= 0.97

    known_name_pattern = "|".join(GIVEN_NAMES + SURNAMES)
    abstain_correct = [
        ok
        for ok, x in zip(correct, texts)
        if "tenant" in x and not re.search(known_name_pattern, x)
    ]
    assert len(abstain_correct) > 15 and np.mean(abstain_correct) >= 0.9


def test_model_masks_held_out_texts_and_downweights_noisy_labeler(spark):
    noisy_labeler = Labeler(
        "careless", ["name"], PERSONAL, matches_pattern(".* Museum")
    )
    accurate_labelers = [
        Labeler(f"wary {n}", ["name"], -PERSONAL, matches_pattern(".* Museum"))
        for n in range(2)
    ]
    texts, _ = zip(*generate_labeled_texts(random.Random(4), 600))
    model = train_span_model(
        documents(spark, texts),
        [noisy_labeler, *accurate_labelers, *LABELING_FUNCTIONS],
    )
    assert model.reliabilities[0] < 0.6 < 0.9 < model.reliabilities[1]

    cases = {
        "😀 Mr. Quorra was born on 1971-03-04.": "😀 Mr. [NAME] was born on [BIRTH_DATE].",
        "Mail x@10.0.0.1 or call +44 20 7946 0000": "Mail [EMAIL] or call [PHONE]",
        "we toured Tuven Rilo Museum": "we toured Tuven Rilo Museum",
        "": "",
        None: None,
    }
    masked = mask_personal_data(documents(spark, list(cases), spans=list(cases)), model)
    assert {row.spans: row.text for row in masked.collect()} == cases


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 200_000 + "far@end.example"
    texts = [
        *AWKWARD_TEXTS,
        long_text,
        "😀 a@b.example",
        "😀 a@b.example",
        "9" * 5000 + ".1.1.1",
    ]
    ids = [*range(len(texts) - 3), None, None, 0]
    docs = documents(spark, texts, ids, spans=ids, candidates=ids, kind=ids)
    result = rows(find_personal_data(docs))
    actual = [(doc_id, [span[:3] for span in spans]) for doc_id, spans in result]
    assert_same_rows(
        actual,
        [(doc_id, reference_spans(text or "")) for doc_id, text in zip(ids, texts)],
    )
    assert rows(find_personal_data(documents(spark, []))) == []


def test_model_trained_without_candidates_falls_back_to_labeler_votes(spark):
    model = train_span_model(documents(spark, ["nothing here"]))
    masked = mask_personal_data(
        documents(spark, ["Anna Smith, Kalo Mitu, a@b.example"]), model
    )
    assert rows(masked) == [(0, "[NAME], Kalo Mitu, [EMAIL]")]


def test_recovers_reliabilities_without_labels_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.6, 0.6, 0.55])
    true_labels = rng.choice([-1, 1], 50_000)
    correct = rng.random((len(true_labels), 5)) < true_reliabilities
    votes = (
        true_labels[:, None]
        * np.where(correct, 1, -1)
        * (rng.random(correct.shape) < 0.7)
    )
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert np.abs(estimated - true_reliabilities).max() < 0.02
    weighted_accuracy = np.mean(
        (compute_log_odds(votes, estimated) > 0) == (true_labels > 0)
    )
    assert (
        weighted_accuracy > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.05
    )
