"""Tests that license detection finds notices injected into synthetic text and rejects near misses."""

import random
import re

import pytest

from perilbook.llm import queries
from perilbook.llm.license_templates import TEMPLATES, LicenseTemplate
from perilbook.llm.licenses import LshConfig, find_license_notices, scan_licenses
from tests.llm.samples import (
    AWKWARD_TEXTS,
    documents,
    get_executed_plan,
    generate_prose,
    read_column_mapping,
)

MIT_GRANT = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len)


def scan(spark, texts, **options):
    rows = scan_licenses(
        documents(spark, texts, words=texts, license=texts), **options
    ).collect()
    return [row.licenses for row in sorted(rows)]


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def shingles(text):
    words = tokenize_words(text)
    return set(zip(words, words[1:], words[2:]))


def test_detects_every_template_at_every_offset_without_false_matches(spark):
    rng = random.Random(20)
    cases = [(template, offset) for template in TEMPLATES for offset in range(5)]
    texts = [
        f"{generate_prose(rng, offset)} {t.text.upper()} {generate_prose(rng, offset * 7)}"
        for t, offset in cases
    ]
    assert sorted(find_license_notices(documents(spark, texts)).collect()) == [
        (
            doc_id,
            template.license,
            1.0,
            offset + 1,
            offset + len(tokenize_words(template.text)),
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]


def test_edited_grants_are_scored_by_exact_containment(spark):
    rng = random.Random(21)
    texts = []
    for num_edits in [*range(8)] * 5:
        words = MIT_GRANT.split()
        for index in rng.sample(range(len(words)), num_edits):
            words[index] = rng.choice(["", "changed", f"{words[index]} added"])
        texts.append(
            " ".join([generate_prose(rng, 200), *words, generate_prose(rng, 200)])
        )
    containments = [
        len(shingles(x) & shingles(MIT_GRANT)) / len(shingles(MIT_GRANT)) for x in texts
    ]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.containment for row in rows] == [
        x if x >= 0.8 else 0 for x in containments
    ]
    assert min(containments) < 0.8


def test_handles_multiple_notices_near_misses_and_long_texts(spark):
    filler = generate_prose(random.Random(22), 50_000)
    multi_license_text = "Under CC BY 4.0 or CC BY-SA 3.0; code under the MIT License."
    cases = {
        multi_license_text: ["CC-BY-4.0", "CC-BY-SA-3.0", "MIT"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "An SPDX license identifier is a short name.": [],
        "All rights were reserved at MIT under a license.": [],
        f"under the MIT {filler} the MIT License": [],
        f"{filler} all\nrights   reserved": ["LicenseRef-All-Rights-Reserved"],
    }
    assert scan(spark, [*cases, *AWKWARD_TEXTS]) == [
        *cases.values(),
        *[[]] * len(AWKWARD_TEXTS),
    ]


def test_disambiguates_similar_licenses_by_name_version_and_spdx_tag(spark):
    def make_grant(name, suffix):
        return (
            "This is free software; you can redistribute it and/or modify it under the terms of the"
            f" GNU {name} Public License as published by the Free Software Foundation{suffix}"
        )

    version_clause = "; either version {} of the License, or (at your option) any later version.".format
    cases = {
        make_grant("Library General", version_clause(2)): ["LGPL-2.0"],
        make_grant("Lesser General", version_clause(2)): ["LGPL-2.0"],
        make_grant("Lesser General", version_clause(2.1)): ["LGPL-2.1"],
        make_grant("General", "; either version 1, or any later version."): ["GPL-1.0"],
        make_grant("General", version_clause(2)): ["GPL-2.0"],
        make_grant("General", ", version 3."): ["GPL-3.0"],
        make_grant("General", version_clause(9)): [],
        make_grant("Imaginary General", version_clause(3)): [],
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": ["CC-BY-NC-ND-3.0"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.7": [],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0\nor else": ["Apache-2.0", "MIT"],
        "<!-- SPDX-License-Identifier: mit-->": ["MIT"],
        "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) AND Zlib": [
            "GPL-2.0",
            "Zlib",
        ],
    }
    assert scan(spark, list(cases)) == list(cases.values())


def test_detects_both_licenses_in_dual_license_notice(spark):
    text = (
        "GNU General Public License, version 2 or GNU General Public License, version 3"
    )
    assert scan(spark, [text]) == [["GPL-2.0", "GPL-3.0"]]


def test_adjacent_notices_in_same_family_get_separate_spans(spark):
    pairs = [(a, b) for a in TEMPLATES for b in TEMPLATES if a.family == b.family]
    texts = [f"{a.text} or {b.text}" for a, b in pairs]
    notices = {text: [] for text in texts}
    for row in (
        find_license_notices(documents(spark, texts)).orderBy("first_word").collect()
    ):
        notices[texts[row.doc_id]].append((row.license, row.first_word, row.last_word))
    for text, (a, b) in zip(texts, pairs):
        middle = len(tokenize_words(a.text)) + 1
        end = len(tokenize_words(text))
        assert notices[text] == [
            (a.license, 1, middle - 1),
            (b.license, middle + 1, end),
        ], text


def test_custom_templates_and_lsh_config_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr("perilbook.llm.licenses.KEYS_PER_SCAN", 50)
    templates = [LicenseTemplate(name, "own", "Free for all to use") for name in "BA"]
    lsh_config = LshConfig(shingle_words=5, window_shingles=4, rows_per_band=2)
    texts = ["It is free for all to use.", "free for all"]
    assert scan(spark, texts, templates=templates, bands=lsh_config) == [["A"], []]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = documents(spark, ["under the MIT License"] * 3 + [None], ids=[None, 1, 1, 2])
    assert sorted(scan_licenses(docs).collect(), key=lambda row: row.doc_id or 0) == [
        (None, ["MIT"], 1),
        (1, ["MIT"], 1),
        (1, ["MIT"], 1),
        (2, [], 0),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "bands", [LshConfig(), LshConfig(rows_per_band=2, collision_probability=0.99)]
)
def test_band_count_is_minimal_for_target_collision_probability(bands):
    miss_prob = 1 - (1 / bands.window_shingles) ** bands.rows_per_band
    assert (
        miss_prob**bands.count
        <= 1 - bands.collision_probability
        < miss_prob ** (bands.count - 1)
    )


def test_corpus_scan_matches_reference_without_python_udfs(spark, corpus):
    result = queries.document_licenses(spark, corpus)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|RDD", get_executed_plan(result)
    )
    expected = {}
    for doc_id, text in read_column_mapping(
        corpus, "documents", "doc_id", "text"
    ).items():
        doc_shingles = shingles(text)
        licenses = {
            template.license
            for template in TEMPLATES
            if shingles(template.text) <= doc_shingles
        }
        expected[doc_id] = ",".join(sorted(licenses))
    assert {row.doc_id: row.licenses for row in result.collect()} == expected
    assert len(set(expected.values())) > 4
