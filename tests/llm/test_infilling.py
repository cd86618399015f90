"""Tests for fill-in-the-middle (reference parity and round trip) and skip list prefix sums."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perilbook.llm import queries
from perilbook.llm.infilling import (
    CODE_POINT,
    LINE,
    WORD,
    SentinelTokens,
    apply_fill_in_middle,
    restore_text,
)
from perilbook.llm.skip_list import SkipList
from perilbook.specifications import specification
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.samples import AWKWARD_TEXTS, documents, get_executed_plan

UNIT_PATTERNS = {CODE_POINT: r"(?s).", WORD: r"(?a)\S+\s*|\s+", LINE: r".*\n|.+"}


def reference_infill(doc_id, text, unit):
    """Return the expected fill-in-the-middle row for one document, using list slicing."""
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_a, split_b, apply_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)
    )
    if not text or re.search("<[PSM]>", text) or apply_draw % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in (split_a, split_b))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    outputs = {"psm": f"<P>{prefix}<S>{suffix}", "spm": f"<S>{suffix}<P>{prefix}"}
    form = "spm" if form_draw % 100 < 20 else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{outputs[form]}<M>{middle}",
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_match_reference_and_round_trip(spark, unit):
    rng = random.Random(1)
    partial_sentinels = ["".join(rng.choices("<<>>PSM é\n", k=8)) for _ in range(300)]
    texts = [
        *AWKWARD_TEXTS * 3,
        "has <M> inside",
        *partial_sentinels,
        "no id",
        "twice",
        "twice",
    ]
    ids = [*range(-5, len(texts) - 8), None, 2**62, 2**62]
    docs = documents(
        spark, texts, ids, n=ids, form=ids, cuts=ids, digest=ids, output=ids
    )
    result = apply_fill_in_middle(docs, unit).withColumn(
        "restored", restore_text("output", "form")
    )
    expected = [
        (*reference_infill(doc_id, text, unit), text or "")
        for doc_id, text in zip(ids, texts)
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected)
    assert_same_rows(rows(result), expected)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert rows(apply_fill_in_middle(documents(spark, []))) == []
    invalid_df = spark.range(20).selectExpr(
        "id AS doc_id", "CAST(X'61E2FF62' AS STRING) AS text"
    )
    restored = apply_fill_in_middle(invalid_df).select(restore_text("output", "form"))
    assert set(rows(restored)) == {("a��b",)}


def test_rates_seed_and_sentinels_are_configurable(spark):
    docs = documents(spark, ["one <P> two three four five"] * 40)
    sentinels = SentinelTokens("<|pre|>", "<|suf|>", "<|mid|>")
    epochs = [
        apply_fill_in_middle(docs, WORD, seed, 100, 100, sentinels) for seed in (1, 2)
    ]
    assert rows(epochs[0]) != rows(epochs[1])
    restored = epochs[0].select("form", restore_text("output", "form", sentinels))
    assert set(rows(restored)) == {("spm", "one <P> two three four five")}
    assert (
        apply_fill_in_middle(docs, percent=0).where(F.col("form") != "plain").isEmpty()
    )
    with pytest.raises(ValueError, match="unit must be"):
        apply_fill_in_middle(docs, "sentence")


@pytest.mark.parametrize(
    "markers", [("|p|", "<s>", "<m>"), ("<", "<s>", "[m]"), ("", "s", "m")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="overlap"):
        SentinelTokens(*markers)


def test_corpus_digests_match_sql_spec_without_shuffle(spark, corpus):
    digests = queries.infilling_digests(spark, corpus)
    assert assert_matches_sql(digests, corpus, specification("infilling_digests")) > 0
    assert "Exchange" not in get_executed_plan(digests)


@settings(deadline=None)
@given(st.lists(st.integers(1, 9), max_size=600), st.integers(0, 99))
def test_skip_list_returns_prefix_sum_for_every_rank(widths, seed):
    index = SkipList.build(np.array(widths, int), np.random.default_rng(seed))
    ranks = np.arange(len(widths) + 1)
    assert index.points_before(ranks).tolist() == [sum(widths[:rank]) for rank in ranks]


def test_skip_list_levels_span_full_text_and_get_sparser():
    widths = np.random.default_rng(0).integers(1, 9, 100_000)
    levels = SkipList.build(widths, np.random.default_rng(0)).lanes
    assert {(level.units.sum(), level.points.sum()) for level in levels} == {
        (100_001, widths.sum())
    }
    assert len(levels) <= 8 and len(levels[-2].units) < len(widths) / 10
