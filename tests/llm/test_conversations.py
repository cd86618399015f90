"""Test conversation repair against the reference implementation. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from perilbook.llm import block_tables, queries
from perilbook.llm.block_tables import BlockTables, EditCosts
from perilbook.llm.conversations import repair_conversations, summarize_repairs
from tests.compare import assert_same_rows, rows
from tests.llm.plain_repair import find_min_cost_repair, reference_repair_digests

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
TEXTS = [None, "", " \t\n", "Same.", "Same.", "cut of", "Why? \n", " ", "Yes!", "é…"]


def generate_messy_turns(seed, num_conversations, max_turns):
    rng = random.Random(seed)
    turns = []
    for conv_id in [None, *range(num_conversations)]:
        for index in range(rng.randint(1, max_turns)):
            turn = rng.choice([index] * 6 + [None, 0, index + 3])
            text = rng.choice([rng.choice(TEXTS), f"Turn {index}."])
            turns += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1, 1, 1, 1, 3]
            )
    return rng.sample(turns, len(turns))


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 3, "user", "Hi!"),
        (1, 6, "user", " "),
        (1, 7, "user", "And th"),
    ]
    (repaired,) = repair_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    assert list(map(tuple, repaired.turns)) == [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (3, "assistant", "Hi!"),
    ]
    assert (repaired.audit, repaired.cost, repaired.gaps, repaired.illegal) == (
        "KKDRDD",
        7,
        2,
        4,
    )
    assert (repaired.blank, repaired.duplicate, repaired.truncated) == (1, 1, 1)


@pytest.mark.parametrize(
    "costs, part_rows",
    [(EditCosts(), 1000), (EditCosts(), 4), (EditCosts(3, 4, 1, 1), 5)],
    ids=str,
)
def test_messy_turns_match_reference_across_part_sizes(spark, costs, part_rows):
    turns = [
        *generate_messy_turns(1, 150, 14),
        (0, 99, "user", "A very long turn. " * 50_000),
    ]
    turns_df = spark.createDataFrame(turns, SCHEMA)
    conflicting_columns_df = turns_df.withColumns(
        dict.fromkeys(["part", "rows", "copies", "cost"], F.lit("x"))
    )
    expected = list(reference_repair_digests(turns, costs))
    repaired_df = repair_conversations(conflicting_columns_df, costs, part_rows)
    assert_same_rows(rows(summarize_repairs(repaired_df)), expected)
    assert costs.insert > 1 or set("".join(row[-2] for row in expected)) == set("DIKR")


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(summarize_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))))
        == []
    )


def test_long_conversation_is_repaired_in_bounded_parts(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant')"
    valid_df = spark.range(6000).selectExpr(
        "7L conv_id", "id turn", f"{role_expr} role", "id || '.' text"
    )
    duplicates_df = spark.range(3000).selectExpr("7L", "6000L", "'user'", "'0.'")
    parts = (
        repair_conversations(valid_df.union(duplicates_df), part_rows=500)
        .orderBy("part")
        .collect()
    )
    assert max(len(part.turns) for part in parts) <= 500
    assert [turn.turn for part in parts for turn in part.turns] == list(range(6000))
    assert "".join(part.audit for part in parts) == "K" * 6000 + "D" * 3000


def test_corpus_repairs_match_reference(spark, corpus):
    turns = rows(queries.read_table(spark, corpus, "conversations"))
    summary_df = summarize_repairs(queries.repaired_conversations(spark, corpus))
    assert_same_rows(rows(summary_df), reference_repair_digests(turns))


@pytest.mark.parametrize("block_rows", [1, 2, 3])
@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(2, 3, 1, 2)], ids=str
)
def test_block_tables_match_reference_on_all_short_sequences(costs, block_rows):
    sequences = [
        sequence
        for size in range(1, 5)
        for sequence in product([0, 1, 2, 3, 5, 6, 8], repeat=size)
    ]
    lengths = np.array(list(map(len, sequences)))
    moves, states, total_costs = BlockTables.build(costs, block_rows).repair(
        np.concatenate(sequences),
        lengths,
        np.full(len(sequences), block_tables.START),
        np.full(len(sequences), block_tables.TERMINAL_COST_VECTOR),
    )
    for sequence, end, total_cost in zip(sequences, np.cumsum(lengths), total_costs):
        num_closing_turns = len(block_tables.CLOSING_TURNS[states[end - 1]])
        audit = "".join(
            block_tables.EDIT_OPS[move] for move in moves[end - len(sequence) : end]
        )
        messages = [("suat"[symbol % 4], "") for symbol in sequence]
        faults = [(None, "truncated", "blank")[symbol // 4] for symbol in sequence]
        actual = (
            total_cost + num_closing_turns * costs.insert,
            audit + "I" * num_closing_turns,
        )
        assert actual == find_min_cost_repair(messages, faults, costs)[:2]


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)
