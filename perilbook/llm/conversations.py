"""Validate chat transcripts and repair their structure at minimum edit cost.

Spark groups the turns, flags defects and applies the edits. Only one symbol per turn is sent to
Python, where ``block_tables`` selects the edits. Very long conversations are split into parts.
Each part is first summarized as a small transition table covering every possible boundary context.
Composing those tables resolves each part's actual context, so parts can be repaired in parallel.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perilbook.llm import block_tables as grammar
from perilbook.llm.batches import lengths_to_offsets
from perilbook.llm.block_tables import ASSISTANT, SYSTEM, USER, BlockTables, EditCosts
from perilbook.operators.joins import broadcast_if_small, skew_join, union_all
from perilbook.sources.workspace import materialize, materialize_with_count

PART_ROWS = 8192
BLOCK_ROWS = 3
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = ".!?"
_PART_KEYS = ["conversation", "part"]
_PREVIOUS_TURN_SCHEMA = "struct<turn long, speaker int>"


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = PART_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Repair conversations given as ``(conv_id, turn, role, text)`` rows.

    Returns one row per conversation, with ``whole`` set to true. A conversation with more than
    ``part_rows`` rows is instead returned as consecutive parts, ordered by ``part``. ``part_rows``
    and ``block_rows`` are performance settings only. In addition to ``conv_id``, each row has:

    - ``turns``: the repaired ``(turn, role, text)``; inserted turns have a null number and empty
      text;
    - ``audit``: the edit sequence (Keep, Rerole, Delete, Insert), with its total in ``cost``;
    - ``blank``, ``duplicate`` and ``truncated``: counts of rows that are whitespace-only, repeat
      an earlier role and text, or lack a sentence terminator. Each row counts toward the first
      category it matches. Blank and duplicate rows are dropped;
    - ``illegal``: the number of rows with an invalid role transition from the previous row;
    - ``gaps``: the number of missing turn numbers between the minimum and the maximum.

    Roles are matched by their first letter. Rows are sorted by turn, role and text, nulls first.
    Ties between equal-cost repairs go to the lexicographically smallest audit. Null text counts as
    blank, a null role as unknown, and rows with a null id form a single conversation. Identical
    rows count as duplicates. Text is never truncated, empty input yields an empty result, and extra
    columns are ignored.
    """
    tables = BlockTables.build(costs, block_rows)
    conversation = F.struct("conv_id").alias("conversation")
    rows_df = turns_df.select(conversation, F.col("turn").cast("long"), "role", "text")
    counts_df = rows_df.groupBy("conversation").count()
    oversized_df, num_oversized = materialize_with_count(
        counts_df.where(F.col("count") > part_rows)
    )
    split_dfs = []
    if num_oversized:
        oversized_df = broadcast_if_small(oversized_df)
        oversized_rows_df = skew_join(
            rows_df, oversized_df, "conversation", "left_semi"
        )
        split_dfs = [
            _with_boundary_context(
                _aggregate_parts(_split_into_parts(oversized_rows_df, part_rows)),
                tables,
            )
        ]
        rows_df = skew_join(rows_df, oversized_df, "conversation", "left_anti")
    return _apply_repairs(
        union_all([_as_single_part(rows_df), *split_dfs]), tables, costs
    )


def summarize_repairs(repaired_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, audit and ``repaired_sha256``.

    The hashed transcript has one ``role:text`` line per turn. Split conversations are hashed
    incrementally in part order, so no task has to hold the full text in memory.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    parts_df = repaired_df.withColumn("transcript", F.array_join(lines, "\n")).drop(
        "turns"
    )
    summary_df = parts_df.where("whole").select(
        "conv_id",
        *METRIC_COLUMNS,
        "audit",
        F.sha2("transcript", 256).alias("repaired_sha256"),
    )
    schema = to_arrow_schema(summary_df.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_part_summaries(conv_parts)}], schema
            )

    split_df = parts_df.where(~F.col("whole")).repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", "part")
    return summary_df.union(sorted_df.mapInArrow(merge_parts, summary_df.schema))


def _as_single_part(rows_df: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part with the default boundary context."""
    part_defaults = {
        "part": F.lit(0).cast("long"),
        "copies": F.lit(1),
        "said_before": F.lit(False),
    }
    return _aggregate_parts(rows_df.withColumns(part_defaults)).withColumns(
        {
            "entered": F.lit(grammar.START),
            "following": F.lit(grammar.TERMINAL_COST_VECTOR),
            "previous": F.lit(None).cast(_PREVIOUS_TURN_SCHEMA),
            "last": F.lit(True),
            "whole": F.lit(True),
        }
    )


def _split_into_parts(rows_df: DataFrame, part_rows: int) -> DataFrame:
    """Split long conversations into parts and flag messages already seen in an earlier part."""
    sorted_df = (
        rows_df.groupBy(rows_df.columns)
        .agg(F.count("*").alias("copies"))
        .orderBy(rows_df.columns)
    )
    part = F.expr(f"monotonically_increasing_id() div {part_rows}")
    dedup_key = F.struct("role", F.unhex(F.sha2("text", 256)).alias("digest"))
    keyed_df = materialize(sorted_df.withColumns({"part": part, "saying": dedup_key}))
    first_seen_df = keyed_df.groupBy("conversation", "saying").agg(
        F.min("part").alias("first_part")
    )
    joined_df = skew_join(keyed_df, first_seen_df, ["conversation", "saying"])
    return joined_df.withColumn("said_before", F.col("first_part") < F.col("part"))


def _aggregate_parts(rows_df: DataFrame) -> DataFrame:
    """Return one row per part with its sorted ``rows``, their symbols and its defect counts."""
    dedup_window = Window.partitionBy(_PART_KEYS).orderBy("role", "text", "turn")
    dedup_key = F.struct("role", "text")
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    speaker = F.coalesce(
        *[
            F.when(F.col("role").startswith(role[0]), code)
            for code, role in ROLES.items()
        ],
        F.lit(grammar.OTHER),
    )
    is_duplicate = F.col("said_before") | F.lag(dedup_key).over(
        dedup_window
    ).eqNullSafe(dedup_key)
    flagged_df = rows_df.withColumns(
        {"speaker": speaker, "ending": last_char, "repeats": is_duplicate}
    )

    copies = F.col("copies").cast("long")
    is_blank = F.coalesce("ending", F.lit("")) == ""
    is_usable = ~is_blank & ~F.col("repeats")
    is_truncated = ~F.col("ending").isin(*_SENTENCE_TERMINATORS)
    symbol = F.when(
        is_usable, F.col("speaker") + is_truncated.cast("int") * grammar.CUT_OFF
    )
    symbol = symbol.otherwise(grammar.UNUSABLE).cast("byte").alias("symbol")
    row = F.struct("turn", "role", "text", copies.alias("copies"), "speaker", symbol)
    return flagged_df.groupBy(_PART_KEYS).agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.sum(copies - 1).alias("further_copies"),
        F.sum(F.when(is_blank, copies).otherwise(0)).alias("blank"),
        F.sum(F.when(is_blank, 0).otherwise(copies - is_usable.cast("int"))).alias(
            "duplicate"
        ),
        F.count_if(is_usable & is_truncated).alias("truncated"),
    )


def _with_boundary_context(parts_df: DataFrame, tables: BlockTables) -> DataFrame:
    """Add each part's entry state, preceding turn and the cost vector of the remaining parts."""

    @F.arrow_udf("before array<int>, leaves array<byte>")
    def summarize_parts(symbols: pa.Array) -> pa.Array:
        entry_vectors, exit_states = zip(
            *(tables.summarise(sequence.values.to_numpy()) for sequence in symbols)
        )
        columns = [
            pa.array(entry_vectors),
            pa.array([table.ravel() for table in exit_states]),
        ]
        return pa.StructArray.from_arrays(columns, ["before", "leaves"])

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("part")
        shape = len(summaries), len(tables.vectors), -1
        entry_vectors, exit_states = (
            np.asarray(pc.list_flatten(summaries[name])).reshape(shape)
            for name in ("before", "leaves")
        )
        suffix_vectors = np.full(len(summaries), grammar.TERMINAL_COST_VECTOR, np.int32)
        entry_states = np.full(len(summaries), grammar.START, np.int32)
        for part in reversed(range(1, len(summaries))):
            suffix_vectors[part - 1] = entry_vectors[part, suffix_vectors[part], 0]
        for part in range(len(summaries) - 1):
            entry_states[part + 1] = exit_states[
                part, suffix_vectors[part], entry_states[part]
            ]
        indices = np.arange(len(summaries))
        previous_turns = summaries["last_row"].take(
            pa.array(indices - 1, mask=indices == 0)
        )
        context_columns = [
            entry_states,
            suffix_vectors,
            indices == indices[-1],
            previous_turns,
        ]
        return pa.table(
            [*summaries.select(_PART_KEYS).columns, *context_columns], schema.names
        )

    last_row = F.element_at("rows", -1).dropFields("role", "text", "copies", "symbol")
    summaries_df = parts_df.select(
        *_PART_KEYS,
        last_row.alias("last_row"),
        summarize_parts("rows.symbol").alias("summary"),
    ).select(*_PART_KEYS, "last_row", "summary.*")
    context_ddl = (
        f"entered int, following int, last boolean, previous {_PREVIOUS_TURN_SCHEMA}"
    )
    schema = StructType([*summaries_df.schema[:2], *StructType.fromDDL(context_ddl)])
    context_df = materialize(
        summaries_df.groupBy("conversation").applyInArrow(resolve_boundaries, schema)
    )
    return parts_df.join(context_df, _PART_KEYS).withColumn("whole", F.lit(False))


def _apply_repairs(
    parts_df: DataFrame, tables: BlockTables, costs: EditCosts
) -> DataFrame:
    @F.arrow_udf("moves array<string>, states array<byte>, cost long")
    def choose_edits(
        symbols: pa.Array, entry_states: pa.Array, suffix_vectors: pa.Array
    ) -> pa.Array:
        lengths = pc.list_value_length(symbols).to_numpy()
        edit_ops, states, cost = tables.repair(
            symbols.flatten().to_numpy(),
            lengths,
            entry_states.to_numpy(),
            suffix_vectors.to_numpy(),
        )
        flat_arrays = pa.array(grammar.EDIT_OPS).take(edit_ops), states
        list_arrays = [
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
            for values in flat_arrays
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, pa.array(cost)], ["moves", "states", "cost"]
        )

    def format_audit_entry(row: Column, edit_op: Column) -> Column:
        return F.concat(edit_op, F.repeat(F.lit("D"), (row["copies"] - 1).cast("int")))

    with_edits_df = parts_df.withColumn(
        "edits", choose_edits("rows.symbol", "entered", "following")
    )
    edits_df = with_edits_df.select(*parts_df.columns, "edits.*").withColumn(
        "closing", _closing_speakers()
    )
    closing_turns = F.transform("closing", _placeholder_turn)
    audit = F.array_join(F.zip_with("rows", "moves", format_audit_entry), "")
    extra_cost = (
        F.size("closing") * costs.insert + F.col("further_copies") * costs.delete
    )
    return edits_df.select(
        "conversation.conv_id",
        "part",
        "whole",
        F.concat(F.flatten(F.transform("rows", _apply_edit_op)), closing_turns).alias(
            "turns"
        ),
        F.concat(audit, F.repeat(F.lit("I"), F.size("closing"))).alias("audit"),
        (F.col("cost") + extra_cost).alias("cost"),
        "blank",
        "duplicate",
        "truncated",
        (
            _sum_over_adjacent_rows("speaker", _is_illegal_transition)
            + F.col("further_copies")
        ).alias("illegal"),
        _sum_over_adjacent_rows("turn", _count_missing_turns).alias("gaps"),
    )


def _closing_speakers() -> Column:
    speakers_by_state = [
        F.lit(list(speakers)) for _, speakers in sorted(grammar.CLOSING_TURNS.items())
    ]
    final_state = F.when(F.col("last"), F.element_at("states", -1)).otherwise(
        grammar.START
    )
    return F.get(F.array(*speakers_by_state), final_state)


def _apply_edit_op(row: Column, place: Column) -> Column:
    """Apply the edit operation at index ``place`` to ``row``, returning zero to two turns."""
    edit_op = F.get("moves", place)
    speaker = F.get("states", place)
    role = F.when(edit_op.endswith("R"), _role_name(speaker)).otherwise(row["role"])
    other_speaker = F.when(speaker == USER, ASSISTANT).otherwise(USER)
    retained_turn = F.when(edit_op != "D", _turn_struct(row["turn"], role, row["text"]))
    return F.array_compact(
        F.array(
            F.when(edit_op.startswith("I"), _placeholder_turn(other_speaker)),
            retained_turn,
        )
    )


def _placeholder_turn(speaker: Column) -> Column:
    return _turn_struct(F.lit(None).cast("long"), _role_name(speaker), F.lit(""))


def _turn_struct(turn_number: Column, role: Column, text: Column) -> Column:
    return F.struct(turn_number.alias("turn"), role.alias("role"), text.alias("text"))


def _role_name(speaker: Column) -> Column:
    return F.when(speaker == USER, ROLES[USER]).otherwise(ROLES[ASSISTANT])


def _is_illegal_transition(last: Column, speaker: Column) -> Column:
    expected = F.coalesce(
        *[F.when(last == code, grammar.ALLOWED_TRANSITIONS[code][0]) for code in ROLES]
    )
    return (last.isNotNull() & ~speaker.eqNullSafe(expected)).cast("int")


def _count_missing_turns(last: Column, turn: Column) -> Column:
    return F.greatest(turn - last - 1, F.lit(0))


def _sum_over_adjacent_rows(
    field: str, metric_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``metric_fn(previous, current)`` over ``field``, including across part boundaries."""
    values = F.col("rows")[field]
    lagged_values = F.slice(
        F.array_prepend(values, F.col("previous")[field]), 1, F.size("rows")
    )
    pair_metrics = F.zip_with(lagged_values, values, metric_fn)
    return F.aggregate(pair_metrics, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _merge_part_summaries(parts: Iterator[dict]) -> dict:
    totals, audits, hasher, separator = (
        dict.fromkeys(METRIC_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for part in parts:
        totals = {name: total + part[name] for name, total in totals.items()}
        audits.append(part["audit"])
        if part["transcript"]:
            hasher.update((separator + part["transcript"]).encode())
            separator = "\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": hasher.hexdigest()}
