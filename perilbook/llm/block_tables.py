"""Minimum-cost edits that make speakers alternate, computed with Four-Russians lookup tables.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn
pairs. A four-state automaton accepts this grammar. At any row, the cost of repairing the suffix is
a vector with one entry per state. Normalized by subtracting its minimum, that vector takes only a
few values, so transitions over every possible block can be precomputed (Masek and Paterson, 1980).

A backward pass looks up blocks from last to first. Each block is then expanded backward from its
ending cost vector, giving the exact suffix cost at every row. A forward pass selects the edits,
so ties between minimum-cost repairs resolve to the lexicographically smallest edit script.
"""

from dataclasses import dataclass

import numpy as np

from perilbook.llm.batches import lengths_to_offsets, expand_ranges, segment_sums

SYSTEM, USER, ASSISTANT, OTHER = range(4)
# A row's symbol is its speaker (plus CUT_OFF if truncated), or UNUSABLE if it must be deleted.
CUT_OFF, UNUSABLE = 4, 8
_PADDING, _SYMBOLS = 9, 10

# The state is the speaker of the most recent turn, or START before the first turn.
START = 3
_NUM_STATES = 4
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
# The turns that must be inserted if the conversation ends in each state.
CLOSING_TURNS = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}

# Per-row combinations of Delete, Insert, Keep and Rerole, in alphabetical order. Inserting before
# a deletion costs the same as after it but sorts later, and inserting twice is never optimal.
EDIT_OPS = ("D", "IK", "IR", "K", "R")
# Index of the cost vector at the end of a conversation.
TERMINAL_COST_VECTOR = 0


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, and the penalty for keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(f"edits must cost something: {self}")


@dataclass(frozen=True)
class _Transitions:
    """Transition tables indexed by the cost vector after a segment of rows and the segment's code.

    ``before`` is the cost vector index at the segment's start, ``rise`` is the offset subtracted
    by normalization, and ``leaves`` maps each start state to the end state of the selected edits.
    """

    before: np.ndarray
    rise: np.ndarray
    leaves: np.ndarray

    def preceded_by(self, row: "_Transitions") -> "_Transitions":
        """Extend the tables by prepending one row, whose symbol becomes the code's lowest digit."""
        num_vectors = len(self.before)
        end_states = np.take_along_axis(
            self.leaves[:, :, None], row.leaves[self.before], axis=3
        )
        return _Transitions(
            row.before[self.before].reshape(num_vectors, -1),
            (self.rise[:, :, None] + row.rise[self.before]).reshape(num_vectors, -1),
            end_states.reshape(num_vectors, -1, _NUM_STATES),
        )


@dataclass(frozen=True)
class BlockTables:
    """Normalized cost ``vectors`` with their per-row and per-block transition tables."""

    vectors: np.ndarray
    moves: np.ndarray
    row: _Transitions
    block: _Transitions
    block_rows: int

    @classmethod
    def build(cls, costs: EditCosts, block_rows: int) -> "BlockTables":
        """Enumerate reachable cost vectors and precompute all blocks of ``block_rows`` symbols."""
        vectors = [
            tuple(
                costs.insert * len(CLOSING_TURNS[state]) for state in range(_NUM_STATES)
            )
        ]
        vector_ids = {vectors[0]: TERMINAL_COST_VECTOR}
        entries = []
        for vector in vectors:
            for symbol in range(_SYMBOLS):
                best = (
                    _best_edit_op(state, symbol, vector, costs)
                    for state in range(_NUM_STATES)
                )
                totals, ops, end_states = zip(*best)
                normalized = tuple(total - min(totals) for total in totals)
                if vector_ids.setdefault(normalized, len(vectors)) == len(vectors):
                    vectors.append(normalized)
                entries.append((vector_ids[normalized], min(totals), *ops, *end_states))
        table = np.array(entries, np.int32).reshape(len(vectors), _SYMBOLS, -1)
        ops, end_states = np.split(table[..., 2:].astype(np.int8), 2, axis=2)
        block = row = _Transitions(table[..., 0], table[..., 1], end_states)
        for _ in range(block_rows - 1):
            block = block.preceded_by(row)
        return cls(np.array(vectors), ops, row, block, block_rows)

    def repair(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        start_states: np.ndarray,
        end_vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's edit operation and resulting state, and each segment's edit cost.

        ``symbols`` concatenates segments of the given ``lengths``. For each segment,
        ``start_states`` gives its initial state and ``end_vectors`` the cost vector index of the
        suffix after it. The cost excludes closing turns.
        """
        blocks, codes, offsets = self._in_blocks(symbols, lengths)
        longest_first = np.argsort(-np.diff(offsets))
        active_counts = np.cumsum(np.bincount(np.diff(offsets))[::-1])[::-1][1:]
        schedule = [
            (step, longest_first[:count]) for step, count in enumerate(active_counts)
        ]

        vector = end_vectors.copy()
        vector_after = np.empty(len(blocks), np.int32)
        for step, active in reversed(schedule):
            vector_after[offsets[active] + step] = vector[active]
            vector[active] = self.block.before[
                vector[active], codes[offsets[active] + step]
            ]
        state = start_states.copy()
        state_before = np.empty(len(blocks), np.int8)
        for step, active in schedule:
            block_ids = offsets[active] + step
            state_before[block_ids] = state[active]
            state[active] = self.block.leaves[
                vector_after[block_ids], codes[block_ids], state[active]
            ]

        base_cost = segment_sums(self.block.rise[vector_after, codes], offsets)
        cost = (
            base_cost
            + self.vectors[vector, start_states]
            - self.vectors[end_vectors, state]
        )
        ops, states = self._expand(blocks, state_before, vector_after)
        return ops[blocks != _PADDING], states[blocks != _PADDING], cost

    def summarise(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``before`` and ``leaves`` of one long segment for every ending cost vector."""
        _, codes, _ = self._in_blocks(symbols, np.array([len(symbols)]))
        start_vectors = np.arange(len(self.vectors), dtype=np.int32)
        end_states = np.tile(
            np.arange(_NUM_STATES, dtype=np.int8), (len(start_vectors), 1)
        )
        for code in codes[::-1]:
            end_states = np.take_along_axis(
                end_states, self.block.leaves[start_vectors, code], axis=1
            )
            start_vectors = self.block.before[start_vectors, code]
        return start_vectors, end_states

    def _in_blocks(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pad segments to whole blocks; return the blocks, their codes and per-segment offsets."""
        offsets = lengths_to_offsets(-(-lengths // self.block_rows))
        blocks = np.full((offsets[-1], self.block_rows), _PADDING)
        blocks.flat[expand_ranges(offsets[:-1] * self.block_rows, lengths)[1]] = symbols
        return blocks, blocks @ _SYMBOLS ** np.arange(self.block_rows), offsets

    def _expand(
        self, blocks: np.ndarray, state: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        """Return the edit operation and resulting state for every row of every block."""
        vectors_after = np.empty_like(blocks)
        for position in reversed(range(self.block_rows)):
            vectors_after[:, position] = vector
            vector = self.row.before[vector, blocks[:, position]]
        ops, states = expanded = np.empty((2, *blocks.shape), np.int8)
        for position in range(self.block_rows):
            lookup_key = vectors_after[:, position], blocks[:, position], state
            ops[:, position] = self.moves[lookup_key]
            states[:, position] = state = self.row.leaves[lookup_key]
        return expanded


def _best_edit_op(
    state: int, symbol: int, suffix_costs: tuple, costs: EditCosts
) -> tuple[int, int, int]:
    """Return the minimum cost from this row on, the first optimal operation, and the next state."""
    if symbol == _PADDING:
        return suffix_costs[state], 0, state
    candidates = [(costs.delete + suffix_costs[state], EDIT_OPS.index("D"), state)]
    for op in EDIT_OPS[1:] if symbol != UNUSABLE else ():
        cost, prev_state = (
            (costs.insert, _expected_speaker(state)) if op[0] == "I" else (0, state)
        )
        speaker = _expected_speaker(prev_state) if op[-1] == "R" else symbol % CUT_OFF
        if speaker in ALLOWED_TRANSITIONS[prev_state]:
            cost += costs.rerole * (op[-1] == "R") + costs.truncated * (
                symbol >= CUT_OFF
            )
            candidates.append(
                (cost + suffix_costs[speaker], EDIT_OPS.index(op), speaker)
            )
    return min(candidates)


def _expected_speaker(state: int) -> int:
    return ASSISTANT if state == USER else USER
