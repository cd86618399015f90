"""Search-based reference implementation of conversation repair, used to verify the block tables."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

from perilbook.llm.block_tables import EditCosts

WHITESPACE = " \t\n\v\f\r"


def find_first_faults(messages):
    """Yield the first fault of each ``(role, text)`` message, or None if it is valid."""
    seen = set()
    for role, text in messages:
        trimmed = (text or "").rstrip(WHITESPACE)
        if not trimmed:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if trimmed[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(messages, faults, costs):
    """Find the cheapest edit script by best-first search, using a regex for the role grammar."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, role_initials, lines = heapq.heappop(queue)
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, "\n".join(lines)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (position, role_initials) in visited
        ):
            continue
        visited.add((position, role_initials))
        edits = [(costs.insert, "I", 0, role, "") for role in ("user", "assistant")]
        if position < len(messages):
            (original_role, text), fault = messages[position], faults[position]
            heapq.heappush(
                queue,
                (cost + costs.delete, audit + "D", position + 1, role_initials, lines),
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated * (fault == "truncated")
                edits += [(penalty, "K", 1, original_role or "?", text)]
                edits += [
                    (penalty + costs.rerole, "R", 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, role, text in edits:
            next_output = role_initials + role[0], (*lines, f"{role}:{text}")
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op_code, position + consumed, *next_output),
            )


def reference_repair_digests(rows, costs=EditCosts()):
    """Yield the expected ``summarize_repairs`` output for ``(conv_id, turn, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda row: [(value is not None, value) for value in row])
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        messages = [(role, text) for _, role, text in turns]
        faults = list(find_first_faults(messages))
        role_initials = [(role or "?")[0] for role, _ in messages]
        illegal_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials)
        )
        cost, audit, transcript = find_min_cost_repair(messages, faults, costs)
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        digest = hashlib.sha256(transcript.encode()).hexdigest()
        yield conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest
