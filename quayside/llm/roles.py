"""A state machine for valid chat role sequences, and minimum-cost repair of invalid ones.

A valid chat has an optional system message, then alternates between user and assistant, and ends
with the assistant. The state is the role of the current message.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
# Placeholder for a missing or unrecognised role.
UNKNOWN = 4

_ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. `assign` applies when a turn's role is unknown."""

    merge: float = 2.0
    insert: float = 3.0
    relabel: float = 5.0
    assign: float = 1.0


class Edit(NamedTuple):
    """The edit applied to one turn.

    The turn is assigned `role`. It may also be `merged` into the current message, or preceded by an
    empty message with the role `inserted`.
    """

    role: int
    merged: bool = False
    inserted: int | None = None


def _moves(state: int, role: int, costs: EditCosts) -> Iterator[tuple[float, Edit]]:
    """Yield the cost and edit of each valid transition from `state` for a turn with `role`."""
    role_cost = costs.assign if role == UNKNOWN else costs.relabel
    for first in _ALLOWED_TRANSITIONS[state]:
        yield role_cost * (first != role), Edit(first)
    if state != START:
        yield costs.merge + role_cost * (state != role), Edit(state, merged=True)
    for first in _ALLOWED_TRANSITIONS[state]:
        for second in _ALLOWED_TRANSITIONS[first]:
            yield costs.insert + role_cost * (second != role), Edit(
                second, inserted=first
            )


def _viterbi_forward(
    roles: Sequence[int], start: int, costs: EditCosts
) -> tuple[list[float], list[dict]]:
    """Return the minimum cost of ending in each state, and the backpointers for each turn."""
    min_costs, backpointers = [
        0.0 if state == start else math.inf for state in STATES
    ], []
    for role in roles:
        next_costs, step = [math.inf] * len(STATES), {}
        for state in (state for state in STATES if min_costs[state] < math.inf):
            for cost, edit in _moves(state, role, costs):
                if min_costs[state] + cost < next_costs[edit.role]:
                    next_costs[edit.role], step[edit.role] = min_costs[state] + cost, (
                        state,
                        edit,
                    )
        min_costs = next_costs
        backpointers.append(step)
    return min_costs, backpointers


def _backtrack_states(backpointers: Sequence[dict], state: int) -> list[int]:
    """Return the states leading to `state` in reverse order, or an empty list if unreachable."""
    states = []
    for step in reversed(backpointers):
        if state not in step:
            break
        states.append(state := step[state][0])
    return states


def build_cost_table(
    roles: Sequence[int], costs: EditCosts
) -> list[list[tuple[float, int]]]:
    """Return a segment's minimum cost and path rank for each pair of start and end states.

    The rank breaks ties: among equal-cost paths to a state, a single Viterbi pass over all segments
    would choose the one with the lowest rank.
    """
    passes = [_viterbi_forward(roles, start, costs) for start in STATES]
    paths = [
        [_backtrack_states(backpointers, end) for _, backpointers in passes]
        for end in STATES
    ]
    return [
        [
            (min_costs[end], sorted(paths[end]).index(paths[end][start]))
            for end in STATES
        ]
        for start, (min_costs, _) in enumerate(passes)
    ]


def _best_end_state(min_costs: Sequence[float], costs: EditCosts) -> int:
    return min(
        reversed(STATES),
        key=lambda s: min_costs[s] + costs.insert * len(closing_roles(s)),
    )


def closing_roles(state: int) -> tuple[int, ...]:
    """Return the roles of the empty messages needed to complete a chat that ends in `state`."""
    return {USER: (ASSISTANT,), ASSISTANT: ()}.get(state, (USER, ASSISTANT))


def find_boundary_states(
    tables: Iterable[Sequence[Sequence[tuple]]], costs: EditCosts
) -> list[int]:
    """Return the optimal states before, between and after segments, given their cost tables."""
    min_costs, backpointers = [
        0.0 if state == START else math.inf for state in STATES
    ], []
    for table in tables:
        best_paths = [
            min(
                (min_costs[prev] + cost, rank, prev)
                for prev, (cost, rank) in enumerate(paths)
            )
            for paths in zip(*table)
        ]
        min_costs = [cost for cost, _, _ in best_paths]
        backpointers.append(bytes(prev for _, _, prev in best_paths))
    states = [_best_end_state(min_costs, costs)]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]


def find_min_cost_edits(
    roles: Sequence[int], costs: EditCosts, start: int = START, end: int | None = None
) -> tuple[float, list[Edit]]:
    """Return the cost and edits of the minimum-cost path through `roles` from `start` to `end`.

    If `end` is None, use the end state with the lowest cost including its closing messages.
    """
    min_costs, backpointers = _viterbi_forward(roles, start, costs)
    state = end = _best_end_state(min_costs, costs) if end is None else end
    edits = []
    for step in reversed(backpointers):
        state, edit = step[state]
        edits.append(edit)
    return min_costs[end], edits[::-1]
