"""Tests for chat role repair and rendering. All turns are synthetic."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from quayside.llm import roles
from quayside.llm.chat import ChatTemplate, format_chats
from quayside.llm.roles import EditCosts
from tests.llm.samples import make_dataframe

BRACKET_TEMPLATE = ChatTemplate("[{role}:", "]", "+", ("[", "("))
ROLE_CODES = {
    "s": roles.SYSTEM,
    "u": roles.USER,
    "a": roles.ASSISTANT,
    "?": roles.UNKNOWN,
}


def min_alignment_cost(input_roles: str, costs: EditCosts) -> float:
    """Brute-force the minimum cost of aligning the turns, in order, to roles s, u, a, u, a, ..."""

    def min_remaining_cost(turn_idx: int, prev: int | None) -> float:
        if turn_idx == len(input_roles):
            return costs.insert * (2 if prev == 0 else prev % 2)
        candidate_costs = []
        for pos in range(prev or 0, (prev or 0) + 4):
            target_role = "s" if pos == 0 else "au"[pos % 2]
            role = input_roles[turn_idx]
            role_cost = (
                costs.assign if role == "?" else costs.relabel * (role != target_role)
            )
            gap_cost = (
                costs.merge
                if pos == prev
                else costs.insert * max(pos - (prev or 0) - 1, 0)
            )
            candidate_costs.append(
                role_cost + gap_cost + min_remaining_cost(turn_idx + 1, pos)
            )
        return min(candidate_costs)

    return min_remaining_cost(0, None)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(4, 3, 1, 0), EditCosts(5, 1, 7, 2)]
)
def test_repair_cost_matches_brute_force_minimum(costs):
    for input_roles in (
        seq for length in range(1, 5) for seq in product("sua?", repeat=length)
    ):
        cost, edits = roles.find_min_cost_edits(
            [ROLE_CODES[role] for role in input_roles], costs
        )
        closing_cost = costs.insert * len(roles.closing_roles(edits[-1].role))
        assert cost + closing_cost == min_alignment_cost(input_roles, costs)


def test_repairs_and_renders_malformed_conversations(spark):
    turns = [
        *[
            (1, 0, "system", "S"),
            (1, 1, " Human", "[x"),
            (1, 1, "user", "[x"),
            (1, 7, "bot", "y"),
        ],
        *[(2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "assistant", None)],
        *[(3, 0, "assistant", "a"), (3, 1, "user", "b")],
        *[(4, 0, "user", "a"), (4, 1, "system", "b")],
        *[(5, None, None, "last"), (5, -2, "user", "first")],
        *[(None, 0, "assistant", "a"), (None, 0, "user", "z" * 100_000)],
    ]
    chats = format_chats(
        make_dataframe(spark, "conversations", turns), template=BRACKET_TEMPLATE
    ).collect()
    assert {
        c.conv_id: (c.n_merged, c.n_relabelled, c.n_inserted, c.rendered) for c in chats
    } == {
        1: (0, 0, 0, "[system:S][user:(x][assistant:y]"),
        2: (1, 0, 0, "[user:a+b][assistant:]"),
        3: (0, 0, 2, "[user:][assistant:a][user:b][assistant:]"),
        4: (0, 1, 0, "[user:a][assistant:b]"),
        5: (0, 1, 0, "[user:first][assistant:last]"),
        None: (0, 0, 0, f"[user:{'z' * 100_000}][assistant:a]"),
    }


def test_split_conversation_has_same_repair_cost_as_unsplit(spark):
    rng = random.Random(1)
    role_names = ["user", "user", "assistant", "assistant", "system", None]
    chats = {
        conv_id: rng.choices(role_names, k=rng.randint(1, 60)) for conv_id in range(20)
    }
    turns = [
        (c, n, role, f"<{n}>")
        for c, chat in chats.items()
        for n, role in enumerate(chat)
    ]
    parts = format_chats(
        make_dataframe(spark, "conversations", turns),
        template=BRACKET_TEMPLATE,
        part_turns=3,
    )
    parts = parts.sort("part").collect()
    for conv_id, chat in chats.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        cost, edits = roles.find_min_cost_edits(
            [ROLE_CODES[(role or "?")[0]] for role in chat], EditCosts()
        )
        closing_cost = EditCosts().insert * len(roles.closing_roles(edits[-1].role))
        assert sum(part.cost for part in conv_parts) == cost + closing_cost
        rendered = "".join(part.rendered for part in conv_parts)
        assert re.fullmatch(
            r"(\[system:[^][]*])?(\[user:[^][]*]\[assistant:[^][]*])+", rendered
        )
        assert re.findall(r"<(\d+)>", rendered) == [str(n) for n in range(len(chat))]


def test_splits_conversation_when_all_turn_numbers_tie(spark):
    turns = [(1, None, "user", str(n)) for n in range(1000)]
    parts = format_chats(make_dataframe(spark, "conversations", turns), part_turns=50)
    sizes = [part.n_turns for part in parts.collect()]
    assert sum(sizes) == 1000 and max(sizes) < 100


def test_part_size_does_not_affect_text_or_cost(spark):
    rng = random.Random(2)
    role_names = ["user", "assistant", "system", None]
    turn_numbers_by_conv = [
        [None] * 90,
        [n // 2 for n in range(90)] + [10**9],
        *[range(60)] * 10,
    ]
    turns = [
        (conv_id, turn_number, rng.choice(role_names), str(rng.randrange(50)))
        for conv_id, turn_numbers in enumerate(turn_numbers_by_conv)
        for turn_number in turn_numbers
    ]

    def format_and_merge_parts(part_turns: int) -> dict:
        parts = format_chats(
            make_dataframe(spark, "conversations", turns), part_turns=part_turns
        )
        chats = {}
        for part in sorted(parts.collect(), key=lambda part: part.part):
            text, cost = chats.get(part.conv_id, ("", 0))
            chats[part.conv_id] = text + part.rendered, cost + part.cost
        return chats

    assert format_and_merge_parts(4) == format_and_merge_parts(1000)
