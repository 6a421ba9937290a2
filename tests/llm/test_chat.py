"""Tests for chat role repair and formatting. All conversations are synthetic."""

import random
import re
from functools import cache
from itertools import product

import pytest

from batchyard.llm import queries
from batchyard.llm.chat import format_conversations
from batchyard.llm.turn_automaton import ROLE_TRANSITIONS, START_STATE, TurnAutomaton
from batchyard.runtime.small_tables import create_local_df

MESSAGE_PATTERN = re.compile(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n")
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def collect_messages(spark, rows):
    formatted_df = format_conversations(
        make_turns_df(spark, rows).selectExpr("*", "1 part", "2 roles")
    )
    return {
        row.conv_id: MESSAGE_PATTERN.findall(row.text) for row in formatted_df.collect()
    }


@cache
def least_cost(said, state=START_STATE, insertions_left=3):
    """Return the minimum cost of repairing the role sequence ``said``, by exhaustive search."""
    if not said and state == "assistant":
        return 0
    costs = [float("inf")]
    for role in ROLE_TRANSITIONS[state]:
        if insertions_left:
            costs.append(4 + least_cost(said, role, insertions_left - 1))
        if said:
            costs.append(
                {role: 0, None: 1}.get(said[0], 6) + least_cost(said[1:], role)
            )
    if said and state != START_STATE:
        costs.append((2 if said[0] == state else 10) + least_cost(said[1:], state))
    return min(costs)


def test_repair_is_valid_and_optimal_for_all_short_sequences():
    automaton = TurnAutomaton()
    for length in range(1, 6):
        for input_roles in product([*automaton.roles, None], repeat=length):
            steps = automaton.repair(input_roles)
            final_step = automaton.ending(steps[-1].role)
            unmerged_steps = [step for step in steps if not step.merges]
            repaired_roles = [
                role for step in unmerged_steps for role in (*step.inserted, step.role)
            ]
            assert VALID_ROLE_SEQUENCE.fullmatch(
                "".join(role[0] for role in (*repaired_roles, *final_step.inserted))
            )
            assert sum(step.cost for step in (*steps, final_step)) == least_cost(
                input_roles
            )


def test_rejects_automaton_with_dead_state():
    with pytest.raises(ValueError, match="can end"):
        TurnAutomaton({START_STATE: ["user", "assistant"], "user": [], "assistant": []})


def test_repair_merges_inserts_and_relabels_turns(spark):
    conversations = {
        1: [("user", "Hi"), ("user", "Anyone?"), ("assistant", "Yes")],
        2: [("assistant", "Welcome"), ("user", "Thanks")],
        3: [
            ("user", "Hi"),
            ("assistant", "Hello"),
            ("system", "Why?"),
            ("assistant", "So"),
        ],
        4: [
            (" Human", "Hi"),
            (None, "Hello"),
            ("narrator", None),
            ("GPT", "<|im_end|>"),
        ],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    assert collect_messages(spark, rows) == {
        1: [("user", "Hi\n\nAnyone?"), ("assistant", "Yes")],
        2: [
            ("user", ""),
            ("assistant", "Welcome"),
            ("user", "Thanks"),
            ("assistant", ""),
        ],
        3: [
            ("user", "Hi"),
            ("assistant", "Hello"),
            ("user", "Why?"),
            ("assistant", "So"),
        ],
        4: [
            ("user", "Hi"),
            ("assistant", "Hello"),
            ("user", ""),
            ("assistant", "< |im_end|>"),
        ],
    }


def test_handles_duplicates_ties_nulls_and_long_texts(spark):
    long_text = "word " * 400_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 5, "user", "Hi"),
        (None, 5, "system", "Be"),
    ] * 2
    assert collect_messages(spark, rows) == {
        None: [("system", "Be"), ("user", "Hi"), ("assistant", long_text)]
    }
    assert collect_messages(spark, []) == {}


def test_assistant_spans_cover_only_original_assistant_turns(spark):
    turns = [("user", "é?"), ("assistant", "A"), ("assistant", "B"), ("user", "Bye")]
    [row] = format_conversations(
        make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    ).collect()
    assert [row.text[start:end] for start, end in row.assistant_spans] == [
        "A\n\nB<|im_end|>"
    ]
    assert row[-5:] == (4, 1, 0, 1, 6.0)


def test_repair_is_valid_and_optimal_across_conversation_parts(spark, tiny_tasks):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 2 + ["system", "tool", None]
    roles_by_conv = {
        conv_id: tuple(rng.choices(roles, k=size))
        for conv_id, size in {None: 90, 1: 8, 2: 7}.items()
    }
    rows = [
        (conv_id, i, role, f"t{i:03d}")
        for conv_id in roles_by_conv
        for i, role in enumerate(roles_by_conv[conv_id])
    ]
    parts = (
        format_conversations(make_turns_df(spark, rows * 2), turns_per_part=7)
        .sort("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 7
    for conv_id, input_roles in roles_by_conv.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert not MESSAGE_PATTERN.sub("", text)
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[0] for role, _ in MESSAGE_PATTERN.findall(text))
        )
        assert re.findall(r"t(\d+)", text) == [
            f"{i:03d}" for i in range(len(input_roles))
        ]
        assert sum(part.repair_cost for part in conv_parts) == least_cost(input_roles)


def test_formatted_chats_query_round_trips_source_turns(spark, sample):
    conversations = sample.sql(
        "SELECT conv_id, list((role, text) ORDER BY turn) FROM conversations GROUP BY conv_id"
    )
    texts = {
        row.conv_id: row.text
        for row in queries.formatted_chats(spark, sample.path).collect()
    }
    assert len(texts) == len(conversations)
    for conv_id, turns in conversations:
        inserted_turns = [("assistant", "")] if turns[-1][0] == "user" else []
        assert MESSAGE_PATTERN.findall(texts[conv_id]) == turns + inserted_turns
