"""Test role repair against a brute-force search over edits. All conversations are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from salestrata.llm.chat import ChatTemplate, format_chats
from salestrata.llm.jobs import formatted_chats, read_table
from salestrata.llm.role_repair import TurnRules
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import with_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": None}
VALID_ROLE_PATTERN = "s?(ua)+"
MINIMAL_TEMPLATE = ChatTemplate("<{role}>", ";", "+")


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, rows))


def brute_force_min_repair_cost(roles: str) -> int:
    """Find the minimum repair cost by uniform-cost search over relabellings, merges and insertions."""
    queue = sorted(
        (
            4 * sum(old not in ("?", new) for old, new in zip(roles, labels)),
            "".join(labels),
        )
        for labels in product("sua", repeat=len(roles))
    )
    visited = set()
    while not re.fullmatch(VALID_ROLE_PATTERN, (best := heapq.heappop(queue))[1]):
        cost, sequence = best
        if sequence in visited:
            continue
        visited.add(sequence)
        for i, role in product(range(len(sequence) + 1), "sua"):
            heapq.heappush(queue, (cost + 2, sequence[:i] + role + sequence[i:]))
            if sequence[i : i + 2] == role * 2:
                heapq.heappush(queue, (cost + 1, sequence[:i] + sequence[i + 1 :]))
    return best[0]


def parse_messages(text: str) -> list[tuple[str, str]]:
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
        )
        == text
    )
    assert re.fullmatch(VALID_ROLE_PATTERN, "".join(role[0] for role, _ in messages))
    return messages


def extract_message_words(text: str) -> list[str]:
    return [word for _, content in parse_messages(text) for word in content.split()]


def test_repairs_all_short_conversations_at_minimum_cost(spark):
    chats = [
        "".join(roles) for size in range(1, 5) for roles in product(ROLES, repeat=size)
    ]
    rows = [
        (conv_id, turn, ROLES[role], f"t{turn}")
        for conv_id, chat in enumerate(chats)
        for turn, role in enumerate(chat)
    ]
    repaired = format_chats(make_turns_df(spark, rows)).collect()
    assert len(repaired) == len(chats)
    for row in repaired:
        assert row.repair_cost == brute_force_min_repair_cost(
            chats[row.conv_id]
        ), chats[row.conv_id]
        assert extract_message_words(row.text) == [
            f"t{turn}" for turn in range(row.n_turns)
        ]
        answers = [
            content for role, content in parse_messages(row.text) if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.answers] == " ".join(
            answers
        ).split()


def test_formatted_chats_preserves_all_words_in_order(spark, tables):
    expected = defaultdict(list)
    for conv_id, _, _, text in sorted(
        collect_tuples(read_table(spark, str(tables), "conversations"))
    ):
        expected[conv_id] += text.split()
    rows = formatted_chats(spark, str(tables)).collect()
    assert {row.conv_id: extract_message_words(row.text) for row in rows} == expected


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_splitting_long_conversations_preserves_total_repair_cost(spark):
    rng = random.Random(9)
    sizes = {1: 1500, None: 200, 2: 5}
    roles = list(ROLES.values())
    rows = [
        (conv_id, i**2, rng.choice(roles), f"t{i}")
        for conv_id in sizes
        for i in range(sizes[conv_id])
    ]
    unsplit_costs = {
        row.conv_id: row.repair_cost
        for row in format_chats(make_turns_df(spark, rows)).collect()
    }
    parts = (
        format_chats(make_turns_df(spark, rows), part_turns=37)
        .orderBy("part")
        .collect()
    )
    assert max(row.n_turns for row in parts) <= 37
    for conv_id, size in sizes.items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        assert [row.part for row in conv_parts] == list(range(len(conv_parts)))
        assert extract_message_words("".join(row.text for row in conv_parts)) == [
            f"t{i}" for i in range(size)
        ]
        assert sum(row.repair_cost for row in conv_parts) == unsplit_costs[conv_id]


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        *[(1, 0, " User", "hi")] * 2,
        *[(1, None, "bot", "last"), (1, 5, "user", None)],
        *[(None, 1, None, "b"), (None, 1, None, "a"), (2, -7, "assistant", long_text)],
    ]
    result_df = format_chats(make_turns_df(spark, rows), template=MINIMAL_TEMPLATE)
    assert set(
        collect_tuples(
            result_df.select("conv_id", "text", "merges", "relabels", "insertions")
        )
    ) == {
        (1, "<user>hi+hi+;<assistant>last;", 2, 1, 0),
        (None, "<user>a;<assistant>b;", 0, 2, 0),
        (2, f"<user>;<assistant>{long_text};", 0, 0, 1),
    }
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_custom_rules_allow_additional_roles(spark):
    transitions = TurnRules().follows | {
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    }
    turns_df = make_turns_df(spark, [(1, 0, "user", "q"), (1, 1, "tool", "r")])
    [row] = format_chats(
        turns_df,
        rules=TurnRules(transitions, relabel_cost=9),
        template=MINIMAL_TEMPLATE,
    ).collect()
    assert row.text == "<user>q;<assistant>;<tool>r;<assistant>;"
