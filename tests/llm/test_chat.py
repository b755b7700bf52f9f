"""Test role repair against a brute-force search. All chat turns are synthetic."""

import re
from collections import defaultdict
from itertools import count, pairwise, product
from random import Random

import pytest

from cardrisk.llm import jobs
from cardrisk.llm.chat import format_conversations
from cardrisk.llm.role_repair import RepairCosts
from tests.llm.corpora import with_conflicting_columns
from tests.samples import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_TRANSITIONS = {"^s", "^u", "su", "ua", "au", "at", "ta", "a$"}


def conversations(spark, patterns: list[str]):
    turns = [
        (conv_id, *turn)
        for conv_id, pattern in enumerate(patterns)
        for turn in enumerate(pattern)
    ]
    rows = [(conv_id, n, ROLE_NAMES[role], f"<{n}>") for conv_id, n, role in turns]
    return make_df(spark, rows, TURNS_SCHEMA)


def parse_messages(text: str) -> list[tuple[str, str]]:
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(
            f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages
        )
        == text
    )
    return messages


def has_valid_transitions(roles: str) -> bool:
    return all(a + b in VALID_TRANSITIONS for a, b in pairwise(roles))


def brute_force_min_cost(pattern: str, costs: RepairCosts) -> int:
    def transition_cost(a: str, b: str) -> float:
        insertions = [
            "".join(roles) for n in range(4) for roles in product("suat", repeat=n)
        ]
        insert_costs = [
            costs.insert * len(roles)
            for roles in insertions
            if has_valid_transitions(a + roles + b)
        ]
        return min([*insert_costs, costs.merge if a == b else float("inf")])

    transition_costs = {(a, b): transition_cost(a, b) for a in "^suat" for b in "suat$"}

    def total_cost(assigned_roles: tuple[str, ...]) -> float:
        changed = [
            original
            for original, role in zip(pattern, assigned_roles)
            if original != role
        ]
        label_cost = sum(
            costs.assign if original == "?" else costs.relabel for original in changed
        )
        return label_cost + sum(
            transition_costs[pair] for pair in pairwise(["^", *assigned_roles, "$"])
        )

    return min(
        map(
            total_cost, product(*[{"u", "a", original} - {"?"} for original in pattern])
        )
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, insert=4, relabel=3)]
)
def test_repairs_are_valid_complete_and_minimum_cost(spark, costs):
    rng = Random(3)
    patterns = ["".join(rng.choices("suuaat?", k=1 + n % 6)) for n in range(150)]
    for row in format_conversations(conversations(spark, patterns), costs).collect():
        pattern, messages = patterns[row.conv_id], parse_messages(row.text)
        assert [role for role, _ in messages] == row.roles
        assert has_valid_transitions("^" + "".join(role[0] for role in row.roles) + "$")
        assert re.findall(r"<(\d+)>", row.text) == [str(n) for n in range(len(pattern))]
        assert len(messages) == len(pattern) + row.n_inserted - row.n_merged
        assert row.cost == brute_force_min_cost(pattern, costs)


def test_repair_merges_relabels_and_inserts_turns(spark):
    (row,) = format_conversations(conversations(spark, ["uuasau"])).collect()
    contents = [text for _, text in parse_messages(row.text)]
    assert contents == ["<0>\n\n<1>", "<2>", "<3>", "<4>", "<5>", ""]
    assert (row.n_merged, row.n_relabelled, row.n_inserted, row.cost) == (1, 1, 1, 10)
    assert [row.text[start:end] for start, end in row.assistant_spans] == ["<2>", "<4>"]


def test_long_conversations_are_repaired_in_parts_at_the_same_cost(spark):
    rng = Random(4)
    patterns = [
        "".join(rng.choices("suuaat?", k=length)) for length in (3, 4, 5, 16, 50)
    ]
    turns_df = conversations(spark, patterns)
    parts_by_conv = defaultdict(list)
    for row in (
        format_conversations(turns_df.union(turns_df), part_turns=4)
        .orderBy("part")
        .collect()
    ):
        parts_by_conv[row.conv_id].append(row)
    for unsplit in format_conversations(turns_df).collect():
        parts = parts_by_conv[unsplit.conv_id]
        text = "".join(part.text for part in parts)
        assert all(
            part.part == n and part.n_turns <= 4 for part, n in zip(parts, count())
        )
        assert sum(part.cost for part in parts) == unsplit.cost
        assert has_valid_transitions(
            "^" + "".join(role[0] for role, _ in parse_messages(text)) + "$"
        )
        assert re.findall(r"<\d+>", text) == re.findall(r"<\d+>", unsplit.text)


def test_handles_edge_case_turns_and_empty_input(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "Bot ", "last<|im_end|>"),
        (None, 5, "human", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
        (1, 0, None, None),
        (1, 1, "narrator", long_text),
    ]
    turns_df = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    assert {
        row.conv_id: parse_messages(row.text)
        for row in format_conversations(turns_df).collect()
    } == {
        None: [("user", "a\n\nb"), ("assistant", "last< |im_end|>")],
        1: [("user", ""), ("assistant", long_text)],
    }
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_job_formats_every_turn(spark, small_dir):
    formatted_rows = jobs.formatted_conversations(spark, small_dir).collect()
    turns_df = jobs.read_table(spark, small_dir, "conversations")
    assert sum(row.n_turns for row in formatted_rows) == turns_df.count()
