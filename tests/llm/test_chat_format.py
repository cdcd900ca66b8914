"""Tests for chat repair and formatting. All chat turns in this file are synthetic."""

import random
import re
from functools import cache
from itertools import groupby, product

from stayfold.llm.chat_format import RepairCosts, format_chats, repaired_chats
from tests.llm.support import stored, table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?(ua(ta)*)+")
VALID_ROLE_SEQUENCES = [
    "".join(sequence)
    for length in range(2, 9)
    for sequence in product("suat", repeat=length)
    if VALID_ROLE_PATTERN.fullmatch("".join(sequence))
]


@cache
def edit_cost(given: str, wanted: str, may_merge: str = "") -> float:
    """Compute the minimum edit cost from ``given`` to ``wanted`` roles by brute force."""
    if not given:
        return RepairCosts.insert * len(wanted)

    def relabel_cost(role: str) -> float:
        return (
            RepairCosts.guess
            if given[0] == "?"
            else RepairCosts.relabel * (given[0] != role)
        )

    costs = [float("inf")]
    if may_merge:
        costs.append(
            RepairCosts.merge
            + relabel_cost(may_merge)
            + edit_cost(given[1:], wanted, may_merge)
        )
    if wanted:
        costs.append(
            relabel_cost(wanted[0]) + edit_cost(given[1:], wanted[1:], wanted[0])
        )
        costs.append(RepairCosts.insert + edit_cost(given, wanted[1:]))
    return min(costs)


def messages(text: str) -> list[tuple[str, str]]:
    pattern = r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n"
    assert not re.sub(pattern, "", text, flags=re.DOTALL)
    matches = re.findall(pattern, text, flags=re.DOTALL)
    assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in matches))
    return matches


def make_turns(role_sequences: list[str]) -> list[tuple]:
    return [
        (conv_id, turn, ROLES[role_code], f"w{turn}")
        for conv_id, sequence in enumerate(role_sequences)
        for turn, role_code in enumerate(sequence)
    ]


def test_short_conversations_get_minimum_cost_repair(spark):
    role_sequences = [
        "".join(sequence)
        for length in range(1, 5)
        for sequence in product(ROLES, repeat=length)
    ]
    chats = (
        format_chats(table(spark, make_turns(role_sequences), TURN_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    for sequence, chat in zip(role_sequences, chats, strict=True):
        assert chat.cost == min(
            edit_cost(sequence, target) for target in VALID_ROLE_SEQUENCES
        ), sequence
        assert [role for role, _ in messages(chat.text)] == chat.roles
        assert re.findall(r"w\d", chat.text) == [
            f"w{turn}" for turn in range(len(sequence))
        ]


def test_renders_merge_relabel_and_insert_repairs(spark):
    chats = format_chats(
        table(spark, make_turns(["uua", "uuua", "a"]), TURN_SCHEMA)
    ).orderBy("conv_id")
    merged, relabelled, padded = chats.collect()
    assert messages(merged.text) == [("user", "w0\n\nw1"), ("assistant", "w2")]
    assert [relabelled.text[slice(*span)] for span in relabelled.assistant_spans] == [
        "w1",
        "w3",
    ]
    assert messages(padded.text) == [("user", ""), ("assistant", "w0")]
    counts = [
        (chat.n_merges, chat.n_relabels, chat.n_insertions)
        for chat in (merged, relabelled, padded)
    ]
    assert counts == [(1, 0, 0), (0, 1, 0), (0, 0, 1)]


def test_splitting_large_conversation_preserves_repair_cost(spark, configure):
    configure("spark.stayfold.skew.rowsPerTask", 200)
    rng = random.Random(0)
    role_sequences = [
        "".join(rng.choices("suuuaaat?", k=length)) for length in (600, 40, 2)
    ]
    turns = table(
        spark, make_turns(role_sequences) + make_turns(role_sequences)[:30], TURN_SCHEMA
    )
    unsplit_chats = format_chats(turns).orderBy("conv_id").collect()
    parts = (
        format_chats(turns, part_chars=700, fan_in=5)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert len(parts) > 80
    for chat, (_, chat_parts) in zip(
        unsplit_chats, groupby(parts, lambda part: part.conv_id), strict=True
    ):
        costs, texts = zip(*((part.cost, part.text) for part in chat_parts))
        assert sum(costs) == chat.cost and messages("".join(texts))
        assert re.findall(r"w\d+", "".join(texts)) == re.findall(r"w\d+", chat.text)


def test_handles_edge_case_turns_and_empty_input(spark):
    rows = [
        (None, None, "gpt", "last <|im_end|> é"),
        (None, 0, " Human ", "x" * 200_000),
        (None, 0, "system", None),
        (None, 0, "system", None),
    ]
    chat = format_chats(table(spark, rows, TURN_SCHEMA)).first()
    expected = [
        ("system", ""),
        ("user", "x" * 200_000),
        ("assistant", "last < |im_end|> é"),
    ]
    assert (chat.conv_id, chat.n_turns, chat.cost, messages(chat.text)) == (
        None,
        3,
        0,
        expected,
    )
    assert format_chats(table(spark, [], TURN_SCHEMA)).isEmpty()


def test_repaired_conversations_are_valid_and_preserve_text(spark, small_data):
    chats = {
        chat.conv_id: chat.text for chat in repaired_chats(spark, small_data).collect()
    }
    assert all(map(messages, chats.values()))
    assert all(
        turn["text"] in chats[turn["conv_id"]]
        for turn in stored(small_data, "conversations")
    )
