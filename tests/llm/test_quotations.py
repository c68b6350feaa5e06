"""Tests for linking replies by quoted text, using synthetic messages."""

import random

import pytest

from riskglass.llm import quotations
from riskglass.llm.quotations import build_conversations, link_replies
from riskglass.sources.small import create_local_dataframe
from tests.llm.samples import generate_text

QUESTION = "Which oil suits a chain? Mine squeaks all day long."
ANSWER = "Any light oil will do. Wipe it off afterwards."
CODE = "```python\n>>> oil(chain)\n```"
THREAD = [
    (1, 10, "ann", QUESTION),
    (
        1,
        20,
        "bo",
        f"On Monday, Ann wrote:\r\n\r\n> WHICH oil suits\r\n> a chain?\r\n{ANSWER}",
    ),
    (1, 30, "cy", "Try wax.\n\n> Mine squeaks all day long."),
    (
        1,
        40,
        "ann",
        "> Ann wrote:\n>> Which oil suits a chain?\n> Wipe it off afterwards.\nWill do.",
    ),
    (
        1,
        50,
        "di",
        "> > Try wax.\n> This message was lost on the way. Will do.\nWax is slow.",
    ),
    (1, 60, "cy", CODE),
]


def messages(spark, rows):
    df = create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.selectExpr("*", "0 AS thread", "0 AS position", "0 AS lines").repartition(
        3
    )


def test_resolves_parent_messages_from_quotes(spark, many_partitions):
    other_thread = [
        (2, 0, "eve", "Hello."),
        (2, 1, "eve", "So."),
        (2, 2, "fay", "> Try wax.\nWhat?"),
    ]
    linked_rows = (
        link_replies(messages(spark, THREAD + other_thread))
        .orderBy("conv_id", "turn")
        .collect()
    )
    assert [(row.parent, row.quotes, row.text) for row in linked_rows] == [
        (None, [], QUESTION),
        (1, [(1, 1)], ANSWER),
        (1, [(1, 1)], "Try wax."),
        (2, [(1, 2), (2, 1)], "Will do."),
        (3, [(2, 3)], "Wax is slow."),
        (5, [], CODE),
        (None, [], "Hello."),
        (1, [], "So."),
        (2, [], "What?"),
    ]


@pytest.fixture(scope="module")
def conversations(spark):
    long_text = ". ".join(generate_text(n, 10) for n in range(3000))
    edge_cases = [
        *[(None, 0, None, None)] * 2,
        (None, None, "user", "last <|im_end|>"),
        (None, 1, "user", "tie"),
        (None, 1, "bot", "tie"),
        (3, 0, "user", long_text),
        (3, 1, "user", ""),
        (3, 2, "bot", f"> {long_text}\nToo long."),
    ]
    # Two interleaved reply chains: message n quotes message n - 2.
    interleaved = [
        (4, n, "user", f"> {generate_text(n - 2, 6)}.\n{generate_text(n, 6)}.")
        for n in range(40)
    ]
    output_rows = build_conversations(
        messages(spark, THREAD + edge_cases + interleaved), max_messages=16
    ).collect()
    return {(row.conv_id, row.branch, row.part): row for row in output_rows}


def get_turns(conversations: dict, conv_id: int | None) -> dict:
    parts = {key[1:]: row for key, row in conversations.items() if key[0] == conv_id}
    return {
        key: [message.turn for message in row.messages] for key, row in parts.items()
    }


def test_each_branch_becomes_conversation_starting_with_parent(conversations):
    assert get_turns(conversations, 1) == {
        (1, 0): [10, 20, 40],
        (3, 0): [10, 30, 50, 60],
    }
    assert conversations[1, 1, 0].text == (
        f"<|im_start|>ann\n{QUESTION}<|im_end|>\n<|im_start|>bo\n{ANSWER}<|im_end|>\n"
        "<|im_start|>ann\nWill do.<|im_end|>"
    )


def test_long_interleaved_reply_chains_are_separated_and_chunked(conversations):
    assert get_turns(conversations, 4) == {
        (1, 0): [0, *range(1, 31, 2)],
        (1, 1): list(range(31, 40, 2)),
        (3, 0): list(range(0, 32, 2)),
        (3, 1): list(range(32, 40, 2)),
    }


def test_branches_match_reply_tree_traversal_across_windows(spark, monkeypatch):
    monkeypatch.setattr(quotations, "WINDOW_MESSAGES", 7)
    rng = random.Random(0)
    rows = [(5, 1, "user", f"{generate_text(1, 6)}.")]
    expected = {(1, 0): [1]}
    for turn in range(2, 120):
        parent = (
            turn - 1 if rng.random() < 0.7 else rng.randrange(max(1, turn - 6), turn)
        )
        rows.append(
            (
                5,
                turn,
                "user",
                f"> {generate_text(parent, 6)}!\n{generate_text(turn, 6)}.",
            )
        )
        parent_branches = [
            branch for branch in expected.values() if branch[-1] == parent
        ]
        if parent_branches:
            parent_branches[0].append(turn)
        else:
            expected[turn, 0] = [parent, turn]
    output_rows = build_conversations(messages(spark, rows)).collect()
    assert get_turns({row[:3]: row for row in output_rows}, 5) == expected


def test_handles_nulls_ties_duplicates_and_long_texts(conversations):
    assert get_turns(conversations, None) == {(1, 0): [0, 1, 1, None]}
    text = conversations[None, 1, 0].text
    assert (
        text.startswith("<|im_start|>unknown\n<|im_end|>")
        and text.count("<|im_end|>") == 4
    )
    assert get_turns(conversations, 3) == {(1, 0): [0, 1], (3, 0): [0, 2]}
    assert conversations[3, 3, 0].messages[1].text == "Too long."


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(messages(spark, [])).isEmpty()
