"""Tests for conversation formatting. All turns are synthetic."""

import random

from starmart.llm.chat import (
    compute_conversation_digests,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm.corpus import create_df, generate_text, with_conflicting_columns
from tests.llm.plain import digest
from tests.support import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    *"<|\\\n😀é\0 ",
    "<\\|",
]


def test_applies_chat_template_and_loss_mask(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(7, 1, "assistant", "é<|im_end|>\\"), (7, 0, "user", "😀")],
    )
    (row,) = format_conversations(turns).collect()
    assert (
        row.text
        == "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\né<\\|im_end|>\\\\<|im_end|>\n"
    )
    assert (row.conv_id, row.n_turns, row.loss_spans) == (7, 2, [(51, 65)])


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + i % 5)
        ]
        for i in range(400)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, conversation in enumerate(conversations)
        for turn, message in enumerate(conversation)
    ]
    formatted = format_conversations(create_df(spark, TURNS_SCHEMA, rows)).collect()

    assert len(formatted) == len(conversations)
    for row in formatted:
        conversation = conversations[row.conv_id]
        assert parse_turns(row.text) == conversation and row.text.count(
            "<|"
        ) == 2 * len(conversation)
        loss_texts = [unescape(row.text[start:end]) for start, end in row.loss_spans]
        assert loss_texts == [
            text for role, text in conversation if role == "assistant"
        ]


def test_long_and_malformed_conversations_round_trip(spark):
    conversations = {
        1: [(turn, "assistant", f"t{turn}") for turn in range(-5, 300)],
        2: [
            *[(0, "assistant", "again")] * 250,
            (0, "user", "a"),
            (0, "user", "b"),
            (None, "assistant", "last"),
        ],
        0: [(0, None, None), (1, "assistant", generate_text(1, 200_000))],
        None: [(None, "user", "")],
    }
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, conversation in conversations.items()
            for turn in conversation
        ],
    )
    formatted = format_conversations(with_conflicting_columns(turns), turns_per_part=40)

    expected = []
    for conv_id, conversation in conversations.items():
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conversation
        )
        loss_text = "".join(
            text for _, role, text in conversation if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conversation),
                digest(full_text.encode()),
                len(loss_text),
                digest(loss_text.encode()),
            )
        )
    assert_rows_equal(
        compute_conversation_digests(formatted).drop("formatted_chars"), expected
    )
    assert formatted.agg({"n_turns": "max"}).first()[0] == 40


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
