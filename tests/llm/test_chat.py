"""Tests for chat formatting. All conversations, including injected turns, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from hirehouse.llm import chat
from tests.llm.corpus import PYTHON_NODE_PATTERN, make_docs_df, with_conflicting_columns
from tests.support import get_final_plan, rows_of

TURN_DDL = "conv_id long, turn long, role string, text string"
DEFAULT_TEMPLATE = chat.ChatTemplate()
# These markers are self-overlapping, so text can complete a marker without containing one.
MARKDOWN_TEMPLATE = chat.ChatTemplate(
    opening="### ", separator=":: ", closing="\n\n", ending=""
)
FRAGMENTS = [
    *(
        "<turn>",
        "</turn>",
        "<|im_end|>",
        "<|im_start|>",
        "### ",
        "##",
        ":",
        ":: ",
        "<",
        "turn>",
    ),
    *("\\", "\\0", "\\1", "0", "2", "\n", " ", "é", "😀", "assistant", "ok"),
]


def round_trip_conversations(spark, rows, template=DEFAULT_TEMPLATE):
    turns_df = with_conflicting_columns(
        make_docs_df(spark, rows, TURN_DDL), "formatted", "safe", "part"
    )
    formatted_col = F.col("formatted")
    result_df = chat.format_conversations(turns_df, template).withColumns(
        {
            "parsed": template.parse(formatted_col),
            "masked": chat.extract_loss_texts(
                formatted_col, F.col("loss_spans"), template
            ),
        }
    )
    return {row.conv_id: row for row in result_df.collect()}


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, chat.CHAT_ML, MARKDOWN_TEMPLATE]
)
def test_round_trip_preserves_adversarial_content(spark, template):
    rng = random.Random(0)

    def make_random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", make_random_text()]),
            make_random_text(),
        )
        for conv_id in range(300)
        for turn in range(4)
    ]
    conversations = round_trip_conversations(spark, rows, template)
    for conv_id in range(300):
        expected_turns = [row[2:] for row in rows[4 * conv_id : 4 * conv_id + 4]]
        assert [tuple(turn) for turn in conversations[conv_id].parsed] == expected_turns
        assert conversations[conv_id].masked == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 0, "user", "C:\\temp <b>\nok"),
        (1, 1, "assistant", "é</turn>\n<turn>user\n\\"),
    ]
    conversation = round_trip_conversations(spark, rows)[1]
    assert conversation.formatted == (
        "<turn>user\nC:\\temp <b>\nok</turn>\n<turn>assistant\né\\2\n\\1user\n\\0</turn>\n"
    )
    assert (
        [tuple(span) for span in conversation.loss_spans],
        conversation.escaped_turns,
    ) == ([(49, 14)], 1)


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    edge_case_turns = [
        (None, "z", "last"),
        (1, None, None),
        *((0, "user", text) for text in "baa"),
    ]
    long_conversation = [
        (2, turn, "assistant", "x" * (10**6 if turn == 9 else 5))
        for turn in range(20_000)
    ]
    conversations = round_trip_conversations(
        spark, [(None, *row) for row in edge_case_turns] + long_conversation
    )
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("z", "last"),
    ]
    assert [tuple(turn) for turn in conversations[None].parsed] == expected_turns
    assert conversations[None].masked == []
    assert conversations[2].masked == [row[3] for row in long_conversation]


def test_rejects_malformed_text_and_invalid_markers(spark):
    texts = [
        "junk<turn>a\nb</turn>\n",
        "<turn>a\nb",
        "<turn>a\nb</turn>\nmore",
        "<turn>",
        None,
    ]
    parsed_df = make_docs_df(spark, list(enumerate(texts))).select(
        DEFAULT_TEMPLATE.parse(F.col("text"))
    )
    assert rows_of(parsed_df) == [(None,)] * len(texts)
    with pytest.raises(ValueError, match="marker"):
        chat.ChatTemplate(closing="\\end")


def test_formatting_uses_no_python_udfs_and_handles_empty_input(spark):
    turns_df = make_docs_df(spark, [(1, 0, "user", "hi")], TURN_DDL)
    assert not PYTHON_NODE_PATTERN.search(
        get_final_plan(chat.format_conversations(turns_df))
    )
    assert round_trip_conversations(spark, []) == {}
