"""Round-trip tests for chat template rendering and parsing. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import to_multiset, sha256_hex
from wakeline.llm import chat_format
from wakeline.llm.kernels.chat_grammar import ChatTemplate, unescape

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>"),
    ChatTemplate("[[", "::", "]]"),
]
FRAGMENTS = [
    *"#[]: \n\\}é😀",
    "### ",
    "</turn>",
    "</tu",
    "rn>",
    "<|im_start|>",
    "<|im_end|>",
]
FRAGMENTS += ["\\u{23}", "\\u{", "ffffff"]
CONTENT = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)


@settings(max_examples=500)
@given(st.sampled_from(TEMPLATES), st.lists(st.tuples(CONTENT, CONTENT), max_size=4))
def test_arbitrary_turns_round_trip_without_delimiter_injection(template, turns):
    text, parsed = template.render(turns)
    assert template.parse(text) == parsed
    assert [
        (turn.role, unescape(text[turn.start : turn.end])) for turn in parsed
    ] == turns
    assert text.count(template.opening) == text.count(template.closing) == len(turns)


def test_escapes_only_conflicting_sequences():
    text, _ = ChatTemplate().render(
        [("user", r"C:\dir # note: <b>"), ("assistant", r"\### user: </turn> ok")]
    )
    assert text.splitlines() == [
        r"### user: C:\dir # note: <b></turn>",
        r"### assistant: \\u{23}## user: \u{3c}/turn> ok</turn>",
    ]


@pytest.mark.parametrize(
    "text",
    ["x### a: b</turn>\n", "### a: b", "### a</turn>\n", "### a: b</turn>c</turn>\n"],
)
def test_parse_returns_none_for_malformed_text(text):
    assert ChatTemplate().parse(text) is None


def test_rejects_template_that_conflicts_with_escape_syntax():
    with pytest.raises(ValueError, match="ambiguous"):
        ChatTemplate("{", ":", "}").render([("user", "}")])


def test_loss_mask_covers_assistant_text(spark):
    rows = [
        (1, 1, "assistant", "😀 hi"),
        (1, 0, "user", "é"),
        (1, 2, "assistant", None),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS section", "0 AS part", "0 AS loss_spans"
    )
    (row,) = chat_format.format_conversations(turns_df).collect()
    assert (
        row.text
        == "### user: é</turn>\n### assistant: 😀 hi</turn>\n### assistant: </turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["😀 hi", ""]


def test_edge_case_and_large_conversations_round_trip(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(chat_format, "PART_CHARS", 5_000)
    conversations = {
        1: [
            (turn, ("user", "assistant")[turn % 2], f"### turn {turn}</turn>")
            for turn in range(-1_500, 3_000)
        ],
        2: [
            (0, None, None),
            (1, "assistant", "b"),
            (1, "assistant", "b"),
            (1, "user", "a"),
            (None, "assistant", "z"),
        ],
        None: [(0, "a: b", "long " * 300_000), (1, "assistant", "")],
    }
    turns_df = spark.createDataFrame(
        [
            (conv_id, *row)
            for conv_id, rows in conversations.items()
            for row in rows[::-1]
        ],
        SCHEMA,
    )
    formatted_df = chat_format.format_conversations(turns_df)
    expected = []
    for conv_id, rows in conversations.items():
        messages = [(role or "", text or "") for _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        rendered, _ = ChatTemplate().render(messages)
        expected.append(
            (
                conv_id,
                len(rows),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
                len(rendered),
            )
        )
    assert to_multiset(chat_format.parse_conversations(formatted_df)) == to_multiset(
        expected
    )
    assert to_multiset(chat_format.round_trip(turns_df)) == to_multiset(expected)
    assert formatted_df.filter("conv_id = 1").count() > 10


def test_reassembles_split_conversation_with_null_id(
    spark, many_tasks, nothing_is_small
):
    rows = [(None, 1_000 * turn, "assistant", "a") for turn in range(9)] + [
        (1, 0, "assistant", "b")
    ]
    actual_df = chat_format.round_trip(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS key")
    )
    assert to_multiset(actual_df.select("conv_id", "loss_sha256")) == to_multiset(
        [(None, sha256_hex("a" * 9)), (1, sha256_hex("b"))]
    )


def test_handles_empty_input(spark):
    assert (
        chat_format.parse_conversations(
            chat_format.format_conversations(spark.createDataFrame([], SCHEMA))
        ).count()
        == 0
    )
    assert chat_format.round_trip(spark.createDataFrame([], SCHEMA)).count() == 0
