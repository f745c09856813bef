"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from random import Random

from pyspark.sql.functions import inline, lit

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import collect_rows_by_key, collect_rows
from wardlake.frames import create_local_df
from wardlake.llm import chat
from wardlake.llm.chat_audit import audit_text_turns
from wardlake.llm.jobs import COUNTING_TOKENIZER
from wardlake.llm.tokenizing import resolve_tokenizer_path

PART_DDL = ",".join(
    f"{name}:{data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def make_turns_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<struct<{PART_DDL}>>",
    )


def text(content):
    return {"type": "text", "text": content}


def test_renders_parts_as_ordered_placeholders_with_attachments(spark):
    user_parts = [
        text("see"),
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image", "width": -57, "height": -57},
        {"type": "video", "uri": "d.mp4"},
    ]
    turns_df = make_turns_df(
        spark,
        [
            (1, 1, "assistant", [text("a<"), text("|b")]),
            (1, 0, "user", user_parts),
            (1, 2, None, None),
        ],
    )
    formatted_df = chat.with_expanded_tokens(
        chat.format_conversations(turns_df), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    (row,) = collect_rows(formatted_df.withColumn("read", chat.parse_turns("text")))

    assert row["text"] == (
        "<|im_start|>user\nsee<|image|><|audio|><|document|><|image|><|attachment|><|im_end|>\n"
        "<|im_start|>assistant\na<<|text|>|b<|im_end|>\n<|im_start|>\n<|im_end|>\n"
    )
    assert [tuple(attachment.values()) for attachment in row["attachments"]] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 51),
        ("document", "c.pdf", 512),
        ("image", None, 1),
        ("video", "d.mp4", 1),
    ]
    # Seven markers, six newlines and eight role and text tokens, plus the attachment tokens.
    assert row["expanded_tokens"] == 7 + 6 + 8 + 568
    ((start, length),) = (span.values() for span in row["loss_spans"])
    assert row["text"][start : start + length] == "a<<|text|>|b"
    assert [
        part["type"] for part in row["read"][0]["parts"]
    ] == "text image audio document image attachment".split()
    assert row["read"][1:] == [
        {"role": "assistant", "parts": [text("a<"), text("|b")]},
        {"role": "", "parts": []},
    ]


def test_custom_visitor_overrides_part_rendering(spark):
    class FixedTokenImageVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return self.attached(part, "image", lit(576))

    (row,) = collect_rows(
        chat.format_conversations(
            make_turns_df(spark, [(1, 0, "user", [{"type": "image"}])]),
            FixedTokenImageVisitor(),
        )
    )
    assert row["attachments"][0]["tokens"] == 576


def test_splits_long_conversation_into_bounded_segments_losslessly(spark):
    rows = [(1, min(turn, 30), "user", [text(f"{turn:02}")]) for turn in range(60)]
    (unsegmented,) = collect_rows(chat.format_conversations(make_turns_df(spark, rows)))
    segments = collect_rows(
        chat.format_conversations(
            make_turns_df(spark, rows[::-1]), segment_turns=8
        ).orderBy("segment")
    )
    assert "".join(row["text"] for row in segments) == unsegmented["text"]
    assert max(row["text"].count(chat.TURN_START) for row in segments) == 8


def test_null_turn_numbers_sort_last(spark):
    rows = [
        (1, None, "user", [text("unnumbered")]),
        (1, 5_000, "user", [text("late")]),
        (1, -1, "user", [text("early")]),
    ]
    parsed_df = (
        chat.format_conversations(make_turns_df(spark, rows))
        .orderBy("segment")
        .select(inline(chat.parse_turns("text")))
    )
    assert [row["parts"] for row in collect_rows(parsed_df)] == [
        parts for *_, parts in rows[::-1]
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    fragments = [
        *chat.MARKERS,
        "<",
        "|",
        "\\",
        "<\\|",
        ">",
        "\n",
        "assistant",
        "😀",
        " ",
        "$1",
        "%2",
        "+",
    ]
    adversarial_texts = [
        "".join(Random(seed).choices(fragments, k=seed % 12)) for seed in range(2_500)
    ]
    conversations = {
        None: [("assistant", content) for content in EDGE_CASE_TEXTS],
        1: [
            (("user", "assistant", content)[turn % 3], content)
            for turn, content in enumerate(adversarial_texts)
        ],
        2: [(None, None)],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    turns_df = create_local_df(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    audit_by_id = collect_rows_by_key(
        audit_text_turns(turns_df, resolve_tokenizer_path(COUNTING_TOKENIZER)),
        "conv_id",
    )

    for conv_id, messages in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{content or ''}\n" for role, content in messages
        )
        loss_text = "".join(
            content or "" for role, content in messages if role == "assistant"
        )
        row = audit_by_id[conv_id]
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(messages),
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )
