"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from shelflife.llm import chat
from shelflife.llm.chat import PART_FIELDS, audit_formatting, format_conversations
from tests.comparing import index_by_key, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_replaces_attachments_with_placeholders_in_order(spark):
    user_parts = [
        {"type": "text", "text": "Compare [IMG] <"},
        {"type": "other", "text": "s>"},
        {"type": "image", "ref": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "ref": "b.wav", "seconds": 1.5},
        {"type": "document", "ref": "c.pdf", "pages": 3},
    ]
    assistant_parts = [{"type": "text", "text": "Done"}, {"type": "image"}]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
    )
    turns = spark.createDataFrame(
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "user", None),
        ],
        f"conv_id long, turn long, role string, content array<struct<{fields}>>",
    )
    (row,) = format_conversations(turns, F.col("content")).collect()
    assert row.formatted == (
        "<s>user[SEP]Compare [\\IMG] <\ns>\n[IMG]\n[AUDIO]\n[DOC]</s>"
        "<s>assistant[SEP]Done\n[IMG]</s><s>user[SEP]</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Done\n[IMG]"
    ]
    assert row.attachments == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 50),
        ("document", "c.pdf", 768),
        ("image", None, 1),
    ]
    assert row.attachment_tokens == 822


def test_adversarial_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "<",
        "[",
        "s>",
        "<\\s>",
        "\n",
        "\r",
        "$1",
        "🙂",
        "a",
    ]
    roles = ["user", "assistant", "assistant[SEP]", "system\\"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(60)
    }
    conversations[60] = [("assistant", "long </s> " * 100_000)]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    def expected_audit(turns: list[tuple[str, str]]) -> tuple:
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        return len(turns), sha256(transcript), len(loss_text), sha256(loss_text)

    audit_df = audit_formatting(
        spark.createDataFrame(rows, TURNS_SCHEMA), segment_turns=4
    )
    columns = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    actual = index_by_key(audit_df, *columns)
    assert actual == {
        conv_id: expected_audit(turns) for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, -1, None, None),
    ]
    extra_columns = {name: F.lit(0) for name in ("flat", "segment", "turns", "content")}
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(extra_columns)
    audit_df = audit_formatting(turns)
    transcript = "\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    assert values(audit_df, "conv_id", "turns_sha256", "loss_chars") == [
        (None, sha256(transcript), 0)
    ]
    assert audit_formatting(turns.limit(0)).isEmpty()
