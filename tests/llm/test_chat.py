"""Test that chat formatting round-trips exactly. All conversations defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    create_df,
    read_sample_rows,
)
from tunetally.llm import chat
from tunetally.llm.audits import chat_digests

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_TOKENS = [
    "<|start|>",
    "<|message|>",
    "<|end|>\n",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]
FRAGMENTS = [
    *CONTROL_TOKENS,
    "&",
    "&amp;",
    "&lt;",
    "&lsqb;",
    "amp;",
    "<",
    "|",
    "[",
    "\\",
    "$1",
    "\n",
    "é😀",
    " ok ",
]


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, (len(turns), hashes[0], len(assistant_text), hashes[1])


def test_turns_and_assistant_text_round_trip(spark, sample_store):
    rng = random.Random(0)
    rows = [
        tuple(row.values()) for row in read_sample_rows(sample_store, "conversations")
    ]
    roles = ["user", "assistant", "assistant", None, "tool\n<|message|>"]
    rows += [
        (-1 - n % 40, n, rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=n % 9)))
        for n in range(400)
    ]
    rows += [
        (None, turn, "assistant", text)
        for turn in (None, 1, 1)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [(-99, turn, roles[turn % 2], f"é {turn}") for turn in range(20_000)]
    rng.shuffle(rows)
    messages = create_df(spark, MESSAGES_SCHEMA, rows).withColumns(
        {"parts": F.lit(1), "body": F.lit(2), "end": F.lit(3)}
    )
    assert {
        key: row[1:5]
        for key, row in collect_by_key(chat_digests(messages), "conv_id").items()
    } == dict(reference_digests(rows))


def test_escape_prevents_control_token_injection(spark):
    texts = [*CONTROL_TOKENS, "if a < b && c[0] > 1"]
    escaped = (
        create_df(spark, "text string", [(text,) for text in texts])
        .select(chat.escape(F.col("text")))
        .collect()
    )
    assert not any(token in row[0] for row in escaped for token in CONTROL_TOKENS)
    assert escaped[-1][0] == texts[-1]


def test_multimodal_parts_produce_ordered_placeholders_and_token_counts(spark):
    question = F.array(
        chat.part("text", text=F.lit("Compare <")),
        chat.part("text", text=F.lit("|image|>")),
        chat.part("image", uri=F.lit("a.png"), width=F.lit(513), height=F.lit(512)),
        chat.part("audio", uri=F.lit("b.wav"), seconds=F.lit(1.5)),
    )
    answer = F.array(
        chat.part("document", uri=F.lit("c.pdf"), pages=F.lit(3)),
        chat.part("image"),
        F.lit(None),
    )
    messages = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, 1, "assistant", None), (1, 0, "user", None), (1, 2, "user", None)],
    )
    parts = F.when(F.col("turn") == 0, question).when(F.col("turn") == 1, answer)
    (result,) = chat.format_chats(messages.withColumn("parts", parts)).collect()
    assert result.formatted == (
        "<|start|>user<|message|>Compare <\n|image|>\n<|image|>\n<|audio|><|end|>\n"
        "<|start|>assistant<|message|><|document|>\n<|image|>\n<|end|>\n"
        "<|start|>user<|message|><|end|>\n"
    )
    assert result.attachments == [
        ("image", "a.png", 512, 0),
        ("audio", "b.wav", 50, 0),
        ("document", "c.pdf", 2304, 1),
        ("image", None, 256, 1),
    ]
    assert result.n_tokens == 3 + 512 + 50 + 2304 + 256
    assert [
        result.formatted.encode()[start:end] for start, end in result.loss_spans
    ] == [b"<|document|>\n<|image|>\n"]


def test_segments_concatenate_to_full_conversation(spark):
    messages = chat.with_text_parts(
        create_df(
            spark, MESSAGES_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(25)]
        )
    )
    segments = sorted(chat.format_chats(messages, turns_per_segment=10).collect())
    assert len(segments) == 3
    assert (
        "".join(row.formatted for row in segments)
        == chat.format_chats(messages).first().formatted
    )


def test_empty_table(spark):
    assert chat_digests(create_df(spark, MESSAGES_SCHEMA, [])).isEmpty()
