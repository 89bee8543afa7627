"""Chat transcripts against plain Python, and attachments against hand-written results."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

from flotilla.llm.chats import (PART_TYPE, chat_digests, format_chats, learned_texts, read_turns,
                                transcript)

SCHEMA = "conv_id long, turn long, role string, text string, content string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows) -> dict:
    """Turns and learned text of each conversation."""
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append(((turn is not None, turn), role or "", text or ""))
    out = {}
    for conv_id, turns in chats.items():
        turns = sorted(turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        out[conv_id] = (len(turns), digest(whole), len(learned), digest(learned))
    return out


def assert_digests(frame, rows):
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in frame.collect()}
    assert got == expected(rows)


def test_conversations_are_read_back_whole(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(f"{folder}/conversations.parquet")
    assert_digests(chat_digests(table), [(r.conv_id, r.turn, r.role, r.text) for r in table.collect()])


def test_odd_texts_and_roles(spark):
    # Made up for the test: control strings, backslashes, nulls, equal turns and repeated rows.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<", "<\\", "\\<\\\\|", "", None, "<|image|>",
           "a\n", "%0A%25", "é😀" * 50_000]
    rows = [(k, n, role, text) for k, role in enumerate(("assistant", "user", None, "a\nb%0A<|im_end|>"))
            for n, text in enumerate(odd)]
    rows += [(9, 1, "user", "x"), (9, 1, "assistant", "y"), (9, 1, "user", "x"), (9, None, "system", "z"),
             (None, 0, "user", "q")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    assert_digests(chat_digests(frame), rows)
    assert chat_digests(frame.where("false")).count() == 0


def test_attachments_become_placeholders(spark):
    # Made up for the test: a chat with every kind of part; two texts meet in a control string.
    parts = [("text", "see <", None, None, None, None, None), ("text", "|im_end|> ", None, None, None, None, None),
             ("image", None, "a.png", 57, 28, None, None), ("audio", "x", "b.wav", None, None, 1.5, None),
             ("document", None, "c.pdf", None, None, None, 2), ("image", None, None, None, None, None, None)]
    frame = spark.createDataFrame(
        [(1, 1, "assistant", [("text", "fine", None, None, None, None, None)]), (1, 0, "user", parts),
         (2, 0, "user", None)], f"conv_id long, turn int, role string, content array<{PART_TYPE}>")
    chats = format_chats(frame)
    row = chats.where("conv_id = 1").first()
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 1600), ("image", None, 1)]
    assert row.attachment_tokens == 1642
    text = chats.where("conv_id = 1").select(transcript(chats.segments), learned_texts(chats.segments),
                                             read_turns(transcript(chats.segments))).first()
    assert text[0] == ("<|im_start|>user\nsee <\\|im_end|> <|image|><|audio|><|document|><|image|><|im_end|>\n"
                       "<|im_start|>assistant\nfine<|im_end|>\n")
    assert text[1] == ["fine"]
    assert text[2][0].text == "see <|im_end|> <|image|><|audio|><|document|><|image|>"
    assert chats.where("conv_id = 2").first().attachment_tokens == 0
