"""Chat formatting: whatever the texts hold, reading the formatted text gives them back."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playlake.llm import chat_format
from tests.conftest import data_dir

# Made-up texts full of control strings and escapes.
PIECES = ["<|turn|>", "<|text|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "<", "[", "|", "/", "a", "\n", "é", " "]


def test_control_strings_come_back(spark):
    rng = random.Random(3)
    text = lambda: "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
    rows = [(c, t, rng.choice(["user", "assistant", "<|text|>", None]), rng.choice([text(), None, text()])) for c in range(40) for t in range(rng.randint(1, 9))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(df.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))).cache()
    for r in chat_format.read_chats(chats).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.loss_text == "".join(x[3] or "" for x in own if x[2] == "assistant")
    for r in chats.collect():
        assert r.text == "".join(s.text for s in r.segments)
        assert all(c not in s.text for s in r.segments if s.loss for c in PIECES[:8])


def test_parts_become_placeholders(spark):
    parts = [
        ("text", "see <", None, None, None, None, None), ("text", "|turn|> ", None, None, None, None, None), ("image", None, "s3://b/i.png", 57, 28, None, None),
        ("audio", None, "a.wav", None, None, 2.5, None), ("document", None, "d.pdf", None, None, None, 3), (None, None, None, None, None, None, None), ("video", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame([(1, 5, "user", parts), (1, 6, "user", None), (1, 7, "user", [])], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    chat = chat_format.format_chats(df)
    r = chat.first()
    assert r.text.startswith("<|turn|>user<|text|>see <\\|turn|> <|image|><|audio|><|document|><|document|><|end|>")
    assert [tuple(a) for a in r.attachments] == [(0, 2, "image", "s3://b/i.png", 3), (0, 3, "audio", "a.wav", 63), (0, 4, "document", "d.pdf", 768), (0, 6, "document", None, 0)]
    assert [t.text for t in chat_format.read_chats(chat).first().turns][1:] == ["", ""]
    assert chat_format.format_chats(df.limit(0)).count() == 0


def test_ties_and_null_turns(spark):
    df = spark.createDataFrame([(1, 2, "b", "x"), (1, 2, "a", "y"), (1, None, "c", "z"), (1, 2, "a", "y")], "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(df.select("*", chat_format.text_part(F.col("text")).alias("parts")))
    assert [(t.role, t.text) for t in chat_format.read_chats(chats).first().turns] == [("c", "z"), ("a", "y"), ("a", "y"), ("b", "x")]


def test_conversations_table(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/conversations.parquet")
    found = chat_format.chat_digests(chat_format.format_chats(table.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))))
    want = table.groupBy("conv_id").agg(F.count("*").alias("n"), F.sum(F.when(F.col("role") == "assistant", F.char_length("text")).otherwise(0)).alias("c"))
    assert found.join(want, "conv_id").where("n_turns = n AND loss_chars = coalesce(c, 0)").count() == found.count() == want.count()
