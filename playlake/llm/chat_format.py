"""Formatting chats with typed content parts as training text, and reading them back.

A turn's content is a list of parts: text, image, audio or document. Text is
escaped and kept in place; every other part becomes a placeholder, and its
reference, its place and the number of tokens that it expands to are recorded.

A formatted turn is `<|turn|>ROLE<|text|>CONTENT<|end|>`. Strings that this
template or common tokenizers treat as control strings cannot occur in ROLE or
CONTENT: their first character is followed by a backslash there, and so is
every backslash of the original, which makes the escape reversible.

Defined results: null role, text or content counts as empty; turns that share
a number are ordered by role and text, and repeated rows stay repeated; null
turn numbers come first; an unknown part type is shown as a document; an empty
table gives no conversations; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: A backslash, or the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
#: What starts such a string at the end of a text part counts too, as another part may complete it.
_CONTROL = r"\\|<(?=\||/?s>|</?SYS>>|/?s?\z|</?S?Y?S?>?\z)|\[(?=/?INST\]|/?I?N?S?T?\z)"
_ESCAPED = r"([\\<\[])\\"

#: Fields of a content part; those that do not apply to its type are null.
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

#: Tokens of one 28 x 28 pixel patch, one second of audio and one page.
PATCH_SIDE, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def text_part(text: Column) -> Column:
    """Content of a single text part."""
    return F.array(F.named_struct(
        F.lit("type"), F.lit("text"), F.lit("text"), text, F.lit("uri"), F.lit(None), F.lit("width"), F.lit(None),
        F.lit("height"), F.lit(None), F.lit("seconds"), F.lit(None), F.lit("pages"), F.lit(None),
    ).cast(PART))


def expanded_tokens(part: Column) -> Column:
    """Tokens that a part other than text takes in a model's input."""
    side = lambda c: F.ceil(F.coalesce(part[c], F.lit(0)) / F.lit(PATCH_SIDE))
    return (
        F.when(part["type"] == "image", side("width") * side("height"))
        .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * TOKENS_PER_SECOND))
        .otherwise(F.coalesce(part["pages"], F.lit(0)) * TOKENS_PER_PAGE).cast("long")
    )


def flatten_parts(parts: Column) -> tuple[Column, Column]:
    """(content with placeholders, attachments) of a turn's parts, in their order."""
    kind = lambda p: F.when(p["type"].isin("image", "audio"), p["type"]).otherwise(F.lit("document"))
    is_text = lambda p: F.coalesce(p["type"], F.lit("text")) == "text"
    shown = F.transform(parts, lambda p: F.when(is_text(p), escape(p["text"])).otherwise(F.concat(F.lit("<|"), kind(p), F.lit("|>"))))
    placed = F.transform(parts, lambda p, i: F.struct(
        i.alias("part"), kind(p).alias("type"), p["uri"].alias("uri"), expanded_tokens(p).alias("tokens"), is_text(p).alias("is_text")))
    attachments = F.transform(
        F.filter(placed, lambda a: ~a["is_text"]),
        lambda a: F.struct(a["part"].alias("part"), a["type"].alias("type"), a["uri"].alias("uri"), a["tokens"].alias("tokens")))
    return F.coalesce(F.array_join(shown, ""), F.lit("")), F.coalesce(attachments, F.array().cast("array<struct<part:int,type:string,uri:string,tokens:bigint>>"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, parts).

    Returns conv_id, text, segments (the same text in pieces, each with
    whether it counts for the loss: assistants' contents do) and attachments
    (type, uri and tokens with the number of their turn and part).
    """
    content, attachments = flatten_parts(F.col("parts"))
    role = F.coalesce(F.col("role"), F.lit(""))
    pieces = F.array(
        F.struct(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)).alias("text"), F.lit(False).alias("loss")),
        F.struct(F.col("content").alias("text"), (role == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    rows = turns.select("conv_id", "turn", "role", content.alias("content"), attachments.alias("attachments"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attachments", pieces.alias("pieces"))))
    chats = rows.groupBy("conv_id").agg(in_order.alias("turns"))
    segments = F.flatten(F.col("turns.pieces"))
    found = F.flatten(F.transform("turns", lambda t, i: F.transform(t["attachments"], lambda a: F.struct(
        i.alias("turn"), a["part"].alias("part"), a["type"].alias("type"), a["uri"].alias("uri"), a["tokens"].alias("tokens")))))
    return chats.select("conv_id", segments.alias("segments"), found.alias("attachments")).select(
        "conv_id", F.array_join("segments.text", "").alias("text"), "segments", "attachments")


def read_chats(chats: DataFrame) -> DataFrame:
    """Parses formatted text back: conv_id, turns (role and text), and loss_text (what counts for the loss)."""
    halves = lambda t: F.split(F.replace(t, F.lit(END), F.lit("")), r"<\|text\|>", 2)
    parsed = F.transform(
        F.filter(F.split("text", r"<\|turn\|>"), lambda _, i: i > 0),
        lambda t: F.struct(unescape(halves(t)[0]).alias("role"), unescape(halves(t)[1]).alias("text")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return chats.select("conv_id", parsed.alias("turns"), F.array_join(loss, "").alias("loss_text"), F.char_length("text").alias("formatted_chars"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turn and loss digests of formatted chats, as read back from their text."""
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
