"""Chat formatting with relational expressions.

Turns are collected and sorted per conversation.  Adjacent turns of one role
share a block, and the blocks are concatenated to the text a model trains on.
Everything is a Spark SQL expression; no Python runs on the executors.

A block reads ``<|role|>text<|next|>text<|end|>``.  Inside texts and roles ``&``
and ``<`` are escaped, so every ``<`` of the output belongs to a control string
and the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>"
ESCAPES = {"&": "&amp;", "<": "&lt;"}
ROLE_ESCAPES = {**ESCAPES, "|": "&bar;"}


def escape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    """Replace the characters that control strings are made of."""
    for plain, escaped in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes: dict[str, str] = ESCAPES) -> Column:
    """Undo ``escape``."""
    for plain, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_chats(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format each conversation for training.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; returns ``conv_id`` and
    ``segments``, whose texts joined without a separator are the formatted
    chat.  ``loss`` marks the segments to train on: the texts of
    ``trained_role``, without control strings.

    A null role or text counts as empty.  Turns with equal numbers, repeated
    rows included, all stay, ordered by role and text; null numbers come first.
    Rows with a null ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role = lambda at: F.col("turns")[at]["role"]
    # Arrays count from 0 in brackets and from 1 in element_at: the second role is the turn before.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda at: (at == 0) | (role(at) != F.try_element_at("turns", F.greatest(at, F.lit(1)))["role"]))

    def block(start, k):
        until = F.coalesce(F.try_element_at("starts", k + 2), F.size("turns"))
        return F.struct(role(start).alias("role"), F.transform(F.slice("turns", start + 1, until - start), lambda t: t["text"]).alias("texts"))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    fixed = lambda text: segment(text, F.lit(False))

    def formatted(own):
        texts = F.transform(own["texts"], lambda text, k: F.array(
            fixed(F.when(k == 0, F.concat(F.lit("<|"), escape(own["role"], ROLE_ESCAPES), F.lit("|>"))).otherwise(F.lit(NEXT))),
            segment(escape(text), own["role"] == trained_role)))
        return F.concat(F.flatten(texts), F.array(fixed(F.lit(END))))

    blocks = sorted_turns.withColumn("starts", starts).select("conv_id", F.transform("starts", block).alias("blocks"))
    return blocks.select("conv_id", F.flatten(F.transform("blocks", formatted)).alias("segments"))


def chat_text(segments: Column) -> Column:
    """The formatted chat as one string."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """Read (role, text) turns back from a formatted chat."""
    def turns(block):
        head = F.substring_index(block, "|>", 1)
        role = unescape(F.substring(head, F.lit(3), F.length(head)), ROLE_ESCAPES)
        body = F.substring(block, F.length(head) + 3, F.length(block))
        return F.transform(F.split(body, r"<\|next\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(text, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format chats and condense what is read back from them to counts and digests."""
    segments = F.col("segments")
    trained = F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = format_chats(conversations).select("conv_id", chat_text(segments).alias("chat"), trained.alias("trained")).select(
        "conv_id", "chat", "trained", read_turns(F.col("chat")).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"))
