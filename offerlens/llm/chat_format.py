"""Conversations as marked-up training text with a loss mask.

A conversation's turns are sorted and written as

    <|im_start|>role
    text<|im_end|>

and neighbouring turns of one role share a block, their texts parted by
``<|im_next|>``.  Inside texts and roles, ``<|`` becomes ``<\\|`` (and every
``<\\|`` gets one more backslash), so no text can end a turn, and reading back
restores it exactly.  The loss mask lists the spans of assistant texts.

Defined results: a NULL text counts as empty and a NULL role as an empty role;
rows without a turn number come first; rows of equal turn number are ordered by
role, then text; repeated rows are turns of their own; an empty table gives an
empty result.  A conversation is one row of the result, so its turns must fit in
memory together; different conversations never share a row or wait for another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import let

START, END, NEXT, BREAK = "<|im_start|>", "<|im_end|>\n", "<|im_next|>", "<|br|>"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """The text with every ``<|`` broken by a backslash."""
    return F.when(F.contains(text, F.lit("|")), F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")).otherwise(text)


def unescape(text: Column) -> Column:
    """The text ``escape`` was given."""
    return F.when(F.contains(text, F.lit("|")), F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")).otherwise(text)


def format_conversations(turns: DataFrame, key: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Per conversation: the key, ``formatted`` and ``loss_mask``, spans (start, length) in code points."""
    filled = lambda c: F.coalesce(F.col(c), F.lit(""))
    role = F.replace(escape(filled(role_col)), F.lit("\n"), F.lit(BREAK))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), escape(filled(text_col)).alias("text"))
    gathered = turns.select(F.col(key).alias("key"), turn.alias("t")).groupBy("key").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def opened(ts: Column) -> Column:
        """Each turn with what stands before its text: a new block, or a mark inside the running one."""
        before = lambda t, i: F.when((i > 0) & (F.get(ts, i - 1)["role"] == t["role"]), F.lit(NEXT)).otherwise(
            F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), t["role"], F.lit("\n")))
        return F.transform(ts, lambda t, i: F.struct(before(t, i).alias("mark"), t["text"].alias("text"), (t["role"] == LEARNED).alias("learned")))

    span = "struct<start:int,length:int>"
    marked = gathered.select("key", opened(F.col("turns")).alias("parts"))
    place = F.aggregate(
        "parts", F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("mask")),
        lambda acc, p: let(acc["at"] + F.length(p["mark"]), lambda start: F.struct(
            (start + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(acc["mask"], F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length")).cast(span))))
            .otherwise(acc["mask"]).alias("mask"))),
        lambda acc: acc["mask"])
    text = F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END))
    return marked.select(F.col("key").alias(key), text.alias("formatted"), place.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.length(formatted))

    def turns_of(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(BREAK), F.lit("\n")))
        body = F.substr(block, F.instr(block, "\n") + 1, F.length(block))
        texts = F.split(F.substr(body, F.lit(1), F.length(body) - len(END)), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations say when read back."""
    read = formatted.select(key, read_turns(F.col("formatted")).alias("turns"),
                            learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
