"""Conversations as training text with marked turns and a loss mask. DataFrame operations only.

    user       [INST] text [/INST]
    assistant  <s> text </s>              (trained on)
    others     [ROLE=name] text [/ROLE]

A deterministic parser reads the rendered text back. Where it recovers other turns
than went in, because a text itself holds control strings, the conversation is
rendered again with these escaped: a backslash follows the bracket that opens them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?(?:INST\]|s>|ROLE))"
TURN = r"(?s)\[INST\] .*? \[/INST\]|<s> .*? </s>|\[ROLE=[^\]]*\] .*? \[/ROLE\]"


def escape(text: Column) -> Column:
    """Mark control strings in a text, also those already marked."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one mark off each marked control string."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + CONTROL, "$1$2$3")


def _parts(turn: Column) -> tuple[Column, Column]:
    """What stands before and after the text of a turn."""
    role = turn["role"]
    opening = (F.when(role == "user", F.lit("[INST] ")).when(role == "assistant", F.lit("<s> "))
               .otherwise(F.concat(F.lit("[ROLE="), F.url_encode(role), F.lit("] "))))
    closing = F.when(role == "user", F.lit(" [/INST]")).when(role == "assistant", F.lit(" </s>")).otherwise(F.lit(" [/ROLE]"))
    return opening, closing


def render(turns: Column, escaped: bool) -> Column:
    """The text of an array of (role, text)."""
    def one(turn: Column) -> Column:
        opening, closing = _parts(turn)
        return F.concat(opening, escape(turn["text"]) if escaped else turn["text"], closing)
    return F.array_join(F.transform(turns, one), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) that a rendered text holds."""
    def one(turn: Column) -> Column:
        def between(opening, closing: str) -> Column:
            return unescape(turn.substr(opening + 1, F.char_length(turn) - opening - len(closing)))
        role_end = F.instr(turn, "]")
        user, assistant = turn.startswith("[INST] "), turn.startswith("<s> ")
        role = F.when(user, "user").when(assistant, "assistant").otherwise(F.url_decode(turn.substr(F.lit(7), role_end - 7)))
        text = (F.when(user, between(F.lit(7), " [/INST]")).when(assistant, between(F.lit(4), " </s>"))
                .otherwise(between(role_end + 1, " [/ROLE]")))
        return F.struct(role.alias("role"), text.alias("text"))
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), one)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation of (conv_id, turn, role, text).

    Returns conv_id, formatted, and segments: the same text in pieces (text, loss), where loss
    marks what a model is trained on, the assistant's texts. ``parse`` recovers the turns
    from ``formatted``, ``unescape`` the texts from ``segments``.

    Turns are in order of turn (null ones first), then role and text; null texts and roles count as
    empty; repeated rows are repeated turns; rows without a conv_id form one
    conversation. A conversation is one row, so it has to fit a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = conversations.groupBy("conv_id").agg(turns.alias("turns")).withColumn("plain", render(F.col("turns"), escaped=False))
    checked = plain.withColumn("escaped", parse(F.col("plain")) != F.col("turns"))

    def pieces(turn: Column) -> Column:
        opening, closing = _parts(turn)
        text = F.when(F.col("escaped"), escape(turn["text"])).otherwise(turn["text"])
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(text.alias("text"), (turn["role"] == "assistant").alias("loss")),
                       F.struct(closing.alias("text"), F.lit(False).alias("loss")))

    return checked.select("conv_id", F.when(F.col("escaped"), render(F.col("turns"), escaped=True)).otherwise(F.col("plain")).alias("formatted"),
                          F.flatten(F.transform("turns", pieces)).alias("segments"))


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from ``format_conversations``, as counts and hashes."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
