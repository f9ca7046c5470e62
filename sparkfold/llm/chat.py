"""Chat training examples by prefix and target: one example for every reply.

Each example holds the whole conversation up to a reply, and only that reply is trainable. A
conversation that ends without a reply adds an example with nothing to train on, so that the
output holds every turn. Texts may contain the template's own control strings: these are
escaped, and reading an example gives back the exact roles and texts.

All of this is done with Spark's built-in functions. A conversation is put together in one
row, since every example needs it whole; its examples grow with the square of its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, END = "<|turn|>", "</s>"
REPLY_ROLE = "assistant"
# What must not appear in a text as it is: an opening bracket, then the rest of a control string.
# Backslashes between the two are escapes; escaping adds one and unescaping takes one away.
_REST = r"(/?(?:s>|INST\])|\|turn\|>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def _head(role: Column) -> Column:
    return F.concat(F.lit(TURN), F.url_encode(role), F.lit("\n"))


def chat_examples(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """(conv_id, example, formatted, loss_start, loss_end): one row per reply, and one for an unanswered end.

    The loss bounds are code points of ``formatted``, null where nothing is trainable. Turns
    stand in the order of their number, nulls first and repeated numbers by role and text. Null
    roles and texts are empty; rows without a conversation id form one conversation.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = (conversations.select(F.col(conv_id).alias("conv_id"), row.alias("row"))
                          .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")))
    last = F.size("turns") - 1
    whole = whole.select("conv_id", "turns", F.transform("turns", lambda t: F.concat(
        _head(t.role), escaped(t.text), F.lit(END))).alias("parts"), F.filter(
        F.sequence(F.lit(0), last), lambda i: (F.get("turns", i).role == REPLY_ROLE) | (i == last)).alias("ends"))
    rows = whole.select("conv_id", "turns", "parts", F.posexplode("ends").alias("example", "at"))
    reply = F.get("turns", F.col("at"))
    before = F.aggregate(F.slice("parts", 1, F.col("at")), F.lit(0), lambda n, part: n + F.length(part))
    start = F.when(reply.role == REPLY_ROLE, before + F.length(_head(reply.role)))
    return rows.select("conv_id", "example", F.array_join(F.slice("parts", 1, F.col("at") + 1), "").alias("formatted"),
                       start.alias("loss_start"), (start + F.length(escaped(reply.text))).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.substring_index(piece, "\n", 1)).alias("role"),
        unescaped(F.substring(piece, F.instr(piece, "\n") + 1,
                              F.length(piece) - F.instr(piece, "\n") - len(END))).alias("text")))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted texts."""
    loss = F.coalesce(unescaped(F.substring("formatted", F.col("loss_start") + 1,
                                            F.col("loss_end") - F.col("loss_start"))), F.lit(""))
    merged = (chat_examples(conversations)
              .select("conv_id", "formatted", "example", F.struct("example", loss.alias("text")).alias("loss"))
              .groupBy("conv_id").agg(F.max_by("formatted", "example").alias("longest"),
                                      F.sort_array(F.collect_list("loss")).alias("losses"),
                                      F.sum(F.length("formatted")).alias("formatted_chars")))
    merged = merged.select("conv_id", read_turns(F.col("longest")).alias("turns"),
                           F.array_join(F.col("losses.text"), "").alias("loss"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return merged.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                         F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                         F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                         F.col("formatted_chars").cast("long").alias("formatted_chars"))
