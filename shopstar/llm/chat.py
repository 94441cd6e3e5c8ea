r"""Chat formatting: conversations as training text that parses back to exactly its turns.

A turn reads ``<|im_start|>ROLE\nTEXT<|im_end|>\n``. The parser is deterministic: it takes turns by
these marks and undoes escapes. A turn is first written as it is and parsed again; if that doesn't give
the same turn, or if its role or text holds ``<|``, its conflicting content is escaped. So a tokenizer
finds no control marks but those of the turns. Everything is Spark SQL expressions.

Escapes: in a text, ``<|`` gets a backslash between its characters, and one more where backslashes
already stand there; in a role, per cent, line break and bar become %25, %0A and %7C.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
_ROLE_CODES = (("%", "%25"), ("\n", "%0A"), ("|", "%7C"))


def _escape_role(role: F.Column) -> F.Column:
    for plain, code in _ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _unescape_role(role: F.Column) -> F.Column:
    for plain, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def _escape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _write(role: F.Column, text: F.Column) -> F.Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_chat(formatted: F.Column) -> F.Column:
    """The turns of a formatted conversation, as array<struct<role, text>>."""
    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)),
        lambda turn: F.struct(
            _unescape_role(F.regexp_extract(turn, _TURN, 1)).alias("role"),
            _unescape(F.regexp_extract(turn, _TURN, 2)).alias("text")))


def _safe(turn: F.Column) -> F.Column:
    """The turn as written: as it is if it parses back to itself and holds no ``<|``, else escaped."""
    role, text = turn["role"], turn["text"]
    same = parse_chat(_write(role, text)) == F.array(F.struct(role.alias("role"),
                                                              text.alias("text")))
    plain = same & ~F.contains(role, F.lit("<|")) & ~F.contains(text, F.lit("<|"))
    return F.struct(
        F.when(plain, role).otherwise(_escape_role(role)).alias("role"),
        F.when(plain, text).otherwise(_escape(text)).alias("text"),
        (role == "assistant").alias("trained"))


def format_chats(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One formatted text per conversation, with the loss mask as segments.

    Returns conv_id, formatted, segments (array<struct<text, loss>>: joined they are the formatted
    text; loss marks assistants' texts) and identical (whether parsing gives the source back). Turns
    are ordered by turn, role, text, nulls first, so repeated turns and ties stay in a fixed order.
    Null roles and texts are empty. Rows without a conv_id are one conversation.
    """
    turns = (conversations
             .groupBy(F.col(conv_id).alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                 F.coalesce(text, F.lit("")).alias("text")))).alias("turns")))
    safe = turns.withColumn("safe", F.transform("turns", _safe))
    segments = F.flatten(F.transform("safe", lambda t: F.array(
        F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), t["trained"].alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))))
    written = safe.withColumn("segments", segments).withColumn(
        "formatted", F.array_join(F.col("segments.text"), ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"),
                                                     t["text"].alias("text")))
    return written.select("conv_id", "formatted", "segments",
                          (parse_chat(F.col("formatted")) == source).alias("identical"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """What formatting keeps of each conversation, read back from the formatted text."""
    turns = parse_chat(F.col("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    return (format_chats(conversations).withColumn("turns", turns)
            .withColumn("loss", F.array_join(trained, "")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "identical"))
