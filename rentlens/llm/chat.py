"""Render conversations in a chat template that can be read back without loss.

A turn is ``<turn:role>``, a line feed, the text, and ``</turn>`` with a line
feed.  A text that holds a control string gets a backslash inside it
(``</turn>`` becomes ``<\\/turn>``), and reading removes one backslash again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import whole_text

END = "</turn>\n"


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def _opening(role: Column) -> Column:
    return F.concat(F.lit("<turn:"), F.url_encode(role), F.lit(">\n"))


def parse(formatted: Column) -> Column:
    """The turns in a rendered text, as an array of (role, text)."""
    # Whatever stands between two control strings; a text that holds one comes out in parts.
    parts = F.split(formatted, r"<turn:|</turn>\n?")
    return F.transform(F.filter(parts, lambda _, i: i % 2 == 1), lambda t: F.struct(
        F.url_decode(F.substring_index(t, ">\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^[^>]*>\n", "")).alias("text")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the parts to learn from marked.

    Each turn is first rendered as it is and parsed.  Where the parser does not
    give back exactly the source turn, the text is escaped.  Turns follow
    ``turn``; ties go by role, then text, and null turns come first.  Null roles
    and texts count as empty; repeated rows are repeated turns.

    Returns the conversation id, ``formatted`` and ``segments``: consecutive
    pieces that make up ``formatted``, each with ``loss``, true for the texts
    of ``learn_role``.
    """
    rows = turns.select(F.col(conv_col), F.col(turn_col).alias("__turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("__role"),
                        whole_text(text_col).alias("__text"))
    plain = F.concat(_opening(F.col("__role")), F.col("__text"), F.lit(END))
    source = F.array(F.struct(F.col("__role").alias("role"), F.col("__text").alias("text")))
    rows = rows.withColumn("__same", parse(plain) == source)
    rows = rows.withColumn("__body", F.when(F.col("__same"), F.col("__text")).otherwise(escape(F.col("__text"))))
    # A training text is one row by nature, so its turns meet in one task.
    grouped = rows.groupBy(conv_col).agg(F.sort_array(F.collect_list(
        F.struct("__turn", "__role", "__text", "__body"))).alias("__turns"))
    segments = F.flatten(F.transform("__turns", lambda t: F.array(
        F.struct(_opening(t["__role"]).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["__body"].alias("text"), (t["__role"] == learn_role).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    grouped = grouped.select(conv_col, segments.alias("segments"))
    return grouped.select(conv_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                          "segments")
