"""Chat formatting: conversations as marked-up training text with a loss mask.

Every turn is written as ``<|=role|>text``. A turn that follows another one of the same role joins
its block and is written as ``<|+role|>text``. Inside roles and texts ``~`` becomes ``~0``, ``<``
becomes ``~1`` and ``|>`` becomes ``~2``, so the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _escape(text):
    return F.replace(F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<"), F.lit("~1")), F.lit("|>"), F.lit("~2"))


def _unescape(text):
    return F.replace(F.replace(F.replace(text, F.lit("~2"), F.lit("|>")), F.lit("~1"), F.lit("<")), F.lit("~0"), F.lit("~"))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of every conversation.

    ``segments`` are runs of ``formatted`` with ``loss``: true for the texts of ``trained_role``.
    Turns are ordered by ``turn``, then role and text; null roles and texts count as empty, and
    rows with a null ``conv_id`` form one conversation. Repeated rows are kept.
    """
    empty = F.lit("")
    row = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    roles = F.transform("turns", lambda t: t["role"])
    chats = chats.withColumn("earlier", F.concat(F.array(F.lit(None).cast("string")), roles))

    def pieces(turn, place):
        joined = F.when(turn["role"].eqNullSafe(F.get("earlier", place)), "+").otherwise("=")
        mark = F.concat(F.lit("<|"), joined, _escape(turn["role"]), F.lit("|>"))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(_escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")))

    segments = chats.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                           "segments")


def read_turns(formatted):
    """Array of ``(role, text)`` of the turns in a formatted conversation."""
    blocks = F.slice(F.split(formatted, r"<\|"), 2, 1 << 30)
    return F.transform(blocks, lambda b: F.struct(
        _unescape(F.substring_index(b, "|>", 1).substr(F.lit(2), F.length(b))).alias("role"),
        _unescape(b.substr(F.instr(b, "|>") + 2, F.length(b))).alias("text")))


def trained_text(segments):
    """The unescaped text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Checksums of turns and trained text, both read back from the formatted conversations."""
    chats = format_chats(turns).select("conv_id", "formatted", read_turns("formatted").alias("turns"),
                                       trained_text("segments").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
