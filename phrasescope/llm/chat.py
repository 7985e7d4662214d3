"""Chat transcripts as training text with a loss mask, by Spark SQL expressions only.

A conversation becomes ``<turn>role<text>...</turn>`` lines. Adjacent turns of one
role share a line, with ``<next>`` between their texts. In roles and texts ``&`` is
written ``&amp;`` and ``<`` is written ``&lt;``, so a marker never comes from a text
and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<turn>", "<text>", "<next>", "</turn>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """conv_id, formatted, loss: the text of each conversation and the spans (start, length) that carry loss.

    Spans count characters of ``formatted`` from 0 and cover exactly the texts of ``trained_role``. Turns are ordered by
    turn, then role and text; a null comes first. Null texts and roles are empty, repeated rows are turns of their own,
    and further columns are ignored."""
    parts = turns.select("conv_id", F.struct("turn", escaped(F.col("role").cast("string")).alias("role"),
                                             escaped(F.col("text").cast("string")).alias("text")).alias("part"))
    sorted_parts = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def marker(part: Column, i: Column) -> Column:
        before = F.get("parts", i - 1)["role"]
        opening = F.concat(F.lit(TURN), part["role"], F.lit(TEXT))
        return (F.when(i == 0, opening).when(before == part["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))

    pieces = sorted_parts.select("conv_id", F.transform("parts", lambda part, i: F.struct(
        marker(part, i).alias("marker"), part["text"].alias("text"),
        (part["role"] == trained_role).alias("trained"))).alias("pieces"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def advance(done: Column, piece: Column) -> Column:
        start, length = done["at"] + F.length(piece["marker"]), F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("at"),
                        F.when(piece["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["marker"], p["text"])), ""), F.lit(END))
        .alias("formatted"),
        F.aggregate("pieces", none, advance)["spans"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The original turns of a formatted conversation: an array of (role, text)."""
    blocks = F.filter(F.split(formatted, END), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescaped(F.substring_index(F.substring(block, len(TURN) + 1, 1 << 30), TEXT, 1))
        texts = F.substring_index(block, TEXT, -1)
        return F.transform(F.split(texts, NEXT), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask as they were written, joined without anything between."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations and report what can be read back from the result."""
    made = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                              loss_text(F.col("formatted"), F.col("loss")).alias("trained"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
