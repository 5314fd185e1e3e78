"""Render logged conversations for training, without logged beginnings of longer ones.

Chat logs often hold a snapshot after every turn, so that one conversation is
there many times, each a beginning of the next.  A running hash over the turns
names every beginning; conversations that are a beginning of another are found
by it and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline.llm.common import kept


def longest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that begin no longer one.

    Of equal conversations the least id stays.  ``turns`` has the columns
    conv_id, turn, role and text.
    """
    said = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("x"), F.hash("text", "role").alias("y"))
    said = said.where("conv_id IS NOT NULL").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = said.withColumn("n", F.row_number().over(order))
    # The place is hashed with the turn, so that the exclusive or of all turns so far tells their order.
    begun = said.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", "x", "y")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("y", "n", "x")).over(so_far).alias("b"),
        (F.lead("n").over(order).isNull()).alias("last"),
    )
    begun = kept(begun)
    whole = begun.where("last").groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    beginnings = begun.where("NOT last").select("n", "a", "b").distinct()
    return whole.join(beginnings, ["n", "a", "b"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): each conversation that begins no longer one, as one text.

    A turn is rendered as ``<|role|>``, its text and ``<|end|>``; markers inside
    a text are broken up by a blank, so they can't pass for turns.  Turns go by
    their number, and repeated rows count once.  Turns without a conversation id
    belong to none and are left out; a NULL role is ``unknown`` and a NULL text
    empty.  Other columns are ignored.
    """
    plain = lambda column: F.replace(column, F.lit("<|"), F.lit("< |"))
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", plain(role).alias("role"), plain(text).alias("text"))
    chosen = longest_conversations(turns).select(F.col("conv_id").alias("chosen"), "n_turns")
    said = turns.join(chosen, F.col("conv_id") == F.col("chosen")).groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_set(F.struct("turn", F.xxhash64("role", "text"), F.hash("text", "role"), "role", "text"))).alias("turns"))
    shown = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n")))
    return said.select("conv_id", F.col("n_turns").cast("long"), F.array_join(shown, "").alias("text"))
