"""Chat transcripts for training, from logs that keep a conversation again after each turn.

A log that writes the whole conversation so far at every turn holds each conversation many
times, each copy a beginning of the next. Hashes of all beginnings find the copies that
another conversation continues; only conversations that nothing continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ROLES = ("system", "user", "assistant", "tool")


def turn_text(role: Column, text: Column) -> Column:
    """One rendered turn. Marks inside a text are broken up, so that they can't pose as turns."""
    safe = F.replace(F.replace(text, F.lit(START), F.lit("<| im_start|>")), F.lit(END), F.lit("<| im_end|>"))
    return F.concat(F.lit(START), role, F.lit("\n"), safe, F.lit(f"{END}\n"))


def normal_role(role: Column) -> Column:
    """A known role in lower case; anything else speaks as the user."""
    plain = F.lower(F.trim(role))
    return F.when(plain.isin(*ROLES), plain).otherwise("user")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id and n_turns of conversations that no other one continues.

    turns has conv_id, position (from 1) and content, a hash of the turn. Of equal
    conversations the smallest conv_id stays. The hash of a beginning combines those of its
    turns, each hashed with its position.
    """
    until = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    begun = turns.select(
        "conv_id",
        "position",
        F.count("*").over(whole).alias("n_turns"),
        F.bit_xor(F.xxhash64("position", "content")).over(until).alias("begun"),
        F.bit_xor(F.xxhash64("content", "position", F.lit(1))).over(until).alias("begun_too"),
    )
    same = ["position", "begun", "begun_too"]
    complete = begun.where("position = n_turns").groupBy(*same).agg(F.min("conv_id").alias("conv_id"))
    continued = begun.where("position < n_turns").select(*same).distinct()
    return complete.join(continued, same, "left_anti").select("conv_id", F.col("position").alias("n_turns"))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Conversations that nothing continues, each rendered as one text: conv_id, n_turns, text.

    Turns are ordered by turn number, a null one first, then by role and text; a repeated row
    counts once. A null text is empty, and an unknown or null role is the user's. Rows with a
    null conv_id belong to no conversation and are left out. Other columns are ignored. Each
    conversation becomes one row and so has to fit into one task.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        normal_role(F.col("role")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    hashed = rows.select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("content"), F.crc32("text").alias("check")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "check")
    turns = hashed.withColumn("position", F.row_number().over(order)).select("conv_id", "position", F.xxhash64("content", "check").alias("content"))
    kept = maximal_conversations(turns)
    said = rows.join(kept, "conv_id").groupBy("conv_id", "n_turns")
    content = F.xxhash64("role", "text")
    parts = F.sort_array(F.collect_set(F.struct("turn", "role", content.alias("content"), F.crc32("text").alias("check"), "text")))
    return said.agg(F.array_join(F.transform(parts, lambda p: turn_text(p.role, p.text)), "").alias("text"))


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every logged conversation that no other continues, as a training text."""
    return chat_texts(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
