"""Render logged conversations for training, without the snapshots that longer logs contain.

A chat that is logged after every turn leaves one conversation per snapshot.  Each turn gets
a hash of its place, role and text; folding these over a conversation's first turns gives one
hash per prefix.  A conversation whose whole hash is a prefix hash of another one is a
snapshot and is dropped.  DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.common import materialise

PART_TURNS = 256      # turns per rendered row; longer conversations go on in further rows


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids of conversations that no longer one starts with; of equal ones the smallest id.

    ``turns`` has ``conv_id``, ``place`` (from 0), ``role`` and ``text``.  Prefix hashes are
    folded in blocks of turns first, so a very long conversation is spread over tasks.
    """
    block = F.floor(F.col("place") / PART_TURNS)
    hashed = turns.select("conv_id", "place", block.alias("block"),
                          F.xxhash64(F.lit(1), "place", "role", "text").alias("h1"),
                          F.xxhash64(F.lit(2), "text", "role", "place").alias("h2"))
    folds = [F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count("*").alias("n")]
    whole = hashed.groupBy("conv_id").agg(*folds, F.max("place").alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashed.groupBy("conv_id", "block").agg(*folds)
    blocks = blocks.select("conv_id", "block", F.coalesce(F.bit_xor("h1").over(earlier), F.lit(0)).alias("b1"),
                           F.coalesce(F.bit_xor("h2").over(earlier), F.lit(0)).alias("b2"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")   # turns with one number count together
    prefixes = hashed.select("conv_id", "block", "place", F.bit_xor("h1").over(so_far).alias("h1"),
                             F.bit_xor("h2").over(so_far).alias("h2"), F.count("*").over(so_far).alias("n")) \
        .join(blocks, ["conv_id", "block"]).join(whole.select("conv_id", "last"), "conv_id").where("place < last") \
        .select(F.col("h1").bitwiseXOR(F.col("b1")).alias("h1"), F.col("h2").bitwiseXOR(F.col("b2")).alias("h2"),
                (F.col("n") + F.col("before")).alias("n")).distinct()
    return whole.groupBy("h1", "h2", "n").agg(F.min("conv_id").alias("conv_id")) \
        .join(prefixes, ["h1", "h2", "n"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Rendered text of every maximal conversation: ``conv_id``, ``part``, ``n_turns``, ``text``.

    Turns are put in order of ``turn``; equal numbers in order of role and text.  A missing role
    is rendered as ``user``, a missing text as empty.  Rows without a conversation id or turn
    number can't be placed and are left out; rows delivered twice count once.  An empty table
    gives an empty result.  Further columns are ignored.
    """
    rows = conversations.where("conv_id is not null and turn is not null") \
        .select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text")).distinct()
    start = rows.groupBy("conv_id").agg(F.min("turn").alias("first"))
    turns = materialise(rows.join(start, "conv_id").select("conv_id", (F.col("turn") - F.col("first")).alias("place"),
                                                           "role", "text"), "turns")
    kept = turns.join(maximal_conversations(turns), "conv_id")
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    return kept.groupBy("conv_id", F.floor(F.col("place") / PART_TURNS).alias("part")) \
        .agg(F.first("n_turns").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", "role", "text", line.alias("line"))))
             .alias("lines")) \
        .select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text"))


def chat_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All maximal conversations, rendered."""
    return render_conversations(spark.read.parquet(f"{base_dir}/conversations.parquet"))
