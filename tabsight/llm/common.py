"""Helpers shared by the corpus operators: scratch tables, word patterns, graph components."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.session import checkpoint_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, "documents.parquet"))


def scratch_path(spark: SparkSession, what: str) -> str:
    """A new path under the folder that all executors share."""
    return os.path.join(checkpoint_root(spark), "corpus", f"{what}-{uuid.uuid4().hex[:12]}")


def materialise(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs at most the stage that was running.
    """
    path = scratch_path(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A number for the id and text of a document, for tables where ids are missing or repeated."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def word_count(text: Column) -> Column:
    """Number of runs of non-white-space characters; null text has none.

    A word ends where white space follows it, or at the end of the text.
    """
    blank = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.regexp_count(blank, F.lit("[^ ]++")).cast("long")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id it can reach.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node`` and ``component`` for
    the nodes that have an edge to another node.  Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): both only replace edges, so a node with very many neighbours never gathers
    them in one task; minima are folded before the shuffle.
    """
    edges = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        small = small.select("a", F.col("m").alias("b")).union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = materialise(small.where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        seen = state
