"""Nearest neighbours by cosine over shifted space-filling curves.

Vectors are scaled to length one and projected to a few random directions.  Several Hilbert
curves, each shifted and with directions of its own, order the projections; Spark range-
partitions every order into blocks.  A query first meets its own key block and the two next
to it on each curve.  The similarity of its last neighbour so far then bounds how far the
window on the first curve must widen: a block is only searched when its centre and radius
leave room for something nearer.  What is found is therefore exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.common import materialise
from tabsight.llm.hilbert import hilbert_keys

CURVES = 3
DIRECTIONS = 6
BITS = 8
BLOCK_ROWS = 4096      # vectors per block of a curve
QUERY_ROWS = 4096      # queries that meet a block in one task
DECIMALS = 12          # similarities that agree so far are ties; beyond lie rounding errors


def _keys(dimensions: int, seed: int):
    """One row per vector and curve, with its place on the curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(seed)
        axes = [np.linalg.qr(draw.standard_normal((dimensions, min(DIRECTIONS, dimensions))))[0] for _ in range(CURVES)]
        shifts = [draw.random(a.shape[1]) for a in axes]
        for batch in batches:
            x = np.array(batch.column("vector").flatten()).reshape(-1, dimensions)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            for curve, (a, shift) in enumerate(zip(axes, shifts, strict=True)):
                # projections of unit vectors spread by one over the root of the dimensions
                cell = (unit @ a) * np.sqrt(dimensions) / 8 + 0.5 + (shift - 0.5) / 8
                cell = np.clip(cell * (1 << BITS), 0, (1 << BITS) - 1)
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                                       "curve": pa.array(np.full(len(x), curve, np.int32)),
                                       "key": pa.array(hilbert_keys(cell, BITS))})
    return run


def _nearest(k: int):
    """Search one block for the queries that meet it."""
    def run(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                            "score": pd.Series(dtype="float64")})
        if not len(block) or not len(queries):
            return out
        block = block.sort_values("vec_id")
        x, ids = np.stack(block["vector"].to_numpy()).astype(float), block["vec_id"].to_numpy()
        q, names = np.stack(queries["vector"].to_numpy()).astype(float), queries["vec_id"].to_numpy()
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        q /= np.linalg.norm(q, axis=1, keepdims=True)
        centre = x.mean(0)
        centre /= max(np.linalg.norm(centre), 1e-12)
        radius = np.arccos(np.clip(x @ centre, -1, 1)).max()
        near = np.cos(np.maximum(0, np.arccos(np.clip(q @ centre, -1, 1)) - radius))
        wide = near >= queries["bound"].to_numpy() - 1e-9
        q, names = q[wide], names[wide]
        parts = [out]
        for lo in range(0, len(q), 512):
            score = q[lo:lo + 512] @ x.T
            # one whole number for similarity and place, so that the smallest ids win ties
            order = np.arange(len(x)) - np.rint(score * 10 ** DECIMALS).astype(np.int64) * len(x)
            top = np.argpartition(order, min(k, len(x)) - 1, axis=1)[:, :k]
            parts.append(pd.DataFrame({"query": np.repeat(names[lo:lo + 512], top.shape[1]), "vec_id": ids[top].ravel(),
                                       "score": np.take_along_axis(score, top, 1).ravel()}))
        return pd.concat(parts, ignore_index=True)
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.round("score", DECIMALS).desc(), "vec_id")
    # two curves can meet the same pair with scores that differ in the last bits
    return found.groupBy("query", "vec_id").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; a row is no neighbour of its own id.  Scores that agree to 12
    decimals are ties, and the smaller id comes first; queries need not be rows of ``vectors``.  Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id or with another number of components than most queries.
    Equal vectors are searched once and keep the smallest ids that can appear in an answer, so
    a vector that fills a third of the table makes no large block.  Rows that repeat an id and
    its vector count once.  Without valid vectors the result is empty.
    """
    def valid(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
            & F.exists("vector", lambda x: x != 0)
        return df.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))

    queries = materialise(valid(queries).distinct(), "queries")
    sizes = queries.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    same = Window.partitionBy("vector").orderBy("vec_id")
    rows = valid(vectors).where(F.size("vector") == sizes["n"]).distinct() \
        .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    points = materialise(rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.sort_array(F.collect_list("vec_id"))
                                                    .alias("ids")), "points")
    # each distinct query vector is searched once
    asked = queries.where(F.size("vector") == sizes["n"])
    probes = materialise(asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")), "probes")

    n_points, n_probes = points.count(), probes.count()
    blocks, chunks = -(-n_points // BLOCK_ROWS) or 1, -(-n_probes // QUERY_ROWS) or 1
    keyed = points.select("vec_id", "vector").mapInArrow(
        _keys(sizes["n"], seed), "vec_id long, vector array<double>, curve int, key long")
    keyed = materialise(keyed.repartitionByRange(blocks * CURVES, "curve", "key", "vec_id")
                        .withColumn("block", F.spark_partition_id()), "curves")
    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    probes = probes.withColumn("chunk", chunk)

    # own block and its two neighbours on every curve
    at = keyed.join(probes.select(F.col("vector"), F.col("vec_id").alias("probe"), "chunk"), "vector") \
        .select("probe", "chunk", "vector", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)).alias("block"))
    at = materialise(at.select(F.col("probe").alias("vec_id"), "vector", "chunk", "block", F.lit(-1.0).alias("bound")), "met")
    spread = keyed.select("vec_id", "vector", "block", every_chunk.alias("chunk"))
    schema = "query long, vec_id long, score double"
    found = spread.groupBy("block", "chunk").cogroup(at.groupBy("block", "chunk")).applyInPandas(_nearest(k + 1), schema)
    found = materialise(_best(found, k + 1), "windows")

    # widen the window on the first curve as far as the last neighbour's similarity asks for
    last = found.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(-1.0).alias("bound"))
    first = keyed.where("curve = 0")
    edge = first.agg(F.min("block").alias("lo"), F.max("block").alias("hi")).first()
    # a query that no curve holds has no bound yet and meets every block
    wide = probes.join(last, probes["vec_id"] == last["query"], "left").select(
        "vec_id", "vector", "chunk", F.explode(F.sequence(F.lit(edge["lo"]).cast("int"), F.lit(edge["hi"]).cast("int"))).alias("block"),
        F.coalesce("bound", F.lit(-1.0)).alias("bound"))
    spread = first.select("vec_id", "vector", "block", every_chunk.alias("chunk"))
    more = spread.groupBy("block", "chunk").cogroup(wide.groupBy("block", "chunk")).applyInPandas(_nearest(k + 1), schema)
    found = materialise(_best(found.drop("place").union(more), k + 1).drop("place"), "nearest")

    # final scores from the original vectors, and the ids of equal vectors
    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    pairs = found.select("query", "vec_id").distinct() \
        .join(probes.select(F.col("vec_id").alias("query"), F.col("vector").alias("q")), "query") \
        .join(points, "vec_id").withColumn("score", dot("q", "vector") / F.sqrt(dot("q", "q")) / F.sqrt(dot("vector", "vector")))
    hits = materialise(pairs.select("query", "score", F.explode("ids").alias("vec_id")), "hits")
    hits = _best(hits, k + 1).select("query", "score", F.col("vec_id").alias("hit"))
    names = asked.join(probes.select("vector", F.col("vec_id").alias("query")), "vector").select("query", F.col("vec_id").alias("query_id"))
    order = Window.partitionBy("query_id").orderBy(F.round("score", DECIMALS).desc(), "hit")
    return names.join(hits, "query").where("hit <> query_id").withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= k).select("query_id", "rank", F.col("hit").alias("vec_id"), "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
