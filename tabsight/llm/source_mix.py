"""Mix sources to target weights by Pareto order sampling, with DataFrame operations only.

Every document of a source first gets the whole copies that the source's rate of repetition
makes certain.  The remaining words come from a fixed-size sample with unequal inclusion
probabilities (Rosen, "On sampling with probability proportional to size", 1997): documents
are ranked by the odds of a random number over the odds of their inclusion, and the lowest
ranks are taken until the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.common import documents, materialise, row_key, word_count

BUCKET_ROWS = 2000   # documents per rank bucket of a source; only one bucket per source is sorted


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take per source: by weight, at most ``most`` times its size, the excess reshared.

    Sources take the weights in turn in code point order, null last.  Sharing the excess
    until no source is above its limit fills all sources to one common level per unit of
    weight; running sums over the sources, ordered by the level at which each is full, find it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(0, Window.unboundedFollowing)
    out = sizes.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight")) \
        .withColumn("budget", share * F.sum("source_size").over(everything)) \
        .withColumn("level", (F.col("budget") - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after)) \
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True)
                    .over(full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    capped = most * F.col("source_size")
    return out.select("source", "source_size", "rows", F.coalesce(F.least(F.col("weight") * F.col("level"), capped),
                                                                  capped).cast("double").alias("target"))


def _uniform(seed: int, key: Column) -> Column:
    """A repeatable number in (0, 1) from 52 bits of a hash."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 17) -> DataFrame:
    """One row per document with the number of copies that the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` of the source,
    ``copies`` and ``taken`` (words with repeats).  Long documents get smaller odds of an extra
    copy than short ones, by the square root of their size, so that no single text is repeated
    for much of a source.  Null and empty texts have size 0 and are never taken; documents
    without a source form a source of their own.  Equal rows are taken alike, ties in rank
    too.  The draw depends on the seed and the id only, without an id on the text.  Further
    columns are ignored.
    """
    return _mixed_rows(docs, weights, share, most, seed).drop("row")


def _mixed_rows(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 17) -> DataFrame:
    """The result of ``mix_sources`` with the key of each row."""
    sized = materialise(docs.select("doc_id", row_key().alias("row"), "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
                             weights, share, most)
    sources = materialise(sources, "sources").withColumnRenamed("source", "_source")
    odds = F.when(F.col("size") > 0, F.sqrt(F.col("source_size") / F.col("rows") / F.col("size")))
    draw = _uniform(seed, F.coalesce("doc_id", "row"))
    rank = draw / (1 - draw) / odds
    ranked = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source") \
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.try_divide("target", "source_size"))).otherwise(0)) \
        .withColumn("rank", rank / (1 + rank)) \
        .withColumn("bucket", F.floor(F.col("rank") * F.ceil(F.col("rows") / BUCKET_ROWS)))
    cuts = materialise(_cuts(ranked), "cuts")
    extra = (F.col("rank") <= F.col("last_rank")) | (F.col("rank") == F.col("filler"))
    copies = F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")
    return ranked.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left") \
        .select("doc_id", "row", "source", "size", "source_size", "target", copies.alias("copies"),
                (copies * F.col("size")).alias("taken"))


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source the highest rank that is taken, and one more document to fill what is left.

    Words are summed per rank bucket first, so only the documents of the bucket in which a
    source's sample ends are put in order.
    """
    open_rows = ranked.where("rank is not null")
    wanted = (F.col("target") - F.floor(F.try_divide("target", "source_size")) * F.col("source_size")).alias("wanted")
    buckets = open_rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first(wanted).alias("wanted"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = buckets.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))) \
        .where("before < wanted and before + words >= wanted") \
        .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), (F.col("wanted") - F.col("before")).alias("room"))
    running = Window.partitionBy("source").orderBy("rank")   # equal ranks are taken together
    ordered = open_rows.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))) \
        .withColumn("fits", F.sum("size").over(running) <= F.col("room"))
    ends = ordered.groupBy("source").agg(
        F.max(F.when(F.col("fits"), F.col("rank"))).alias("last_rank"),
        (F.first("room") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))).alias("gap"),
        F.min(F.when(~F.col("fits"), F.col("rank"))).alias("next_rank"), F.first("bucket").alias("_bucket"))
    ends = ends.withColumnRenamed("source", "_source")
    # of the documents after the cut, the one whose size comes nearest to the gap, if it narrows it
    filler = open_rows.join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))) \
        .withColumn("off", F.abs(F.col("size") - F.col("gap"))) \
        .groupBy("_source").agg(F.first("last_rank").alias("last_rank"),
                                F.min(F.when((F.col("rank") >= F.col("next_rank")) & (F.col("off") < F.col("gap")),
                                             F.struct("off", "rank"))).getField("rank").alias("filler"))
    return filler


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents by source with weights 5, 2, 1 in turn, 150% of their words in total."""
    return mix_sources(documents(spark, base_dir))


def mixed_corpus(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the mix, each as many times as the mix takes it."""
    taken = _mixed_rows(docs).where("copies > 0").groupBy(F.col("row").alias("_row")).agg(F.max("copies").alias("_copies"))
    return docs.withColumn("_row", row_key()).join(taken, "_row") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)
