"""Exact duplicates found by a stream whose keyed state never expires.

The state of a text is kept on disk (RocksDB) under the digest of its normalised form:
the id of the best row seen, where that row lies, and how many rows had the text.  New
files only touch the digests that they contain, so a corpus can grow without rereading
what was seen.  Rows are folded per digest before the shuffle; a text that makes up a
third of the corpus costs one state update per task.

A digest hit is only a candidate: the whole texts are compared before a row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.common import WHITE_SPACE, documents, materialise, scratch_path

_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # else each of many small state partitions reserves some megabytes
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Per row: id, digest of the normalised text, length in code points and the file that holds it."""
    return docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"),
                       F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                       F.input_file_name().alias("locator"), F.lit(1).cast("long").alias("rows"))


def update_groups(feed: DataFrame, state_dir: str, groups_dir: str) -> None:
    """Run the stream ``feed`` of fingerprints over the state in ``state_dir`` until it is drained.

    The groups that each micro-batch changed are written below ``groups_dir``; a repeated
    batch replaces its own folder.  A later call with the same folders continues.
    """
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"), "doc_id", "locator")).alias("best")
    groups = feed.groupBy("text_sha256").agg(best, F.sum("rows").alias("group_size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{groups_dir}/batch={number}")

    conf = feed.sparkSession.conf
    before = {key: conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        conf.set(key, value)
    try:
        groups.writeStream.outputMode("update").option("checkpointLocation", state_dir) \
            .trigger(availableNow=True).foreachBatch(write).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when identical without white space; null counts as empty, so null,
    empty and blank texts form one group.  The row with the most code points stays, then
    the smallest id; a row without an id only stays where no other is as long.  Rows
    delivered again with the same id and text count as members of the group, and one of them
    stays at most.  An empty table gives an empty result.  A row whose digest matches but
    whose text differs stands alone.  Very long texts are read whole.  Further columns are ignored.
    """
    spark = docs.sparkSession
    feed = materialise(fingerprints(docs).groupBy("doc_id", "text_sha256")
                       .agg(F.max("n_chars").alias("n_chars"), F.min("locator").alias("locator"), F.sum("rows").alias("rows")), "fingerprints")
    groups_dir = scratch_path(spark, "groups")
    stream = spark.readStream.schema(feed.schema).parquet(feed.inputFiles()[0].rpartition("/")[0])
    update_groups(stream, scratch_path(spark, "state"), groups_dir)
    changes = spark.read.schema("text_sha256 string, best struct<n_chars: long, order: long, doc_id: long, "
                                "locator: string>, group_size long").parquet(f"{groups_dir}/batch=*")
    groups = changes.groupBy("text_sha256").agg(F.max_by("best", "group_size").alias("best"),
                                                F.max("group_size").alias("group_size"))
    rows = materialise(feed.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256",
        F.col("best.locator").alias("keep_locator"), "rows"), "groups")

    # the whole text of every hit against the text that stays
    hits = rows.where("not kept").select("doc_id", "keep_id", "text_sha256")
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    keepers = texts.join(hits.select(F.col("keep_id").alias("doc_id")).distinct(), "doc_id") \
        .select(F.col("doc_id").alias("keep_id"), F.col("content").alias("kept_content"))
    compared = texts.join(hits, "doc_id").join(keepers, "keep_id").groupBy("doc_id", "text_sha256") \
        .agg(F.bool_or(F.col("content") == F.col("kept_content")).alias("equal"))
    rows = rows.join(compared, ["doc_id", "text_sha256"], "left")
    stands = F.col("kept") | ~F.coalesce("equal", F.lit(True))
    each = rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return each.select("doc_id", F.when(stands, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                       F.when(F.col("equal") | F.col("equal").isNull(), F.col("group_size")).otherwise(F.col("rows"))
                       .alias("group_size"), (stands & (F.col("copy") == 1)).alias("kept"), "text_sha256", "keep_locator")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(documents(spark, base_dir))


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, also where a row was delivered again.

    Rows match by id and text, so a repeated id keeps only those of its texts that stay.  Of
    rows with the same id and text the longest stays.
    """
    def key(digest: Column) -> Column:
        return F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), digest)
    keep = exact_duplicates(docs).where("kept").select(key(F.col("text_sha256")).alias("_key"))
    longest = F.struct(F.length(F.coalesce("text", F.lit(""))), "text")
    rows = docs.withColumn("_key", key(F.sha2(normalised(F.col("text")), 256))) \
        .groupBy("_key").agg(F.max_by(F.struct(*docs.columns), longest).alias("row"))
    return rows.join(keep, "_key", "left_semi").select("row.*")
