"""Deal documents into equal shards that keep linked documents together.

Documents that share a link key (here: an equal text) are neighbours.  Balanced label propagation
starts from an even deal.  In each round every linked document looks at where its neighbours are
and moves to the shard that holds most of them, as far as that shard has room.  A shard is open up
to ``SLACK`` times its even share meanwhile; at the end the loosest documents above the share
leave it, and they and the unlinked ones fill the gaps, so that row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.order import numbered
from tabsight.llm.common import documents, materialise

SHARDS = 16
ROUNDS = 12             # at most; it ends sooner once hardly any document wants to move
SLACK = 1.1


def _share(rows: int, shards: int) -> list[int]:
    """Even shares of all rows, at most one apart."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def propagate(members: DataFrame, rows: int, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Move linked documents towards their neighbours: ``row, shard, votes``.

    ``members`` has a document's ``row`` number and a ``key`` that it shares with its neighbours; a
    document may have several keys.  ``rows`` counts all documents, linked or not.  ``votes``
    is the number of a document's neighbours in its shard, itself included.
    """
    own = numbered(members.groupBy("row").agg(F.min("key").alias("lead")).withColumn("_h", F.xxhash64("row")), ["_h"])
    state = materialise(own.select("row", "lead", (F.col("row_no") % shards).cast("int").alias("shard")), "shards")
    room = [int(SLACK * share) + 1 for share in _share(rows, shards)]
    linked = state.count()
    for turn in range(rounds + 1):
        load = {r["shard"]: r["count"] for r in state.groupBy("shard").count().collect()}    # one row for each shard
        free = [max(0, room[s] - load.get(s, 0)) for s in range(shards)]
        # Neighbours by shard are counted per key first, so a key of very many documents stays small.
        at = members.join(state.select("row", "shard"), "row")
        by_key = at.groupBy("key", "shard").count().groupBy("key") \
            .agg(F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias("held"), F.sum("count").alias("size"))
        votes = at.join(by_key, "key").select("row", "shard", F.col("size"), F.explode("held").alias("to", "n")) \
            .groupBy("row", "shard", "to").agg(F.sum("n").alias("n"), F.max("size").alias("size"))
        # A document counts itself, else two neighbours would swap places for ever.  Of equally good
        # shards a key's documents all prefer the same one.
        open_to = F.array(*[F.lit(f > 0) for f in free])
        votes = votes.join(state.select("row", "lead"), "row")
        best = F.max(F.when(F.get(open_to, F.col("to")) | (F.col("to") == F.col("shard")),
                            F.struct("n", F.xxhash64("lead", "to").alias("h"), "to"))).alias("best")
        here = F.max(F.when(F.col("to") == F.col("shard"), F.col("n"))).alias("here")
        wish = materialise(votes.groupBy("row", "lead", "shard").agg(best, here, F.max("size").alias("size"))
                           .select("row", "lead", "shard", "size", F.coalesce("here", F.lit(0)).alias("here"), F.col("best.to").alias("to"),
                                   F.coalesce("best.n", F.lit(0)).alias("there")), "wishes")
        moving = (F.col("to") != F.col("shard")) & (F.col("there") >= F.col("here"))
        demand = {r["to"]: r["count"] for r in wish.where(moving).groupBy("to").count().collect()}
        if turn == rounds or sum(demand.values()) * 1000 <= linked:
            return wish.select("row", "lead", "shard", F.col("here").alias("votes"))
        # If more want in than fit, a hash decides, for all documents of a key alike unless it is a large one.
        chance = F.array(*[F.lit(min(1.0, free[s] / demand.get(s, 1))) for s in range(shards)])
        drawn = F.when(F.col("size") * 8 > rows // shards, F.xxhash64("row", F.lit(turn))).otherwise(F.xxhash64("lead", F.lit(turn)))
        admitted = moving & (F.pmod(drawn, F.lit(1 << 30)) < F.get(chance, F.col("to")) * (1 << 30))
        state = materialise(wish.select("row", "lead", F.when(admitted, F.col("to")).otherwise(F.col("shard")).alias("shard")), "shards")


def balanced_shards(rows: DataFrame, members: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``row, shard, slot`` for every row: shard sizes at most one apart, slots gapless from 0.

    ``rows`` has a unique ``row`` number; ``members`` the links, as for ``propagate``.
    """
    total = rows.count()
    share = _share(total, shards)
    placed = materialise(numbered(propagate(members, total, shards).withColumn("_loose", -F.col("votes")),
                                  ["_loose", "lead", "row"], by=["shard"], out="place"), "placed")
    fits = F.col("place") < F.get(F.array(*map(F.lit, share)), F.col("shard"))
    kept = placed.where(fits).select("row", "shard")
    loose = rows.select("row").join(kept, "row", "left_anti").join(placed.select("row", "lead"), "row", "left")
    held = {r["shard"]: r["count"] for r in kept.groupBy("shard").count().collect()}
    ends = [sum(share[i] - held.get(i, 0) for i in range(s + 1)) for s in range(shards)]
    filled = numbered(loose, ["lead", "row"], out="place") \
        .select("row", F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("place"))).alias("shard"))
    return numbered(kept.union(filled), ["row"], by=["shard"], out="slot")


def _size(text: Column) -> Column:
    return F.octet_length(text).cast("long") + 1


def sharded_corpus(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard documents so that equal texts meet: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 length plus 1.  Row counts of shards differ by one at most (law
    ``rows``); texts with more copies than a shard has room for are spread over several.  Missing
    text is empty, and empty texts are equal to each other.  Every row is placed, also repeated
    ones and those without ``doc_id``.  Texts are read whole and never leave the first step.
    An empty table gives an empty result; further columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", _size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.sha2(text, 256).alias("key")).withColumn("row", F.monotonically_increasing_id())
    rows = materialise(rows, "rows")
    shared = rows.groupBy("key").count().where("count > 1").select("key")
    members = materialise(rows.select("row", "key").join(shared, "key").select("row", F.xxhash64("key").alias("key")), "members")
    return rows.join(balanced_shards(rows, members, shards), "row") \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards."""
    return sharded_corpus(documents(spark, base_dir))
