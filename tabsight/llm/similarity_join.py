"""Near-duplicate documents: all texts whose five-word shingle sets overlap by 80% or more.

The points are count vectors: shingles are hashed into groups and a text is the number of
its shingles per group.  Two texts can't share more shingles than the sum of the smaller
counts, which an R-tree over the vectors uses to drop pairs before texts are compared.

An R-tree needs its points in one place, so the top level of the tree is cut differently.
The range of the shingle hashes is divided into slightly more parts than two linked sets can
have differences, so they agree in whole parts.  Each set keeps its most telling parts, those
with many and rare shingles, and leaves out fewer than must agree.  Their contents are the
cells that Spark shuffles by.  Unrelated texts share a shingle now and then, a common passage
too, but hardly ever all that stands in such a part.

Links are found in two steps that keep the work linear in a group of copies.  First every
text is compared with one text of each of its cells, and what links is contracted into
components.  Then only pairs from different components are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.common import connected_components, documents, materialise, row_key
from tabsight.llm.count_tree import CountTree, least_overlap
from tabsight.llm.shingles import mix, shingle_sets

GROUPS = 128         # coordinates of a count vector
PARITIES = 1024      # bits that say whether a set has an odd number of shingles in each of as many groups
PIVOTS = 6           # different texts that a text is compared with first, in a group of many copies
SLOTS = 1 << 18      # counters that tell common shingles from rare ones; the table has this size at any scale
CELL_ROWS = 512      # texts of one cell that a single task compares with each other
_KEEP = np.uint64(SLOTS - 1)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        for lo in range(0, len(batch), 1000):
            sets = shingle_sets(batch.column(0)[lo:lo + 1000].to_pylist())
            total += np.bincount((np.concatenate(sets) & _KEEP).astype(np.int64), minlength=SLOTS)
    at = np.flatnonzero(total)
    yield pa.record_batch({"slot": pa.array(at.astype(np.int32)), "n": pa.array(total[at])})


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts hold a shingle of each slot: a table of fixed size for any corpus."""
    found = texts.mapInArrow(_slot_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(SLOTS, dtype=np.int64)
    table[found["slot"].to_numpy()] = found["n"].to_numpy()
    return table


def telling_parts(s: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts in which a set must agree with any set that it links with; two linked sets share a key.

    ``rarity`` has a positive whole number for each of ``SLOTS``.  Pairs are looked for once for each power of
    two, that of the larger set, so a set also has keys for the larger sets that it can link with.
    """
    found, reach = [], 100 * len(s) // percent
    for power in range(len(s).bit_length(), reach.bit_length() + 1) if len(s) else ():
        largest = (1 << power) - 1
        parts = 5 * (2 * largest * (100 - percent) // (100 + percent)) // 4 + 1
        # each element that only one of two sets has spoils one part at most
        wanted = min(parts, (len(s) + min(reach, largest)) * (100 - percent) // (100 + percent) + 1)
        part = ((s >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        start = np.flatnonzero(np.diff(part, prepend=-1))
        part, content = part[start], np.add.reduceat(s, start)
        weight = np.add.reduceat(rarity[(s & _KEEP).astype(np.int64)], start)
        if len(part) < wanted:      # an empty part says least
            empty = np.setdiff1d(np.arange(parts), part)[len(part) - wanted:]
            part, content = np.concatenate([part, empty]), np.concatenate([content, np.zeros(len(empty), np.uint64)])
        elif len(part) > wanted:
            best = np.argpartition(weight * parts + part, -wanted)[-wanted:]
            part, content = part[best], content[best]
        found.append(mix(content ^ mix((part << 6 | power).astype(np.uint64))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _points(frequency: np.ndarray, percent: int):
    """Per text: set size, digest of the set, count vector, parities and the keys of its most telling parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = 1 + np.log2(1 + frequency.max() / np.maximum(frequency, 1)).astype(np.int64)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch[lo:lo + 1000]
                sets = shingle_sets(part.column(1).to_pylist())
                digest, vectors, parity = [], [], []
                for s in sets:
                    digest.append(int(s.sum(dtype=np.uint64)).to_bytes(8, "little")
                                  + int(np.bitwise_xor.reduce(s * (s >> np.uint64(7) | np.uint64(1)))
                                        if len(s) else 0).to_bytes(8, "little"))
                    vectors.append(np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=GROUPS).astype(np.int32))
                    odd = np.bincount((s >> np.uint64(40)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1
                    parity.append(np.packbits(odd.astype(np.uint8)).tobytes())
                yield pa.record_batch({
                    "doc_id": part.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array(digest, pa.binary()), "counts": pa.array(vectors, pa.list_(pa.int32())), "parity": pa.array(parity, pa.binary()),
                    "parts": pa.array([telling_parts(s, rarity, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))})
    return run


def _linked(percent: int):
    """Keep the pairs whose texts reach the threshold, by the shingle sets themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch[lo:lo + 500]
                both = part.column(2).to_pylist() + part.column(3).to_pylist()
                index = {t: i for i, t in enumerate(dict.fromkeys(both))}
                sets = shingle_sets(list(index))
                ok = []
                for x, y in zip(both[:len(part)], both[len(part):], strict=True):
                    x, y = sets[index[x]], sets[index[y]]
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    ok.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))
    return run


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    pairs = materialise(pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = materialise(texts.join(wanted, "doc_id", "left_semi"), "texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_linked(percent), "a long, b long")


def _cell_pairs(percent: int):
    """Pairs of one group of cells that neither count vectors nor parities rule out.

    Where two sets differ in parity, one of them has an element that the other has not.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), np.int64)]
        for _, cell in rows.groupby(["token", "i", "j"], sort=False):
            if len(cell) < 2:
                continue
            counts = np.stack(cell["counts"].to_numpy()).astype(np.int32)
            parity = np.frombuffer(b"".join(cell["parity"]), np.uint64).reshape(len(cell), -1)
            ids, component, size = cell["doc_id"].to_numpy(), cell["component"].to_numpy(), counts.sum(1, dtype=np.int64)
            x, y = CountTree(counts).pairs(percent)
            other = component[x] != component[y]
            x, y = x[other], y[other]
            near = np.bitwise_count(parity[x] ^ parity[y]).sum(1) <= size[x] + size[y] - 2 * least_overlap(size[x], size[y], percent)
            found.append(np.stack([ids[x[near]], ids[y[near]]], 1))
        return pd.DataFrame(np.unique(np.sort(np.concatenate(found), 1), axis=0), columns=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when the intersection of their shingle sets is at least ``percent``
    hundredths of the union; ``component_id`` is the smallest id reachable by links.
    Null and empty texts, and texts of white space only, have no shingles and link with
    nothing.  Texts with the same set link whatever their length.  Ids are expected to be
    unique; a row without an id is returned on its own with a null component.  Further
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    frequency = _frequencies(texts.select("text"))
    points = materialise(texts.mapInArrow(
        _points(frequency, percent),
        "doc_id long, n_shingles long, digest binary, counts array<int>, parity binary, parts array<long>"), "points")

    same = points.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    same = materialise(same, "classes")
    kept = points.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    cells = kept.select("doc_id", F.explode("parts").alias("token"))

    # most parts are in one text only; they go before anything else is worked out per cell
    cell, turn = Window.partitionBy("token"), F.pmod("token", F.lit(PIVOTS))
    members = materialise(cells.withColumns({
        "rows": F.count("*").over(cell),
        "pivot": F.min(F.struct(F.xxhash64("doc_id", turn), "doc_id")).over(cell).getField("doc_id")}).where("rows > 1"), "members")
    vectors = kept.select("doc_id", "n_shingles", "counts", "parity")
    counts = vectors.drop("parity")
    stars = members.where("doc_id <> pivot").select(F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")).distinct()
    stars = stars.join(counts.toDF("a", "n_a", "c_a"), "a").join(counts.toDF("b", "n_b", "c_b"), "b")
    overlap = F.aggregate(F.zip_with("c_a", "c_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x.cast("long"))
    stars = stars.where((100 + percent) * overlap >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")
    links = materialise(_verified(stars, texts, percent), "links")
    parts = connected_components(links)

    # cells that still hold more than one component; each is cut into blocks, and blocks meet in pairs
    label = parts.select(F.col("node").alias("doc_id"), "component")
    left = members.select("token", "doc_id").join(label, "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    open_cells = left.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("rows"),
                                           F.bit_xor(F.xxhash64("doc_id")).alias("texts")).where("lo <> hi")
    # near copies share many parts; one of the cells that hold the same texts is enough
    open_cells = open_cells.groupBy("lo", "hi", "rows", "texts").agg(F.min("token").alias("token")).select("token", "rows")
    left = left.join(open_cells, "token").join(vectors.drop("n_shingles"), "doc_id") \
        .withColumn("blocks", F.ceil(F.col("rows") / (CELL_ROWS // 2))) \
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .select("token", "doc_id", "component", "counts", "parity", F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"))
    groups = max(64, members.count() // 50_000)
    rest = left.groupBy(F.pmod(F.xxhash64("token", "i", "j"), F.lit(groups)).alias("g")) \
        .applyInPandas(_cell_pairs(percent), "a long, b long").distinct()
    more = materialise(_verified(rest, texts, percent), "links")
    parts = connected_components(links.union(more))

    label = same.join(parts, same["first"] == parts["node"], "left") \
        .select("digest", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return points.select("doc_id", "n_shingles", "digest").join(label, ["digest", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                .alias("component_id"))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(documents(spark, base_dir))


def one_per_component(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the smallest id of each near-duplicate component, and every text without words.

    Rows without an id are compared like all others and stay where no near copy has an id.
    Rows that share an id are told apart by their texts.
    """
    rows = docs.withColumn("_row", row_key())
    parts = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    keep = rows.select("_row", "doc_id").join(parts, "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(keep, "_row", "left_semi").select(*docs.columns)
