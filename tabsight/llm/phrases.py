"""Find the phrases that a corpus uses as units: words that stand together more often than by chance.

Counting all word sequences of a large corpus exactly takes compact counters.  Here they are
counting quotient filters.  A phrase is packed as one 32-bit id per word.  An invertible
permutation turns it into an evenly spread quotient and a remainder of all words but the first;
filters keep their entries in order of both, so nothing is lost and two filters merge like sorted
lists.  Each shard of texts counts its own phrases, cuts its filter into slices of the quotient
range, and equal slices of all shards are merged.

A phrase can't be frequent unless each of its words and word pairs is.  So single words are counted
first, then pairs, then all longer phrases at once.  A merged slice tells each shard which of
its pairs are frequent; no table of the whole corpus is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.functions.order import numbered
from tabsight.llm.common import documents, materialise

LEAST = 100                 # occurrences that make a phrase a candidate
LONGEST = 5                 # words
TOP = 2000                  # phrases reported for each language
COVERED_PERCENT = 100       # a phrase goes if a longer one around it has this share of its occurrences
SHARD_BYTES = 6 << 20       # text that is counted at once; a longer text is counted alone
SLICE_WORDS = 1 << 20       # running words for each slice of the quotient range

# Characters that end a piece of text become full stops, capitals small letters, tabs blanks.
_PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ\t", b"." * 9 + b"abcdefghijklmnopqrstuvwxyz ")
_SPREAD = 0x9E3779B1                        # odd, so multiplying by it mod 2^32 can be undone
_GATHER = pow(_SPREAD, -1, 1 << 32)


def _hash(rest: np.ndarray) -> np.ndarray:
    """32 well-mixed bits of each row of word ids."""
    h = np.full(len(rest), 0x243F6A8885A308D3, np.uint64)
    for word in rest.T:
        h = (h ^ word) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(32)
    return h.astype(np.uint32)


def permuted(phrases: np.ndarray) -> np.ndarray:
    """Rows of uint32 word ids -> rows of quotient and remainder."""
    out = phrases.copy()
    out[:, 0] = phrases[:, 0] * np.uint32(_SPREAD) ^ _hash(phrases[:, 1:])
    return out


def restored(entries: np.ndarray) -> np.ndarray:
    """The word ids behind rows of quotient and remainder."""
    out = entries.copy()
    out[:, 0] = (entries[:, 0] ^ _hash(entries[:, 1:])) * np.uint32(_GATHER)
    return out


def merged(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort filter entries and add the counts of equal ones; also where each entry went."""
    order = np.lexsort(entries.T[::-1])
    entries = entries[order]
    new = np.ones(len(entries), bool)
    new[1:] = (entries[1:] != entries[:-1]).any(axis=1)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return entries[new], np.add.reduceat(counts[order], np.flatnonzero(new)) if len(order) else counts, place


def packed(entries: np.ndarray, counts: np.ndarray) -> bytes:
    """A sorted filter as bytes: steps between quotients, then remainders and counts, compressed by column."""
    steps = np.diff(entries[:, 0], prepend=np.uint32(0))
    columns = np.ascontiguousarray(np.vstack([steps, entries[:, 1:].T, counts.astype(np.uint32)]))
    return np.uint32(columns.shape[1]).tobytes() + pa.compress(columns.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    size = int(np.frombuffer(data, np.uint32, 1)[0])
    planes = np.frombuffer(pa.decompress(data[4:], 4 * size * (n + 1), "zstd"), np.uint8).reshape(4, -1)
    columns = np.ascontiguousarray(planes.T).view(np.uint32).reshape(n + 1, size)
    entries = columns[:-1].T.copy()
    entries[:, 0] = np.cumsum(entries[:, 0], dtype=np.uint32)
    return entries, columns[-1].astype(np.int64)


def local_phrases(ids: np.ndarray, lengths: Sequence[int],
                  pairs: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct phrases of each length in a run of word ids, with counts.

    0 ends a phrase.  With ``pairs`` (sorted, first id << 32 | second id), only phrases whose
    word pairs are all among them count.
    """
    wide = ids.astype(np.int64)
    pair = (ids[:-1] > 0) & (ids[1:] > 0)
    if pairs is not None:
        pair &= np.isin(wide[:-1] << 32 | wide[1:], pairs)
    code, ok = wide, ids > 0
    for n in range(2, max(lengths) + 1):
        ok = ok[:len(pair) - n + 2] & pair[n - 2:]
        at = np.flatnonzero(ok)
        _, first, inverse, counts = np.unique(code[at] << 32 | wide[at + n - 1], return_index=True,
                                              return_inverse=True, return_counts=True)
        code = np.zeros(len(ids), np.int64)
        code[at] = inverse
        if n in lengths:
            yield ids[at[first][:, None] + np.arange(n)], counts


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language, up to ``SHARD_BYTES``, as places in the shard's own word list."""
    pa.set_memory_pool(pa.system_memory_pool())         # gives memory back between shards
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary())
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < len(texts):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + SHARD_BYTES, "right")))
                text = b"\n".join(texts[start:stop].to_pylist()).translate(_PLAIN).replace(b".", b" . ").strip()
                words = pc.ascii_split_whitespace(pa.array([text], pa.large_string())).values.dictionary_encode()
                places = words.indices.to_numpy().astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([number], pa.int64()), "lang": pa.array([lang.as_py()]),
                    "places": pa.array([places.tobytes()], pa.binary()),
                    "words": pa.array([words.dictionary.cast(pa.string())], pa.list_(pa.string())),
                    "counts": pa.array([np.bincount(places, minlength=len(words.dictionary))], pa.list_(pa.int64()))})
                number += 1
                start = stop
                del text, words, places


def _filters(lengths: Sequence[int], slice_bits: int):
    """Count the phrases of each shard; one row for each slice of its filter."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            for row in range(batch.num_rows):
                shard, lang, places, known, pairs = (batch[c][row] for c in ("shard", "lang", "places", "known", "pairs"))
                ids = np.zeros(1 + known.values.field("place").to_numpy().max(initial=0), np.uint32)
                ids[known.values.field("place").to_numpy()] = known.values.field("id").to_numpy()
                places = np.frombuffer(places.as_buffer(), np.int32)
                words = np.where(places < len(ids), ids[np.minimum(places, len(ids) - 1)], 0).astype(np.uint32)
                if pairs.is_valid:
                    pairs = np.sort(np.concatenate([np.frombuffer(p.as_buffer(), np.int64) for p in pairs.values]))
                else:
                    pairs = None
                for phrases, counts in local_phrases(words, lengths, pairs):
                    if not len(phrases):
                        continue
                    entries, counts, _ = merged(permuted(phrases), counts)
                    of = entries[:, 0].astype(np.int64) >> (32 - slice_bits)
                    cuts = np.flatnonzero(np.diff(of, prepend=-1))
                    ends = np.append(cuts[1:], len(of))
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang.as_py()] * len(cuts)), "n": pa.array([phrases.shape[1]] * len(cuts), pa.int32()),
                        "slice": pa.array(of[cuts]), "shard": pa.array([shard.as_py()] * len(cuts), pa.int64()),
                        "entries": pa.array([packed(entries[a:b], counts[a:b]) for a, b in zip(cuts, ends)], pa.binary())})
    return count


_FILTER = "lang string, n int, slice long, shard long, entries binary"
_FREQUENT = "lang string, shard long, phrases array<array<long>>, counts array<long>, pairs binary"


def _merge_slices(least: int):
    """Merge one slice of all shards.  Returns its frequent phrases and, for pairs, those of each shard."""
    def merge(table: pa.Table) -> pa.Table:
        n, lang = table["n"][0].as_py(), table["lang"][0].as_py()
        parts, counts = zip(*(unpacked(e.as_py(), n) for e in table["entries"]))
        entries, counts, place = merged(np.concatenate(parts), np.concatenate(counts))
        frequent, words = counts >= least, restored(entries).astype(np.int64)
        rows = [(None, words[frequent].tolist(), counts[frequent].tolist(), None)]
        if n == 2:
            codes, at = words[:, 0] << 32 | words[:, 1], 0
            for shard, part in zip(table["shard"].to_pylist(), parts):
                own = place[at:at + len(part)]
                rows.append((shard, None, None, codes[own[frequent[own]]].tobytes()))
                at += len(part)
        shards, phrases, totals, pairs = zip(*rows)
        return pa.table({"lang": pa.array([lang] * len(rows)), "shard": pa.array(shards, pa.int64()),
                         "phrases": pa.array(phrases, pa.list_(pa.list_(pa.int64()))),
                         "counts": pa.array(totals, pa.list_(pa.int64())), "pairs": pa.array(pairs, pa.binary())})
    return merge


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all words and phrases up to ``longest`` words that occur ``least`` times or more.

    Returns ``lang, words (array), a`` and the running words ``n`` of each language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = materialise(texts.mapInArrow(
        _encoded, "shard long, lang string, places binary, words array<string>, counts array<long>"), "word-places")
    listed = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")) \
        .select("shard", "lang", "place", "w.words", "w.counts").where("words <> '.'")
    totals = listed.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("a"))
    totals = materialise(totals, "words")
    running = totals.groupBy("lang").agg(F.sum("a").alias("n"))
    vocabulary = materialise(numbered(totals.where(F.col("a") >= least), ["lang", "word"], out="id", start=1), "vocabulary")
    known = listed.join(vocabulary, (listed["lang"] == vocabulary["lang"]) & (listed["words"] == vocabulary["word"])) \
        .groupBy("shard").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    shards = materialise(shards.drop("words", "counts").join(known, "shard"), "word-ids")

    words = totals.agg(F.sum("a")).first()[0] or 0
    slice_bits = min(31, max(1, int(words // SLICE_WORDS).bit_length()))

    def frequent(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
        filters = rows.select("shard", "lang", "places", "known", "pairs").mapInArrow(_filters(lengths, slice_bits), _FILTER)
        return materialise(filters.groupBy("lang", "n", "slice").applyInArrow(_merge_slices(least), _FREQUENT), "phrases")

    pairs = frequent(shards.withColumn("pairs", F.lit(None).cast("array<binary>")), [2])
    found = pairs
    if longest > 2:
        own = pairs.where("shard is not null and length(pairs) > 0").groupBy("shard").agg(F.collect_list("pairs").alias("pairs"))
        found = pairs.union(frequent(shards.join(own, "shard"), range(3, longest + 1)))
    rows = found.where("shard is null").select("lang", F.explode(F.arrays_zip("phrases", "counts")).alias("p")) \
        .select("lang", F.col("p.phrases").alias("ids"), F.col("p.counts").alias("a"))
    named = rows.select("lang", "ids", "a", F.posexplode("ids").alias("at", "id")).join(vocabulary.drop("a"), ["lang", "id"]) \
        .groupBy("lang", "ids", "a").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    counts = named.select("lang", F.col("w.word").alias("words"), "a") \
        .union(vocabulary.select("lang", F.array("word"), "a"))
    return materialise(counts, "phrase-counts"), running


def scored_phrases(counts: DataFrame, running: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Score every phrase by its weakest cut and drop those that live inside a longer one.

    A phrase that occurs ``a`` times, cut into parts with ``l`` and ``r`` occurrences, scores
    floor(1000 a n / (l r)): 1000 times how much more often the parts meet than by chance.
    """
    size = F.size("words")
    phrases = counts.where(size > 1)
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("a").alias(name)), ["lang", part])
    big = {c: F.col(c).cast("decimal(38,0)") for c in "alrn"}
    cuts = cuts.join(running, "lang").withColumn("up", big["a"] * 1000 * big["n"]).withColumn("down", big["l"] * big["r"]) \
        .withColumn("score", F.expr("up div down"))
    scored = cuts.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("s")) \
        .select("lang", "words", "s.*")
    inside = phrases.where(size > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("m")) \
        .select("lang", "words", "a", "m", F.explode(F.sequence(F.lit(1), size - F.col("m") + 1)).alias("at")) \
        .groupBy("lang", F.slice("words", F.col("at"), F.col("m")).alias("words")).agg(F.max("a").alias("longer"))
    return scored.join(inside, ["lang", "words"], "left") \
        .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))) \
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` and ``text``.  Texts are taken whole and cut at punctuation and line ends;
    only A to Z are made small letters.  Missing text is empty, missing languages count as ``und``.
    Repeated rows count as often as they come.  Of equal scores the phrase with more
    occurrences comes first, then the smaller text.  An empty table gives an empty result; further
    columns are ignored.
    """
    scored = scored_phrases(*phrase_counts(docs, least, longest))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of all documents, by language."""
    return collocations(documents(spark, base_dir))
