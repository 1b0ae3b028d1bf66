"""Pack tokenised documents into training sequences of fixed length.

Spark tokenises, counts the pieces per length and numbers the pieces of each length.  The
histogram has one entry per possible length, whatever the corpus; from it the plan says for
each range of numbers which sequence and which place the pieces go to.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight.llm.common import documents, materialise
from tabsight.llm.packing_plan import plan
from tabsight.llm.word_table import WordTable

CAPACITY = 2048
END = 0               # id that closes every document
TEXTS = 500           # tokenised at once


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of each word.

    Only for tokenizers that split at white space and drop it, split letters from punctuation
    and ignore case, so that a text's ids are those of its words one after the other, and a
    closing punctuation mark has ids of its own.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.table = WordTable(self._look_up)

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = []
        for word in words:
            stem, mark = (word[:-1], word[-1]) if word[-1] in ".,;:!?" and word[-2:-1].isalnum() else (word, "")
            split.append((stem.lower() if stem.isascii() else stem, mark))
        ids: dict[str, list[int]] = {"": []}
        rest = []
        for part in {p for pair in split for p in pair if p}:
            if part.isascii() and part.isalpha():  # goes to the model as it is
                ids[part] = [t.id for t in self.model.model.tokenize(part)]
            else:
                rest.append(part)
        for part, found in zip(rest, self.model.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            ids[part] = found.ids
        found = array("i")
        for stem, mark in split:
            found.extend(ids[stem])
            found.extend(ids[mark])
        return np.array(found, np.int32), np.array([len(ids[stem]) + len(ids[mark]) for stem, mark in split], np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        # special tokens heed case, which the words' hashes don't
        plain = [None if t and any(x in t for x in self.special) else t for t in texts]
        ids, first = self.table.read(plain)
        return [ids[lo:hi].astype("<u4") if p is t else np.array(self.model.encode(t, add_special_tokens=False).ids, "<u4")
                for t, p, lo, hi in zip(texts, plain, first[:-1], first[1:], strict=True)]


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, which serves many tasks."""
    return WordTokenizer(path)


def _pieces(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            for lo in range(0, len(batch), TEXTS):
                part = batch[lo:lo + TEXTS]
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, np.uint32(END)).astype("<u4").tobytes()
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
                yield pa.record_batch({n: pa.array(list(c), t) for n, c, t in zip(names, columns, types, strict=True)})
    return run


def _places(configurations: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """Ranges of piece numbers per length, each with its first sequence and its place there."""
    rows, used, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for config, times in configurations:
        offset = 0
        for length in config:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return tuple(table.T)


def _place(places: tuple[np.ndarray, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = places
        start = np.searchsorted(length, np.arange(length.max(initial=0) + 2))
        for batch in batches:
            own, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.empty(len(own), dtype=np.int64)
            for x in np.unique(own):
                rows = own == x
                at[rows] = start[x] + np.searchsorted(first[start[x]:start[x + 1]], number[rows], side="right") - 1
            out = {n: batch.column(n) for n in batch.schema.names if n != "number"}
            out |= {"sequence_id": pa.array(sequence[at] + number - first[at]), "offset": pa.array(offset[at])}
            yield pa.record_batch(out)
    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document is its token ids and a closing id 0; only documents longer than ``capacity``
    are cut.  Returns ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and the ids themselves
    (little-endian unsigned 32-bit) when ``with_ids`` is set.  Null and empty texts are the
    closing id alone.  Repeated rows and rows without an id are packed like any other.  An
    empty table gives an empty result.  Further columns are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, capacity, with_ids), schema + ", ids binary")
    # the ids stay where they are until every piece has its place
    pieces = materialise(pieces.withColumn("at", F.monotonically_increasing_id()) if with_ids else pieces.drop("ids"), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]

    # number the pieces of each length from 0: within hash buckets, after the buckets before
    buckets = max(1, int(counts.sum()) // 20_000)
    keyed = pieces.drop("ids").withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("length", "bucket").count() \
        .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = keyed.withColumn("row", F.row_number().over(within)).join(offsets, ["length", "bucket"]) \
        .withColumn("number", F.col("before") + F.col("row") - 1).drop("bucket", "row", "before")
    places = _places(plan(counts, capacity), capacity)
    if with_ids:
        placed = numbered.select("at", "length", "number").mapInArrow(_place(places), "at long, length long, sequence_id long, offset long")
        return pieces.join(placed.drop("length"), "at").drop("at")
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        _place(places), schema + ", sequence_id long, offset long")


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(documents(spark, base_dir), _tokenizer_path())


def training_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The packed corpus with its token ids, ready to be read by sequence."""
    return pack(docs, _tokenizer_path(), with_ids=True)
