"""Toxicity by the nearest labelled examples under exact cosine of weighted TF-IDF vectors.

Every term of the labelled examples counts, however rare.  Its inverse document frequency is
multiplied by how far its shares in the two classes lie apart: a few insults in a long text
would otherwise be lost among its other words.  A term that no example holds says nothing
about the classes and has no weight.  The examples' vectors lie in a block-max inverted index,
which skips those that can't be among the nearest.  The nearest vote by similarity.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.common import documents, materialise, row_key
from tabsight.llm.hilbert import hilbert_keys
from tabsight.llm.shingles import NO_LETTER
from tabsight.llm.word_table import WordTable

EXAMPLES = 3000      # labelled documents per class in the index; the bound on what is broadcast
NEIGHBOURS = 15
STEMS = (4, 5)       # word beginnings that count as terms beside whole words
BLOCK = 64           # examples per block of the index
COMMON = 1 / 16      # share of the examples from which a term counts as common
DIRECTIONS = 200     # most common terms, which decide what stands in a block
TEXTS = 256          # texts scored together
REJECT = 0.3         # documents scored this high are taken for toxic
_LETTERS = re.compile(r"[^\W\d_]+")


def _terms(text: str | None) -> Counter[str]:
    """Whole words and word beginnings with their counts."""
    out: Counter[str] = Counter()
    for word, n in Counter(_LETTERS.findall((text or "").lower())).items():
        out[word] += n
        for k in STEMS:
            if len(word) > k:
                out[word[:k] + "*"] += n
    return out


def _term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[str, list[int]] = {}
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for term in _terms(text):
                seen.setdefault(term, [0, 0])[label] += 1
        yield pa.record_batch({"term": pa.array(seen, pa.string()),
                               "clean": pa.array([v[0] for v in seen.values()], pa.int64()),
                               "toxic": pa.array([v[1] for v in seen.values()], pa.int64())})


class Vocabulary(dict[str, int]):
    """The number of each term.  Each worker process keeps its reader, which serves many tasks."""

    reader = None


def _reader(vocabulary: dict[str, int]):
    """A function from texts to the vocabulary terms that they hold: number of the text, term and count."""
    number = vocabulary.get

    def look_up(runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, ends = array("i"), [0]
        for run in runs:
            run = run.lower()
            for word in (run,) if run.isalpha() else _LETTERS.findall(run):
                for term in (word, *[word[:k] + "*" for k in STEMS if len(word) > k]):
                    if (i := number(term)) is not None:
                        found.append(i)
            ends.append(len(found))
        return np.array(found, np.int32), np.diff(ends)
    table = WordTable(look_up, NO_LETTER)

    def read(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # how a capital sigma becomes small depends on what follows, also beyond an apostrophe
        terms, first = table.read([t.lower() if t and "\N{GREEK CAPITAL LETTER SIGMA}" in t else t for t in texts])
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        held, counts = np.unique(text * len(vocabulary) + terms, return_counts=True)
        return *np.divmod(held, max(1, len(vocabulary))), counts
    return read


class ExampleIndex:
    """Block-max inverted index over the unit vectors of the examples.

    Similar examples stand next to each other in blocks.  Each block knows the largest value of every
    common term, which bounds the similarity of its examples to a text.  Rare terms have plain posting
    lists.  Blocks that can't hold one of the nearest are skipped, so what is found is exact.
    """

    def __init__(self, weight: np.ndarray, vectors: tuple[np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray,
                 names: np.ndarray, class_weight: tuple[float, float], prior: float) -> None:
        self.weight, self.prior, self.class_weight = weight, prior, class_weight
        example, terms, counts = (v.astype(np.int64) for v in vectors)
        value, held = self._unit(example, terms, counts, len(names)), np.bincount(terms, minlength=len(weight))
        common = np.flatnonzero(held > len(names) * COMMON)
        self.column = np.full(len(weight), -1)
        self.column[common] = np.arange(len(common))
        column = self.column[terms]
        dense = np.zeros((len(names), len(common)))
        dense[example[column >= 0], column[column >= 0]] = value[column >= 0]
        # along a space-filling curve through the main directions of the common terms
        most = dense[:, np.argsort(-held[common], kind="stable")[:DIRECTIONS]]
        place = most @ np.linalg.eigh(most.T @ most)[1][:, -3:]
        span = np.ptp(place, axis=0) if len(place) else 1.0
        order = np.argsort(hilbert_keys((place - place.min(0, initial=np.inf)) / np.where(span > 0, span, 1) * 255, 8), kind="stable") \
            if len(common) >= 3 else np.arange(len(names))
        self.dense, self.labels, self.names = dense[order], labels[order].astype(np.float64), names[order]
        self.edges = np.arange(0, len(names), BLOCK)
        self.largest = np.maximum.reduceat(self.dense, self.edges, axis=0) if len(names) else dense
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.start = np.searchsorted(terms[rare], np.arange(len(weight) + 1))
        self.example, self.value = np.argsort(order)[example[rare]], value[rare]

    def _unit(self, text: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        raw = (1 + np.log(counts)) * self.weight[terms]
        norm = np.sqrt(np.bincount(text, raw * raw, minlength=n))
        return raw / np.where(norm > 0, norm, 1)[text]

    def similarities(self, text: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int,
                     k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Cosine of ``n`` texts to the examples; -1 where a block can't hold one of a text's ``k`` nearest.

        Also a value for each text that all of its ``k`` nearest reach.
        """
        value, column = self._unit(text, terms, counts, n), self.column[terms]
        query = np.zeros((n, self.dense.shape[1]))
        query[text[column >= 0], column[column >= 0]] = value[column >= 0]
        text, terms, value = text[column < 0], terms[column < 0], value[column < 0]
        rare, ends = np.empty((n, len(self.names))), np.searchsorted(text, np.arange(n + 1))
        for i, (lo, hi) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            start = self.start[terms[lo:hi]]
            size = self.start[terms[lo:hi] + 1] - start
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            rare[i] = np.bincount(self.example[at], self.value[at] * np.repeat(value[lo:hi], size), minlength=len(self.names))
        bound = query @ self.largest.T + np.maximum.reduceat(rare, self.edges, axis=1)
        out = np.full(rare.shape, -1.0)

        def search(wanted: np.ndarray) -> None:
            for block, first in enumerate(self.edges.tolist()):
                rows, own = np.flatnonzero(wanted[:, block]), slice(first, first + BLOCK)
                if len(rows):
                    out[rows, own] = query[rows] @ self.dense[own].T + rare[rows, own]
        # the most promising block of each text says how near the others must come
        first = bound.argmax(axis=1)
        best = np.arange(len(self.edges)) == first[:, None]
        search(best)
        least, full = np.full(n, -1.0), np.flatnonzero(self.edges[first] + max(k, BLOCK) <= len(self.names))
        if k <= BLOCK and len(full):
            own = out[full[:, None], self.edges[first[full], None] + np.arange(BLOCK)]
            least[full] = np.partition(own, -k, axis=1)[:, -k]
        search(~best & (bound >= least[:, None] - 1e-12))
        return out, least

    def scores(self, text: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> Iterator[tuple[float, list[int], list[float]]]:
        """For each text the share of toxic votes, and the neighbours that cast them.

        A text without known words gets the share of toxic labels.
        """
        if not len(self.names):
            yield from [(self.prior, [], [])] * n
            return
        for row, least in zip(*self.similarities(text, terms, counts, n), strict=True):
            at = np.flatnonzero((row >= least) & (row > 0))
            if len(at) > NEIGHBOURS:
                at = at[row[at] >= np.partition(row[at], -NEIGHBOURS)[-NEIGHBOURS]]
            at = at[np.lexsort((self.names[at], -row[at]))][:NEIGHBOURS]
            toxic = self.class_weight[1] * (row[at] * self.labels[at]).sum()
            clean = self.class_weight[0] * (row[at] * (1 - self.labels[at])).sum()
            # one weak vote for the share of toxic labels
            yield float((toxic + 0.1 * self.prior) / (toxic + clean + 0.1)), self.names[at].tolist(), row[at].tolist()


class Examples:
    """The labelled examples as they are sent to the workers, each of which lays out the index itself."""

    def __init__(self, *given) -> None:
        self.given = given

    @cached_property
    def index(self) -> ExampleIndex:
        return ExampleIndex(*self.given)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[lo:lo + TEXTS] for lo in range(0, len(batch), TEXTS))


def _shared_reader(vocabulary):
    """The reader of this worker process."""
    terms = vocabulary.value
    terms.reader = terms.reader or _reader(terms)
    return terms.reader


def _document_counts(vocabulary):
    """How many documents hold each term; the last entry counts all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, total = _shared_reader(vocabulary), np.zeros(len(vocabulary.value) + 1, dtype=np.int64)
        for batch in _slices(batches):
            total += np.bincount(read(batch.column(0).to_pylist())[1], minlength=len(total))
            total[-1] += len(batch)
        at = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(at.astype(np.int32)), "n": pa.array(total[at])})
    return run


def _example_terms(vocabulary):
    """The vocabulary terms of each example and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _shared_reader(vocabulary)
        for batch in _slices(batches):
            text, terms, counts = read(batch.column("text").to_pylist())
            ends = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
                                   "terms": pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                                   "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})
    return run


def _vocabulary(sample: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """All terms of the sample, and how far each one's shares in the two classes lie apart."""
    held = dict(sample.groupBy("toxic").count().collect())
    found = sample.select("text", "toxic").repartition(16) \
        .mapInArrow(_term_labels, "term string, clean long, toxic long").groupBy("term") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().sort_by("term")
    clean, toxic = found["clean"].to_numpy(), found["toxic"].to_numpy()
    # each class is taken to hold one more document, with the term's share in both classes together
    share = (clean + toxic) / max(1, sum(held.values()))
    clean, toxic = (clean + share) / (held.get(0, 0) + 1), (toxic + share) / (held.get(1, 0) + 1)
    return Vocabulary((t, i) for i, t in enumerate(found["term"].to_pylist())), (toxic - clean) * np.log(toxic / clean)


def _scores(examples, vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, index = _shared_reader(vocabulary), examples.value.index
        for batch in _slices(batches):
            out = list(index.scores(*read(batch.column("text").to_pylist()), len(batch)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "row": batch.column("row"),
                                   "score": pa.array([o[0] for o in out], pa.float64()),
                                   "evidence": pa.array([o[1] for o in out], pa.list_(pa.int64())),
                                   "similarity": pa.array([o[2] for o in out], pa.list_(pa.float64()))})
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` in [0, 1], ``evidence`` and ``similarity``.

    The score is the similarity-weighted share of toxic labels among the nearest examples,
    corrected for how often each class occurs; ``evidence`` names those examples.  The index
    holds at most ``EXAMPLES`` labelled documents per class, those with the smallest id hashes
    among the rows of ``labels`` where ``usable`` holds.  Class and term frequencies are counted
    over all usable labels and all documents.  Only texts and these labels enter a score.

    Null and empty texts, and texts without a term of the examples, get the share of toxic labels.  Labels that
    are null or not 0 or 1 are ignored; without any labels every score is 0.  Repeated rows are
    scored alike, rows without an id too.  Further columns are ignored.
    """
    return _scored_rows(docs, labels, usable).drop("row")


def _scored_rows(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """The result of ``toxicity_scores`` with the key of each row."""
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = (known if usable is None else known.where(usable)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    total = dict(known.groupBy("toxic").count().collect())
    first = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES) for k in (0, 1)]
    sample = materialise(docs.select("doc_id", "text").join(F.broadcast(first[0].union(first[1])), "doc_id"), "examples")
    terms, apart = _vocabulary(sample)
    vocabulary = spark.sparkContext.broadcast(terms)
    found = docs.select("text").mapInArrow(_document_counts(vocabulary), "term int, n long").groupBy("term") \
        .agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(terms) + 1)
    n[found["term"].to_numpy()] = found["n"].to_numpy()
    weight = (1 + np.log((n[-1] + 1) / (n[:-1] + 1))) * apart

    # read by tasks: the words of all examples at once would take hundreds of MB here
    found = sample.repartition(16, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "toxic", "text") \
        .mapInArrow(_example_terms(vocabulary), "doc_id long, toxic int, terms array<int>, counts array<int>") \
        .toArrow().sort_by("doc_id").combine_chunks()
    label, size = found["toxic"].to_numpy(), pc.list_value_length(found["terms"]).to_numpy()
    vectors = np.repeat(np.arange(len(label), dtype=np.int32), size), *(pc.list_flatten(found[c]).to_numpy() for c in ("terms", "counts"))
    class_weight = tuple(total.get(k, 0) / max(1, int((label == k).sum())) for k in (0, 1))
    examples = Examples(weight, tuple(v.astype(np.min_scalar_type(v.max(initial=0))) for v in vectors), label,
                        found["doc_id"].to_numpy(), class_weight, total.get(1, 0) / max(1, sum(total.values())))
    return docs.select("doc_id", row_key().alias("row"), "text").mapInArrow(
        _scores(spark.sparkContext.broadcast(examples), vocabulary),
        "doc_id long, row long, score double, evidence array<long>, similarity array<double>")


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents, by id hash, never serves as an example."""
    def held_out(c: str) -> Column:
        return F.crc32(F.col(c).cast("string")) % 4 == 2
    scored = toxicity_scores(documents(spark, base_dir), _labels(spark, base_dir), ~held_out("doc_id"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= REJECT).cast("int").alias("predicted"), "evidence", "similarity")


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that score as toxic, with or without an id."""
    reject = _scored_rows(docs, _labels(spark, base_dir)).where(F.col("score") >= REJECT).select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", row_key()).join(reject, "_row", "left_anti").select(*docs.columns)
