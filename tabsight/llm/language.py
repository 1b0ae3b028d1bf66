"""Language spans of mixed texts.

Letters of one script narrow the languages that a word can have.  Three-letter sequences
score each word in the languages that are left, and a Viterbi pass with a price for every
switch labels the words, so a short foreign phrase becomes a span of its own only where it is
clearly foreign.  All counts are learned from labelled documents, in Spark.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.common import documents

SLOTS = 1 << 16       # counters of hashed three-letter sequences per language
SWITCH = 12.0         # log-odds that a span must gain to pay for a change of language
UNKNOWN = "und"
PIECE = 1 << 20       # characters scored at once
# Unicode ranges of scripts: the last code point of each range, and the script's number.
_SCRIPT_ENDS = np.array([0x24F, 0x36F, 0x3FF, 0x52F, 0x58F, 0x5FF, 0x77F, 0x8FF, 0x97F, 0xDFF, 0xE7F, 0x10FF,
                         0x11FF, 0x1DFF, 0x1EFF, 0x1FFF, 0x2FFF, 0x30FF, 0xABFF, 0xD7FF, 0x10FFFF])
# Latin 0, Greek 1, Cyrillic 2, Armenian 3, Hebrew 4, Arabic 5, Devanagari 6, other Indic 7, Thai 8,
# other 9, Korean 10, kana 11, Han and its neighbours 12
_SCRIPTS = np.array([0, 9, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 9, 0, 1, 9, 11, 12, 10, 9])
N_SCRIPTS = 13


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), dtype=bool, count=0x110000)


def _scan(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters over all texts: slot per letter, each word's first letter, script, text and start.

    Lower-casing may change a text's length, so starts are those of the lower-cased text.
    """
    joined = "\n".join(texts).lower()
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = np.concatenate([[False], _letters()[code], [False]])
    code = np.concatenate([[0], code, [0]]).astype(np.uint64) * letter
    at = np.flatnonzero(letter)
    # a sequence is a letter with what stands on its two sides; outside a word stands a blank
    mixed = (code[at - 1] * np.uint64(0x9E3779B1) + code[at] * np.uint64(0x85EBCA77) + code[at + 1] * np.uint64(0xC2B2AE3D)) \
        & np.uint64(0xFFFFFFFF)
    slot = ((mixed ^ (mixed >> np.uint64(15))) * np.uint64(0x2C1B3C6D) & np.uint64(0xFFFFFFFF)) >> np.uint64(16)
    first = np.flatnonzero(~letter[at - 1])
    script = _SCRIPTS[np.searchsorted(_SCRIPT_ENDS, code[at[first]].astype(np.int64))]
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    start = at[first] - 1
    text = np.searchsorted(ends, start, side="right")
    return slot.astype(np.int64), first, script, text, start - np.concatenate([[0], ends])[text]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts with about ``PIECE`` characters."""
    lo, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size > PIECE or i == len(texts) - 1:
            yield lo, [t or "" for t in texts[lo:i + 1]]
            lo, size = i + 1, 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        texts = np.array(batch.column("text").to_pylist(), dtype=object)
        for lang in set(langs):
            own = total.setdefault(lang, np.zeros(SLOTS + N_SCRIPTS, dtype=np.int64))
            for _, part in _slices(texts[langs == lang].tolist()):
                slot, _, script, _, _ = _scan(part)
                own += np.concatenate([np.bincount(slot, minlength=SLOTS), np.bincount(script, minlength=N_SCRIPTS)])
    for lang, counts in total.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "slot": pa.array(at.astype(np.int32)),
                               "n": pa.array(counts[at])})


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log-probabilities per sequence slot, and which scripts each language is written in.

    Counts come from all rows of ``labelled`` with a text and a ``lang``; what reaches the
    driver has a fixed size per language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang") \
        .mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = rows["lang"].to_pylist()
    langs = sorted(set(names))
    table = np.zeros((len(langs), SLOTS + N_SCRIPTS))
    place = {x: i for i, x in enumerate(langs)}
    table[[place[x] for x in names], rows["slot"].to_numpy()] = rows["n"].to_numpy()
    counts, scripts = table[:, :SLOTS] + 0.5, table[:, SLOTS:]
    used = scripts >= 0.01 * scripts.sum(1, keepdims=True)
    return langs, np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32), used.T & (scripts.T > 0)


def _viterbi(score: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best label of every word for texts whose words begin at ``first``; texts run side by side."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    label = np.zeros(len(score), dtype=np.int16)
    stay = np.ones(score.shape, dtype=bool)
    top = np.zeros(len(score), dtype=np.int16)
    value = score[begin[size > 0]].astype(np.float64)
    running = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 2), side="right")
    last = np.zeros(len(size), dtype=np.int16)
    for step in range(1, size.max(initial=0) + 1):
        live = running[step] if step < size.max() else 0   # texts with more than ``step`` words
        last[live:len(value)] = value[live:].argmax(1)
        value = value[:live]
        if not live:
            break
        at = begin[:live] + step
        best = value.argmax(1)
        switch = value[np.arange(live), best] - SWITCH
        stay[at], top[at] = value >= switch[:, None], best
        value = np.maximum(value, switch[:, None]) + score[at]
        value -= value.max(1, keepdims=True)
    current = last.copy()
    for step in range(size.max(initial=0) - 1, -1, -1):
        live = running[step]
        at = begin[:live] + step
        label[at] = current[:live]
        current[:live] = np.where(stay[at, current[:live]], current[:live], top[at])
    return label


def _label(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, logs, allowed = model.value
        for batch in batches:
            names, sure, spans = [], [], []
            for _, part in _slices(batch.column("text").to_pylist()):
                slot, word, script, text, start = _scan(part)
                if not len(word) or not langs:
                    names += [UNKNOWN] * len(part)
                    sure += [0.0] * len(part)
                    spans += [[]] * len(part)
                    continue
                score = np.add.reduceat(logs[slot], word, axis=0)
                known = allowed[script]
                score = np.where(known | ~known.any(1, keepdims=True), score, score.min() - 50)
                first = np.searchsorted(text, np.arange(len(part) + 1))
                label = _viterbi(score, first)
                letters = np.diff(np.append(word, len(slot)))
                share = np.bincount(text * len(langs) + label, letters, len(part) * len(langs)).reshape(len(part), -1)
                total, best = share.sum(1), share.argmax(1)
                names += [langs[b] if t else UNKNOWN for b, t in zip(best, total, strict=True)]
                sure += (share.max(1) / np.maximum(total, 1)).tolist()
                change = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(label, prepend=-1))
                cut = np.searchsorted(change, first)
                rows = [{"start": s, "lang": langs[x]} for s, x in zip(start[change].tolist(), label[change], strict=True)]
                spans += [rows[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(sure, pa.float64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("lang", pa.string())])))})
    return run


def detect_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` its share of the letters, and
    ``spans`` lists where each span of one language starts in the lower-cased text.  Texts that
    are null or without letters get ``und``, score 0 and no spans, and so does every text when
    ``labelled`` has no usable row.  Equal shares go to the language first by name.  Repeated
    rows are labelled alike.  Only the text decides; further columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))
    return docs.select("doc_id", "text").mapInArrow(
        _label(model), "doc_id long, lang_pred string, score double, spans array<struct<start: long, lang: string>>")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents, by id hash, is never learned from."""
    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, base_dir)
    found = detect_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
