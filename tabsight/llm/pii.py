"""Personal data in texts: known forms by pattern, further ones by the contexts they stand in.

Entities that a pattern finds are the seeds.  The words before them are candidate contexts.
Spark scores the graph of contexts and instances in turns: a context is as good as the
instances it introduces, an instance as good as the contexts that introduce it.  Identifiers
that no pattern covers are reported when the contexts they stand in score high.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm.common import documents, materialise

KINDS = ("email", "ip", "card", "phone")
TURNS = 3              # passes over the graph
CONFIDENT = 0.6        # score from which an instance is reported
SUPPORT = 5            # different instances that a context needs
CONTEXT = 40           # characters before an entity in which its context words lie
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be an identifier that no pattern covers: a handle or address with @, or a long number.
_OTHER = re.compile(r"(?<!\S)[^\s@]{1,64}@[^\s@]{1,64}(?<![.,;:!?)])|(?<![\w.])\(?[0-9](?:[\x20().-]{0,2}[0-9]){5,19}(?![\w])")
_DIGITS = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def known_entities(text: str) -> list[tuple[int, int, int]]:
    """Entities of the known forms as (kind, start, end), by kind and start; linear in the text's length."""
    found, last = [], 0
    for at in _DOMAIN.finditer(text):
        start = at.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at.start():
            found.append((0, start, at.end()))
            last = at.end()
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):  # four numbers at a time from the left
            size = sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[i:i + 4]):
                found.append((1, start, start + size))
            start += size + 1
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def _context(text: str, start: int) -> str:
    words = text[max(0, start - CONTEXT):start].lower().split()[-2:]
    return _DIGITS.sub("0", " ".join(words))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("at", pa.bool_()),
                         ("context", pa.string()), ("value", pa.string())])
    for batch in batches:
        known, mentions = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            base = known_entities(text)
            taken = sorted((s, e) for _, s, e in base)
            rows = [(k, s, e) for k, s, e in base]
            at = 0
            for m in _OTHER.finditer(text):
                while at < len(taken) and taken[at][1] <= m.start():
                    at += 1
                if not any(s < m.end() and m.start() < e for s, e in taken[at:at + 4]):
                    rows.append((-1, m.start(), m.end()))
            known.append([{"kind": k, "start": s, "end": e} for k, s, e in base])
            mentions.append([{"kind": k, "start": s, "end": e, "at": "@" in text[s:e], "context": _context(text, s),
                              "value": text[s:e].lower()} for k, s, e in rows])
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "row": batch.column("row"),
                               "known": pa.array(known, pa.list_(span)), "mentions": pa.array(mentions, pa.list_(mention))})


def _instances(mentions: DataFrame) -> DataFrame:
    """Kind of every value that its contexts give away: ``value``, ``found`` kind and score.

    Seeds keep the score 1 for their own kind.  Numbers and values with @ are never mixed.
    """
    edges = materialise(mentions.where("context <> ''").groupBy("at", "context", "value")
                        .agg(F.max("kind").alias("kind")), "edges")
    seeds = edges.where("kind >= 0").select("at", "value", F.col("kind").alias("found"), F.lit(1.0).alias("score")).distinct()
    scores = seeds
    for _ in range(TURNS):
        total = edges.groupBy("at", "context").agg(F.count("*").alias("n")).where(F.col("n") >= SUPPORT)
        contexts = edges.join(scores, ["at", "value"]).groupBy("at", "context", "found").agg(F.sum("score").alias("held")) \
            .join(total, ["at", "context"]).select("at", "context", "found", (F.col("held") / (F.col("n") + 1)).alias("trust"))
        reached = edges.where("kind < 0").join(contexts, ["at", "context"]).groupBy("at", "value", "found") \
            .agg(F.avg("trust").alias("score"))
        scores = materialise(seeds.union(reached.select("at", "value", "found", "score")), "instances")
    return scores.groupBy("at", "value").agg(F.max(F.struct("score", (-F.col("found")).alias("order"))).alias("best")) \
        .select("at", "value", F.col("best.score").alias("score"), (-F.col("best.order")).alias("found"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``known`` and ``found``, both lists of (kind, start, end).

    ``known`` holds the entities of fixed forms, ``found`` those and the ones that contexts gave
    away.  ``kind`` is a place in ``KINDS``; starts and ends count code points, the end is
    exclusive; lists are in order of kind and start.  Null and empty texts have none.  Repeated
    rows and rows without an id each get their own lists.  An empty table gives an empty result.
    Further columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("text"))
    scan = materialise(rows.mapInArrow(
        _scan, "doc_id long, row long, known array<struct<kind: int, start: int, end: int>>, mentions "
               "array<struct<kind: int, start: int, end: int, at: boolean, context: string, value: string>>"), "mentions")
    mentions = scan.select("doc_id", "row", F.inline("mentions"))
    instances = _instances(mentions).where(F.col("score") >= CONFIDENT)
    more = mentions.where("kind < 0").join(instances, ["at", "value"]) \
        .groupBy(F.col("doc_id").alias("d"), F.col("row").alias("r")) \
        .agg(F.collect_set(F.struct(F.col("found").alias("kind"), "start", "end")).alias("more"))
    return scan.drop("mentions").join(more, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("row") == F.col("r")), "left") \
        .select("doc_id", "known", F.sort_array(F.concat("known", F.coalesce("more", F.expr(
            "cast(array() as array<struct<kind: int, start: int, end: int>>)")))).alias("found"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document, with counts per kind and a digest of the fixed forms."""
    found = find_personal_data(documents(spark, base_dir))
    names = F.array(*[F.lit(k) for k in KINDS])

    def text(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.expr(f"filter(known, s -> s.kind = {k})")).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(text("known"), 256).alias("base_sha256"), text("found").alias("spans"))
