"""Shards: equal sizes, gapless slots, neighbours together."""

import zlib
from collections import Counter, defaultdict

from tabsight.llm.shards import balanced_shards, sharded_corpus


def test_equal_texts_meet_in_equal_shards(spark):
    texts = ["many copies"] * 150 + [f"text {i % 60}" for i in range(180)] + [f"single {i}" for i in range(60)] + [None, "", "", "é" * 100_000]
    rows = [(None if i % 50 == 3 else i // 2 * 2, t, "r", 1) for i, t in enumerate(texts)]      # ids missing and repeated
    out = sharded_corpus(spark.createDataFrame(rows, "doc_id long, text string, row string, shard int"), shards=5).collect()
    assert Counter(r["doc_id"] for r in out) == Counter(r[0] for r in rows)
    assert Counter((r["size"], r["text_crc32"]) for r in out) == Counter((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    slots, where = defaultdict(list), defaultdict(Counter)
    for r in out:
        slots[r["shard"]].append(r["slot"])
        where[r["text_crc32"]][r["shard"]] += 1
    assert sorted(map(len, slots.values())) == [78, 79, 79, 79, 79]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    spread = where.pop(zlib.crc32(b"many copies"))
    assert len(spread) <= 4 and max(spread.values()) >= 60        # does not fit in one shard of 79
    assert sum(len(w) > 1 for w in where.values()) <= 4


def test_documents_with_several_links(spark):
    # four cliques of 25, each document with two overlapping keys
    members = [(i, key) for i in range(100) for key in (i // 25 * 10 + i % 25 // 5, i // 25 * 10 + 9)]
    out = balanced_shards(spark.range(100).withColumnRenamed("id", "row"), spark.createDataFrame(members, "row long, key long"), 4).collect()
    shards = {r["row"]: r["shard"] for r in out}
    assert sorted(Counter(shards.values()).values()) == [25] * 4
    together = sum(max(Counter(shards[i] for i in range(c, c + 25)).values()) for c in range(0, 100, 25))
    assert together >= 70       # an even deal leaves about 30 in place


def test_tables_without_rows_or_links(spark):
    assert sharded_corpus(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    out = sharded_corpus(spark.createDataFrame([(i, str(i)) for i in range(3)], "doc_id long, text string")).collect()
    assert sorted((r["shard"], r["slot"]) for r in out) == [(0, 0), (1, 0), (2, 0)]
