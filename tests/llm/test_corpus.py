"""Mixing, packing, chat rendering and the whole pipeline."""

import os
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsight.llm.chat import render_conversations
from tabsight.llm.packing import WordTokenizer, pack
from tabsight.llm.packing_plan import plan
from tabsight.llm.source_mix import mix_sources, mixed_corpus


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), ("b", "a", None, "é")[i % 4]) for i in range(2000)] + [(5000, None, "a"), (5001, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).toPandas()
    assert (got["taken"] <= 2 * got["size"]).all() and len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    # order a, b, z, é, null with weights 5, 2, 1, 5, 2
    weight, target, budget = dict(zip(("a", "b", "z", "é", None), (5, 2, 1, 5, 2), strict=True)), {}, 1.5 * sum(sizes.values())
    while weight:
        level = (budget - sum(target.values())) / sum(weight.values())
        full = {s for s, w in weight.items() if w * level > 2 * sizes[s]} or set(weight)
        done = all(weight[s] * level <= 2 * sizes[s] for s in full)
        target |= {s: weight[s] * level if done else 2 * sizes[s] for s in full}
        weight = {s: w for s, w in weight.items() if s not in full}
    for source, want in target.items():
        own = got[got["source"].isna()] if source is None else got[got["source"] == source]
        assert own["target"].iloc[0] == pytest.approx(want)
        assert abs(own["taken"].sum() - want) <= 5
    assert mix_sources(docs).toPandas().sort_values("doc_id")["taken"].tolist() == got.sort_values("doc_id")["taken"].tolist()
    assert mixed_corpus(spark, docs, "").count() == got["copies"].sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_takes_documents_without_ids(spark):
    rows = [(None if i % 2 else i // 4, f"text {i} " + "w " * (i % 9), "a") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = [r["text"] for r in mixed_corpus(spark, docs, "").collect()]
    # the source is taken one and a half times, so every text comes once or twice
    assert set(got) == {t for _, t, _ in rows}
    twice = [t for t in set(got) if got.count(t) == 2]
    assert len(got) == 400 + len(twice) and 60 < sum(int(t.split()[1]) % 2 for t in twice) < 140


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 64), st.integers(1, 50)), max_size=20))
def test_plan_holds_every_piece_once(pieces):
    counts = np.zeros(65, dtype=np.int64)
    for length, n in pieces:
        counts[length] += n
    held = np.zeros_like(counts)
    for config, times in plan(counts, 64):
        assert sum(config) <= 64 and times > 0
        for length in config:
            held[length] += times
    assert (held == counts).all()


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't stop, ΣΑΣ!  é é\x1cq <|endoftext|> x", "word " * 5000, "a b c."] + [f"number {i} of many" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pack(docs, path, with_ids=True).toPandas().sort_values(["doc_id", "piece"])
    model = Tokenizer.from_file(path)
    for doc_id, own in got.groupby("doc_id"):
        want = [*model.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want
        assert own["start"].tolist() == list(range(0, len(want), 2048))
    assert [zlib.crc32(x) for x in got["ids"]] == got["ids_crc32"].tolist()
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (got["offset"] == ends - got["length"]).all() and ends.max() <= 2048
    assert got["sequence_id"].nunique() == -(-got["length"].sum() // 2048)


def test_only_maximal_conversations_are_rendered(spark):
    # invented chats: 1 and 2 are snapshots of 3, 4 repeats 3, 5 differs in a role
    chats = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi"], 6: ["x"] * 600}
    rows = [(c, t + 1, "system" if c == 5 else "user", x) for c, texts in chats.items() for t, x in enumerate(texts)]
    rows += [(7, 0, None, None), (None, 1, "user", "lost"), (3, 1, "user", "hi")]
    got = defaultdict(str)
    for r in render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")) \
            .orderBy("conv_id", "part").collect():
        got[r["conv_id"]] += r["text"]
    assert set(got) == {3, 5, 6, 7}
    assert re.findall(r"<\|user\|>\n(.*)\n<\|end\|>\n", got[3]) == chats[3]
    assert got[6].count("<|end|>") == 600


def test_tokenizing_new_words_takes_no_more_memory():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    try:
        held = []
        for lo in (0, 50_000, 100_000, 150_000):
            tokenizer.encode([" ".join(f"w{i}" for i in range(lo, lo + 50_000))])
            held.append(tracemalloc.get_traced_memory()[0])
    finally:
        tracemalloc.stop()
    assert held[-1] - held[0] < 15e6
