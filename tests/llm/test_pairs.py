"""Near duplicates, exact copies and nearest vectors against brute force on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsight.llm import similarity_join
from tabsight.llm.count_tree import CountTree
from tabsight.llm.exact_dedup import exact_duplicates, without_copies
from tabsight.llm.neighbours import nearest_neighbours
from tabsight.llm.similarity_join import near_duplicates, one_per_component

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, token string, component string"


def table(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", None, None, "x", "y") for i, t in texts], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Made up for the test: groups of copies with a few changed words, and odd rows."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [None, "", " \n\t", "one", "ONE ", "a b c d", "a b c d e", "é ß 漢字 x y z"]
    for _ in range(12):
        first = [draw.choice(vocabulary) for _ in range(draw.choice((20, 60, 300)))]
        for _ in range(draw.randint(1, 9)):
            own = list(first)
            for _ in range(draw.randint(0, 4)):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
            out.append(" ".join(own))
    return list(enumerate(out))


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts()
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    docs = table(spark, texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    kept = one_per_component(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {find(i) for i in sets}


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 400), st.floats(0, 0.3), st.sampled_from([50, 80, 95]))
def test_linked_sets_share_a_telling_part(seed, size, change, percent):
    draw = np.random.default_rng(seed)
    rarity = draw.integers(1, 9, similarity_join.SLOTS)
    pool = np.unique(draw.integers(0, 2**64, 2 * size, dtype=np.uint64))
    x = pool[:size]
    y = np.sort(np.concatenate([x[draw.random(size) >= change * draw.random()], pool[size:][draw.random(len(pool) - size) < change * draw.random()]]))
    shared = len(np.intersect1d(x, y))
    if shared and 100 * shared >= percent * (len(x) + len(y) - shared):
        assert len(np.intersect1d(*(similarity_join.telling_parts(s, rarity, percent) for s in (x, y))))


def test_texts_with_a_common_rare_shingle_do_not_meet():
    draw = np.random.default_rng(4)
    rarity = np.full(similarity_join.SLOTS, 9)
    sets = [np.unique(np.append(draw.integers(0, 2**64, 200, dtype=np.uint64), np.uint64(1 << 60))) for _ in range(300)]
    _, texts = np.unique(np.concatenate([similarity_join.telling_parts(s, rarity, 80) for s in sets]), return_counts=True)
    assert (texts * (texts - 1) // 2).sum() < len(sets)


def test_near_copies_without_ids_or_with_a_shared_id(spark):
    # made up for the test: 7 names two different texts, and three near copies have no id
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    texts = [(None, first), (None, first + " x"), (None, "alone without an id"), (7, second), (7, third), (9, second + " x"),
             (5, third + " x"), (None, third + " y"), (None, None)]
    kept = [(r["doc_id"], r["text"]) for r in one_per_component(spark, table(spark, texts), "").collect()]
    assert len([t for i, t in kept if i is None and t and t.startswith(first)]) == 1
    rest = [(i, t) for i, t in kept if not (t and t.startswith(first))]
    assert Counter(rest) == Counter([(None, "alone without an id"), (7, second), (5, third + " x"), (None, None)])


def test_counts_of_a_very_long_text(monkeypatch):
    # stands for a text with more shingles in one group than 16 bits can count
    monkeypatch.setattr(similarity_join, "shingle_sets", lambda texts: [np.arange(40_000, dtype=np.uint64) for _ in texts])
    rows = pa.record_batch({"doc_id": pa.array([1]), "text": pa.array(["long"])})
    point, = similarity_join._points(np.zeros(similarity_join.SLOTS, np.int64), 80)(iter([rows]))
    assert point["counts"][0].as_py() == [40_000] + [0] * 127


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 6), min_size=4, max_size=4), min_size=1, max_size=60))
def test_count_tree_returns_every_pair_within_the_bound(rows):
    counts = np.array(rows)
    x, y = CountTree(counts).pairs(80)
    got = {(min(a, b), max(a, b)) for a, b in zip(x.tolist(), y.tolist(), strict=True)}
    for a in range(len(rows)):
        for b in range(a):
            if 180 * np.minimum(counts[a], counts[b]).sum() >= 80 * (counts[a].sum() + counts[b].sum()) and counts[a].any():
                assert (b, a) in got


def test_exact_copies(spark):
    texts = [(1, "a b"), (2, "ab"), (3, " a  b "), (4, None), (5, ""), (6, "ab c"), (7, "AB"), (8, " a  b "), (8, " a  b ")]
    docs = table(spark, texts)
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"\s", "", t or "")].append((-len(t or ""), i))
    want = Counter()
    for g in groups.values():
        for place, (_, i) in enumerate(sorted(g)):
            want[i, min(g)[1], len(g), place == 0] += 1
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()) == want
    assert sorted(r["doc_id"] for r in without_copies(spark, docs, "").collect()) == [3, 4, 6, 7]


def test_rows_delivered_again_are_all_returned(spark):
    docs = table(spark, [(1, "a"), (1, "a"), (1, "a"), (2, "a "), (2, "a ")])
    got = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect())
    assert got == {(1, 2, 5, False): 3, (2, 2, 5, True): 1, (2, 2, 5, False): 1}


def test_repeated_rows_and_ids_leave_one_copy(spark):
    texts = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "c  d"), (3, "c d"), (3, "e"), (None, "f"), (None, "f"), (None, None), (4, "")]
    docs = table(spark, texts)
    kept = without_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(1, "a b"), (2, "c  d"), (3, "e"), (None, "f"), (4, "")])


def test_empty_tables(spark):
    docs = table(spark, [])
    assert near_duplicates(docs).count() == 0
    assert exact_duplicates(docs).count() == 0


def test_neighbours_are_the_nearest(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.standard_normal(8).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]                   # one vector very often
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, [1.0]), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    ids = np.arange(320)
    x = np.array([v for i, v in rows[:320]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 320, 50):
        score = np.round(x @ x[q], 10)
        score[q] = -2
        assert got[q] == np.lexsort((ids, -score))[:5].tolist()
    assert set(got) == set(range(0, 320, 50))
    assert Counter(len(v) for v in got.values()) == {5: 7}


def test_vectors_of_one_direction_tie(spark):
    draw = np.random.default_rng(5)
    way = draw.standard_normal(16)
    rows = [(i, draw.standard_normal(16).tolist()) for i in range(900)]
    rows += [(i, (way * draw.uniform(0.1, 9)).tolist()) for i in range(994, 1040)]     # all lengths differ
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 1000")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [994, 995, 996, 997, 998]


def test_queries_from_outside_the_table(spark):
    draw = np.random.default_rng(6)
    x = draw.standard_normal((500, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    asked = draw.standard_normal((3, 8))
    queries = spark.createDataFrame([(1000 + i, v.tolist()) for i, v in enumerate(asked)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(vectors, queries).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    score = asked @ (x / np.linalg.norm(x, axis=1, keepdims=True)).T
    assert got == {1000 + i: np.argsort(-s)[:5].tolist() for i, s in enumerate(score)}
