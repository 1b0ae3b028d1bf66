"""Personal data, secrets, languages and toxicity on texts made up for the tests."""

import pickle
import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tabsight.llm import toxicity, word_table
from tabsight.llm.language import detect_languages
from tabsight.llm.pii import find_personal_data, known_entities
from tabsight.llm.secret_scan import ASSIGN, find_secrets
from tabsight.llm.toxicity import ExampleIndex, toxicity_scores, without_toxic


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


@settings(max_examples=500, deadline=None)
@given(st.text("a1.@-+ 2(%0é", max_size=60))
def test_known_entities_equal_plain_patterns(text):
    want = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    want += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
             if all(int(p) <= 255 for p in m[0].split("."))]
    want += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
             if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    want += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    assert known_entities(text) == want


def test_contexts_find_identifiers_without_a_pattern(spark):
    # invented numbers; the last two lack the plus sign that the pattern asks for
    rows = [(i, f"text {i} please call +1 (555) 010-{1000 + i} now") for i in range(30)]
    rows += [(100, "please call 555 010 7777 now"), (101, "order number 555 010 8888"), (102, None), (103, "")]
    found = {r["doc_id"]: r["found"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[100]] == [(3, 12, 24)]
    assert not found[101] and not found[102] and not found[103]
    assert all(len(found[i]) == 1 for i in range(30))


def test_secrets_by_pattern_and_by_randomness(spark):
    draw = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # invented credentials
    rows = [(i, "é " + "".join(draw.choice(letters) for _ in range(48)) + " end") for i in range(20)]
    rows += [(50, "Password: short, secret = 'abcdefgh12'"), (51, "x AKIA" + "A" * 12 + " " + "0a" * 16),
             (52, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa-the-the-the-the-the-the"), (53, None), (None, "token=abcdefghi")]
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["found"]]
           for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] == [(2, 3, 50)] for i in range(20)) >= 18
    m = [x for x in re.finditer(ASSIGN, rows[20][1]) if len(x[1]) >= 8]
    assert got[50] == [(x.start(), 0, x.end()) for x in m] and len(m) == 1
    assert got[51] == [(2, 1, 18), (19, 2, 51)]
    assert got[52] == [(0, 2, 40)] and got[53] == [] and got[None] == [(0, 0, 15)]


def test_short_random_tokens_among_ordinary_words(spark):
    draw = random.Random(5)
    small, digit = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = ["ABCDEF" + digit, small.upper() + "234567", small + digit, small + small.upper() + digit, small + small.upper() + digit + "+/"]
    words = "the quick number of international responsibilities was 1984 or 20250 and NASA sent Every letter to New York".split()
    rows, random_ones = [], 0
    for i in range(600):
        own = draw.choices(words, k=30)
        own[7] = draw.choice(("internationalresponsibilities", "INTERNATIONALRESPONSIBILITIES", "the-quick-number-of-letters", "19841984202501984198"))
        if i % 10 == 0:  # invented credentials
            own[15] = "".join(draw.choices(alphabets[i // 10 % 5], k=(20, 24, 31, 40, 63)[i // 50 % 5]))
            random_ones += 1
        rows.append((i, " ".join(own)))
    found = {r["doc_id"]: [rows[r["doc_id"]][1][s["start"]:s["end"]] for s in r["found"]]
             for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    hits = [i for i, f in found.items() if rows[i][1].split()[15] in f]
    assert len(hits) >= 0.9 * random_ones and sum(map(len, found.values())) == len(hits)


def test_language_spans(spark):
    draw = random.Random(1)

    def text(parts, n):
        return " ".join("".join(draw.choice(parts) for _ in range(3)) for _ in range(n))
    latin, other, greek = ["ka", "to", "mi"], ["sch", "ung", "ein"], ["αβ", "γε", "λο"]
    rows = [(i, text(p, 60), lang) for i in range(8) for lang, p in (("aa", latin), ("bb", other), ("el", greek))]
    model = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = text(latin, 40) + " " + text(other, 20) + " " + text(greek, 5)
    asked = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !"), (4, text(greek, 1)), (None, text(other, 9))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in detect_languages(asked, model).collect()}
    assert [s["lang"] for s in got[1]["spans"]] == ["aa", "bb", "el"] and got[1]["lang_pred"] == "aa"
    assert [got[i]["lang_pred"] for i in (2, 3, 4, None)] == ["und", "und", "el", "bb"]
    assert detect_languages(asked, model.limit(0)).where("lang_pred <> 'und'").count() == 0


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "to", "mi", "re", "su") for b in ("lo", "na", "pe", "di")]
    # "grobian" and "flegel" play the insults of this made-up language
    rows = []
    for i in range(240):
        own = [draw.choice(words) for _ in range(30)]
        if i % 4 == 0:
            own[3], own[9] = "grobian", draw.choice(("flegel", "grobian"))
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, t) for i, _, t in rows] + [(5, 1, None)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in toxicity_scores(docs, labels, labels["doc_id"] < 160).collect()}
    assert all((got[i]["score"] >= 0.3) == bool(t) for i, _, t in rows if i >= 160)
    assert got[900]["score"] == got[901]["score"] == pytest.approx(0.25)
    assert all(e < 160 for r in got.values() for e in r["evidence"])
    assert toxicity_scores(docs, labels.limit(0)).where("score > 0").count() == 0


def test_toxicity_by_rare_words(spark, tmp_path):
    # made up for the test: 1700 different insults, each in one labelled text and in one that is asked about
    draw = random.Random(6)
    words = [f"{a}{b}" for a in ("ka", "to", "mi", "re", "su") for b in ("lo", "na", "pe", "di")]

    def name(i):
        return "".join("bdfghjklmnprstvwxz"[i // 18 ** k % 18] + "u" for k in range(3))
    rows = [(i, " ".join([*draw.choices(words, k=20), *([name(i % 1700) + "grr"] if i % 3400 < 1700 else [])]), int(i % 3400 < 1700))
            for i in range(5100)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, rows[3][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, t) for i, _, t in rows], "doc_id long, quality int, toxic int")
    got = toxicity_scores(docs, labels, labels["doc_id"] < 3400).where("doc_id >= 3400").collect()
    assert len(got) == 1700 and all(r["evidence"][0] == r["doc_id"] - 3400 for r in got)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert without_toxic(spark, docs, str(tmp_path)).where("doc_id is null").count() == 0


def test_examples_are_read_by_tasks(spark, monkeypatch):
    read = toxicity._reader

    def in_a_task(vocabulary):
        assert TaskContext.get() is not None, "the words of all examples would fill the driver's memory"
        return read(vocabulary)
    monkeypatch.setattr(toxicity, "_reader", in_a_task)
    # made up for the test
    docs = spark.createDataFrame([(1, "kalo grobian"), (2, "kalo tona"), (3, "grobian")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["evidence"] for r in toxicity_scores(docs, labels).collect()}
    assert got == {1: [1], 2: [2], 3: [1]}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abAB1_ .'-éİΣσ\n", max_size=40), max_size=4))
def test_terms_equal_those_of_whole_texts(texts):
    want = [toxicity._terms(t) for t in texts]
    names = sorted({term for found in want for term in found})
    got = toxicity._reader(toxicity.Vocabulary((t, i) for i, t in enumerate(names)))(texts)
    assert [(i, names[t], n) for i, t, n in zip(*got, strict=True)] == [(i, t, found[t]) for i, found in enumerate(want) for t in sorted(found)]


def test_tasks_of_a_worker_share_the_words_they_know():
    sent = SimpleNamespace(value=toxicity.Vocabulary(kalo=0))
    assert toxicity._shared_reader(sent) is toxicity._shared_reader(sent)
    assert pickle.loads(pickle.dumps(toxicity.Vocabulary(kalo=0))) == {"kalo": 0}


def test_word_table_stays_right_when_full(monkeypatch):
    monkeypatch.setattr(word_table, "PLACES", 16)
    table = word_table.WordTable(lambda words: (np.array([int(c) for w in words for c in w], np.int32), np.array([len(w) for w in words])))
    for turn in range(50):
        texts = [" ".join(str(turn * k % 997) for k in range(i, i + 9)) for i in range(6)] + [None, ""]
        numbers, first = table.read(texts)
        assert ["".join(map(str, numbers[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)] == [(t or "").replace(" ", "") for t in texts]
        assert len(table.numbers) < 1000


@pytest.mark.parametrize("examples", [0, 5, 700])
def test_nearest_examples_equal_all_cosines(examples):
    draw = np.random.default_rng(examples)
    words = 400

    def texts(n):
        counts = draw.poisson(np.where(np.arange(words) < 40, 2.0, 0.02), (n, words))
        return counts, (*np.nonzero(counts), counts[counts > 0])
    weight = draw.random(words)
    known, held = texts(examples)
    asked, query = texts(50)
    asked_vectors, vectors = (np.where(c > 0, 1 + np.log(np.maximum(c, 1)), 0) * weight for c in (asked, known))
    index = ExampleIndex(weight, held, draw.integers(0, 2, examples), np.arange(examples), (1.0, 1.0), 0.5)
    index = pickle.loads(pickle.dumps(index))
    cosine = asked_vectors @ vectors.T / np.linalg.norm(asked_vectors, axis=1)[:, None] / np.linalg.norm(vectors, axis=1)
    for want, (_, names, similarity) in zip(cosine, index.scores(*query, 50), strict=True):
        nearest = np.argsort(-want)[:15]
        assert names == nearest.tolist() and np.allclose(similarity, want[nearest])
