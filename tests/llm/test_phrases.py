"""Phrase mining against a plain count of all word sequences."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsight.llm.phrases import collocations, merged, packed, permuted, restored, unpacked


def plain(rows, least, longest, top):
    """The same report from one counter of all word sequences."""
    counts, running = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            running[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in kept.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    out = []
    for lang in running:
        found = []
        for p, a in kept.items():
            if p[0] == lang and p not in covered:
                score, k = min((1000 * a * running[lang] // (counts[p[:k + 1]] * counts[(lang, *p[k + 1:])]), k) for k in range(1, len(p) - 1))
                found.append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k + 1]], counts[(lang, *p[k + 1:])]))
        out += [(lang, i + 1, w.decode(), -a, left, right, running[lang], -s)
                for i, (s, a, w, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_equals_a_plain_count(spark):
    draw = random.Random(1)
    words = ["New", "York", "city", "of", "the", "é", "ÉTÉ", "<b>", "x" * 50, "a"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "-", "."])
                                                      for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", "in spite of everything " * 40), ("en", None), (None, ""), ("fr", " . "), ("en", "New York " * 20_000)] + rows[:50]
    docs = spark.createDataFrame([(i, "w", *r) for i, r in enumerate(rows)], "shard long, words string, lang string, text string")
    for least, longest, top in ((5, 5, 40), (12, 3, 1000), (3, 2, 10)):
        got = sorted(tuple(r) for r in collocations(docs.repartition(5), least, longest, top).collect())
        assert got == plain(rows, least, longest, top) and got


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.integers(2, 5), st.lists(st.integers(0, 2**32 - 1), min_size=5, max_size=60))
def test_filters_lose_nothing(n, ids):
    phrases = np.array(ids[:len(ids) // n * n], np.uint32).reshape(-1, n)
    assert (restored(permuted(phrases)) == phrases).all()
    twice = np.concatenate([phrases, phrases])
    entries, counts, place = merged(permuted(twice), np.ones(len(twice), np.int64))
    assert (restored(entries)[place] == twice).all()
    again = unpacked(packed(entries, counts), n)
    assert (again[0] == entries).all() and (again[1] == counts).all()
    assert Counter(map(tuple, twice.tolist())) == dict(zip(map(tuple, restored(entries).tolist()), counts.tolist()))
