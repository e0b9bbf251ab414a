"""Periodic runs against a search over all periods and places."""

import random

import numpy as np
import pytest

from paddock.llm import wordruns


def brute(words, length=6, repeats=4):
    """Start, end and smallest period of every maximal run."""
    n, out = len(words), {}
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(length, repeats * q):
                out.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((s, e, q) for (s, e), q in out.items()), key=lambda r: (r[0], r[2]))


def made_texts(r):
    texts = []
    for _ in range(r.randint(0, 6)):
        text = []
        for _ in range(r.randint(0, 5)):
            unit = [r.randint(0, r.choice([1, 2, 5, 40])) for _ in range(r.randint(1, 7))] * r.randint(1, 9)
            text += unit[:len(unit) - r.randint(0, 3)]
        texts.append(text)
    return texts * r.randint(1, 2)


@pytest.mark.parametrize(("length", "repeats"), [(6, 4), (2, 3), (10, 5)])
def test_equals_brute_force(length, repeats):
    r = random.Random(length)
    for _ in range(400):
        texts = made_texts(r)
        words = np.array([w for t in texts for w in t], np.int64)
        got = wordruns.find_runs(words, np.array([len(t) for t in texts], np.int64), length, repeats)
        first, want = 0, []
        for text in texts:
            want += [[s + first, e + first, q] for s, e, q in brute(text, length, repeats)]
            first += len(text)
        assert got.tolist() == want


def test_regular_sequence_without_runs():
    words = np.array([bin(i).count("1") % 2 for i in range(1 << 14)])  # no stretch of it occurs three times in a row
    assert len(wordruns.find_runs(words, np.array([len(words)]), 6, 3)) == 0


def test_grammar_gives_back_its_words():
    r = random.Random(5)
    texts = made_texts(r) + [[r.randint(0, 9) for _ in range(500)]]
    words = np.array([w for t in texts for w in t])
    g = wordruns.Grammar(words, np.array([len(t) for t in texts]))
    expand = lambda x: [x] if x < g.n_words else expand(g.left[x - g.n_words]) + expand(g.right[x - g.n_words])
    assert [expand(x) for x in g.roots] == [t for t in texts if t]


def test_odd_rows_and_results(spark):
    menu = "\tHome  News\nShop" * 4
    rows = [(1, f"start{menu.replace('Shop', 'Shop ')} end"), (2, None), (3, ""), (None, "a b c"), (5, "é " * 7), (5, "é " * 7)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in wordruns.collapse_runs(docs).collect())
    e = (5, 7, [(0, 7, 1)], (0, 7, 1), "é")
    assert got == [(0, 3, [], None, "a b c"), (1, 14, [(1, 12, 3)], (1, 12, 3), "start Home News Shop end"), (2, 0, [], None, ""), (3, 0, [], None, ""), e, e]
    assert wordruns.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_has_most_periods(spark):
    text = " ".join(["a b"] * 4 + ["x"] + ["c"] * 7 + ["y"] + ["d"] * 7)
    found = wordruns.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(found.strongest) == (9, 7, 1) and len(found.runs) == 3


def test_very_long_text(spark):
    text = " ".join(f"w{i * i % 9973}" for i in range(300_000)) + " again and" * 100_000
    found = wordruns.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("n_words", "strongest").first()
    assert found.n_words == 500_000 and tuple(found.strongest) == (300_000, 200_000, 2)
