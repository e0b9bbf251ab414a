"""Test items in training texts against a search for every window."""

import random
import re

import pytest

from paddock.llm import decontamination as dc

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, length):
    """Number of words, hit words and ids of the items found."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(length, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), sorted(map(str, found - {None}))


def made_rows(seed):
    r = random.Random(seed)
    say = lambda k: "".join(r.choice(["a", "B", "bé", "7", "c", "世界"]) + r.choice([" ", " ", ", ", ".\n"]) for _ in range(k))
    items = [(i, say(r.choice([2, 4, 5, 9, 25]))) for i in range(25)]
    items += [(None, say(8)), (100, None), (101, ""), (102, "..."), items[0], (3, say(6))]
    docs = [(i, "".join(r.choice([say(r.randint(0, 9)), (r.choice(items)[1] or "").upper()]) for _ in range(r.randint(0, 7)))) for i in range(60)]
    return docs + [(None, "a a a"), (5, None), (6, ""), docs[0], docs[0]], items


@pytest.mark.parametrize(("seed", "length", "part_bytes"), [(1, 5, 10**6), (2, 3, 200), (3, 10, 1000)])
def test_equals_brute_force(spark, monkeypatch, seed, length, part_bytes):
    monkeypatch.setattr(dc, "PART_BYTES", part_bytes)
    docs, items = made_rows(seed)
    frame = spark.createDataFrame([(n, *d) for n, d in enumerate(docs)], "n long, doc_id long, text string").repartition(3)
    found = dc.find_test_items(frame, spark.createDataFrame(items, "item_id long, text string"), length, id_column="n")
    got = {r.n: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {n: brute(text, items, length) for n, (_, text) in enumerate(docs)}


def test_removes_passages_and_mostly_copied_texts(spark):
    item = "what is the boiling point of water at sea level in kelvin"
    docs = spark.createDataFrame([
        (1, "Clean text.", 1), (2, f"Before: {item.title()}! After, there are more words than that item has by itself, so it stays.", 2),
        (3, f"quiz {item}", 3), (None, None, 4), (5, "", 5)], "doc_id long, text string, items int")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = dc.remove_test_items(docs, tests)
    assert left.columns == docs.columns
    assert {r["items"]: r.text for r in left.collect()} == {1: "Clean text.", 2: "Before: ! After, there are more words than that item has by itself, so it stays.", 4: None, 5: ""}
    assert dc.remove_test_items(docs.limit(0), tests).count() == 0
    assert dc.remove_test_items(docs, tests.limit(0)).count() == 5


def test_registered_columns(spark, small_source):
    found = dc.benchmark_leaks(spark, small_source)
    items = [tuple(r) for r in spark.read.parquet(f"{small_source}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_source}/documents.parquet").collect()}
    rows = found.collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        if len(texts[r.doc_id] or "") < 20_000:
            assert (r.n_words, r.n_hit, r.n_items) == (lambda n, hit, ids: (n, hit, len(ids)))(*brute(texts[r.doc_id], items, 10))
