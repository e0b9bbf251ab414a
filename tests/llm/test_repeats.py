"""Removal of repeated passages against a brute-force search over small texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import repeats


def brute(rows, length=repeats.LENGTH):
    """Mark each string of ``length`` bytes that a smaller id has; ids and texts as in the rows."""
    texts = [((2**63 - 1 if i is None else i), (t or "").encode()) for i, t in rows]
    least = {}
    for i, t in texts:
        for p in range(len(t) - length + 1):
            s = t[p:p + length]
            least[s] = min(least.get(s, i), i)
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if least[t[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((kept, len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x])))
    return out


def run(spark, rows, parts=4, **how):
    docs = spark.createDataFrame([(n, i, t) for n, (i, t) in enumerate(rows)], "n int, doc_id long, text string").repartition(parts)
    got = repeats.remove_repeats(docs, **how).select("n", "kept", "repeats.*").collect()
    return [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r[1:]) for r in sorted(got)]


def made_rows(seed, n=120):
    r = random.Random(seed)
    words = ["tion", "le ", "der ", "éa", "ab", " ", "x", "the ", "\n"]
    text = lambda k: "".join(r.choice(words) for _ in range(k))
    shared = [text(r.randint(10, 60)) for _ in range(6)]
    rows = [(i * 7 % n, "".join(r.choice([text(r.randint(0, 30)), r.choice(shared)]) for _ in range(r.randint(0, 6)))) for i in range(n)]
    return rows + [(n + 1, "a" * 300), (n + 2, "a" * 49), (n + 3, "b" + "a" * 120), (n + 4, None), (n + 5, ""), (None, "a" * 60), (None, rows[3][1]), (5, rows[5][1]), rows[7]]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_brute_force(spark, seed):
    rows = made_rows(seed)
    assert run(spark, rows) == brute(rows)


@pytest.mark.parametrize("frequent", [1, 12])
def test_equals_brute_force_with_frequent_anchors(spark, frequent):
    rows = made_rows(4)
    assert run(spark, rows, frequent=frequent) == brute(rows)


def test_a_passage_in_many_different_texts_is_no_large_group(tmp_path):
    r = random.Random(6)
    text = lambda k: "".join(r.choices("abcdefgh", k=k))
    passage = text(100)
    docs = pa.record_batch({"text": [text(60) + passage + text(60) for _ in range(2000)], "id": list(range(2000))})
    for sent in repeats._anchor_rows(50, 4)([docs]):
        for i in range(len(sent)):
            repeats._shared_anchors(str(tmp_path), 100)(pa.Table.from_batches([sent.slice(i, 1)]))
    sizes = Counter()
    for sent in repeats._around_rows(str(tmp_path), 50, 4)([docs]):
        for row in sent.to_pylist():
            sizes[row["table"], row["bucket"]] += len(row["body"])
    assert max(sizes.values()) < sum(sizes.values()) / 20


def test_many_texts_are_looked_up_together(tmp_path, monkeypatch):
    """A look-up goes through every bucket, and buckets grow in number with the corpus."""
    r = random.Random(7)
    texts = ["".join(r.choices("abcdefgh ", k=1000)) for _ in range(1500)]
    docs = pa.record_batch({"text": texts + texts, "id": list(range(3000))})
    for sent in repeats._anchor_rows(50, 4)([docs]):
        for i in range(len(sent)):
            repeats._shared_anchors(str(tmp_path), 10_000)(pa.Table.from_batches([sent.slice(i, 1)]))
    looked, find = [], repeats.tables.Table.find_sorted
    monkeypatch.setattr(repeats.tables.Table, "find_sorted", lambda self, hashes, keys: looked.append(len(hashes)) or find(self, hashes, keys))
    assert sum(len(sent) for sent in repeats._around_rows(str(tmp_path), 50, 4)([docs])) >= 16
    assert len(looked) == 1


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, kept int, repeats string")
    assert repeats.remove_repeats(docs).columns == ["doc_id", "text", "kept", "repeats"]
    assert repeats.remove_repeats(docs).count() == 0
    full = spark.createDataFrame([(1, "é" * 40, 1), (2, "x" + "é" * 40 + "y", 2)], "doc_id long, text string, kept int")
    assert [r.kept for r in repeats.remove_repeats(full, as_text=True).orderBy("doc_id").collect()] == ["é" * 40, "xy"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(min_size=9, max_size=14), min_size=1, max_size=25))
def test_depth_limited_sort_finds_equal_prefixes(texts):
    import numpy as np

    texts = [bytes(b & 1 for b in t).ljust(14, b"\2") for t in texts]
    rows = np.frombuffer(b"".join(texts), np.uint8).reshape(len(texts), 14)
    row, start = (x.ravel() for x in np.indices((len(texts), 6)))
    left, group = repeats.sort_to_depth(rows, row, start, np.zeros(len(row), np.int64), 9)
    found = {}
    for i, g in zip(left, group, strict=True):
        found.setdefault(int(g), set()).add(int(i))
    want = {}
    for i, (r, s) in enumerate(zip(row, start, strict=True)):
        want.setdefault(texts[r][s:s + 9], set()).add(i)
    assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in want.values() if len(x) > 1)
