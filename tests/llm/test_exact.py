"""Exact deduplication against a dictionary version."""

import hashlib
import random

from paddock.llm import exact


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate({ord(c): None for c in exact.SPACES}), []).append((-len(t or ""), i is None, i))
    return sorted(((i, min(g)[2], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, _, i in g), key=str)


def found(spark, rows, parts=5):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = exact.equal_texts(docs).collect()
    assert all(sum(r.kept for r in got if r.text_sha256 == s) == 1 for s in {r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str)


def test_equals_plain_grouping_with_a_hot_text(spark):
    r = random.Random(3)
    texts = ["a b", "ab", " a\nb ", "é", "a b", "", None, " \t", "x" * 5000, "x" * 5000 + "y", "A b"]
    rows = [(i, r.choice(texts)) for i in range(300)] + [(1000 + i, "the same text") for i in range(2000)] + [(5000 + i, f"text {i}") for i in range(300)]
    rows += [(5001, "text 1"), (9001, "with no other id"), (9001, "with no other id")]
    assert found(spark, rows) == brute(rows)


def test_one_text_only_and_null_ids(spark):
    rows = [(i, "same") for i in range(500)]
    assert found(spark, rows) == brute(rows)
    rows = [(None, "a"), (3, "a"), (None, "b  b"), (None, "bb")]
    got = exact.equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.keep_id), r.group_size) for r in got) == [("3", 2), ("3", 2), ("None", 2), ("None", 2)] and sum(r.kept for r in got) == 2


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, run int, kept int, part int")
    assert exact.equal_texts(docs).count() == 0
