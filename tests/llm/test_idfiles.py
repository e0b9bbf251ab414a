"""Coded token ids: exact round trips, damage found, and datasets in document order."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import idfiles, rangecoder, tokens
from paddock.session import scratch_path


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 5000), st.integers(0, 2**24 - 1), st.floats(1.01, 4), st.integers(0, 99))
def test_round_trip(n, largest, skew, seed):
    ids = np.minimum(np.random.default_rng(seed).zipf(skew, n) - 1, largest).astype(np.uint32)
    assert (rangecoder.decompress(rangecoder.compress(ids)) == ids).all()


def test_frequent_ids_take_less_room_and_damage_is_found():
    r = np.random.default_rng(2)
    ids = r.choice(np.array([5, 900, 40_000, 7]), 600_000, p=[0.7, 0.1, 0.1, 0.1])
    coded = rangecoder.compress(ids)
    assert 8 * len(coded) / len(ids) < 2.2  # its entropy is 1.36 bits; wrong guesses and the blocks' starts cost the rest
    assert len(rangecoder.compress(np.tile(r.integers(0, 49_000, 50), 1000))) < 50_000 * 0.5
    damaged = bytearray(coded)
    damaged[len(coded) // 2] ^= 1
    with pytest.raises(rangecoder.Checksum):
        rangecoder.decompress(bytes(damaged))


def test_blocks_of_new_and_of_repeated_ids():
    new, one = np.arange(700_000, dtype=np.uint32), np.full(700_000, 2**24 - 1, np.uint32)
    for ids in (new, one, np.r_[new[:5000], one[:5000]]):
        assert (rangecoder.decompress(rangecoder.compress(ids)) == ids).all()
    assert len(rangecoder.compress(one)) < 700_000 * 0.05


def test_dataset(spark):
    content = tokens.tokenizer_file("word_bpe_49k.json")
    texts = {9: "Some Words, été", 2: None, 4: "", 1: "word " * 3000, 3: "a b", 7: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    path = idfiles.write(docs, scratch_path(spark, "ids-test"), content)
    own, at = tokens.PieceEncoder(content, False).tokenizer, 0
    want = {i: own.encode(texts[i] or "", add_special_tokens=False).ids + [2] for i in sorted(texts)}
    assert {r.doc_id: r.ids for r in idfiles.read(spark, path).collect()} == want
    for r in idfiles.describe(spark, path).orderBy("doc_id").collect():
        assert tuple(r) == (r.doc_id, at, len(want[r.doc_id]), zlib.crc32(np.array(want[r.doc_id], "<u4")))
        at += r.n_tokens
    empty = idfiles.write(docs.limit(0), scratch_path(spark, "ids-test"), content)
    assert idfiles.describe(spark, empty).count() == 0
    odd = spark.createDataFrame([(None, "x"), (5, "y"), (5, "y")], "doc_id long, text string")
    assert [r.doc_id for r in idfiles.describe(spark, idfiles.write(odd, scratch_path(spark, "ids-test"), content)).orderBy("start").collect()] == [5, 5, None]


def test_documents_are_spread_over_segments():
    import pyarrow as pa

    content = tokens.tokenizer_file("word_bpe_49k.json")
    texts = ["word " * n for n in (0, 3, 8, 30, 1, 1, 9, 2)]
    size, idfiles.SEGMENT = idfiles.SEGMENT, 10
    try:
        import pyspark

        found = pa.record_batch([pa.array(range(8)), pa.array(texts)], ["id", "text"])
        context = type("Context", (), {"partitionId": lambda self: 0})
        get, pyspark.TaskContext.get = pyspark.TaskContext.get, staticmethod(context)
        rows = pa.Table.from_batches(idfiles._segments(content, False, 2)(iter([found, found]))).to_pylist()
    finally:
        idfiles.SEGMENT, pyspark.TaskContext.get = size, get
    assert [s for r in rows for s in r["sizes"]] == [len(t.split()) + 1 for t in texts] * 2
    assert all(r["n_ids"] <= 10 or len(r["sizes"]) == 1 for r in rows)
    assert [r["before"] for r in rows] == [sum(x["n_ids"] for x in rows[:i]) for i in range(len(rows))]
