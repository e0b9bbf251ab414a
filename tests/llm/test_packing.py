"""Packed sequences: every id in one piece, within all limits, with little padding."""

import random
import zlib
from itertools import groupby

import numpy as np
import pytest

from paddock.llm import packing, tokens


def check(rows, ids, limits, silent=None):
    """Compare pieces with the examples' ids; return the padding of all sequences."""
    for name, own in groupby(sorted(rows, key=lambda r: (r.doc_id, r.start)), key=lambda r: r.doc_id):
        at = 0
        for r in own:
            assert (r.start, r.doc_tokens) == (at, len(ids[name]))
            assert r.ids_crc32 == zlib.crc32(np.array(ids[name][at:at + r.length], "<u4"))
            at += r.length
        assert at == len(ids[name])
    assert {r.doc_id for r in rows} == {i for i, x in ids.items() if x}
    padding = 0
    for _, own in groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        size, loss, n = 0, 0, 0
        for r in own:
            assert r.offset == size and r.length > 0
            size, n = size + r.length, n + 1
            loss += max(0, r.start + r.length - max(r.start, (silent or {}).get(r.doc_id, 0)))
        assert size <= limits.tokens and n <= limits.segments and loss <= limits.loss_tokens
        padding += limits.tokens - size if size & (size - 1) else 0
    return padding


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 4, 40), packing.Limits(64, 100, 16), packing.Limits(10, 1, 10)])
def test_all_limits_hold(spark, limits):
    r = random.Random(4)
    ids = {i: [r.randrange(50_000) for _ in range(r.choice([0, 1, 3, 20, 70, 700]))] for i in range(400)}
    silent = {i: r.choice([0, 5, len(x)]) for i, x in ids.items()}
    docs = spark.createDataFrame([(i, x, silent[i]) for i, x in ids.items()] + [(1000, None, None)], "doc_id long, ids array<int>, quiet int").repartition(3)
    rows = packing.pack(docs, limits, silent_column="quiet").collect()
    padding = check(rows, ids, limits, silent)
    if limits == packing.Limits():
        assert padding == 0


def test_texts(spark):
    content = tokens.tokenizer_file("byte_bpe_50k.json")
    texts = {1: None, 2: "", 3: "Some words, and more.\nNew line  here", 4: "long text " * 3000, 5: "same", 6: "same"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    own = tokens.PieceEncoder(content, True).tokenizer
    ids = {i: own.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    assert check(packing.pack_texts(docs, content).collect(), ids, packing.Limits()) == 0
    assert packing.pack_texts(docs.limit(0), content).count() == 0
