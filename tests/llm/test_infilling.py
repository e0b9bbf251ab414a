"""Fill-in-the-middle examples against a cut over a list of all units."""

import hashlib
import random
import re

import numpy as np
import pytest

from paddock.llm import infilling


def plain(doc_id, text, seed=1):
    """Units, form, sizes and example, from the definition."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(s in text for s in infilling.SENTINELS) or h3 % 100 >= 90:
        return n, "plain", None, None, text or ""
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h4 % 100 < 20 else "psm"
    example = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), example


def test_equals_definition_and_gives_texts_back(spark):
    r = random.Random(3)
    say = lambda k: "".join(r.choice(["word", "a", " ", "\n", "é", "世", "🙂", "9", "<", ">", "<S", "P>"]) for _ in range(k))
    rows = [(i, say(r.choice([0, 1, 3, 40, 3000]))) for i in range(300)]
    rows += [(None, "no id"), (7, None), (8, ""), (9, "has <M> itself"), rows[5], (5, "abc" * 20_000), (6, "é" * 50_000), (4, "世 b" * 30_000)]
    docs = spark.createDataFrame([(n, *row, "x") for n, row in enumerate(rows)], "n int, doc_id long, text string, example string").repartition(5)
    found = infilling.to_infilling(docs.drop("n"))
    assert found.columns == ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "example"]
    key = lambda row: tuple(str(x) for x in row)
    got = found.withColumn("restored", infilling.restored("example", "form")).collect()
    assert sorted((tuple(x) for x in got), key=key) == sorted(((i, *plain(i, t), t or "") for i, t in rows), key=key)
    assert {x.form for x in got} == {"plain", "psm", "spm"}
    assert infilling.to_infilling(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 64])
def test_tree_finds_every_cut(block):
    r = np.random.default_rng(block)
    points = r.random(200) < 0.7
    units = points & (r.random(200) < 0.5)
    blocks = infilling.Blocks(units, points, block)
    for k, place in enumerate([*np.flatnonzero(units), 200]):
        assert blocks.cut(k) == (place, points[:place].sum())


def test_refuses_sentinels_that_could_overlap(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        infilling.to_infilling(docs, sentinels=("aa", "ab", "ba"))


def test_registered_columns(spark, small_source):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_source}/documents.parquet").collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {tuple(r) for r in infilling.infilling_examples(spark, small_source).collect()}
    assert got == {(i, *(p := plain(i, t))[:4], sha(p[4]), sha(t)) for i, t in texts.items()}
