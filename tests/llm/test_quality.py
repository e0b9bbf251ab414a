"""The quality classifier: held-out accuracy, and odd rows."""

import os

import pytest

from paddock.llm import quality
from paddock.llm.ngrams import held_out


@pytest.fixture(scope="module")
def scored(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return quality.quality_scores(spark, source).join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").filter("held_out").toPandas()


def test_held_out_accuracy(scored):
    good = scored[scored.quality == 1].predicted.mean()
    bad = 1 - scored[scored.quality == 0].predicted.mean()
    print("good kept", good, "bad found", bad, len(scored))
    assert good > 0.98 and bad > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "Some words here.", None), (3, "a " * 50_000, "x")], "doc_id long, text string, score string")
    none = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    model = quality.fit(docs, none)
    assert {r.score for r in quality.score(docs, model).collect()} == {0.5}
    one = quality.fit(docs, spark.createDataFrame([(1, 1), (3, 0), (3, 0)], "doc_id long, quality int"))
    rows = quality.score(docs, one).collect()
    assert [r.doc_id for r in rows] == [1, 2, None, 3] and all(0 <= r.score <= 1 for r in rows)
    assert quality.score(docs.limit(0), one).count() == 0
    assert docs.filter(held_out("doc_id", 3)).filter("doc_id IS NULL").count() == 0
