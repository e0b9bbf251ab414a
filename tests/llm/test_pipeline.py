"""The stages one after the other, on made-up rows with known copies, and on the small tables."""

import os

import corpus_pipeline as pipeline


def test_stages_on_odd_rows(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    text = " ".join(f"word{i}" for i in range(300))
    passage = "a passage that is long enough to be removed from the later document of the two"
    rows = [(1, text, "en", "a", 1), (2, text.replace("word7 ", "word7\n"), "en", "a", 1), (3, text.replace("word299", "other"), "en", "a", 1), (4, None, None, None, None), (5, "", "en", "a", 0),
            (6, f"first {passage}", "en", "b", 1), (7, f"{passage} and more", "en", "b", 1), (None, "no id", "en", "b", 5), (None, "no id either", "en", "b", 5), (9, "twice", "en", "b", 5), (9, "twice", "en", "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted((r.doc_id is None, r.doc_id or 0) for r in docs.collect()))
    ids = lambda *known: [(False, i) for i in known] + [(True, 0)] * 2
    assert left == [ids(1, 2, 3, 4, 5, 6, 7, 9, 9), ids(1, 3, 4, 6, 7, 9), ids(1, 4, 6, 7, 9), ids(1, 4, 6, 7, 9)]
    assert {r.text for r in docs.collect()} >= {" and more", f"first {passage}"}
    assert pipeline.pack(spark, docs, "").count() >= 7
    assert [stage(spark, docs.limit(0), str(tmp_path)).count() for _, stage in pipeline.STAGES] == [0] * 5


def test_columns_with_the_names_of_results_stay(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    own = {"score": 1, "kept": 2, "repeats": 3, "id_key": 4, "text_key": 5, "gone_id": 6, "fingerprint": 7, "Score_": 8}
    docs = spark.createDataFrame([(1, "some text", 9, *own.values())], f"doc_id long, text string, n_chars long, {', '.join(f'{c} int' for c in own)}")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.first().asDict() == {"doc_id": 1, "text": "some text", "n_chars": 9} | own


def test_small_tables(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert pipeline.run(spark, source).columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
