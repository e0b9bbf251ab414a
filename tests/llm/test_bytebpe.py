"""Encoding by ranks: equal to the library on whole texts, and decoded without loss."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paddock.llm import bytebpe


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from(list("ab's \n\tÉß9.!　 \x1c😀"))))
def test_cut_texts_have_the_same_ids(text):
    own, ranks = bytebpe.encoding(bytebpe.rank_file()), bytebpe.rank_file()
    cut = [i for part in bytebpe.parts(text, 3) for i in own.encode_ordinary(part)]
    assert cut == own.encode_ordinary(text) == bytebpe.encode_text(text, ranks)
    assert own.decode_bytes(cut).decode() == text


@pytest.mark.parametrize("text", ["x" * 300_000, " " * 250_000 + "end", "word and, " * 60_000])
def test_very_long_texts_return_whole(text):
    ranks = bytebpe.rank_file()
    assert bytebpe.encoding(ranks).decode_bytes(bytebpe.encode_text(text, ranks)).decode() == text


def test_tables(spark):
    ranks = bytebpe.rank_file()
    docs = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (None, "Été <|endoftext|>\n", None)], "doc_id long, text string, ids string")
    out = bytebpe.decode(bytebpe.encode(docs, ranks), ranks)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    assert [bytes(r.decoded).decode() for r in out.collect()] == ["", "", "Été <|endoftext|>\n"]
    assert bytebpe.encode(docs.limit(0), ranks).count() == 0
