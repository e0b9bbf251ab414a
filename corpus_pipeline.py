"""From raw documents to packed training sequences.

Each stage gets the documents that the one before left, as Parquet, and returns those it
keeps; the last returns the pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import exact, packing, quality, repeats, simhash
from paddock.llm.textbatch import unused_names
from paddock.llm.tokens import tokenizer_file
from paddock.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, finds likelier good than bad."""
    model = quality.fit(docs, spark.read.parquet(f"{source}/labels.parquet"))
    score, = unused_names(docs.columns, "score")
    return quality.score(docs, model, score_column=score).filter(F.col(score) >= 0.5).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of those whose texts are equal but for white space."""
    return exact.keep_distinct(docs)


def keep_one_of_near(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    kept, told = unused_names(docs.columns, "kept", "repeats")
    found = repeats.remove_repeats(docs, as_text=True, names=(kept, told))
    return found.withColumns({"text": F.col(kept), "n_chars": F.length(kept).cast("long")}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", keep_distinct),
    ("near-duplicates", keep_one_of_near),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents in ``source``, writing each one's result to the shared scratch folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
