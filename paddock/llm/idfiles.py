"""Datasets of token ids in document order, compressed by the range coder.

A dataset is a Parquet folder. A row is a segment: the ids of consecutive whole
documents, coded into one binary value, with the documents' ids and sizes. Parts are
in ascending order of document id, and so are segments in a part. Spark's writer
commits the files, so lost or repeated tasks leave no partial segment, and any
store that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import rangecoder
from paddock.llm.tokens import encoded, encoder, tokenizer_file
from paddock.session import scratch_path

END = 2
SEGMENT = 4_000_000  # ids; a longer document has a segment of its own
SCHEMA = "part int, segment long, before long, n_ids long, doc_ids array<long>, sizes array<long>, coded binary"
DECODED = "part int, doc_id long, start long, n_tokens long, ids_crc32 long"


def _segments(tokenizer: str, keeps_spaces: bool, end: int):
    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, own = TaskContext.get().partitionId(), encoder(tokenizer, keeps_spaces)
        held, number, before, size = [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            names, ids, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.record_batch({"part": pa.array([part], pa.int32()), "segment": [number], "before": [before], "n_ids": [len(ids)], "doc_ids": pa.array([names.tolist()], pa.list_(pa.int64())),
                                    "sizes": [sizes], "coded": [rangecoder.compress(ids)]})

        for batch in found:
            for first, ids, sizes in encoded(batch.column(1), own, end):
                names = np.array(batch.column(0).slice(first, len(sizes)).to_pylist(), object)
                ends, at, row = np.cumsum(sizes), 0, 0
                while row < len(sizes):
                    last = max(row + (not size), int(np.searchsorted(ends, at + SEGMENT - size, "right")))
                    if last > row:
                        held.append((names[row:last], ids[at:ends[last - 1]], sizes[row:last]))
                        size, at, row = size + int(ends[last - 1]) - at, int(ends[last - 1]), last
                    if row < len(sizes) or size >= SEGMENT:
                        yield segment()
                        held, number, before, size = [], number + 1, before + size, 0
        if held:
            yield segment()

    return run


def write(docs: DataFrame, path: str, tokenizer: str, keeps_spaces: bool = False, end: int = END, id_column: str = "doc_id", text_column: str = "text") -> str:
    """Encode texts, add ``end`` to each, and write the ids in ascending order of document id to a new folder.

    ``keeps_spaces``: whether the tokenizer's ids depend on case and spaces before words. A
    null text counts as empty, a null id comes last, and repeated ids are written each.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_last()).sortWithinPartitions(F.col("id").asc_nulls_last())
    ordered.mapInArrow(_segments(tokenizer, keeps_spaces, end), SCHEMA).write.option("compression", "none").parquet(path)
    return path


def _decode(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in found:
        for row in range(len(batch)):
            part, before, names, sizes, coded = (batch.column(i)[row] for i in range(5))
            ids, sizes = rangecoder.decompress(coded.as_buffer()), sizes.values.to_numpy()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sizes), part.as_py(), np.int32)), names.values, pa.array(before.as_py() + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def _decode_ids(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in found:
        for row in range(len(batch)):
            names, sizes, coded = (batch.column(i)[row] for i in range(3))
            ids = rangecoder.decompress(coded.as_buffer())
            offsets = np.r_[0, np.cumsum(sizes.values.to_numpy())].astype(np.int32)
            yield pa.RecordBatch.from_arrays([names.values, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])


def read(spark: SparkSession, path: str) -> DataFrame:
    """A dataset's documents with their ids as arrays."""
    return spark.read.parquet(path).select("doc_ids", "sizes", "coded").mapInArrow(_decode_ids, "doc_id long, ids array<int>")


def describe(spark: SparkSession, path: str) -> DataFrame:
    """Decode a dataset; return each document's start among all ids, n_tokens and ids_crc32."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # over one row for each part
    documents = rows.select("part", "before", "doc_ids", "sizes", "coded").mapInArrow(_decode, DECODED)
    return documents.join(parts.select("part", before.alias("before")), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_ids(spark: SparkSession, source: str, path: str | None = None, folder: str | None = None) -> DataFrame:
    """Write all documents' ids to ``path``, by default a new scratch folder, and describe what is read back."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return describe(spark, write(docs, path or scratch_path(spark, "token-ids"), tokenizer_file("word_bpe_49k.json", folder)))
